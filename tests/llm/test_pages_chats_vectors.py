"""Operators on pages, chats and vectors, on small tables with odd rows."""

from __future__ import annotations

import numpy as np

from deskline.llm import chat_format, embedding_dedup, url_filter


def test_longest_fitting_rule_decides(spark):
    urls = {1: "http://A.example.org/es/1", 2: "https://example.org/en/17?x", 3: "https://example.org", 4: None, 5: "no address",
            6: "http://xexample.org/es/", 7: "http://b.com/de/#a", 8: "http://b.net/fr/"}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in urls.items()], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.CRAWL_RULES).collect()}
    assert got == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/17", "example.org/en/1", "block"),
                   3: ("example.org", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("xexample.org", "/es/", "org/", "allow"), 7: ("b.com", "/de/", "com/de/", "block"),
                   8: ("b.net", "/fr/", None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), url_filter.CRAWL_RULES).count() == 0


def test_transcripts_read_back(spark):
    # Made up: texts that look like marks, escaped marks and plain text.
    said = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_sep|>\\", "a\nb", "", None, "<<SYS>>", "$1 \\1"]
    turns = [(7, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(said)] + [(None, None, None, None), (8, 1, "<s>", "x"), (8, 1, "<s>", "x")]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {r["conv_id"]: r for r in chats.withColumn("turns", chat_format.parsed(chats["formatted"])).collect()}
    assert [t["text"] for t in got[7]["turns"]] == [t or "" for t in said]
    assert [t["role"] for t in got[8]["turns"]] == ["<s>", "<s>"]
    back = {r["conv_id"]: r for r in chat_format.read_back(chats).collect()}
    assert back[7]["loss_chars"] == sum(len(t or "") for t in said[1::2])
    assert back[None]["n_turns"] == 1


def test_vectors_link_as_in_full_comparison(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.12, 24)).tolist(), i % 2) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 24, 0), (204, [float("nan")] * 24, 0), (205, [None] * 24, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(e) / np.linalg.norm(e) for i, e, label in rows if i < 201}
    label = {i: x for i, _, x in rows}
    links = {i: [j for j in unit if j != i and i in unit and label[i] == label[j] and unit[i] @ unit[j] >= 0.98] for i, *_ in rows}
    low = {i: i for i in links}
    for _ in rows:
        low = {i: min([low[i], *(low[j] for j in links[i])]) for i in low}
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_dedup.similar_vectors(table).collect()}
    assert got == {i: (len(links[i]), low[i], low[i] == i) for i in links}
    assert embedding_dedup.similar_vectors(table.limit(0)).count() == 0


def test_vectors_of_any_length_and_without_ids(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [0.0, 1.0], 1), (None, [1.0, 0.01], 1), (3, [1.0, 0.0, 0.0], 1), (2, [0.01, 1.0], 1),
            (None, [-1.0, 0.0], 1), (9, [1.0, 0.0, 0.0], 1), (9, [1.0, 0.0, 0.0], 1), (1, [], 1)]
    got = embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (5, 1, 5, True), (5, 1, 2, False), (None, 1, 5, False), (3, 2, 3, True), (2, 1, 2, True), (None, 0, None, True),
        (9, 2, 3, False), (9, 2, 3, False), (1, 0, 1, True)]))
