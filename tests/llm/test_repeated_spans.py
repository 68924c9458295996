"""Removal of shared passages against brute force."""

from __future__ import annotations

import random
import re

import pytest

from deskline.llm.repeated_spans import drop_repeats

SCHEMA = "doc_id long, text string, place_text string, n_words int"


def brute_force(rows, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    order = [float("inf") if i is None else i for i, *_ in rows]
    earliest = {}
    for i, w in zip(order, words):
        for p in range(len(w) - width + 1):
            run = tuple(w[p:p + width])
            earliest[run] = min(earliest.get(run, i), i)
    out = []
    for i, w in zip(order, words):
        gone = set()
        for p in range(len(w) - width + 1):
            if earliest[tuple(w[p:p + width])] < i:
                gone.update(range(p, p + width))
        out.append((len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone)))
    return out


def made_up_rows(seed):
    """Documents cut and pasted from a few passages, copies, loops of few words, and odd rows."""
    rng = random.Random(seed)
    passages = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 60))] for _ in range(12)]
    texts = [None, "", " \n\t", "one", "One", "a b " * 60, "a b " * 45 + "c", "b a\x0b" * 50, "é\x85\xa0 x " * 30]
    for _ in range(60):
        parts = [rng.choice(passages)[rng.randrange(4):] if rng.random() < .7 else [f"u{rng.random()}"] * rng.randrange(3)
                 for _ in range(rng.randrange(1, 9))]
        texts.append(rng.choice([" ", "  ", "\n"]).join(w for part in parts for w in part))
    texts += texts[-5:] + [texts[20] + " " + texts[21]]
    ids = rng.sample(range(1000), len(texts))
    rows = [(i, text, "clash", 7) for i, text in zip(ids, texts)]
    return rows + [rows[30], rows[31], (None, texts[32], None, None), (None, texts[32], None, None), (ids[33], texts[34], "x", 1)]


@pytest.mark.parametrize(("seed", "width"), [(1, 10), (2, 20), (3, 50)])
def test_equals_brute_force(spark, seed, width):
    rows = made_up_rows(seed)
    got = drop_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), width)
    assert got.columns == ["doc_id", "text", "place_text", "kept_text", "n_words", "n_removed"]
    want = [(i, text, *cut) for (i, text, *_), cut in zip(rows, brute_force(rows, width))]
    assert sum(w[3] for w in want) > 0
    assert (sorted(map(repr, ((r["doc_id"], r["text"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got.collect())))
            == sorted(map(repr, want)))


def test_empty_table(spark):
    assert drop_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
