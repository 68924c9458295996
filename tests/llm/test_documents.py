"""Operators on documents against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskline.llm import exact_dedup, language_model, near_dedup, packing, pieces, quality
from deskline.llm.tokens import WordEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, kept string"
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made up: near copies in a chain, exact copies that differ in white space, and odd texts."""
    rng = random.Random(3)
    base = [rng.choice("the of and a in to is ring tion her sel ver ten".split()) + str(rng.randrange(90)) for _ in range(120)]
    texts = [None, "", " \t\n", "One", "one", "two words", "\x0bONE ", "é ü 한", " ".join(base) * 40]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(999)}"
        texts.append("  ".join(copy) if rng.random() < 0.3 else " ".join(copy))
    texts += [" ".join(rng.choice(base) for _ in range(30)) for _ in range(20)]
    return [(i * 7 % 101, text, "en", "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_copies(docs, rows):
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t, *_ in rows}
    text = {i: t or "" for i, t, *_ in rows}
    got = {r["doc_id"]: r for r in exact_dedup.mark_copies(docs).collect()}
    assert got.keys() == plain.keys()
    for i, r in got.items():
        same = [j for j in plain if plain[j] == plain[i]]
        assert r["keep_id"] == min(same, key=lambda j: (-len(text[j]), j))
        assert (r["group_size"], r["kept"], r["lang"]) == (len(same), r["keep_id"] == i, "en")
        assert r["text_sha256"] == hashlib.sha256(plain[i].encode()).hexdigest()


@pytest.mark.parametrize("tile_rows", [8, near_dedup.TILE_ROWS])
def test_near_copies(docs, rows, monkeypatch, tile_rows):
    monkeypatch.setattr(near_dedup, "TILE_ROWS", tile_rows)
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert len(set(component.values())) < len(sets) - 10


def test_pieces_fill_sequences_without_gaps(docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t, *_ in rows}
    got = packing.pack_documents(docs, tokenizer_file(), 256).collect()
    assert len(got) == sum(-(-len(x) // 256) for x in ids.values())
    sequences: dict[int, list] = {}
    for r in got:
        part = ids[r["doc_id"]][256 * r["piece"]:256 * r["piece"] + 256]
        assert (r["start"], r["length"], r["ids_crc32"]) == (256 * r["piece"], len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.1 * sum(map(len, ids.values())) / 256 + 1


def test_solver_places_every_piece_once():
    rng = random.Random(1)
    for _ in range(50):
        lengths = Counter(rng.randint(1, 60) for _ in range(rng.randrange(200)))
        placed = Counter()
        for slot in packing.solve(dict(lengths), 60):
            placed[slot.length] += slot.each * slot.bins
        assert placed == lengths


def test_word_ids_equal_those_of_whole_texts():
    rng, tokenizer, encoder = random.Random(1), Tokenizer.from_file(tokenizer_file()), WordEncoder(tokenizer_file())
    letters = [*"abAB'  \n\t\x01\x1c\x85\xa0\u0301é1!.<|>", "<|endoftext|>", "'s", "İ", "한"]
    for _ in range(2000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_encoded_together_have_the_ids_of_single_texts():
    # Made up: control characters that only some programs take as white space.
    texts = ["New words, new\x1cwords", None, "", "words \x01 and\tNEW words\n", "\x1f", "caf\u00e9 words"]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    found = [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(tokenizer_file()).encode_all(texts)]
    assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_parts_of_words_are_encoded_once():
    encoder = WordEncoder(tokenizer_file())
    encoder.encode_all(["Word word, (word) WORD! caf\u00e91", "word 1 caf\u00c9,"])
    assert len(encoder.known.hashes) == len({"word", ",", "(", ")", "!", "caf\u00e9", "caf\u00c9", "1"})


def test_sentence_pieces_are_solved_once_for_each_part():
    coder = pieces.PieceCoder(tokenizer_file(name="piece_bpe_32k.model"))
    first = coder.encode_all(["some words\n", None, "", "\u2581 words\n\nsome"])
    known = len(coder.known.hashes)
    assert coder.encode_all(["some words\n", None, "", "\u2581 words\n\nsome"]) == first
    assert len(coder.known.hashes) == known == len({" some", " words", "\n", "   words", "some"})


def test_sentence_pieces_equal_the_library_and_decode_back(docs, rows):
    model = tokenizer_file(name="piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    text = {i: t or "" for i, t, *_ in rows}
    for r in pieces.decode_documents(pieces.encode_documents(docs, model), model).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(text[r["doc_id"]])
        assert r["text"] == text[r["doc_id"]]


def test_language_model_baseline_and_probabilities(docs, rows):
    text = {i: [*words(t), None] for i, t, *_ in rows}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in text}
    counts = Counter(w for i, ws in text.items() if not held[i] for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    got = language_model.score_documents(docs, tokenizer_file()).collect()
    assert len(got) == len(rows)
    for r in got:
        ws = text[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"]) == (held[r["doc_id"]], len(ws), sum(counts[w] > 0 for w in ws))
        assert r["train_tokens"] == total and r["score"] < 0
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws))


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(0)
    p = {n: rng.normal(0, 0.3, s) for n, s in language_model.SHAPES.items()}
    after = rng.normal(0, 1, (3, language_model.STRIDE, language_model.CLASSES))
    past = rng.integers(0, language_model.CLASSES, (3, language_model.WINDOW))
    target = rng.integers(-1, language_model.CLASSES, (3, language_model.STRIDE))

    def loss() -> float:
        f = language_model.forward(p, after, past)
        scores = f["scores"] - f["total"]
        return -(np.take_along_axis(scores, np.maximum(target, 0)[..., None], 2)[..., 0] * (target >= 0)).sum() / (target >= 0).sum()

    for name, gradient in language_model.gradients(p, after, past, target).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        p[name][at] += 1e-4
        up = loss()
        p[name][at] -= 2e-4
        assert (up - loss()) / 2e-4 == pytest.approx(gradient[at], rel=1e-2, abs=1e-5), name
        p[name][at] += 1e-4


def test_model_probabilities_of_the_next_id_sum_to_one():
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.zipf(1.3, 20_000) % 3000, minlength=language_model.VOCABULARY).astype(float)
    vocabulary = language_model.make_vocabulary(counts)
    keys, n = language_model.count_pairs([rng.integers(0, 50, 5000) * language_model.VOCABULARY + rng.integers(0, 3000, 5000)],
                                         [np.ones(5000)])
    known = language_model.neighbours(keys, n, vocabulary.classes)
    every = np.arange(language_model.VOCABULARY)
    for before in (7, 4000):
        within = language_model.log_within(np.full(len(every), before), every, vocabulary, known)
        of_class = known.pairs[before][vocabulary.classes[every]]
        assert (10.0**within * np.exp(of_class)).sum() == pytest.approx(1, abs=1e-4)


def test_machine_sums_pairs_and_learns_held_out_labels():
    rng = np.random.default_rng(2)
    machine = quality.Machine(0.1, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=6)
    plain = 0.1 + x @ machine.weights + sum(machine.factors[i] @ machine.factors[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert machine.scores(x[None])[0] == pytest.approx(1 / (1 + math.exp(-plain)))
    # Made up: good texts are plain prose, bad ones shout.
    texts = [" ".join(rng.choice(["ten", "sel", "ver", "her"], 40)) for _ in range(200)]
    texts = [t.upper().replace(" ", "!! ") if i % 2 else t for i, t in enumerate(texts)]
    inputs, labels = quality.text_inputs(texts), np.arange(200) % 2 == 0
    scores = quality.train(inputs[:100], labels[:100].astype(int)).scores(inputs[100:])
    assert ((scores >= quality.GOOD) == labels[100:]).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(none).count() == 0
    assert near_dedup.near_copies(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file()).count() == 0
    assert language_model.score_documents(none, tokenizer_file()).count() == 0
    machine = quality.fit_machine(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(none, machine).count() == 0


def test_rows_without_or_with_repeated_ids_are_documents_of_their_own(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (3, "one two"), (3, "three"), (None, "")], "doc_id long, text string")
    got = [tuple(r) for r in near_dedup.near_copies(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 46, 5, False), (5, 46, 5, True), (5, 46, 5, False), (3, 1, 3, True), (3, 1, 3, True),
                                           (None, 0, None, True)], key=str)
    scored = language_model.score_documents(docs, tokenizer_file()).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in scored) == [("3", 2), ("3", 3), ("5", 51), ("5", 51), ("None", 1), ("None", 51)]


def test_scores_do_not_depend_on_how_many_pairs_are_in_memory(docs):
    few, all_pairs = ({r["doc_id"]: r["score"] for r in language_model.score_documents(docs, tokenizer_file(), n).collect()} for n in (50, 1 << 22))
    assert few == pytest.approx(all_pairs)


def test_scores_do_not_depend_on_how_the_table_is_split(docs, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_IDS", 4000)  # several shards
    one, eight = ({r["doc_id"]: r["score"] for r in language_model.score_documents(split, tokenizer_file()).collect()}
                  for split in (docs.coalesce(1), docs.repartition(8, "text")))
    assert one == pytest.approx(eight, rel=1e-6)


def test_every_window_is_trained_on(monkeypatch):
    monkeypatch.setattr(language_model, "SHUFFLED", 300)
    texts = [np.arange(i, i + 1 + i % 90, dtype=np.uint16) for i in range(500)]
    batches = [pa.record_batch([pa.array([t.tobytes() for t in texts[at:at + 100]])], ["ids"]) for at in range(0, 500, 100)]
    steps = list(language_model._steps(iter(batches)))
    got = np.concatenate([following for _, following, _ in steps])
    assert sum(new for *_, new in steps) == len(got)
    assert sorted(got.tolist()) == sorted(language_model.windows([t.astype(np.int64) for t in texts])[1].tolist())


def test_attention_tells_rare_ids_apart():
    """The id two places back decides what follows; the ids are rare and of one class."""
    rng = np.random.default_rng(3)
    counts = np.zeros(language_model.VOCABULARY)
    counts[:200] = np.arange(10_200, 10_000, -1)
    classes = language_model.make_vocabulary(counts).classes
    rare = np.flatnonzero(classes[:-1] == classes[40_000])[-2:]
    first = rng.integers(0, 2, 3000)
    texts = [np.array([rare[k], 7, k], np.uint16).tobytes() for k in first]
    after = np.ones((language_model.VOCABULARY, language_model.CLASSES), np.float32)
    batch = pa.record_batch([pa.array(texts)], ["ids"])
    learnt = next(language_model._train(iter([batch]), classes, after))
    rows = np.stack([learnt[c].to_numpy() for c in language_model.TOTALS], 1) / learnt["weight"].to_numpy()[:, None]
    at = {i: n for n, i in enumerate(learnt["i"].to_pylist())}
    p = language_model.first_weights(classes)
    start = 0
    for name, shape in language_model.SHAPES.items():
        flat = p[name].reshape(-1, language_model.WIDTH)
        for i in range(len(flat)):
            if start + i in at:
                flat[i] = rows[at[start + i]]
        start += len(flat)
    past, _, _ = language_model.windows([np.array([rare[k], 7, k]) for k in (0, 1)])
    place = 2  # after the start, the rare id and 7
    scores = language_model.forward(p, np.zeros((2, language_model.STRIDE, language_model.CLASSES), np.float32), past)["scores"][:, place]
    assert scores[0, classes[0]] > scores[0, classes[1]] + 2 and scores[1, classes[1]] > scores[1, classes[0]] + 2
