"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from deskline.llm.spelling import frequent_words, group_variants, spelling_variants

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top and counts[top] >= 10 * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(map(repr, out))


def test_variants_equal_all_pairs(spark):
    """Made up: edits of a few words, double letters, letters beyond ASCII, and very long words."""
    rng = random.Random(4)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaab", "abababab", "bababab", "été" * 3, "x" * 3000, "x" * 3001, "x" * 2999 + "y"}
    while len(words) < 500:
        w = list(rng.choice(sorted(words)) if rng.random() < .8 else rng.choices("abcé", k=9))
        at, edit = rng.randrange(len(w)), rng.randrange(3)
        w[at:at + (edit > 0)] = [] if edit == 1 else rng.choice("abéÿ")
        if len(w) >= 7:
            words.add("".join(w))
    counts = {w: rng.choice([2, 3, 20, 25, 400, 9000]) for w in words}
    got = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(repr(tuple(r)) for r in got.collect()) == brute_force(counts)


def test_words_of_documents(spark):
    rng = random.Random(2)
    pool = ["Printer", "printers", "keyboard's", "Überweisung", "naïveté_s", "x²longword", "short", "İstanbulda", "wordÀÿwordØ"]
    rows = [(i, "  ".join(rng.choices(pool, k=40)), "clash") for i in range(300)] + [(7, None, ""), (8, "", ""), (None, "Printer " * 3, "")] * 2
    want = Counter(run.translate(LOWER) for _, text, _ in rows for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = {r["word"]: r["n"] for r in frequent_words(docs).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 7 and n > 1}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
