"""Ranked search against a plain loop over all documents and items."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from deskline.llm import lexical_search
from deskline.llm.lexical_search import best_documents, share_sums

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def split(text):
    return re.findall(TERM, (text or "").translate(LOWER))


def brute_force(docs, items, k):
    bags = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    bags = [(i, bag) for i, bag in bags if bag]
    total, df = sum(bag.total() for _, bag in bags), Counter(t for _, bag in bags for t in bag)
    w = {t: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, bag in bags:
            m = 25 + 75 * bag.total() * len(bags) // total
            score = sum(w[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in split(text) if t in bag)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, n, i, -s) for n, (s, _, i) in enumerate(sorted(scored, key=lambda r: (r[0], r[1], r[2] or 0))[:k], 1)]
    return out


def test_equals_brute_force(spark, monkeypatch):
    """Made up: items that share words, ties, repeated rows, and words with marks or in other scripts."""
    rng = random.Random(5)
    pool = ["the", "Of", "a1", "Été", "été", "한글", "x-y", "don't", "—", "end."] + [f"w{n}" for n in range(40)]
    docs = [(i, " ".join(rng.choices(pool, k=rng.choice([1, 5, 30, 300])))) for i in rng.sample(range(9999), 600)]
    docs += [(7, None), (8, ""), (9, " .,;"), (None, docs[0][1]), docs[1], docs[1], (docs[2][0], "the the the"), (10001, docs[1][1])]
    items = [(i, " ".join(rng.choices(pool, k=rng.choice([1, 4, 20])))) for i in range(40)]
    items += [items[3], (3, "w1 w1 w2"), (90, None), (91, ""), (92, "unknown"), (93, "THE the w1 w1 w1")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").repartition(3).selectExpr("*", "'clash' as n", "1 as term"),
              spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'clash' as doc_id"))
    want = sorted(map(repr, brute_force(docs, [i for i in items if i[1] is not None], 10)))
    assert sorted(map(repr, map(tuple, best_documents(*frames).collect()))) == want
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 1000)  # several blocks of items
    assert sorted(map(repr, map(tuple, best_documents(*frames).collect()))) == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).collect() == []
    assert best_documents(docs, items.limit(0)).collect() == []


def test_shared_parts_are_added_once():
    rng = random.Random(1)
    items = [rng.sample(range(30), 12) for _ in range(50)]
    nodes, sums = share_sums(items, 30)

    def leaves(n):
        return [n] if n < 30 else leaves(nodes[n - 30][0]) + leaves(nodes[n - 30][1])

    assert [sorted(x for n in own for x in leaves(n)) for own in sums] == [sorted(item) for item in items]
    assert len(nodes) + sum(map(len, sums)) < sum(map(len, items))
