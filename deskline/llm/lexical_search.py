"""Ranked lexical search for many items at once, sharing the work that items have in common.

A document's score for an item is a sum over the item's terms.  Items that share
terms share parts of that sum: ``share_sums`` finds pairs of summands that
several items have side by side and makes each pair a summand of its own, again
and again.  The result is a graph in which every shared part is a node, worked
out once for a block of documents and then added wherever items need it.  Scores
are whole numbers, so the order of additions doesn't matter.

One pass over the texts keeps the items' terms of each document.  Counts over all
documents follow from those, and a second pass over that smaller table scores
the documents and keeps the best of each task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from deskline.llm.scratch import stored
from deskline.llm.words import small_batches

#: Items are searched for together as long as their texts have about this many characters.
BLOCK_CHARS = 1 << 23
#: Documents that are scored together.
BLOCK_DOCS = 256

# A term is a run of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def share_sums(items: list[list[int]], leaves: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Each item's summands with shared pairs replaced by nodes of their own.

    Returns the nodes, of which the first has number ``leaves`` and each adds two
    numbers smaller than its own, and the summands left to each item.  Summands
    that many items have come first, so that they stand side by side.
    """
    spread = Counter(s for item in items for s in item)
    items = [sorted(item, key=lambda s: (-spread[s], s)) for item in items]
    nodes: dict[tuple[int, int], int] = {}
    while True:
        shared = {pair for pair, n in Counter(p for item in items for p in set(pairwise(item))).items() if n > 1}
        if not shared:
            return list(nodes), items
        for i, item in enumerate(items):
            merged: list[int] = []
            at = 0
            while at < len(item):
                if (pair := tuple(item[at:at + 2])) in shared:
                    merged.append(nodes.setdefault(pair, leaves + len(nodes)))
                    at += 2
                else:
                    merged.append(item[at])
                    at += 1
            items[i] = merged


def _item_terms(vocabulary: dict[bytes, int]):
    """For each document its number of terms, and which terms of ``vocabulary`` occur how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=1 << 20):
            lengths, found, times, ends = [], [], [], [0]
            for text in batch["text"].to_pylist():
                own = terms(text)
                counts = Counter(own)
                known = counts.keys() & vocabulary.keys()
                lengths.append(len(own))
                found += [vocabulary[t] for t in known]
                times += [counts[t] for t in known]
                ends.append(len(found))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], names=["doc_id", "n", "term", "tf"])
    return run


def _holders(size: int):
    """How many of a task's documents hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(size, np.int64)
        for batch in batches:
            df += np.bincount(batch["term"].flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(df[held])], names=["term", "df"])
    return run


def _best(weights: np.ndarray, leaves: list[tuple[int, int]], nodes: list[tuple[int, int]], sums: list[list[int]],
          documents: int, all_terms: int, k: int):
    """The ``k`` best documents of a task for each item."""
    leaf_terms = np.array([t for t, _ in leaves], np.int64)
    repeats = np.array([r for _, r in leaves], np.int64)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in sums]
        for batch in (b.slice(i, BLOCK_DOCS) for b in batches for i in range(0, len(b), BLOCK_DOCS)):
            ids = batch["doc_id"].fill_null((1 << 63) - 1).to_numpy()
            m = 25 + 75 * batch["n"].to_numpy() * documents // max(1, all_terms)
            doc = np.repeat(np.arange(len(batch)), np.diff(batch["term"].offsets.to_numpy()))
            term, tf = batch["term"].flatten().to_numpy(), batch["tf"].flatten().to_numpy().astype(np.int64)
            share = np.zeros((len(weights), len(batch)), np.int64)
            share[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
            partial = np.empty((len(leaves) + len(nodes), len(batch)), np.int64)
            partial[:len(leaves)] = share[leaf_terms] * repeats
            for at, (a, b) in enumerate(nodes, len(leaves)):
                np.add(partial[a], partial[b], out=partial[at])
            for item, own in enumerate(sums):
                scores = partial[own].sum(axis=0)
                least = -best[item][-1][0] if len(best[item]) == k else 1
                if len(hits := np.flatnonzero(scores >= least)):
                    best[item] = sorted(best[item] + list(zip((-scores[hits]).tolist(), ids[hits].tolist())))[:k]
        rows = [(item, i, -score) for item, own in enumerate(best) for score, i in own]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)],
                                         names=["item", "doc_id", "score"])
    return run


def _search(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The best documents for a block of items."""
    wanted = [Counter(terms(item["text"])) for item in items]
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*wanted)))}
    leaves = sorted({(vocabulary[t], r) for own in wanted for t, r in own.items()})
    leaf = {key: n for n, key in enumerate(leaves)}
    nodes, sums = share_sums([[leaf[vocabulary[t], r] for t, r in own.items()] for own in wanted], len(leaves))

    found = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _item_terms(vocabulary), "doc_id long, n long, term array<int>, tf array<int>").where("n > 0"), "item-terms")
    total = found.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    held = found.select("term").mapInArrow(_holders(len(vocabulary)), "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
    for r in held.collect():  # one row per term of the items
        weights[r["term"]] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * r["df"] + 1)))
    best = found.mapInArrow(_best(weights, leaves, nodes, sums, total["documents"], total["terms"], k),
                            "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ids = docs.sparkSession.createDataFrame([(n, item["item_id"]) for n, item in enumerate(items)], "item long, item_id long")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(ids, "item").select("item_id", "rank", F.nullif("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "score"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    With N documents that have terms, L terms in all of them, df documents that
    hold a term, and a document with n terms that has it tf times, the term adds
    w * (10^9 tf div (1000 tf + 8 m)), where w = floor(1000 ln((2N + 2) / (2 df + 1)))
    and m = 25 + 75 n N div L.  Equal scores rank by ``doc_id``, rows without one last.

    Only scores above 0 count, so items without text or with unknown terms give
    no row.  Repeated documents rank each on their own; repeated items are
    answered once, and different texts under one ``item_id`` each.  Items are
    taken in blocks, so that a task holds a bounded number of them at a time.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        some = _search(docs, part, k)
        found = some if found is None else found.unionByName(some)
    return found


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return best_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


#: The same result as ``benchmark_search``, by joining every term of every document with the items' terms.
BENCHMARK_SEARCH = r"""
with d as (select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                 '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term from documents),
q as (select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term from (select distinct item_id, text from benchmark)),
total as (select count(distinct doc_id) as docs, count(*) as terms from d),
lengths as (select doc_id, 25 + (75 * count(*) * any_value(docs)) // any_value(terms) as m from d, total group by doc_id),
tf as (select doc_id, term, count(*) as tf from d group by all),
w as (select term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::bigint as w from tf, total group by term),
scores as (select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::bigint as score
           from q join tf using (term) join w using (term) join lengths using (doc_id) group by all)
select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
from scores where score > 0 qualify rank <= 10
"""
