"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when their sets of distinct word shingles overlap by
the threshold.  Documents with equal sets are merged first.  The others are
sketched by MinHash values; documents that agree in a whole band of values
share a bucket and are candidates.  Candidates are compared a batch of values
at a time.  After each batch, the posterior of their similarity given the
agreements so far (uniform prior) says how likely they still reach the
threshold; below the chosen miss probability the pair is dropped.  Survivors
are confirmed on their full sets.

Large groups of near copies are not compared pair by pair.  First, each
document is checked against the best candidate among the first members of its
buckets, which ties most of a group together.  Then only buckets that still
hold different components are compared, and only across components, in tiles
of bounded size.  That loses no link between components that some pair makes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.llm.groups import components, in_tiles, map_groups
from deskline.llm.scratch import ROW, numbered, stored
from deskline.llm.words import mix, shingle_sets, small_batches

SHINGLE_WORDS = 5
#: Percent of the union that two sets must share.
THRESHOLD = 85
BANDS, BAND_VALUES = 20, 4
VALUES = BANDS * BAND_VALUES
#: Values compared between two looks at the posterior.
BATCH = 16
#: Chance, at each look, that a pair at the threshold is dropped.
MISS = 1e-5
TILE_ROWS = 512

_FLIPS = mix(np.arange(1, VALUES + 1, dtype=np.uint64))
_FACTORS = mix(np.arange(1001, VALUES + 1001, dtype=np.uint64)) | np.uint64(1)


def least_agreements(threshold: float, miss: float = MISS) -> dict[int, int]:
    """For each number of compared values, the agreements below which a pair is dropped.

    With a uniform prior and m of n values agreeing, the similarity reaches t
    with the probability that at most m of n + 1 draws succeed at rate t.
    """
    limits = {}
    for n in range(BATCH, VALUES + 1, BATCH):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        limits[n] = m
    return limits


def surviving(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray,
              limits: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs (left[a], right[b]) that pass every look, and how many values agree."""
    kept, agree = np.arange(len(a)), np.zeros(len(a), np.int32)
    for n, least in limits.items():
        part = slice(n - BATCH, n)
        agree = agree + (left[a[kept], part] == right[b[kept], part]).sum(1, dtype=np.int32)
        passed = agree >= least
        kept, agree = kept[passed], agree[passed]
    return kept, agree


def _sketch(sets: list[np.ndarray]) -> np.ndarray:
    """VALUES MinHash values of each set; all ones for an empty set."""
    out = np.full((len(sets), VALUES), 0xFFFFFFFF, np.uint32)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        joined = np.concatenate([sets[i] for i in filled])
        starts = np.cumsum([0, *(len(sets[i]) for i in filled[:-1])])
        for k in range(VALUES):
            out[filled, k] = np.minimum.reduceat((joined ^ _FLIPS[k]) * _FACTORS[k], starts) >> np.uint64(32)
    return out


def _values(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """A column of equally long byte strings as a matrix."""
    joined = np.frombuffer(b"".join(column.to_pylist()), kind)
    return joined.reshape(len(column), -1)


def sketches(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_shingles, set_sum, set_xor, sketch) of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingle_sets(batch["text"].to_pylist(), SHINGLE_WORDS)
            totals = np.array([(mix(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(s)) for s in sets], np.uint64)
            yield pa.record_batch([
                batch["row"], batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array(totals[:, 0].view(np.int64)), pa.array(totals[:, 1].view(np.int64)),
                pa.array([row.tobytes() for row in _sketch(sets)], pa.binary())],
                ["row", "doc_id", "n_shingles", "set_sum", "set_xor", "sketch"])

    return docs.select("row", "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_shingles long, set_sum long, set_xor long, sketch binary")


def _best_first_member(members: DataFrame, limits: dict[int, int]) -> DataFrame:
    """(a, b): each document b with the likeliest first member a of its buckets, if any survives."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # bucket, document and sketch of the first member of the bucket at hand
        for batch in batches:
            if not len(batch):
                continue
            bucket, doc = (batch[c].to_numpy() for c in ("bucket", "row"))
            sketch = _values(batch["sketch"], np.uint32)
            new = np.concatenate(([last is None or last[0] != bucket[0]], bucket[1:] != bucket[:-1]))
            first = np.maximum.accumulate(np.where(new, np.arange(len(bucket)) + 1, 0))  # 0: begun in an earlier batch
            heads = np.concatenate(([doc[0] if last is None else last[1]], doc))
            sketches_of_heads = np.concatenate((sketch[:1] if last is None else last[2], sketch))
            rows = np.flatnonzero(~new)
            kept, agree = surviving(sketches_of_heads, sketch, first[rows], rows, limits)
            last = (bucket[-1], heads[first[-1]], sketches_of_heads[first[-1]:first[-1] + 1].copy())
            yield pa.record_batch([pa.array(heads[first[rows[kept]]]), pa.array(doc[rows[kept]]), pa.array(agree)],
                                  ["a", "b", "agree"])

    found = (members.repartition("bucket").sortWithinPartitions("bucket", "row")
             .mapInArrow(run, "a long, b long, agree int"))
    return found.groupBy("b").agg(F.max(F.struct("agree", -F.col("a"))).alias("best")).select(
        (-F.col("best.col2")).alias("a"), "b")


def _across_components(members: DataFrame, docs: DataFrame, threshold: int, limits: dict[int, int]) -> DataFrame:
    """(a, b): confirmed links between documents of different components, enough to join all that links join.

    Buckets that hold several components are merged where they share
    documents, so that a document's shingles are sent once a tile.
    """
    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        component, doc, part = (rows[c].to_numpy() for c in ("component", "row", "part"))
        one, two = (np.arange(len(doc)),) * 2 if part[0] < 0 else (np.flatnonzero(part == 0), np.flatnonzero(part == 1))
        differ = component[one][:, None] != component[two][None, :]
        a, b = np.nonzero(np.triu(differ) if part[0] < 0 else differ)
        if not len(a):
            return None
        sketch = _values(rows["sketch"], np.uint32)
        kept, agree = surviving(sketch, sketch, one[a], two[b], limits)
        sets = [np.frombuffer(data, np.uint64) for data in rows["shingles"].to_pylist()]
        joined = {c: c for c in component.tolist()}

        def top(c: int) -> int:
            while joined[c] != c:
                joined[c] = c = joined[joined[c]]
            return c

        links = []
        for pair in kept[np.argsort(-agree, kind="stable")]:
            i, j = one[a[pair]], two[b[pair]]
            x, y = top(int(component[i])), top(int(component[j]))
            if x != y and linked(sets[i], sets[j], threshold):
                joined[x] = y
                links.append((doc[i], doc[j]))
        return pa.record_batch([pa.array([p[k] for p in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    several = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.min("row").alias("a")).where("low < high").select("bucket", "a"))
    stars = stored(members.join(several, "bucket").select("a", F.col("row").alias("b"), "component", "sketch")
                   .dropDuplicates(["a", "b"]), "stars")
    clusters = components(stars.select("a", "b"))
    rows = (stars.dropDuplicates(["b"]).join(clusters, stars["b"] == clusters["node"])
            .select(F.col("b").alias("row"), stars["component"], "sketch", clusters["component"].alias("cluster")))
    tiles = in_tiles(rows, "cluster", "row", TILE_ROWS)
    full = _shingles(docs, rows.select("row"))
    return map_groups(tiles.join(full, "row"), "tile", compare, "a long, b long")


def linked(one: np.ndarray, other: np.ndarray, threshold: int) -> bool:
    """Whether two sorted sets share ``threshold`` percent of their union."""
    at = np.minimum(np.searchsorted(one, other), len(one) - 1)
    shared = int((one[at] == other).sum())
    return 100 * shared >= threshold * (len(one) + len(other) - shared)


def _shingles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(row, shingles) of the documents in ``ids``.

    The ids are stored as one bit for each row number, so that the planner can
    send them to the texts instead of shuffling the texts.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [s.tobytes() for s in shingle_sets(batch["text"].to_pylist(), SHINGLE_WORDS)]
            yield pa.record_batch([batch["row"], pa.array(rows, pa.binary())], ["row", "shingles"])

    word, bit = F.expr("shiftright(row, 6)"), F.expr("cast(row & 63 as int)")
    wanted = stored(ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
                    .groupBy("word").agg(F.bit_or("bits").alias("bits")), "wanted")
    some = (docs.select("row", "text", word.alias("word")).join(wanted, "word")
            .where(F.call_function("shiftright", "bits", bit).bitwiseAND(1) == 1))
    return stored(some.mapInArrow(sets, "row long, shingles binary"), "shingles")


def _confirmed(pairs: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share ``threshold`` percent of their union.

    The sets of all partners of a document pass by its own set one at a time.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            out = []
            for a, b, data in zip(*(batch[c].to_pylist() for c in ("a", "b", "shingles"))):
                other = np.frombuffer(data, np.uint64)
                if b is None:
                    head, own = a, other
                elif a == head:
                    if linked(own, other, threshold):
                        out.append((a, b))
            yield pa.record_batch([pa.array([p[i] for p in out], pa.int64()) for i in (0, 1)], ["a", "b"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("row"))
    full = _shingles(docs, ids)
    share = F.pmod(F.xxhash64("b"), F.lit(16)).alias("share")  # a document with very many partners is several tasks
    partners = pairs.select("a", share, "b")
    heads = partners.select("a", "share").distinct().withColumn("b", F.lit(None).cast("long"))
    rows = (partners.join(full, partners["b"] == full["row"]).select("a", "share", "b", "shingles")
            .unionByName(heads.join(full, heads["a"] == full["row"]).select("a", "share", "b", "shingles")))
    return (rows.repartition("a", "share").sortWithinPartitions("a", "share", F.col("b").asc_nulls_first())
            .mapInArrow(compare, "a long, b long"))


def near_groups(rows: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``near_copies`` of a table with ``ROW`` from ``numbered``, which the answers have too."""
    docs = rows.select(F.col(ROW).alias("row"), F.col("doc_id").cast("long"), "text")
    limits = least_agreements(threshold / 100)
    sketched = stored(sketches(docs), "sketches")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = (sketched.where("n_shingles > 0").groupBy(*same_set)
               .agg(F.min(F.struct(first.alias("first"), "sketch")).alias("least"))
               .select(*same_set, "least.first", "least.first.row", "least.sketch"))
    classes = stored(classes, "classes")
    keys = F.array(*(F.xxhash64(F.lit(i), F.substring("sketch", 4 * BAND_VALUES * i + 1, 4 * BAND_VALUES))
                     for i in range(BANDS)))
    buckets = classes.select("row", F.explode(keys).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = stored(buckets.join(shared, "bucket", "left_semi").join(classes.select("row", "sketch"), "row"),
                     "members")

    first_links = stored(_confirmed(stored(_best_first_member(members, limits), "pairs"), docs, threshold), "confirmed")
    known = components(first_links)
    labelled = members.join(known, members["row"] == known["node"], "left").select(
        "bucket", "row", "sketch", F.coalesce("component", "row").alias("component"))
    more_links = _across_components(labelled, docs, threshold, limits)
    reached = components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more_links))

    reached = stored(classes.join(reached, classes["row"] == reached["node"], "left").select(
        *same_set, "first", F.coalesce("component", "row").alias("component")), "reached")
    kept = stored(reached.groupBy("component").agg(F.min("first").alias("kept")), "kept")
    whole = reached.join(kept, "component").select(*same_set, "kept")
    return (sketched.select("row", "doc_id", *same_set).join(whole, same_set, "left")
            .select(F.col("row").alias(ROW), "doc_id", "n_shingles",
                    F.when(F.col("kept").isNull(), F.col("doc_id")).otherwise(F.col("kept.doc_id")).alias("component_id"),
                    F.coalesce(F.col("row") == F.col("kept.row"), F.lit(True)).alias("kept")))


def near_copies(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.
    ``component_id`` is the smallest doc_id that links reach, and one row with
    that id is kept.  Texts that are null, empty or without words have no
    shingles and are linked with nothing.  Rows that repeat a doc_id or have
    none are documents of their own.  An empty table gives an empty table.
    """
    return near_groups(numbered(docs.select("doc_id", "text")), threshold).drop(ROW)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
