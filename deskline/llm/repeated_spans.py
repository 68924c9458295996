"""Removal of long passages that documents share, by compacting a De Bruijn graph of their words.

A window is ``width`` consecutive words.  Windows are the edges of a graph, and
a document is a walk through it.  Where every document that takes one edge also
takes the next, the two belong to one path: a passage that many documents share
is one path, however many windows and copies it has.

1. Successive windows are taken together by their anchor, the smallest hash among
   a window's runs of ``ANCHOR`` words.  The anchor is the same wherever the
   window occurs.  So windows whose anchor no second document has are unique, and
   where all documents have the same words around an anchor, its windows are one
   long edge.  Only around the other anchors is each window an edge of its own.
2. Edges are grouped, with a checksum of the places where they start and one of
   the places where the next edge starts.  A join of these checksums finds the
   edges that start or end a path.
3. Only the ends of paths go back to the documents, where they mark spans.  Each
   span's words are read again and compared, as a digest, with those at the
   other places of the path, so that no word is lost to equal hashes.

Texts are never grouped: each step moves hashes and coordinates, and joins bring
those to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskline.llm.scratch import stored
from deskline.llm.words import hash_runs, hash_spans, hash_words, small_batches

WIDTH = 50
ANCHOR = 16
#: Columns that name a document: its id and a hash of its text.
PLACE = ["place_id", "place_text"]
SPANS = "deskline_spans"
RESULT = ("kept_text", "n_words", "n_removed")


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values, from running minima of blocks of that size."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def _table(places: pa.RecordBatch, of_row: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Rows with the document of ``places`` that ``of_row`` names, and ``columns``."""
    own = [places[c].to_numpy(zero_copy_only=False)[of_row] for c in PLACE]
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a) for a in (*own, *columns.values())], names=[*PLACE, *columns])


def _anchored_runs(width: int):
    """For each document, its successive windows with the same anchor as one row, with a hash of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, bounds = hash_words(batch["text"].to_pylist(), fold=False)
            if len(hashes) < width:
                continue
            anchors = _least_of_each(hash_runs(hashes, min(ANCHOR, width)), width - min(ANCHOR, width) + 1)
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))[:len(anchors)]
            whole = np.flatnonzero(bounds[row + 1] - np.arange(len(anchors)) >= width)
            if not len(whole):
                continue
            anchors, row, first = anchors[whole], row[whole], whole - bounds[row[whole]]
            cuts = np.concatenate(([0], np.flatnonzero((np.diff(row) != 0) | (anchors[1:] != anchors[:-1])) + 1))
            n = np.diff(np.append(cuts, len(row)))
            words = hash_spans(hashes, whole[cuts], whole[cuts] + n + width - 1)
            yield _table(batch, row[cuts], anchor=anchors[cuts].view(np.int64), words=words.view(np.int64),
                         first=first[cuts].astype(np.int32), n=n.astype(np.int32))
    return run


def _windows(width: int):
    """The hash and first word of each window in the ``runs`` of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, bounds = hash_words(batch["text"].to_pylist(), fold=False)
            edges = hash_runs(hashes, width)
            runs = batch["runs"].flatten()
            row = np.repeat(np.arange(len(batch)), np.diff(batch["runs"].offsets.to_numpy()))
            first, n = runs.field("first").to_numpy(), runs.field("end").to_numpy() - runs.field("first").to_numpy()
            each = np.repeat(np.arange(len(n)), n)
            at = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
            yield _table(batch, row[each], edge=edges[bounds[row[each]] + at].view(np.int64), at=at.astype(np.int32))
    return run


def _digests(width: int):
    """A digest of the words of each span, as they stand in the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, spans = batch["text"].to_pylist(), batch["spans"].to_pylist()
            digests = []
            for text, own in zip(texts, spans):
                words = text.encode("utf-8", "surrogatepass").split()
                digests += [blake2b(b" ".join(words[s["first"]:s["last"] + width]), digest_size=16).digest() for s in own]
            each = batch["spans"].flatten()
            yield _table(batch, np.repeat(np.arange(len(batch)), [len(own) for own in spans]),
                         first=each.field("first"), last=each.field("last"), digest=pa.array(digests, pa.binary()))
    return run


def _kept(width: int, names: list[str]):
    """The rows with their text cut by ``SPANS``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, counts, removed = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch[SPANS].to_pylist()):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                kept, end = [], 0
                for s in sorted(spans or [], key=lambda s: s["first"]):
                    kept += words[end:s["first"]]
                    end = max(end, s["last"] + width)
                kept += words[end:]
                texts.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
                counts.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=[*names, *RESULT])
    return run


def _path_ends(edges: DataFrame) -> DataFrame:
    """Edges that start or end a path which two documents share: ``edge``, ``starts``, ``ends``.

    Two edges follow one another in every document when the places after the
    first are the places of the second.  Places are compared as the sums of both
    halves of their hashes, which cannot overflow.
    """
    sums = [F.sum(half.cast("long")).alias(f"{side}_{n}")
            for side, step in (("here", F.lit(0)), ("next", F.col("n"))) for place in [F.xxhash64(*PLACE, F.col("at") + step)]
            for n, half in enumerate((place.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(place, 32)))]
    edges = stored(edges.groupBy("edge").agg(F.min(PLACE[0]).alias("low"), F.max(PLACE[0]).alias("high"), *sums)
                   .where("low < high"), "edges")
    before = edges.select("low", F.col("next_0").alias("here_0"), F.col("next_1").alias("here_1"), F.lit(False).alias("starts"))
    after = edges.select("low", F.col("here_0").alias("next_0"), F.col("here_1").alias("next_1"), F.lit(False).alias("ends"))
    return (edges.join(before, ["low", "here_0", "here_1"], "left").join(after, ["low", "next_0", "next_1"], "left")
            .select("edge", F.coalesce("starts", F.lit(True)).alias("starts"), F.coalesce("ends", F.lit(True)).alias("ends"))
            .where("starts or ends"))


def shared_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """The passages of each document that a document with a smaller ``doc_id`` has as well.

    One row per document with such passages: its place (``PLACE``) and ``spans``,
    each with the first word of its ``first`` and of its ``last`` window.
    """
    texts = docs.select(*_place(), "text").where(F.col("text").isNotNull())
    place = ", ".join(f"{c} long" for c in PLACE)
    runs = texts.mapInArrow(_anchored_runs(width), f"{place}, anchor long, words long, first int, n int")
    common = (runs.groupBy("anchor").agg(F.min(PLACE[0]).alias("low"), F.max(PLACE[0]).alias("high"),
                                         (F.min("words") == F.max("words")).alias("uniform"))
              .where("low < high").select("anchor", "uniform"))
    runs = stored(runs.join(common, "anchor").drop("anchor"), "runs")
    starts, ends = F.collect_set("first"), F.collect_set(F.col("first") + F.col("n"))
    mixed = runs.where("not uniform").groupBy(*PLACE).agg(F.arrays_zip(  # runs that touch become one
        F.array_sort(F.array_except(starts, ends)).alias("first"), F.array_sort(F.array_except(ends, starts)).alias("end")).alias("runs"))
    windows = texts.join(stored(mixed, "mixed-runs"), PLACE).mapInArrow(_windows(width), f"{place}, edge long, at int")
    edges = windows.withColumn("n", F.lit(1)).unionByName(
        runs.where("uniform").select(*PLACE, F.col("words").alias("edge"), F.col("first").alias("at"), "n"))
    marks = edges.join(stored(_path_ends(edges), "path-ends"), "edge")
    onward = Window.partitionBy(*PLACE).orderBy("at").rowsBetween(0, Window.unboundedFollowing)
    last = F.first(F.when(F.col("ends"), F.col("at") + F.col("n") - 1), ignorenulls=True)
    spans = (marks.withColumn("last", last.over(onward)).where("starts")
             .groupBy(*PLACE).agg(F.collect_set(F.struct(F.col("at").alias("first"), "last")).alias("spans")))
    said = stored(texts.join(stored(spans, "spans"), PLACE).mapInArrow(
        _digests(width), f"{place}, first int, last int, digest binary"), "said")
    sources = said.groupBy("digest").agg(F.min(PLACE[0]).alias("source"))
    return (said.join(sources, "digest").where(F.col(PLACE[0]) > F.col("source")).groupBy(*PLACE)
            .agg(F.collect_set(F.struct("first", "last")).alias("spans")))


def _place() -> list[Column]:
    """What tells documents apart: the id, missing ones last, and the text, since ids may repeat."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias(PLACE[0]), F.xxhash64("text").alias(PLACE[1])]


def drop_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with ``kept_text``: the words left, joined by one space, once repeated passages are gone.

    A word goes when it lies in ``width`` consecutive words that also occur, as
    such, in a document with a smaller ``doc_id``.  All passages are judged on
    the texts as they came.  Added too: ``n_words`` and ``n_removed``; input
    columns of the three names are replaced.

    Words are separated by white space (space, tab, line feed, vertical tab,
    form feed, carriage return) and compared exactly.  A missing text has no
    words and gives an empty one.  Rows that share a ``doc_id`` never lose words
    to one another, and neither do rows without one, which come after all others.
    An empty table gives an empty table.
    """
    docs = docs.drop(*RESULT)
    spans = stored(shared_spans(docs, width), "repeats")
    placed = (docs.select(F.struct(*docs.columns).alias("row"), *_place()).join(spans, PLACE, "left")
              .select("row.*", F.col("spans").alias(SPANS)))
    schema = T.StructType([*docs.schema.fields, T.StructField(RESULT[0], T.StringType()),
                           *(T.StructField(c, T.LongType()) for c in RESULT[1:])])
    return placed.mapInArrow(_kept(width, docs.columns), schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
