"""Packing of tokenised documents into sequences of a fixed length.

Lengths are whole numbers up to the capacity, so any corpus is a table of how
many pieces have each length: at most ``capacity`` rows, which one process can
solve however many documents there are.

The solver first reduces the instance by Martello and Toth's dominance test.
For the longest piece, let r be the room it leaves.  If some single piece is at
least as long as every set of pieces that fits into r, then pairing the two
dominates all other sequences with the longest piece and is fixed for good.
What the test leaves is packed best-fit, longest first.  Equal lengths are
handled together, so the work depends on the number of different lengths.

Each piece then finds its place by its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskline.llm.scratch import stored
from deskline.llm.tokens import GROUP_BYTES, tokenizer_file, word_encoder
from deskline.llm.words import chunks

CAPACITY = 4096
END_ID = 1
#: Pieces of one length are ranked in shares of about this size, in parallel.
SHARE_ROWS = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Slot(NamedTuple):
    """Where ``bins * each`` pieces of one length go: ``each`` of them, side by side, in each of ``bins`` sequences."""

    length: int
    first_rank: int
    each: int
    bins: int
    first_sequence: int
    offset: int


def _pairings(counts: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int]]:
    """Take dominating sequences out of ``counts``: yields (longest, partner or 0, how many)."""
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            room = capacity - longest
            counts[longest] -= 1
            fits = np.flatnonzero(counts[:room + 1])
            if not len(fits):
                alone = int(counts[longest]) + 1 if 2 * longest > capacity else 1
                counts[longest] += 1 - alone
                yield longest, 0, alone
                continue
            partner, least = int(fits[-1]), int(fits[0])
            two_least = 2 * least if counts[least] > 1 else least + int(fits[1]) if len(fits) > 1 else capacity + 1
            if partner < room and two_least <= room:  # another set could fill the room better
                counts[longest] += 1
                break
            if partner == longest:
                many = (int(counts[longest]) + 1) // 2
            else:
                many = min(int(counts[longest]) + 1, int(counts[partner]))
            counts[longest] -= many - 1
            counts[partner] -= many
            yield longest, partner, many


def solve(lengths: dict[int, int], capacity: int = CAPACITY) -> list[Slot]:
    """Slots for ``lengths[n]`` pieces of each length n from 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    rank = np.zeros(capacity + 1, np.int64)
    slots: list[Slot] = []
    sequences = 0

    def place(parts: list[tuple[int, int]], bins: int) -> None:
        nonlocal sequences
        offset = 0
        for length, each in parts:
            slots.append(Slot(length, int(rank[length]), each, bins, sequences, offset))
            rank[length] += each * bins
            offset += each * length
        sequences += bins

    for longest, partner, many in _pairings(counts, capacity):
        place([(longest, 1), (partner, 1)] if partner else [(longest, 1)], many)

    open_bins: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = {}  # by the room left: contents, how many
    rooms = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = length + int(fitting[0])
                contents, bins = open_bins[room].pop()
                if not open_bins[room]:
                    rooms[room] = False
            else:
                room, contents, bins = capacity, (), left
            each = min(room // length, left)
            used = min(bins, left // each)
            if used < bins and contents:
                open_bins.setdefault(room, []).append((contents, bins - used))
                rooms[room] = True
            open_bins.setdefault(room - each * length, []).append(((*contents, (length, each)), used))
            rooms[room - each * length] = True
            left -= each * used
    for groups in open_bins.values():
        for contents, bins in groups:
            place(list(contents), bins)
    return slots


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each document and a final END_ID, cut into pieces of ``capacity``.

    A null or empty text is one piece that holds END_ID only.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids_crc32", pa.int64())])
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for part in chunks(texts, GROUP_BYTES):
                rows = []
                for doc_id, encoded in zip(ids[part], encoder.encode_all(texts[part])):
                    tokens = encoded + END_ID.to_bytes(4, "little")
                    for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        some = tokens[at:at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(some) // 4, zlib.crc32(some)))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _ranked(pieces: DataFrame, n: int) -> DataFrame:
    """``pieces`` with ``rank``, from 0, among the pieces of the same length.

    Ranks are counted within hashed shares, so that a length that many
    documents have is not one task.
    """
    shares = max(16, n // SHARE_ROWS)
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (shared.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
               .select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    return (shared.withColumn("rank", F.row_number().over(order) - 1).join(offsets, ["length", "share"])
            .withColumn("rank", F.col("rank") + F.col("earlier")).drop("share", "earlier"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: PIECES, ``sequence_id`` and ``offset``, its place in the sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Rows
    that repeat a doc_id are packed each.  An empty table gives no pieces.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    slots = np.array(sorted(solve(counts, capacity)), np.int64).reshape(-1, len(Slot._fields))
    starts = (slots[:, 0] << 44) + slots[:, 1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            slot = slots[np.searchsorted(starts, (length << 44) + rank, "right") - 1] if len(length) else slots[:0]
            at = rank - slot[:, 1]
            yield pa.record_batch([*(batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                                   pa.array(slot[:, 4] + at // np.maximum(slot[:, 2], 1)),
                                   pa.array(slot[:, 5] + at % np.maximum(slot[:, 2], 1) * length)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return _ranked(pieces, sum(counts.values())).mapInArrow(placed, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file())
