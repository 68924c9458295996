"""A folder of output tables written in committed batches.

Parquet has no multi-table transaction, so every job run (or streaming
micro-batch) writes all of its outputs under one ``batch_id`` and then
publishes that id in ``_commits``.  Readers only see published batches, a
retried batch overwrites its own partition, and a crash between the writes
and the commit leaves nothing visible.

Append-only tables (comments, links, outbox, ...) are the union of their
committed batches.  Keyed tables (issues, marks, tickets) keep every
version; the current row of a key is the one from the latest batch.

``compact`` gathers what many batches wrote to a table into one snapshot, of a
keyed table only the current rows.  Reads then open the snapshot and the batches
since.  A snapshot is published after it is written, like a batch, and the
batches stay where they are: a crash on the way changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS, SNAPSHOTS = "_commits", "_snapshots"
COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("job", T.StringType()),
                              T.StructField("committed_at", T.TimestampType()),
                              T.StructField("tables", T.ArrayType(T.StringType()))])
SNAPSHOT_SCHEMA = T.StructType([T.StructField("table", T.StringType()), T.StructField("upto", T.LongType())])


class Store:
    """Batch-committed tables under ``root`` (a path on shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._done: dict[int, list[str]] | None = None
        self._snapshots: dict[str, int] = {}
        self._written: dict[int, set[str]] = defaultdict(set)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _list(self, name: str, schema: T.StructType) -> list[Row]:
        """The small rows published under ``name``; none if nothing was published yet."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name)).collect()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # anything else is a fault
                return []
            raise

    def _load(self, refresh: bool = False) -> dict[int, list[str]]:
        if self._done is None or refresh:
            self._done = {r["batch_id"]: r["tables"] for r in self._list(COMMITS, COMMIT_SCHEMA)}
            self._snapshots = {}
            for r in self._list(SNAPSHOTS, SNAPSHOT_SCHEMA):
                self._snapshots[r["table"]] = max(r["upto"], self._snapshots.get(r["table"], r["upto"]))
        return self._done

    def committed(self, refresh: bool = False) -> list[int]:
        """Published batch ids, oldest first (a short list: one per run).

        The list is read once and then kept up to date by ``commit``;
        ``next_batch`` re-reads it, so each run starts from what is published.
        """
        return sorted(self._load(refresh))

    def next_batch(self) -> int:
        done = self.committed(refresh=True)
        return (done[-1] + 1) if done else 1

    def since_snapshot(self, table: str) -> list[int]:
        """Published batches that wrote to ``table`` after its snapshot."""
        done = self._load()
        upto = self._snapshots.get(table)
        return sorted(b for b, tables in done.items() if table in tables and (upto is None or b > upto))

    def has(self, table: str) -> bool:
        """Whether anything was ever published for ``table``."""
        return bool(self.since_snapshot(table)) or table in self._snapshots

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Rows of the committed batches of ``table``, with ``batch_id``.

        Only the snapshot and the folders of later batches are listed and read.
        Of a keyed table, versions that its snapshot left behind are not returned.
        """
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        recent = [f"{self.path(table)}/batch_id={b}" for b in self.since_snapshot(table)]
        parts = []
        if table in self._snapshots:
            parts.append(self.spark.read.schema(full).parquet(self._snapshot_path(table, self._snapshots[table])))
        if recent:
            parts.append(self.spark.read.schema(full).option("basePath", self.path(table)).parquet(*recent))
        if not parts:
            return self.spark.createDataFrame([], full)
        return reduce(DataFrame.unionByName, [p.select(*full.names) for p in parts])

    def _snapshot_path(self, table: str, upto: int) -> str:
        return f"{self.root}/_compacted/{table}/{upto}"

    def compact(self, table: str, schema: T.StructType, key: list[str] | None = None) -> None:
        """Gather the batches of ``table`` into a snapshot, with ``key`` only the current row of each key.

        The latest batch stays out, since a stream may repeat it and must then
        find what was there before it.
        """
        upto = max(self.since_snapshot(table)[:-1], default=None)
        if upto is None:
            return
        rows = self.read(table, schema).where(F.col("batch_id") <= upto)
        rows = latest_version(rows, key) if key else rows
        rows.write.mode("overwrite").parquet(self._snapshot_path(table, upto))
        (self.spark.createDataFrame([(table, upto)], SNAPSHOT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.path(SNAPSHOTS)))
        self._snapshots[table] = upto

    def write(self, table: str, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the ``batch_id`` partition of ``table``, replacing
        whatever an earlier attempt of the same batch left there."""
        df.drop("batch_id").write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")
        self._written[batch_id].add(table)

    def written(self, table: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """What this run wrote to ``table`` for ``batch_id``, published or not."""
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/batch_id={batch_id}")

    def commit(self, batch_id: int, job: str, at: dt.datetime | None = None) -> None:
        """Publish ``batch_id``; call after every write of the batch succeeded."""
        tables = sorted(self._written.pop(batch_id, ()))
        row = [(batch_id, job, at or dt.datetime.now(dt.timezone.utc), tables)]
        (self.spark.createDataFrame(row, COMMIT_SCHEMA).drop("batch_id").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path(COMMITS)}/batch_id={batch_id}"))
        if self._done is not None:
            self._done[batch_id] = tables


def latest_version(rows: DataFrame, key: list[str], order: str = "batch_id") -> DataFrame:
    """Current row per ``key``: the one with the greatest ``order``."""
    others = [c for c in rows.columns if c not in key]
    return (rows.groupBy(*key).agg(F.max_by(F.struct(*others), order).alias("_r"))
            .select(*key, "_r.*"))
