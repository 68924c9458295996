"""The help desk as the jobs see it: the given tables plus every committed
batch that earlier runs wrote to a store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskline.functions.time import EPOCH
from deskline.operators.common import links_named
from deskline.operators.history import extract_comment_headers
from deskline.session import new_run_dir, stored
from deskline.sources.store import Store, latest_version
from deskline.sources.tables import SCHEMAS, Tables

S, L = T.StringType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Tables the jobs write, by store table name.
OUTPUTS: dict[str, T.StructType] = {
    "issues": SCHEMAS["issues"],
    "comments": SCHEMAS["issue_comments"],
    "links": _schema(("ticket_id", L), ("issue_key", S)),
    "watchers": _schema(("issue_key", S), ("name", S)),
    "marks": _schema(("feed", S), ("mark", T.TimestampType())),
    "batch_marks": _schema(("feed", S), ("mark", T.TimestampType())),
    "outbox": _schema(("issue_key", S), ("ticket_id", L), ("action", S), ("cc", S), ("bcc", S), ("text", S)),
    "tickets": _schema(("ticket_id", L), ("queue", S), ("subject", S), ("requestors", S),
                       ("created", T.TimestampType()), ("last_updated", T.TimestampType())),
    "quarantine": _schema(("id", S), ("queue", S), ("subject", S), ("requestors", S), ("created", S),
                          ("last_updated", S), ("reject_reason", S)),
    "history": SCHEMAS["ticket_history"],
    "posted": _schema(("txn_id", L), ("issue_key", S), ("comment_id", L)),
    "requests": _schema(("issue_key", S), ("entry_id", L)),
    "moved_comments": _schema(("comment_id", L), ("issue_key", S)),
    "merged_issues": _schema(("issue_key", S), ("merged_into", S)),
    "words": _schema(("comment_id", L), ("issue_key", S), ("token", S)),
    "ledger": _schema(("issue_key", S), ("address", S), ("ticket_id", L)),
    "threads": _schema(("term_key", S), ("thread_id", L), ("min_id", L), ("max_id", L),
                       ("made_batch", L), ("made_at", T.TimestampType()), ("made_id", L)),
}


# What identifies a row of the tables that keep versions; the others only grow.
KEYS = {"issues": ["issue_key"], "marks": ["feed"], "tickets": ["ticket_id"], "threads": ["thread_id"],
        "moved_comments": ["comment_id"]}


class DeskState:
    """Input tables of ``tables_dir`` overlaid with the committed batches of
    ``store``.  Every read is lazy; only comment headers are copied.

    With ``fixed_tables`` the given tables do not change while the state is in
    use, so the headers of a comment are read once for all runs."""

    def __init__(self, spark: SparkSession, tables_dir: str, store: Store, fixed_tables: bool = False):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.store = store
        self.fixed_tables = fixed_tables
        self._headers: tuple[int, DataFrame] | None = None  # of all comments up to a batch

    def stored(self, table: str) -> DataFrame:
        return self.store.read(table, OUTPUTS[table])

    def issues(self) -> DataFrame:
        """Current issue rows: the latest stored version of each key, the
        given snapshot counting as version 0.  Merged issues are gone."""
        base = self.tables.issues.withColumn("batch_id", F.lit(0).cast("long"))
        rows = latest_version(base.unionByName(self.stored("issues")), ["issue_key"]).drop("batch_id")
        if self.store.has("merged_issues"):
            rows = rows.join(self.stored("merged_issues"), "issue_key", "left_anti")
        return rows

    def _as_moved(self, rows: DataFrame) -> DataFrame:
        """Rows about comments, each with the issue that its comment was last moved to."""
        if not self.store.has("moved_comments"):
            return rows
        moved = latest_version(self.stored("moved_comments"), ["comment_id"]).select(
            "comment_id", F.col("issue_key").alias("_moved_to"))
        return (rows.join(moved, "comment_id", "left").withColumn("issue_key", F.coalesce("_moved_to", "issue_key"))
                .select(rows.columns))

    def comments(self) -> DataFrame:
        return self._as_moved(self.tables.issue_comments.unionByName(self.stored("comments").drop("batch_id")))

    def comment_headers(self) -> DataFrame:
        """What ``extract_comment_headers`` reads from all comments, stored, so that bodies are searched once."""
        columns = ["comment_id", "issue_key", "ticket_id", "entry_time", "author_local"]
        written = self.stored("comments")
        upto = max(self.store.committed(), default=0)
        if self._headers is None or not self.fixed_tables:
            bodies = self.tables.issue_comments.unionByName(written.drop("batch_id"))
            headers = stored(extract_comment_headers(bodies).select(*columns), "headers")
        else:
            known, headers = self._headers
            if upto > known:
                new = written.where(F.col("batch_id") > known)
                headers = headers.unionByName(stored(extract_comment_headers(new).select(*columns), "headers"))
        self._headers = upto, headers
        return self._as_moved(headers)

    def words(self) -> DataFrame:
        """Stored words of comments (comment_id, issue_key, token)."""
        return self._as_moved(self.stored("words").drop("batch_id"))

    def unindexed_comments(self) -> DataFrame:
        """Comments whose words are not in the stored table ``words``.

        A batch with words holds those of all comments from the batches before it.
        """
        indexed = self.store.since_snapshot("words")
        stored = self.stored("comments")
        if not indexed:
            return self.tables.issue_comments.unionByName(stored.drop("batch_id"))
        return stored.where(F.col("batch_id") >= indexed[-1]).drop("batch_id")

    def links(self, issues: DataFrame, headers: DataFrame) -> DataFrame:
        """(ticket_id, issue_key): links written by earlier runs and those
        recovered from markers in the text of the current ``issues`` and in
        ``headers`` (see ``comment_headers``)."""
        recovered = links_named(issues, headers).select("ticket_id", "issue_key")
        written = self.stored("links").drop("batch_id")
        if self.store.has("moved_comments"):  # a ticket belongs where its comments are now
            written = written.join(recovered, "ticket_id", "left_anti")
        return recovered.unionByName(written).distinct()

    def compact(self, batches: int = 1) -> None:
        """Gather each table with more than ``batches`` batches since its last snapshot into a new one."""
        for table, schema in OUTPUTS.items():
            if len(self.store.since_snapshot(table)) > batches:
                self.store.compact(table, schema, KEYS.get(table))

    def mark(self, feed: str) -> dt.datetime:
        """The current high-water mark of ``feed``; never run means the epoch."""
        base = self.tables.feed_marks.select("feed", "mark", F.lit(0).cast("long").alias("batch_id"))
        rows = latest_version(base.unionByName(self.stored("marks")), ["feed"])
        row = rows.where(F.col("feed") == feed).select(F.unix_micros("mark").alias("m")).first()
        if row is None or row["m"] is None:
            return EPOCH
        return EPOCH + dt.timedelta(microseconds=row["m"])


def fresh_store(spark: SparkSession, name: str) -> Store:
    """A new, empty store in its own folder under the shared folder."""
    return Store(spark, new_run_dir(spark, name))
