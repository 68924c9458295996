"""Streaming linkage of support tickets into threads by equal search words.

Thread ranges are state kept in the store: every micro-batch reads the
current range of the threads its token keys touch, folds its new tickets in
order, and writes the links and the widened ranges under its batch id.  A
ticket that already has a link is never linked again, so a replayed batch
or a later row of the same ticket changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskline.functions import text as tx
from deskline.operators.common import gap_islands
from deskline.operators.ranges import IdRange, RangeIndex
from deskline.plans.state import KEYS, OUTPUTS, fresh_store
from deskline.settings import DEFAULT, Settings
from deskline.sources.store import Store, latest_version
from deskline.sources.tables import stream_table
from deskline.streaming.runner import run_available

LINKS = T.StructType([T.StructField("ticket_id", T.LongType()), T.StructField("thread_id", T.LongType())])
FOLD_OUT = T.StructType([T.StructField("term_key", T.StringType()), *(
    T.StructField(name, T.LongType())
    for name in ("ticket_id", "thread_id", "min_id", "max_id", "made_batch", "made_at", "made_id"))])


class Thread(IdRange):
    """A thread as tickets look for it; ``made`` orders threads by when they began."""

    __slots__ = ("made", "thread_id")

    def __init__(self, thread_id: int, low: int, high: int, made: tuple[int, int, int]):
        super().__init__(low, high)
        self.thread_id, self.made = thread_id, made


def fold_threads(band: int, batch_id: int):
    """Links tickets to threads in one walk over sorted rows.

    Rows come block by block (a token key's island of close ids), each block's
    stored threads (``thread_id`` set) before its new tickets, and the tickets by
    last update.  A ticket joins the earliest made thread whose range widened by
    ``band`` holds it, else starts one.  Returned are a row per ticket, and one
    without ``ticket_id`` per thread that began or changed.  Only the current
    block is in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, key = None, None
        threads, touched = RangeIndex(band), {}

        def changed() -> list[dict]:
            return [{"term_key": key, "thread_id": x.thread_id, "min_id": x.low, "max_id": x.high,
                     **dict(zip(("made_batch", "made_at", "made_id"), x.made))} for x in touched.values()]

        columns = pa.schema([(f.name, pa.string() if f.name == "term_key" else pa.int64()) for f in FOLD_OUT.fields])
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if r["block"] != block:
                    out += changed()
                    block, key, threads, touched = r["block"], r["term_key"], RangeIndex(band), {}
                if r["thread_id"] is not None:
                    threads.add(Thread(r["thread_id"], r["min_id"], r["max_id"], (r["made_batch"], r["made_at"], r["made_id"])))
                    continue
                ticket = r["ticket_id"]
                home = min(threads.near(ticket), key=lambda x: x.made, default=None)
                if home is None:
                    home = Thread(ticket, ticket, ticket, (batch_id, r["at"], ticket))
                    threads.add(home)
                threads.widen(home, ticket)
                touched[home.thread_id] = home
                out.append({"term_key": key, "ticket_id": ticket, "thread_id": home.thread_id})
            yield pa.RecordBatch.from_pylist(out, columns)
        yield pa.RecordBatch.from_pylist(changed(), columns)

    return run


def link_batch(store: Store, rows: DataFrame, batch_id: int, settings: Settings = DEFAULT) -> None:
    """Link one micro-batch of feed rows into threads and commit it."""
    tickets = (rows.where(F.col("queue") == settings.feed)
               .select(tx.ticket_number("id").alias("ticket_id"), "subject",
                       tx.parse_ticket_time("last_updated").alias("last_updated"))
               .where(F.col("ticket_id").isNotNull() & F.col("last_updated").isNotNull())
               .groupBy("ticket_id")
               .agg(F.min_by(F.struct("last_updated", "subject"), F.struct("last_updated", "subject")).alias("r"))
               .select("ticket_id", "r.last_updated", tx.subject_term_key("r.subject").alias("term_key")))
    done = store.read("links", LINKS).where(F.col("batch_id") < batch_id).select("ticket_id")
    fresh = tickets.join(done, "ticket_id", "left_anti").checkpoint(eager=True)
    alone = fresh.where(F.col("term_key") == "").select("ticket_id", F.col("ticket_id").alias("thread_id"))
    keyed = fresh.where(F.col("term_key") != "")
    # A thread keeps its token key, so only the versions of the batch's keys
    # are read before the latest version of each thread is taken.
    prior = (store.read("threads", OUTPUTS["threads"]).where(F.col("batch_id") < batch_id)
             .join(keyed.select("term_key").distinct(), "term_key", "left_semi"))
    threads = latest_version(prior, ["thread_id"]).drop("batch_id")
    both = (keyed.select("term_key", "ticket_id", F.unix_micros("last_updated").alias("at"),
                         F.col("ticket_id").alias("lo"), F.col("ticket_id").alias("hi"))
            .unionByName(threads.withColumns({"made_at": F.unix_micros("made_at"), "lo": F.col("min_id"), "hi": F.col("max_id")}),
                         allowMissingColumns=True))
    # Tickets and threads of one token key can only meet within an island of
    # close ids, so islands are independent blocks.
    blocks = (gap_islands(both, "term_key", "lo", "hi", settings.band)
              .withColumn("block", F.concat_ws("#", "term_key", F.col("island").cast("string"))).drop("lo", "hi", "island"))
    in_order = blocks.repartition("block").sortWithinPartitions("block", F.col("thread_id").isNull(), "at", "ticket_id")
    folded = in_order.mapInArrow(fold_threads(settings.band, batch_id), FOLD_OUT).checkpoint(eager=True)
    links = folded.where(F.col("ticket_id").isNotNull()).select("ticket_id", "thread_id").unionByName(alone)
    changed = folded.where(F.col("ticket_id").isNull()).withColumn("made_at", F.timestamp_micros("made_at"))
    store.write("links", batch_id, links)
    store.write("threads", batch_id, changed.select(*OUTPUTS["threads"].names))
    store.commit(batch_id, "stream_correlate")
    for table, schema, key in (("threads", OUTPUTS["threads"], KEYS["threads"]), ("links", LINKS, None)):
        if len(store.since_snapshot(table)) > settings.compact_after:
            store.compact(table, schema, key)


def stream_correlate_into(spark: SparkSession, tables_dir: str, store: Store, settings: Settings = DEFAULT) -> None:
    run_available(stream_table(spark, tables_dir, "raw_tickets"), store, "threads",
                  lambda df, b: link_batch(store, df, b, settings))


def stream_correlate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into threads; the final (ticket_id, thread_id) links."""
    store = fresh_store(spark, "threads")
    stream_correlate_into(spark, tables_dir, store)
    return store.read("links", LINKS).drop("batch_id")
