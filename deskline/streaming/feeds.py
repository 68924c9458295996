"""Streaming intake of the ticket feed and of ticket history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.functions.time import EPOCH, ts_lit
from deskline.operators.history import not_system
from deskline.plans.state import DeskState, fresh_store
from deskline.settings import DEFAULT, Settings
from deskline.sources import feed
from deskline.sources.store import Store, latest_version
from deskline.sources.tables import stream_table
from deskline.streaming.runner import run_available


def merge_tickets(state: DeskState, rows: DataFrame, batch_id: int) -> None:
    """Upsert one micro-batch of feed rows into the ticket table.

    Invalid rows go to the quarantine.  For the tickets the batch touches,
    the stored current row and the batch's rows compete under the table's
    rule (latest last_updated, ties the greatest subject), so an older row
    arriving late never replaces a newer one; only touched tickets are
    rewritten.
    """
    store = state.store
    typed = feed.typed_ticket_rows(rows)
    good = typed.where(F.col("reject_reason").isNull()).select(*feed.TICKET_COLUMNS)
    bad = typed.where(F.col("reject_reason").isNotNull()).select(
        "id", "queue", "subject", "requestors", F.col("created_text").alias("created"),
        F.col("last_updated_text").alias("last_updated"), "reject_reason")
    prior = (store.read("tickets", state_schema("tickets")).where(F.col("batch_id") < batch_id)
             .join(good.select("ticket_id").distinct(), "ticket_id", "left_semi"))
    touched = latest_version(prior, ["ticket_id"]).drop("batch_id")
    merged = feed.latest_per_ticket(touched.unionByName(good))
    store.write("tickets", batch_id, merged)
    store.write("quarantine", batch_id, bad)
    store.commit(batch_id, "stream_ticket_feed")


def state_schema(table: str):
    from deskline.plans.state import OUTPUTS

    return OUTPUTS[table]


def stream_ticket_feed_into(spark: SparkSession, tables_dir: str, store: Store) -> None:
    state = DeskState(spark, tables_dir, store)
    run_available(stream_table(spark, tables_dir, "raw_tickets"), store, "ticket_feed",
                  lambda df, b: merge_tickets(state, df, b))


def ticket_table(store: Store) -> DataFrame:
    """Current row of every ticket: its row from the latest batch."""
    return latest_version(store.read("tickets", state_schema("tickets")), ["ticket_id"]).drop("batch_id")


def stream_ticket_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the polled feed into a current-state ticket table; the table."""
    store = fresh_store(spark, "ticket-feed")
    stream_ticket_feed_into(spark, tables_dir, store)
    return ticket_table(store)


def stream_new_history_into(spark: SparkSession, tables_dir: str, store: Store,
                            settings: Settings = DEFAULT) -> None:
    """Append history entries after the mark to the store's history table,
    each txn_id once over all batches and restarts, then record the new mark.

    The mark is read once and fixed for the run; entries at or before it are
    dropped however late they arrive.  Repeats are removed by the stream's
    own de-duplication state, which the checkpoint keeps across restarts.

    Micro-batches are stored under even batch ids and the mark under the odd id
    after them, so neither publishes what the other has only half written.
    """
    state = DeskState(spark, tables_dir, store)
    mark = state.mark(settings.feed)
    entries = (stream_table(spark, tables_dir, "ticket_history")
               .where((F.col("created") > ts_lit(mark)) & not_system(settings))
               .dropDuplicates(["txn_id"]))

    def append(df: DataFrame, batch_id: int) -> None:
        store.write("history", 2 * batch_id, df)
        store.commit(2 * batch_id, "stream_new_history")

    run_available(entries, store, "new_history", append)
    latest = (state.stored("history").agg(F.max(F.unix_micros("created")).alias("m")).first()["m"])
    if latest is not None:
        import datetime as dt

        new_mark = max(mark, EPOCH + dt.timedelta(microseconds=latest))
        batch = store.committed(refresh=True)[-1] | 1
        store.write("marks", batch, spark.createDataFrame([(settings.feed, new_mark)], "feed string, mark timestamp"))
        store.commit(batch, "stream_new_history_mark")


def stream_new_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream history after the mark into an append-only table; the table."""
    store = fresh_store(spark, "new-history")
    stream_new_history_into(spark, tables_dir, store)
    return DeskState(spark, tables_dir, store).stored("history").drop("batch_id")
