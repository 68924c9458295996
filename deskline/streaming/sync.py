"""The sync as a stream: the polled ticket feed drives micro-batches.

The mark is read once when the run starts and stays fixed for every
micro-batch, so a ticket late in the feed still gets its early history.
Each micro-batch is one committed sync batch that records its own next mark
in ``batch_marks``; when the run has processed everything available, the
highest of them (never below the old mark) becomes the feed's mark.  A
micro-batch that Spark replays finds its tickets linked and its entries
posted, and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.functions.time import ts_lit
from deskline.plans.state import DeskState, fresh_store
from deskline.plans.sync import run_sync
from deskline.settings import DEFAULT, Settings
from deskline.sources.store import Store
from deskline.sources.tables import stream_table
from deskline.streaming.runner import run_available


def stream_sync_into(spark: SparkSession, tables_dir: str, store: Store, settings: Settings = DEFAULT) -> int:
    """Sync every feed file not yet processed into ``store``; returns the
    batch id that published the new mark."""
    state = DeskState(spark, tables_dir, store, fixed_tables=True)
    mark = state.mark(settings.feed)
    started = max(store.committed(refresh=True), default=0)

    def on_batch(rows: DataFrame, _: int) -> None:
        run_sync(state, settings, mark=mark, feed_rows=rows, job="stream_sync", marks_table="batch_marks")

    run_available(stream_table(spark, tables_dir, "raw_tickets"), store, "sync", on_batch)
    reached = (state.stored("batch_marks").where((F.col("batch_id") > started) & (F.col("feed") == settings.feed))
               .agg(F.max("mark").alias("m")))
    new_mark = reached.select(F.lit(settings.feed).alias("feed"),
                              F.greatest(ts_lit(mark), F.coalesce("m", ts_lit(mark))).alias("mark"))
    batch = store.next_batch()
    store.write("marks", batch, new_mark)
    store.commit(batch, "stream_sync_mark")
    return batch


def stream_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming sync once into a new store; rows written per table."""
    store = fresh_store(spark, "stream-sync")
    stream_sync_into(spark, tables_dir, store)
    state = DeskState(spark, tables_dir, store)
    parts = [state.stored(table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows")
             for table in ("issues", "comments", "links", "watchers", "batch_marks", "marks")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
