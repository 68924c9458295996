"""Streams give the same table whatever the micro-batch boundaries.

The input table is split into several files, which a stream reads one per
micro-batch, in an order that puts later rows first; the result must equal
the batch job over the whole table, and a restart on the same store must
add nothing.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from deskline.plans import feed_jobs
from deskline.plans.state import DeskState, fresh_store
from deskline.settings import Settings
from deskline.streaming import feeds


def split_folder(small_dir: str, table: str, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="deskline-split-")
    for name in os.listdir(small_dir):
        if name.endswith(".parquet") and name != f"{table}.parquet":
            shutil.copy(os.path.join(small_dir, name), folder)
    rows = pq.read_table(os.path.join(small_dir, f"{table}.parquet"))
    size = -(-rows.num_rows // parts)
    for i in range(parts):
        # Reverse order: the last slice of the table arrives first.
        piece = rows.slice((parts - 1 - i) * size, size)
        pq.write_table(piece, os.path.join(folder, f"{table}_{i}.parquet"))
        os.utime(os.path.join(folder, f"{table}_{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_new_history_independent_of_batches(spark, small_dir):
    folder = split_folder(small_dir, "ticket_history", 3)
    store = fresh_store(spark, "history-batches")
    feeds.stream_new_history_into(spark, folder, store)
    feeds.stream_new_history_into(spark, folder, store)
    got = DeskState(spark, folder, store).stored("history").drop("batch_id")
    assert rows_of(got) == rows_of(feed_jobs.new_history_entries(spark, small_dir))


def test_ticket_feed_independent_of_batches(spark, small_dir):
    folder = split_folder(small_dir, "raw_tickets", 4)
    store = fresh_store(spark, "feed-batches")
    feeds.stream_ticket_feed_into(spark, folder, store)
    feeds.stream_ticket_feed_into(spark, folder, store)
    assert rows_of(feeds.ticket_table(store)) == rows_of(feed_jobs.ingest_ticket_feed(spark, small_dir))


def test_stream_threads_keep_state_across_batches(spark, small_dir):
    from deskline.functions import text as tx
    from deskline.sources.tables import Tables
    from deskline.streaming import threads

    parts = 3
    folder = split_folder(small_dir, "raw_tickets", parts)
    store = fresh_store(spark, "threads-batches")
    threads.stream_correlate_into(spark, folder, store)
    got = {r["ticket_id"]: r["thread_id"] for r in store.read("links", threads.LINKS).collect()}

    made, want = {}, {}
    raw = Tables(spark, small_dir).raw_tickets
    rows = (raw.where(F.col("queue") == "support")
            .select(tx.ticket_number("id").alias("ticket_id"), "subject",
                    tx.parse_ticket_time("last_updated").alias("last_updated"))
            .where(F.col("ticket_id").isNotNull() & F.col("last_updated").isNotNull())
            .select("ticket_id", "last_updated", tx.subject_term_key("subject").alias("term_key")).collect())
    first = {}
    for r in sorted(rows, key=lambda r: (r["last_updated"], r["ticket_id"], r["term_key"])):
        first.setdefault(r["ticket_id"], r)
    for r in sorted(first.values(), key=lambda r: (r["last_updated"], r["ticket_id"])):
        tid, key = r["ticket_id"], r["term_key"]
        if tid in want:
            continue
        if key == "":
            want[tid] = tid
            continue
        home = next((s for s in made.get(key, []) if s["lo"] - 10 <= tid <= s["hi"] + 10), None)
        if home is None:
            home = {"id": tid, "lo": tid, "hi": tid}
            made.setdefault(key, []).append(home)
        home["lo"], home["hi"] = min(home["lo"], tid), max(home["hi"], tid)
        want[tid] = home["id"]
    assert got == want


def test_stream_sync_rerun_adds_nothing(spark, small_dir):
    from deskline.streaming import sync as stream_sync

    folder = split_folder(small_dir, "raw_tickets", 3)
    store = fresh_store(spark, "sync-batches")
    stream_sync.stream_sync_into(spark, folder, store)
    state = DeskState(spark, folder, store)
    comments, links = state.stored("comments").count(), state.stored("links").count()
    assert comments > 0 and links > 0
    assert state.stored("links").groupBy("ticket_id").count().where("count > 1").count() == 0
    old = state.tables.feed_marks.where("feed = 'support'").first()["mark"].replace(tzinfo=None)
    assert state.mark("support").replace(tzinfo=None) >= old
    stream_sync.stream_sync_into(spark, folder, store)
    assert state.stored("comments").count() == comments
    assert state.stored("links").count() == links


def test_threads_need_only_the_snapshot(spark, small_dir):
    from deskline.sources.tables import Tables
    from deskline.streaming import threads

    raw = Tables(spark, small_dir).raw_tickets
    links = []
    for after in (1, 100):
        store = fresh_store(spark, "threads-snapshot")
        for batch in range(4):
            part = raw.where(F.pmod(F.xxhash64("id"), F.lit(4)) == batch)
            threads.link_batch(store, part, batch, Settings(compact_after=after))
        assert len(store.since_snapshot("threads")) == (1 if after == 1 else 4)
        links.append(rows_of(store.read("links", threads.LINKS)))
    assert links[0] == links[1]
