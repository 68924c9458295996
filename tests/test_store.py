"""The store: committed batches, snapshots of them, and what a crash leaves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskline.plans.state import DeskState, fresh_store
from deskline.sources.store import Store, latest_version
from deskline.sources.tables import Tables
from deskline.streaming import feeds

ISSUES = "issue_key string, status string"


@pytest.fixture
def store(spark):
    """Made up: seven batches that rewrite some keys and add a link each."""
    store = fresh_store(spark, "store-test")
    for batch in range(1, 8):
        store.write("issues", batch, spark.createDataFrame([(f"E-{k}", f"v{batch}") for k in range(0, 9, batch)], ISSUES))
        if batch % 2:
            store.write("links", batch, spark.createDataFrame([(batch, "E-1")], "ticket_id long, issue_key string"))
        store.commit(batch, "test")
    return store


def contents(store):
    issues = latest_version(store.read("issues", store.spark.createDataFrame([], ISSUES).schema), ["issue_key"])
    links = store.read("links", store.spark.createDataFrame([], "ticket_id long, issue_key string").schema)
    return sorted(map(tuple, issues.collect())), sorted(map(tuple, links.collect()))


def batches_read(df):
    return {part for f in df.inputFiles() for part in f.split("/") if part.startswith("batch_id=")}


def test_snapshot_replaces_old_batches(spark, store):
    schema = spark.createDataFrame([], ISSUES).schema
    before = contents(store)
    store.compact("issues", schema, ["issue_key"])
    store.compact("links", spark.createDataFrame([], "ticket_id long, issue_key string").schema)
    for seen in (store, Store(spark, store.root)):
        assert contents(seen) == before
        assert batches_read(seen.read("issues", schema)) == {"batch_id=7"}
        assert seen.next_batch() == 8
    store.write("issues", 8, spark.createDataFrame([("E-1", "v8")], ISSUES))
    assert contents(store) == before  # not committed yet
    store.commit(8, "test")
    store.compact("issues", schema, ["issue_key"])
    assert batches_read(store.read("issues", schema)) == {"batch_id=8"}
    assert ("E-1", "v8", 8) in contents(store)[0]


def test_crash_while_compacting_loses_nothing(spark, store, monkeypatch):
    schema, before = spark.createDataFrame([], ISSUES).schema, contents(store)
    monkeypatch.setattr(Store, "path", lambda self, table: 1 / 0 if table == "_snapshots" else f"{self.root}/{table}")
    with pytest.raises(ZeroDivisionError):  # the snapshot is written, but not published
        store.compact("issues", schema, ["issue_key"])
    monkeypatch.undo()
    assert contents(Store(spark, store.root)) == before
    store.compact("issues", schema, ["issue_key"])
    assert contents(Store(spark, store.root)) == before


def test_desk_state_survives_compaction(spark, small_dir):
    state = DeskState(spark, small_dir, fresh_store(spark, "state-test"))
    issues = Tables(spark, small_dir).issues
    for batch, status in enumerate(["Open", "Resolved", "Closed"], 1):
        state.store.write("issues", batch, issues.withColumn("status", F.lit(status)))
        state.store.commit(batch, "test")
    before = sorted(map(str, state.issues().collect()))
    state.compact()
    assert sorted(map(str, state.issues().collect())) == before


def test_mark_never_publishes_a_micro_batch(spark, small_dir):
    store = fresh_store(spark, "marks-test")
    feeds.stream_new_history_into(spark, small_dir, store)
    feeds.stream_new_history_into(spark, small_dir, store)
    assert store.committed(refresh=True) == [0, 1]  # the next micro-batch is stored as 2
