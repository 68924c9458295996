"""Jobs that write: a rerun or replay over their own output adds nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskline.functions.time import EPOCH
from deskline.operators.history import extract_comment_headers
from deskline.operators.replies import comment_tokens
from deskline.plans import reply, sync, upkeep
from deskline.plans.issue_jobs import TRIAGE_AS_OF
from deskline.plans.state import DeskState, fresh_store
from deskline.sources.store import Store
from deskline.streaming import feeds, notify


def test_sync_rerun_and_replay_add_nothing(spark, any_dir):
    state = DeskState(spark, any_dir, fresh_store(spark, "sync-test"))
    first = sync.run_sync(state)
    comments = state.stored("comments").count()
    links = state.stored("links").count()
    assert comments > 0 and links > 0
    marks = state.stored("marks").where(F.col("batch_id") == first).first()
    assert marks["mark"] >= state.tables.feed_marks.where("feed = 'support'").first()["mark"].replace(tzinfo=None)
    sync.run_sync(state)
    assert state.stored("comments").count() == comments
    sync.run_sync(state, mark=EPOCH, job="replay")
    replayed = state.stored("comments").count()
    sync.run_sync(state, mark=EPOCH, job="replay")
    assert state.stored("comments").count() == replayed
    assert state.stored("links").groupBy("ticket_id").count().where("count > 1").count() == 0


def test_comment_headers_are_read_once(spark, small_dir):
    state = DeskState(spark, small_dir, fresh_store(spark, "headers-test"), fixed_tables=True)
    given = set(state.comment_headers().inputFiles())
    sync.run_sync(state)
    headers = state.comment_headers()
    assert given < set(headers.inputFiles())  # only new comments were searched
    whole = extract_comment_headers(state.comments()).select(headers.columns)
    assert sorted(map(str, headers.collect())) == sorted(map(str, whole.collect()))


def test_reply_rerun_sends_nothing(spark, any_dir):
    state = DeskState(spark, any_dir, fresh_store(spark, "reply-test"))
    first = reply.run_reply(state)
    sent = state.stored("outbox").where(F.col("batch_id") == first).select("issue_key", "text").collect()
    texts = {r["issue_key"]: r["text"] for r in reply.reply_texts(spark, any_dir).collect()}
    assert sent and all(r["text"] == texts[r["issue_key"]] for r in sent)
    notes = state.stored("comments").drop("batch_id")
    assert sorted(map(str, state.unindexed_comments().collect())) == sorted(map(str, notes.collect()))
    second = reply.run_reply(state)
    assert state.stored("outbox").where(F.col("batch_id") == second).count() == 0
    assert state.unindexed_comments().count() == 0
    assert sorted(map(tuple, state.words().collect())) == sorted(map(tuple, comment_tokens(state.comments()).collect()))


def test_stream_restarts_keep_one_row_per_key(spark, small_dir):
    store = fresh_store(spark, "feed-test")
    feeds.stream_ticket_feed_into(spark, small_dir, store)
    feeds.stream_ticket_feed_into(spark, small_dir, store)
    table = feeds.ticket_table(store)
    assert table.count() == table.select("ticket_id").distinct().count()

    ledger = fresh_store(spark, "notify-test")
    notify.notify_once_into(spark, small_dir, ledger)
    once = ledger.read("ledger", notify.OUTPUTS["ledger"]).count()
    assert ledger.read("outbox", notify.OUTPUTS["outbox"]).where("text is null").isEmpty()
    notify.notify_once_into(spark, small_dir, ledger)
    assert ledger.read("ledger", notify.OUTPUTS["ledger"]).count() == once


def test_triage_leaves_nothing_for_a_rerun(spark, any_dir):
    state = DeskState(spark, any_dir, fresh_store(spark, "triage-test"))
    assert sync.triage(state, TRIAGE_AS_OF).count() > 0
    assert sync.triage(state, TRIAGE_AS_OF).count() == 0


def test_comments_are_posted_once(spark, any_dir):
    state = DeskState(spark, any_dir, fresh_store(spark, "comments-test"))
    sync.post_comments(state)
    once = state.stored("comments").count()
    sync.post_comments(state)
    assert state.stored("comments").count() == once


def test_missing_issues_never_replace_an_issue(spark, any_dir):
    state = DeskState(spark, any_dir, fresh_store(spark, "missing-test"))
    before = {r["issue_key"]: r["summary"] for r in state.issues().collect()}
    sync.create_missing(state)
    after = {r["issue_key"]: r["summary"] for r in state.issues().collect()}
    assert {k: after[k] for k in before} == before and len(after) > len(before)


def test_marks_are_stored(spark, any_dir):
    state = DeskState(spark, any_dir, fresh_store(spark, "marks-test"))
    new = {r["feed"]: r["new_mark"] for r in sync.advance_marks(state).collect()}
    assert {r["feed"]: r["old_mark"] for r in sync.advance_marks(state).collect()} == new


def test_unreadable_store_is_an_error(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_text("not a table")  # made up: a damaged file
    with pytest.raises(Exception, match="(?i)parquet|file"):
        Store(spark, str(tmp_path)).next_batch()


def test_mended_statuses_stay(spark, any_dir):
    state = DeskState(spark, any_dir, fresh_store(spark, "statuses-test"))
    changed = {r["issue_key"]: (r["to_status"], r["resolution"]) for r in upkeep.mend_statuses(state).collect()}
    stored = {r["issue_key"]: (r["status"], r["resolution"]) for r in state.issues().collect()}
    assert changed and {k: stored[k] for k in changed} == changed
    assert upkeep.mend_statuses(state).isEmpty()


def tickets_of(state):
    links = upkeep.whole_line_links(state.issues(), state.comments()).collect()
    return {r["ticket_id"] for r in links}


def test_merged_issues_hand_over_their_comments(spark, any_dir):
    state = DeskState(spark, any_dir, fresh_store(spark, "merge-test"))
    keys, tickets = {r["issue_key"] for r in state.issues().collect()}, tickets_of(state)
    comments = state.comments().count()
    merged = {r["issue_key"]: r["merged_into"] for r in upkeep.merge_issues(state).collect()}
    assert merged and {r["issue_key"] for r in state.issues().collect()} == keys - merged.keys()
    assert tickets_of(state) == tickets
    assert state.comments().join(state.issues(), "issue_key", "left_anti").where(F.col("issue_key").isin(list(merged))).isEmpty()
    assert state.comments().count() == comments + state.stored("comments").count()
    assert upkeep.merge_issues(state).isEmpty()


def test_split_issues_take_their_comments(spark, any_dir):
    state = DeskState(spark, any_dir, fresh_store(spark, "split-test"))
    tickets, issues, comments = tickets_of(state), state.issues().count(), state.comments().count()
    left = upkeep.split_issues(state, band=2).collect()
    groups = {(r["issue_key"], r["origin_ticket"]) for r in left}
    assert left and state.issues().count() == issues + len(groups)
    assert tickets_of(state) == tickets and state.comments().count() == comments
    where = {r["comment_id"]: r["issue_key"] for r in state.comments().select("comment_id", "issue_key").collect()}
    assert all(where[r["comment_id"]] == f"{r['issue_key']}-{r['origin_ticket']}" for r in left)
    assert upkeep.split_issues(state, band=2).isEmpty()
