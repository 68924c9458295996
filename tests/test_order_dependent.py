"""Order-dependent linkage checked against plain sequential models.

Correlation and streaming threads fold tickets one by one, so no SQL states
them; each test rebuilds the same inputs, runs a direct Python loop over the
whole input in feed order, and requires the Spark job to give the same
links.  Components are checked against a union-find over all pairs.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from deskline.functions import text as tx
from deskline.operators import linkage
from deskline.operators.common import in_scope
from deskline.operators.correlate import correlate_tickets, issue_features, mark_posting, ticket_features
from deskline.operators.history import read_mark
from deskline.operators.ranges import IdRange, RangeIndex
from deskline.settings import DEFAULT
from deskline.sources import feed
from deskline.sources.tables import Tables
from deskline.streaming import threads


def sequential_correlation(tickets, issues, kept, band):
    """Link tickets in (last_updated, ticket_id) order against every issue."""
    state = [dict(x) for x in issues]
    out = dict(kept)
    for t in sorted(tickets, key=lambda t: (t["last_updated"], t["ticket_id"])):
        tid = t["ticket_id"]
        if tid in out:
            continue
        near = [x for x in state if x["lo"] - band <= tid <= x["hi"] + band]
        hits = [x for x in near if t["terms"] and set(t["terms"]) <= x["tokens"]]
        if not hits:
            hits = [x for x in near if tid in x["refs"]]
        if hits:
            best = min(hits, key=lambda x: (x["created"], x["key"]))
            if t["posts"]:
                best["lo"], best["hi"] = min(best["lo"], tid), max(best["hi"], tid)
            out[tid] = best["key"]
        else:
            key = f"{DEFAULT.project}-{tid}"
            state.append({"key": key, "created": t["last_updated"], "tokens": set(t["stokens"]),
                          "lo": tid, "hi": tid, "refs": set()})
            out[tid] = key
    return out


def test_correlation_equals_sequential_model(spark, any_dir):
    t = Tables(spark, any_dir)
    mark = read_mark(t.feed_marks, DEFAULT.feed)
    changed = (feed.queue_tickets(t.raw_tickets, DEFAULT.feed).where(F.col("last_updated") > F.lit(mark))
               .select("ticket_id", "subject", "last_updated"))
    changed = mark_posting(changed, t.ticket_history, mark)
    assert {r["posts"] for r in changed.select("posts").distinct().collect()} == {False, True}
    scope = in_scope(t.issues, DEFAULT)
    ranges = linkage.issue_id_range(t.issues, t.issue_comments)
    links = linkage.recover_ticket_links(t.issues, t.issue_comments)
    got = {r["ticket_id"]: r["issue_key"]
           for r in correlate_tickets(changed, scope, ranges, links, known=t.issues).collect()}

    tickets = [r.asDict() for r in ticket_features(changed).collect()]
    issues = [{"key": r["issue_key"], "created": r["created"], "tokens": set(r["stokens"]),
               "lo": r["min_id"], "hi": r["max_id"], "refs": set(r["refs"])}
              for r in issue_features(scope, ranges).collect()]
    created = {r["issue_key"]: r["created"] for r in t.issues.select("issue_key", "created").collect()}
    ids = {r["ticket_id"] for r in tickets}
    kept = {}
    for r in links.collect():
        if r["ticket_id"] in ids and r["issue_key"] in created:
            old = kept.get(r["ticket_id"])
            if old is None or (created[r["issue_key"]], r["issue_key"]) < (created[old], old):
                kept[r["ticket_id"]] = r["issue_key"]
    want = sequential_correlation(tickets, issues, kept, DEFAULT.band)
    assert len(got) == len(ids)
    assert got == want


def test_ranges_are_found_by_any_id_near_them():
    rng = random.Random(6)
    index, items = RangeIndex(10), []
    for _ in range(300):
        low = rng.randrange(5000)
        items.append(IdRange(low, low + rng.choice([0, 3, 40, 2000, 10**9])))
        index.add(items[-1])
        index.widen(rng.choice(items), rng.randrange(-20, 7000))
        at = rng.randrange(-50, 8000)
        assert set(map(id, index.near(at))) == {id(x) for x in items if x.low - 10 <= at <= x.high + 10}
    assert max(len(x.cells) for x in items) < 40


def test_stream_threads_equal_sequential_model(spark, any_dir):
    got = {r["ticket_id"]: r["thread_id"] for r in threads.stream_correlate(spark, any_dir).collect()}
    rows = (Tables(spark, any_dir).raw_tickets.where(F.col("queue") == DEFAULT.feed)
            .select(tx.ticket_number("id").alias("ticket_id"), "subject",
                    tx.parse_ticket_time("last_updated").alias("last_updated"))
            .where(F.col("ticket_id").isNotNull() & F.col("last_updated").isNotNull())
            .select("ticket_id", "last_updated", tx.subject_term_key("subject").alias("term_key")).collect())
    first = {}
    for r in sorted(rows, key=lambda r: (r["last_updated"], r["ticket_id"], r["term_key"])):
        first.setdefault(r["ticket_id"], r)
    want, made = {}, {}
    for r in sorted(first.values(), key=lambda r: (r["last_updated"], r["ticket_id"])):
        tid, key = r["ticket_id"], r["term_key"]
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


def test_stream_threads_rerun_relinks_nothing(spark, small_dir):
    from deskline.plans.state import fresh_store
    from deskline.sources.store import Store

    store = fresh_store(spark, "threads-rerun")
    threads.stream_correlate_into(spark, small_dir, store)
    first = store.read("links", threads.LINKS).count()
    threads.stream_correlate_into(spark, small_dir, Store(spark, store.root))
    assert store.read("links", threads.LINKS).count() == first
