"""Matches of search words, and pairs of very frequent keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskline.operators.common import join_in_blocks, match_all_tokens
from deskline.operators.correlate import correlate_tickets
from deskline.operators.linkage import band_candidates, first_matching_issue, match_summary_text, unmatched_tickets
from deskline.operators.replies import match_related_issues, top_related_issues
from deskline.settings import DEFAULT

ISSUE = ("issue_key string, project string, component string, summary string, description string, status string, "
         "security_level string, updated timestamp")


def issues(spark, summaries):
    """Public issues in scope, made up for the tests, each updated a day after the one before."""
    return spark.createDataFrame(
        [(f"ENG-{i}", DEFAULT.project, DEFAULT.component, s, None, "Open", None, dt.datetime(2024, 1, 1) + dt.timedelta(i))
         for i, s in enumerate(summaries, 1)], ISSUE)


def no_comments(spark):
    return spark.createDataFrame([], "comment_id string, issue_key string, body string")


def last_join(df) -> str:
    """The plan from its end back to the join that was made last."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[:plan.index("\n", plan.index("Join "))]


def most_rows(df, kind: str, metric: str) -> int:
    """The most rows in ``metric`` of the steps named ``kind``, while ``df`` was computed."""
    def walk(node):
        name = node.nodeName()
        inner = node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan() if name.endswith("QueryStage") else None
        if inner is not None:
            yield from walk(inner)
        if kind in name and node.metrics().contains(metric):
            yield node.metrics().apply(metric).value()
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return max(walk(df._jdf.queryExecution().executedPlan()))


def join_rows(df) -> int:
    return most_rows(df, "Join", "numOutputRows")


def test_join_in_blocks_gives_each_pair_once(spark):
    left = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1), ("b", 1), ("c", 2), (None, 3)], "k string, x int")
    right = spark.createDataFrame([("a", i) for i in range(31)] + [("b", 7), ("d", 8), (None, 9)], "k string, y int")
    got = join_in_blocks(left, right, "k", size=4)
    assert sorted(got.collect()) == sorted(left.join(right, "k").collect())
    assert got.where("k = 'a'").select(F.spark_partition_id()).distinct().count() > 1


def test_match_all_tokens(spark):
    queries = {"q1": "red", "q2": "red green", "q3": "green blue red", "q4": "red unknown", "q5": "unknown"}
    docs = {"d1": "red green", "d2": "blue red green grey", "d3": "grey", "d4": "green"}

    def table(texts, name):
        return spark.createDataFrame([(k, w) for k, t in texts.items() for w in t.split()], f"{name} string, token string")

    got = match_all_tokens(table(queries, "query"), table(docs, "doc")).collect()
    assert sorted(map(tuple, got)) == sorted((q, d) for q, a in queries.items() for d, b in docs.items()
                                             if set(a.split()) <= set(b.split()))


def test_title_matches_are_distinct_before_they_are_paired(spark):
    subjects = spark.createDataFrame([(1, "disk full", ["disk", "full"]), (1, "full", ["full"]), (2, "full", ["full"]), (3, "a", [])],
                                     "ticket_id long, subject string, terms array<string>")
    got = match_summary_text(subjects, issues(spark, ["Disk is full", "Full house", "Other"]))
    assert sorted(map(tuple, got.collect())) == [(1, "ENG-1"), (1, "ENG-2"), (2, "ENG-1"), (2, "ENG-2")]
    assert "Exchange" not in last_join(got) and "_left" in last_join(got)


def test_related_issues_are_paired_last(spark):
    some = issues(spark, ["Printer jammed"] * 4)
    got = match_related_issues(some, some, no_comments(spark))
    assert got.count() == 12
    assert "Exchange" not in last_join(got) and "_left" in last_join(got)


def test_only_the_latest_related_issues_are_paired(spark):
    some = issues(spark, ["Printer jammed"] * 20)
    related = match_related_issues(some, some, no_comments(spark), latest=2)
    assert related.count() == 20 * 3 - 3
    top = {(r["issue_key"], r["rank"]): r["related_key"] for r in top_related_issues(related, some).where("rank <= 2").collect()}
    assert len(top) == 40
    assert [top["ENG-20", 1], top["ENG-20", 2], top["ENG-19", 1], top["ENG-1", 2]] == ["ENG-19", "ENG-18", "ENG-20", "ENG-19"]


def test_titles_meet_only_issues_with_near_ids(spark):
    words = [f"word{i}" for i in range(20)]
    some = issues(spark, [" ".join(words)] * 100)
    number = F.substring("issue_key", 5, 9).cast("long") * 1000
    some = some.withColumn("description", F.format_string("Ticket ID: %d\n", number)).withColumn("created", F.col("updated"))
    subjects = spark.createDataFrame([(i * 1000 + 10, words[i % 20], [words[i % 20]]) for i in range(1, 101)] + [(1011, "word1", ["word1"])],
                                     "ticket_id long, subject string, terms array<string>")
    first = first_matching_issue(band_candidates(subjects, some, no_comments(spark)), some)
    assert sorted(map(tuple, first.collect())) == sorted((i * 1000 + 10, f"ENG-{i}") for i in range(1, 101))
    assert join_rows(first) <= 200
    missing = unmatched_tickets(subjects.select("ticket_id", "subject"), some, no_comments(spark))
    assert [r["ticket_id"] for r in missing.collect()] == [1011]
    assert join_rows(missing) <= 200


def test_words_that_nobody_looks_for_are_not_shuffled(spark):
    some = issues(spark, ["Printer jammed"] * 3)
    said = spark.createDataFrame([(f"c{i}", f"ENG-{i}", " ".join(f"word{k}" for k in range(500)) + " printer") for i in range(1, 4)],
                                 "comment_id string, issue_key string, body string")
    related = match_related_issues(some, some, said)
    assert related.count() == 6
    assert most_rows(related, "Exchange", "shuffleRecordsWritten") <= 50


def test_tickets_are_linked_once_however_often_links_are_read(spark):
    some = issues(spark, ["Printer jammed"]).withColumn("created", F.col("updated"))
    tickets = spark.createDataFrame([(n, "Printer jammed", dt.datetime(2024, 2, n), True) for n in (1, 2)],
                                    "ticket_id long, subject string, last_updated timestamp, posts boolean")
    ranges = spark.createDataFrame([("ENG-1", 1, 1)], "issue_key string, min_id long, max_id long")
    linked = correlate_tickets(tickets, some, ranges, spark.createDataFrame([], "ticket_id long, issue_key string"))
    assert sorted(map(tuple, linked.collect())) == [(1, "ENG-1", False), (2, "ENG-1", False)]
    assert "MapInArrow" not in linked._jdf.queryExecution().toString()
