"""Text rules on small hand-built rows, including odd ones.

Addresses, names and ticket texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskline.functions import text as tx
from deskline.operators.history import classify_actions, extract_comment_headers, render_comments


def one(spark, column, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(column.alias("out")).first()["out"]


@pytest.mark.parametrize("text,want", [
    ("Mon Jan 01 09:05:00 2024", dt.datetime(2024, 1, 1, 9, 5)),
    ("Fri Mar  8 23:59:59 2024", dt.datetime(2024, 3, 8, 23, 59, 59)),
    ("Fri Mar 08 23:59:59 2024", dt.datetime(2024, 3, 8, 23, 59, 59)),
    ("Xyz Feb 29 00:00:00 2024", dt.datetime(2024, 2, 29)),
    ("Not set", None),
    ("Fri Mar  8  23:59:59 2024", None),
    ("Fri Mar 08 23:59:59 2024 ", None),
    ("Fri Feb 30 10:00:00 2024", None),
    ("Fri mar 08 10:00:00 2024", None),
    (None, None),
])
def test_ticket_time_layout(spark, text, want):
    assert one(spark, tx.parse_ticket_time("v"), text) == want


def test_ticket_time_prints_back(spark):
    df = spark.createDataFrame([("Fri Mar  8 23:59:59 2024",)], "v string")
    row = df.select(tx.format_ticket_time(tx.parse_ticket_time("v")).alias("a"),
                    tx.format_history_time(tx.parse_ticket_time("v")).alias("b")).first()
    assert (row["a"], row["b"]) == ("Fri Mar 08 23:59:59 2024", "2024-03-08 23:59:59")


@pytest.mark.parametrize("subject,title", [
    ("RE: Fwd: x", "Fwd: x"), ("re:  x", " x"), ("AW: x", "AW: x"), ("Fw:x", "x"),
    ("fwd: Printer", "Printer"), (" Re: x", " Re: x"), ("", ""),
])
def test_subject_prefix(spark, subject, title):
    assert one(spark, tx.strip_subject_prefix("v"), subject) == title


@pytest.mark.parametrize("title,terms,key", [
    ("VPN is down!", "down", "down"),
    ("Fix it now", "", ""),
    ("disk --force -rf1 a--b", "disk force rf1 ab", "ab disk force rf1"),
    ("请帮忙 VPN 无法连接", "", ""),
    ("Printer offline on floor 3", "Printer offline floor", "floor offline printer"),
])
def test_search_terms_and_key(spark, title, terms, key):
    got_terms = one(spark, tx.search_terms("v"), title)
    assert got_terms == terms
    assert one(spark, tx.term_key(F.lit(got_terms)), title) == key


def test_markers_need_a_line_end_and_digits(spark):
    bodies = ["Ticket ID: 12\r\nx", "Ticket ID: 12", "Ticket ID: n/a\nTicket ID: 7\n", "Ticket ID: \nTicket ID: 9\n"]
    got = [one(spark, tx.marker_ticket("v"), b) for b in bodies]
    assert got == [12, None, None, 9]


def test_comment_cap_counts_code_points(spark):
    def body(content):
        rows = [(1, 5, dt.datetime(2024, 1, 1), "ann", "Correspondence added by ann", content)]
        history = spark.createDataFrame(rows, "txn_id long, ticket_id long, created timestamp, creator string, "
                                              "description string, content string")
        tickets = spark.createDataFrame([(5, "Re: hi")], "ticket_id long, subject string")
        return render_comments(history, tickets).first()["body"]

    header = len(body(""))
    exact = body("é" * (32000 - header))
    assert len(exact) == 32000 and not exact.endswith("...")
    over = body("😀" * (32001 - header))
    assert len(over) == 32000 and over.endswith("...")


def test_owner_rules(spark):
    rows = [(1, 1, "Given to ada.lee by ben"), (2, 1, "Taken by alee"), (3, 1, "Status changed from 'resolved' to 'open'"),
            (4, 1, "Given to by x")]
    history = spark.createDataFrame(rows, "txn_id long, ticket_id long, description string").select(
        "txn_id", "ticket_id", F.lit(None).cast("timestamp").alias("created"), F.lit(None).cast("string").alias("creator"),
        "description", F.lit(None).cast("string").alias("content"))
    got = {r["txn_id"]: (r["owner"], r["resolves"]) for r in classify_actions(history).collect()}
    assert got == {1: ("ada.lee", False), 2: ("alee", False), 3: (None, True), 4: (None, False)}


def test_headers_recovered_from_rendered_comment(spark):
    body = "Date: 2024-01-02 03:04:05 UTC\r\nFrom: ann@example.com\nTicket ID: 42\nSubject: s\nAction: Taken by ann\n\nx"
    comments = spark.createDataFrame([(1, "ENG-1", body)], "comment_id long, issue_key string, body string")
    r = extract_comment_headers(comments).first()
    assert (r["entry_time"], r["author"], r["author_local"], r["ticket_id"], r["action"]) == (
        dt.datetime(2024, 1, 2, 3, 4, 5), "ann@example.com", "ann", 42, "Taken by ann")


def test_form_encoding(spark):
    assert one(spark, tx.form_encode("v"), 'a b~*-._:"é') == "a+b%7E%2A-._%3A%22%C3%A9"


def test_custom_fields_take_extra_columns(spark):
    from deskline.operators.lifecycle import derive_custom_fields

    tickets = spark.createDataFrame([(7, "support", "Re: x")], "ticket_id long, queue string, subject string")
    row = derive_custom_fields(tickets, extra={"title": tx.strip_subject_prefix("subject"), "team": F.lit("L2")}).first()
    assert row["custom_fields"] == {"origin_ticket": "7", "source_queue": "support", "title": "x", "team": "L2"}


def test_template_marks(spark):
    from deskline.operators.replies import fill_template

    values = {"key": F.lit("E-1"), "title": F.lit("50%% off %(key)s")}
    assert one(spark, fill_template("%(key)s: 9%% %(title)s %(key)s%", values), "") == "E-1: 9% 50%% off %(key)s E-1%"
    with pytest.raises(KeyError):
        fill_template("%(other)s", values)


def test_replies_need_their_template(spark):
    from deskline.plans.reply import stored_template

    templates = spark.createDataFrame([("ENG-1", "Hello"), ("ENG-2", "Hallo")], "issue_key string, description string")
    assert stored_template(templates) == "Hello"
    with pytest.raises(LookupError, match="ENG-1"):
        stored_template(templates.where("issue_key = 'ENG-2'"))
