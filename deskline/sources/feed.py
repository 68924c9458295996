"""Ingestion of the polled ticket feed, key/value ticket records and history.

The feed repeats tickets and carries rows that cannot be typed.  Every
operator here is one aggregation keyed by the ticket or entry id, written
with ``max_by`` so Spark combines partial results map-side before the
shuffle instead of sorting whole partitions for a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.functions.text import parse_ticket_time, ticket_number
from deskline.functions.time import ts_lit

TICKET_COLUMNS = ["ticket_id", "queue", "subject", "requestors", "created", "last_updated"]
HISTORY_COLUMNS = ["txn_id", "ticket_id", "created", "creator", "description", "content"]


def typed_ticket_rows(raw_tickets: DataFrame) -> DataFrame:
    """Every feed row typed, with ``reject_reason`` null for a good row."""
    ticket_id = ticket_number("id")
    created = parse_ticket_time("created")
    last_updated = parse_ticket_time("last_updated")
    return raw_tickets.select(
        "id", ticket_id.alias("ticket_id"), "queue", "subject", "requestors",
        created.alias("created"), last_updated.alias("last_updated"),
        F.col("created").alias("created_text"), F.col("last_updated").alias("last_updated_text"),
    ).withColumn(
        "reject_reason",
        F.when(F.col("ticket_id").isNull(), F.lit("id is not ticket/<digits>"))
         .when(F.col("created").isNull(), F.lit("created does not parse"))
         .when(F.col("last_updated").isNull(), F.lit("last_updated does not parse")))


def latest_per_ticket(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ticket_id: the latest last_updated, ties the greatest
    subject (then the other columns, so the choice is deterministic)."""
    columns = columns or TICKET_COLUMNS
    others = [c for c in columns if c not in ("ticket_id", "last_updated", "subject")]
    best = F.max(F.struct("last_updated", "subject", *others))
    return rows.groupBy("ticket_id").agg(best.alias("r")).select("ticket_id", "r.*").select(*columns)


def ingest_ticket_feed(raw_tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the feed into one current row per ticket.

    Returns ``(tickets, quarantine)``: tickets keeps, per ticket_id, the valid
    row with the latest last_updated (ties: greatest subject); quarantine
    holds each invalid row with its reason and is never merged.
    """
    typed = typed_ticket_rows(raw_tickets)
    good = typed.where(F.col("reject_reason").isNull())
    quarantine = typed.where(F.col("reject_reason").isNotNull()).select(
        "id", "queue", "subject", "requestors", F.col("created_text").alias("created"),
        F.col("last_updated_text").alias("last_updated"), "reject_reason")
    return latest_per_ticket(good.select(*TICKET_COLUMNS)), quarantine


def current_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Current row of every ticket whose id and both times are valid."""
    return ingest_ticket_feed(raw_tickets)[0]


def queue_tickets(raw_tickets: DataFrame, queue: str) -> DataFrame:
    """Current tickets whose queue equals ``queue`` exactly."""
    return current_tickets(raw_tickets).where(F.col("queue") == queue)


def latest_subjects(raw_tickets: DataFrame, queue: str) -> DataFrame:
    """ticket_id and subject of each ticket of ``queue`` (exact text), taken
    from its row with the latest parseable last_updated, ties the greatest
    subject; tickets with no such row are left out."""
    rows = raw_tickets.where(F.col("queue") == queue).select(
        ticket_number("id").alias("ticket_id"), "subject",
        parse_ticket_time("last_updated").alias("last_updated"))
    rows = rows.where(F.col("ticket_id").isNotNull() & F.col("last_updated").isNotNull())
    return latest_per_ticket(rows, ["ticket_id", "subject", "last_updated"])


def scan_ticket_feed(tickets: DataFrame, queue: str, as_of: dt.datetime, days: int) -> DataFrame:
    """Tickets of ``queue`` updated strictly after ``as_of - days``."""
    since = as_of - dt.timedelta(days=days)
    return tickets.where((F.col("queue") == queue) & (F.col("last_updated") > ts_lit(since)))


def _last_value(pairs: Column, key: str) -> Column:
    match = F.filter(pairs, lambda p: p["key"] == F.lit(key))
    return F.try_element_at(match, F.lit(-1))["value"]


# Record keys and the columns they fill, in output order.
RECORD_KEYS = [("id", "id"), ("Queue", "queue"), ("Subject", "subject"), ("Requestors", "requestors"),
               ("Owner", "owner"), ("CF.{Origin}", "origin"), ("Created", "created"),
               ("LastUpdated", "last_updated")]


def parse_ticket_records(records: DataFrame) -> DataFrame:
    """Key/value records to typed columns; the last pair of a repeated key wins."""
    pairs = F.col("pairs")
    values = {name: _last_value(pairs, key) for key, name in RECORD_KEYS}
    return records.select(
        "record_id",
        ticket_number(values["id"]).alias("ticket_id"),
        *[values[n].alias(n) for n in ("queue", "subject", "requestors", "owner", "origin")],
        parse_ticket_time(values["created"]).alias("created"),
        parse_ticket_time(values["last_updated"]).alias("last_updated"),
    )


def dedup_history_rows(history: DataFrame) -> DataFrame:
    """One row per txn_id; rows that differ keep the greatest
    (created, description, creator, content), nulls lowest.

    Columns that ``history`` lacks are left out: without ``content``, the bulk
    of the table is neither read nor shuffled."""
    order = [c for c in ("created", "description", "creator", "content", "ticket_id") if c in history.columns]
    best = history.groupBy("txn_id").agg(F.max(F.struct(*order)).alias("r"))
    return best.select("txn_id", *(f"r.{c}" for c in HISTORY_COLUMNS[1:] if c in order))
