"""Jobs over the ticket feed, its records and the history log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.functions import text as tx
from deskline.functions.time import UTC, ts_lit
from deskline.operators import history as hist
from deskline.operators import linkage, normalize
from deskline.operators.common import global_position
from deskline.settings import DEFAULT
from deskline.sources import feed
from deskline.sources.tables import Tables

# Time the feed scan looks back from, and how many days it covers.
FEED_AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)


def ingest_ticket_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current typed row of every ticket of the polled feed."""
    return feed.ingest_ticket_feed(Tables(spark, tables_dir).raw_tickets)[0]


def parse_ticket_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns of the key/value ticket records."""
    return feed.parse_ticket_records(Tables(spark, tables_dir).ticket_records)


def scan_ticket_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support tickets updated in the lookback window before the feed time."""
    tickets = feed.current_tickets(Tables(spark, tables_dir).raw_tickets)
    return feed.scan_ticket_feed(tickets, DEFAULT.feed, FEED_AS_OF, DEFAULT.lookback_days)


def _changed_tickets(t: Tables) -> DataFrame:
    mark = hist.read_mark(t.feed_marks, DEFAULT.feed)
    tickets = feed.queue_tickets(t.raw_tickets, DEFAULT.feed)
    return tickets.where(F.col("last_updated") > ts_lit(mark))


def filter_changed_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support tickets changed since the stored mark of their feed."""
    return _changed_tickets(Tables(spark, tables_dir)).select("ticket_id", "subject", "last_updated")


def normalize_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ticket times with their canonical layouts."""
    return normalize.normalize_times(Tables(spark, tables_dir).raw_tickets)


def normalize_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requester login and display name per ticket."""
    return normalize.normalize_identities(Tables(spark, tables_dir).raw_tickets)


def clean_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket titles and issue summaries."""
    return normalize.clean_subjects(Tables(spark, tables_dir).raw_tickets)


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search words and token key per ticket subject."""
    return normalize.search_terms(Tables(spark, tables_dir).raw_tickets)


def thread_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads of support tickets with equal search words and close ids."""
    latest = feed.latest_subjects(Tables(spark, tables_dir).raw_tickets, DEFAULT.feed)
    return linkage.thread_tickets(latest)


def order_work_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support tickets in processing order, oldest update first."""
    tickets = feed.queue_tickets(Tables(spark, tables_dir).raw_tickets, DEFAULT.feed)
    return global_position(tickets.select("ticket_id", "last_updated"), ["last_updated", "ticket_id"])


def dedup_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history log without repeated entries."""
    return feed.dedup_history_rows(Tables(spark, tables_dir).ticket_history)


def new_history_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History entries after the stored mark, system entries left out."""
    t = Tables(spark, tables_dir)
    return hist.new_history_entries(t.ticket_history, hist.read_mark(t.feed_marks, DEFAULT.feed))


def suppress_echo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that record the sync bot's own comments."""
    return hist.suppress_echo(Tables(spark, tables_dir).ticket_history)


def classify_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action kinds and new owner of every history entry."""
    return hist.classify_actions(Tables(spark, tables_dir).ticket_history)


def render_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment text of every history entry of a known ticket."""
    t = Tables(spark, tables_dir)
    return hist.render_comments(t.ticket_history, feed.current_tickets(t.raw_tickets))


def render_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description of the issue made for every ticket."""
    return hist.render_descriptions(feed.current_tickets(Tables(spark, tables_dir).raw_tickets))


def extract_comment_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured headers recovered from stored comments."""
    return hist.extract_comment_headers(Tables(spark, tables_dir).issue_comments)


def join_ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History entries of the support tickets changed since the mark."""
    t = Tables(spark, tables_dir)
    return hist.join_ticket_history(_changed_tickets(t), t.ticket_history)


def dedup_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New entries not yet carried as comments by their issue."""
    t = Tables(spark, tables_dir)
    entries = hist.new_history_entries(t.ticket_history, hist.read_mark(t.feed_marks, DEFAULT.feed))
    return hist.dedup_comments(entries, t.issues, t.issue_comments).select("txn_id", "issue_key")
