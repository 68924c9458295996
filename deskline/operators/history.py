"""History intake: new entries after the mark, echoes, action kinds,
rendered comments and de-duplication against comments already posted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.functions import text as tx
from deskline.functions.time import EPOCH, ts_lit
from deskline.settings import DEFAULT, Settings
from deskline.sources.feed import dedup_history_rows


def read_mark(feed_marks: DataFrame, feed: str, epoch: dt.datetime = EPOCH) -> dt.datetime:
    """Stored high-water mark of ``feed``; null or missing means ``epoch``.

    The mark table holds one row per feed, so this is one small scalar read;
    having the mark as a literal lets Parquet skip older row groups.
    """
    row = (feed_marks.where(F.col("feed") == feed)
           .agg(F.max(F.unix_micros("mark")).alias("m")).first())
    if row is None or row["m"] is None:
        return epoch
    return EPOCH + dt.timedelta(microseconds=row["m"])


def not_system(settings: Settings = DEFAULT):
    """Creator is not exactly the system user; a null creator is kept."""
    return ~F.col("creator").eqNullSafe(settings.system_user)


def new_history_entries(history: DataFrame, mark: dt.datetime, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct entries strictly after ``mark`` not written by the system user.

    The time filter runs before the de-duplication so it reaches the scan;
    copies of an entry share its time, so no copy is lost by it.
    """
    fresh = history.where((F.col("created") > ts_lit(mark)) & not_system(settings))
    return dedup_history_rows(fresh)


def high_water_mark(feed_marks: DataFrame, history: DataFrame, ticket_queues: DataFrame,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Next mark per feed: the latest non-system entry of the feed's tickets
    after the old mark, never below the old mark.

    ``ticket_queues`` holds (ticket_id, queue) pairs.  History is reduced to
    its latest entry per ticket before any shuffle of the big table; the
    latest entry after the mark exists exactly when the latest entry is
    after it.
    """
    latest = (history.where(not_system(settings)).groupBy("ticket_id")
              .agg(F.max("created").alias("latest")))
    marks = feed_marks.select("feed", F.coalesce("mark", ts_lit(EPOCH)).alias("old_mark"))
    per_feed = (ticket_queues.distinct().join(latest, "ticket_id")
                .groupBy(F.col("queue").alias("feed")).agg(F.max("latest").alias("latest")))
    return (marks.join(per_feed, "feed", "left")
            .select("feed", "old_mark", F.greatest("old_mark", F.coalesce("latest", "old_mark")).alias("new_mark")))


def suppress_echo(history: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``is_echo``: the entry records a comment the sync bot itself added."""
    echo = F.coalesce(F.col("description").contains(f"Comments added by {settings.bot}"), F.lit(False))
    return dedup_history_rows(history.drop("content")).select("txn_id", "ticket_id", echo.alias("is_echo"))


OWNER_GIVEN_RE = r"Given to ([^ ]+) by"


def owner_of(description) -> F.Column:
    """New owner named by a `Given to X by Y` or `Taken by X` action."""
    d = tx.col(description)
    return (F.when(d.rlike(OWNER_GIVEN_RE), F.regexp_extract(d, OWNER_GIVEN_RE, 1))
            .when(d.contains("Taken by "), F.replace(d, F.lit("Taken by "), F.lit(""))))


def action_flags(description="description") -> list:
    d = tx.col(description)
    return [d.contains("Taken by").alias("taken"), d.contains("Given to").alias("given"),
            d.contains("resolved").alias("resolves"), d.contains("Correspondence").alias("correspondence"),
            d.contains("Ticket created").alias("ticket_created")]


def classify_actions(history: DataFrame) -> DataFrame:
    """Independent action flags and the new owner of each entry."""
    return dedup_history_rows(history.drop("content")).select("txn_id", "ticket_id", *action_flags(),
                                              owner_of("description").alias("owner"))


def comment_body(entries: DataFrame, settings: Settings = DEFAULT):
    """The comment text of an entry joined to its ticket's ``title``."""
    body = F.concat(
        F.lit("Date: "), tx.format_history_time("created"), F.lit(" UTC\nFrom: "),
        F.coalesce("creator", F.lit("")), F.lit("\nTicket ID: "), F.col("ticket_id").cast("string"),
        F.lit("\nSubject: "), F.coalesce("title", F.lit("")), F.lit("\nAction: "),
        F.coalesce("description", F.lit("")), F.lit("\n\n"), F.coalesce("content", F.lit("")))
    return tx.cap_length(body, settings.comment_limit)


def render_comments(history: DataFrame, tickets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Comment text of every entry whose ticket is known."""
    titles = tickets.select("ticket_id", tx.strip_subject_prefix("subject").alias("title"))
    entries = dedup_history_rows(history).join(titles, "ticket_id")
    return entries.select("txn_id", "ticket_id", comment_body(entries, settings).alias("body"))


def render_descriptions(tickets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The five-line description of the issue made for each ticket."""
    given = F.col("requestors").isNotNull() & (F.col("requestors") != "")
    login = tx.local_part(F.trim(F.substring_index("requestors", ",", 1)))
    name = F.when(given, tx.display_name(login)).otherwise(F.lit(""))
    tid = F.col("ticket_id").cast("string")
    description = F.concat(
        F.lit("Ticket ID: "), tid, F.lit("\n" + settings.ticket_url_prefix), tid,
        F.lit("\nSubject: "), F.coalesce(tx.strip_subject_prefix("subject"), F.lit("")),
        F.lit("\nRequester: "), name, F.lit("\nCreated Date: "), tx.format_ticket_time("created"))
    return tickets.select("ticket_id", description.alias("description"))


def extract_comment_headers(comments: DataFrame) -> DataFrame:
    """Entry time, author, ticket and action recovered from comment text."""
    date = tx.first_line_value("body", "Date: ")
    author = tx.first_line_value("body", "From: ")
    return comments.select(
        "comment_id", "issue_key",
        F.try_to_timestamp(date, F.lit("yyyy-MM-dd HH:mm:ss 'UTC'")).alias("entry_time"),
        author.alias("author"), tx.local_part(author).alias("author_local"),
        tx.digits_or_null(tx.first_line_value("body", "Ticket ID: ")).alias("ticket_id"),
        tx.first_line_value("body", "Action: ").alias("action"))


def description_links(issues: DataFrame) -> DataFrame:
    """(issue_key, ticket_id) of each issue's description marker."""
    return (issues.select("issue_key", tx.marker_ticket("description").alias("ticket_id"))
            .where(F.col("ticket_id").isNotNull()))


def dedup_comments(entries: DataFrame, issues: DataFrame, comments: DataFrame) -> DataFrame:
    """(txn_id, issue_key) of entries not yet carried by the issue that
    their ticket's description marker names.

    An entry is already carried when a comment of that issue has the same
    entry time and the same author local part (whole text, case-sensitive).
    """
    targets = entries.join(description_links(issues), "ticket_id")
    stored = (extract_comment_headers(comments)
              .where(F.col("entry_time").isNotNull() & F.col("author_local").isNotNull())
              .select("issue_key", F.col("entry_time").alias("created"),
                      F.col("author_local").alias("_local")).distinct())
    keyed = targets.withColumn("_local", tx.local_part("creator"))
    return keyed.join(stored, ["issue_key", "created", "_local"], "left_anti").drop("_local")


def join_ticket_history(changed: DataFrame, history: DataFrame) -> DataFrame:
    """History entries of the changed tickets, with the ticket's subject and
    last update."""
    entries = dedup_history_rows(history.join(changed.select("ticket_id"), "ticket_id", "left_semi"))
    return entries.join(changed.select("ticket_id", "subject", "last_updated"), "ticket_id").select(
        "ticket_id", "txn_id", "created", "creator", "description", "content", "subject", "last_updated")


