"""Jobs over the issue tracker: linkage, identity, lifecycle and replies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.functions import text as tx
from deskline.functions.time import UTC, ts_lit
from deskline.operators import history as hist
from deskline.operators import correlate, identity, lifecycle, linkage, replies
from deskline.operators.common import in_scope, linked_tickets
from deskline.operators.normalize import ticket_subjects
from deskline.settings import DEFAULT
from deskline.sources import feed
from deskline.sources.tables import Tables

# Time the triage runs at; issues created before the start of the day
# ``stale_days`` earlier are stale.
TRIAGE_AS_OF = dt.datetime(2024, 2, 15, 12, 0, 0, tzinfo=UTC)


def _new_entries(t: Tables) -> DataFrame:
    return hist.new_history_entries(t.ticket_history.drop("content"), hist.read_mark(t.feed_marks, DEFAULT.feed))


# --- linkage ---------------------------------------------------------------

def recover_ticket_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket-to-issue links recovered from description and comment markers."""
    t = Tables(spark, tables_dir)
    return linkage.recover_ticket_links(t.issues, t.issue_comments)


def issue_id_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket id range covered by each synced issue."""
    t = Tables(spark, tables_dir)
    return linkage.issue_id_range(t.issues, t.issue_comments)


def match_summary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope issues whose summary holds every search word of a ticket title."""
    t = Tables(spark, tables_dir)
    return linkage.match_summary_text(ticket_subjects(t.raw_tickets, DEFAULT.feed), t.issues)


def match_ticket_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues naming a ticket in their description, for tickets with no title hit."""
    t = Tables(spark, tables_dir)
    return linkage.match_ticket_reference(ticket_subjects(t.raw_tickets, DEFAULT.feed), t.issues)


def band_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title matches whose widened id range holds the ticket."""
    t = Tables(spark, tables_dir)
    return linkage.band_candidates(ticket_subjects(t.raw_tickets, DEFAULT.feed), t.issues, t.issue_comments)


def first_matching_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one existing issue each ticket joins."""
    t = Tables(spark, tables_dir)
    cands = linkage.band_candidates(ticket_subjects(t.raw_tickets, DEFAULT.feed), t.issues, t.issue_comments)
    return linkage.first_matching_issue(cands, t.issues)


def unmatched_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support tickets that need a new issue."""
    t = Tables(spark, tables_dir)
    return linkage.unmatched_tickets(feed.latest_subjects(t.raw_tickets, DEFAULT.feed), t.issues, t.issue_comments)


def subject_match_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of ticket search-word sets connected by containment."""
    subjects = ticket_subjects(Tables(spark, tables_dir).raw_tickets, DEFAULT.feed)
    return linkage.subject_match_components(subjects.select(F.array_join("terms", " ").alias("term_key")))


# --- identity ----------------------------------------------------------------

def match_user_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket requester with its exact target user."""
    t = Tables(spark, tables_dir)
    return identity.match_user_exact(t.raw_tickets, t.directory_users)


def match_user_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each short history author with its target user."""
    t = Tables(spark, tables_dir)
    return identity.match_user_initial(t.ticket_history, t.directory_users, t.user_aliases)


def assign_reporter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporter of each support ticket's new issue."""
    t = Tables(spark, tables_dir)
    return identity.assign_reporter(feed.queue_tickets(t.raw_tickets, DEFAULT.feed), t.directory_users)


def assignment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignee changes recorded by history entries."""
    t = Tables(spark, tables_dir)
    entries = feed.dedup_history_rows(t.ticket_history.drop("content"))
    return identity.assignment_events(entries, t.directory_users, t.user_aliases)


def infer_assignee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignee of unassigned issues from who opened a follow-up ticket."""
    t = Tables(spark, tables_dir)
    return identity.infer_assignee(t.issues, t.issue_comments, t.ticket_history, t.directory_users,
                                   t.user_aliases)


def issue_watchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchers of each synced issue."""
    t = Tables(spark, tables_dir)
    return identity.issue_watchers(t.issues, t.issue_comments, t.raw_tickets, t.ticket_history,
                                   t.directory_users, t.user_aliases)


# --- lifecycle ---------------------------------------------------------------

def derive_custom_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Custom fields of each ticket's new issue."""
    return lifecycle.derive_custom_fields(feed.current_tickets(Tables(spark, tables_dir).raw_tickets))


def initial_security_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security level of each support ticket's new issue."""
    t = Tables(spark, tables_dir)
    rows = (t.raw_tickets.select(tx.ticket_number("id").alias("ticket_id"), "queue", "subject")
            .where(F.col("ticket_id").isNotNull()))
    ids = rows.where(F.col("queue") == DEFAULT.feed).select("ticket_id").distinct()
    return lifecycle.initial_security_level(ids, rows, t.ticket_history)


def restore_security_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public issues that go back to confidential."""
    t = Tables(spark, tables_dir)
    return lifecycle.restore_security_level(t.issues, t.issue_comments)


def add_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues flagged for a reply because of new correspondence."""
    t = Tables(spark, tables_dir)
    return lifecycle.add_labels(t.issues, linked_tickets(t.issues, t.issue_comments), _new_entries(t))


def resolve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues to resolve, with transition and resolution."""
    t = Tables(spark, tables_dir)
    return lifecycle.resolve_requests(t.issues, linked_tickets(t.issues, t.issue_comments), _new_entries(t),
                                      t.workflow_transitions, t.resolutions)


def reopen_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues to reopen, with the transition."""
    t = Tables(spark, tables_dir)
    return lifecycle.reopen_requests(t.issues, linked_tickets(t.issues, t.issue_comments), _new_entries(t),
                                     t.workflow_transitions)


def filter_stale_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open in-scope issues past the stale age."""
    stale = lifecycle.filter_stale_issues(Tables(spark, tables_dir).issues, TRIAGE_AS_OF)
    return stale.select("issue_key", "created", "assignee")


def issue_acted_upon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stale issue shows human action."""
    t = Tables(spark, tables_dir)
    return lifecycle.issue_acted_upon(lifecycle.filter_stale_issues(t.issues, TRIAGE_AS_OF), t.issue_comments)


# --- replies -----------------------------------------------------------------

def scan_issue_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope issues with each of their comments."""
    t = Tables(spark, tables_dir)
    comments = t.issue_comments.select("issue_key", "comment_id", F.col("created").alias("comment_created"), "body")
    return (in_scope(t.issues, DEFAULT).select("issue_key", "status", "summary")
            .join(comments, "issue_key", "left"))


def flagged_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues flagged for a reply, with their origin ticket."""
    return replies.flagged_issues(Tables(spark, tables_dir).issues)


def filter_public_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope issues without a security level."""
    return replies.public_issues(Tables(spark, tables_dir).issues).select(
        "issue_key", "summary", "status", "created", "updated")


def issue_requestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-domain addresses that wrote on each issue."""
    return replies.issue_requestors(Tables(spark, tables_dir).issue_comments)


def issue_notified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses already answered on each issue."""
    return replies.issue_notified(Tables(spark, tables_dir).issue_comments)


def pending_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requesters of flagged issues not yet answered."""
    t = Tables(spark, tables_dir)
    return replies.pending_recipients(replies.flagged_with_origin(t.issues), t.issue_comments)


def match_related_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related public issues of each flagged issue."""
    t = Tables(spark, tables_dir)
    return replies.match_related_issues(replies.flagged(t.issues), t.issues, t.issue_comments)


def top_related_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently updated related issues of each flagged issue."""
    t = Tables(spark, tables_dir)
    related = replies.match_related_issues(replies.flagged(t.issues), t.issues, t.issue_comments, latest=DEFAULT.top_k)
    return replies.top_related_issues(related, t.issues)


def top_recent_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest other public issues of each flagged issue."""
    t = Tables(spark, tables_dir)
    return replies.top_recent_issues(replies.flagged(t.issues), t.issues)


def result_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printable list of the newest other public issues per flagged issue."""
    t = Tables(spark, tables_dir)
    targets = replies.flagged(t.issues)
    recent = replies.top_recent_issues(targets, t.issues)
    return replies.result_digest(targets, recent, "recent_key")


def render_search_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related and recent searches of each flagged issue."""
    return replies.search_links(replies.flagged(Tables(spark, tables_dir).issues))


def render_notified_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ledger comment per flagged issue with pending requesters."""
    t = Tables(spark, tables_dir)
    return replies.render_notified_markers(
        replies.pending_recipients(replies.flagged_with_origin(t.issues), t.issue_comments))


def clear_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed flagged issues with the trigger labels removed."""
    return replies.clear_labels(Tables(spark, tables_dir).issues)


def correlate_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every changed support ticket linked, in feed order, to an existing or
    a new issue."""
    t = Tables(spark, tables_dir)
    mark = hist.read_mark(t.feed_marks, DEFAULT.feed)
    changed = feed.queue_tickets(t.raw_tickets, DEFAULT.feed).where(F.col("last_updated") > ts_lit(mark))
    scope = in_scope(t.issues, DEFAULT)
    ranges = linkage.issue_id_range(t.issues, t.issue_comments)
    links = linkage.recover_ticket_links(t.issues, t.issue_comments)
    tickets = correlate.mark_posting(changed.select("ticket_id", "subject", "last_updated"), t.ticket_history, mark)
    return correlate.correlate_tickets(tickets, scope, ranges, links, known=t.issues)
