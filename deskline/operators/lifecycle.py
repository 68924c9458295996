"""Issue lifecycle: creation fields, security level, labels, workflow
requests, stale-issue triage and the fold of changes into issue state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.functions import text as tx
from deskline.functions.time import start_of_day, ts_lit
from deskline.operators.common import in_scope
from deskline.settings import DEFAULT, Settings


def derive_custom_fields(tickets: DataFrame, settings: Settings = DEFAULT,
                         extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Custom fields of a ticket's new issue: origin ticket and source queue,
    plus any ``extra`` fields, each a column expression over the ticket row
    (a literal for a constant)."""
    pairs = [F.lit(settings.origin_field), F.col("ticket_id").cast("string"),
             F.lit(settings.queue_field), F.col("queue")]
    for name, value in (extra or {}).items():
        pairs += [F.lit(name), value.cast("string")]
    return tickets.select("ticket_id", F.create_map(*pairs).alias("custom_fields"))


def initial_security_level(ticket_ids: DataFrame, subjects: DataFrame, history: DataFrame,
                           settings: Settings = DEFAULT) -> DataFrame:
    """Level of each ticket's new issue: the keyword level while the ticket's
    subject or history mentions the keyword (case-sensitive substring),
    else ``security_target``.

    History is reduced to one flag per ticket before it meets the tickets.
    """
    kw = settings.security_keyword
    named = F.coalesce(F.col("description").contains(kw), F.lit(False)) | \
        F.coalesce(F.col("creator").contains(kw), F.lit(False)) | \
        F.coalesce(F.col("content").contains(kw), F.lit(False))
    in_history = history.where(named).select("ticket_id").distinct()
    in_subject = subjects.where(F.col("subject").contains(kw)).select("ticket_id").distinct()
    mentioned = in_history.unionByName(in_subject).distinct().withColumn("_m", F.lit(True))
    level = F.when(F.col("_m"), F.lit(kw)).otherwise(F.lit(settings.security_target).cast("string"))
    return ticket_ids.join(mentioned, "ticket_id", "left").select("ticket_id", level.alias("security_level"))


def restore_security_level(issues: DataFrame, comments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Public issues with a comment naming the keyword within the part of
    the comment that is posted (the first ``comment_limit`` characters)."""
    kw = settings.security_keyword
    naming = comments.where(F.substring("body", 1, settings.comment_limit).contains(kw)).select("issue_key")
    return (issues.where(F.col("security_level").isNull()).join(naming, "issue_key", "left_semi")
            .select("issue_key", F.lit(kw).alias("security_level")))


def add_labels(issues: DataFrame, links: DataFrame, entries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Issues whose linked tickets got new correspondence or were created
    since the mark, with the new-comment label added to their labels."""
    talk = entries.where(F.col("description").contains("Correspondence") |
                         F.col("description").contains("Ticket created")).select("ticket_id").distinct()
    touched = links.join(talk, "ticket_id").select("issue_key").distinct()
    labels = F.array_sort(F.array_union(F.coalesce("labels", F.array().cast("array<string>")),
                                        F.array(F.lit(settings.new_comment_label))))
    return issues.join(touched, "issue_key", "left_semi").select("issue_key", labels.alias("labels"))


def first_transitions(transitions: DataFrame, name_part: str) -> DataFrame:
    """Per from_status, the first transition by position whose name contains
    ``name_part``: (from_status, transition_id, to_status)."""
    return (transitions.where(F.col("name").contains(name_part)).groupBy("from_status")
            .agg(F.min_by(F.struct(F.col("id").alias("transition_id"), "to_status"), F.struct("position", "id")).alias("t"))
            .select("from_status", "t.*"))


def first_resolution(resolutions: DataFrame, name_part: str) -> DataFrame:
    """The first resolution by position whose name contains ``name_part``,
    as a frame of at most one row keyed by ``_want``."""
    return (resolutions.where(F.col("name").contains(name_part))
            .agg(F.min_by(F.struct(F.col("id").alias("resolution_id"), F.col("name").alias("resolution")),
                          "position").alias("r"))
            .where(F.col("r").isNotNull())
            .select(F.lit(name_part).alias("_want"), "r.*"))


def resolution_choice(resolutions: DataFrame, name_part: str) -> tuple[str, str] | None:
    """(id, name) of the first resolution by position whose name contains
    ``name_part``, or None.  Resolutions are a fixed dimension, so this is
    one small read; using the values as literals keeps the jobs free of a
    join against a single row."""
    row = first_resolution(resolutions, name_part).first()
    return None if row is None else (row["resolution_id"], row["resolution"])


def workflow_requests(issues: DataFrame, links: DataFrame, entries: DataFrame, marker: str,
                      transitions: DataFrame, transition_name: str) -> DataFrame:
    """Issues with a linked ticket's new entry whose action contains
    ``marker``, with the issue status's first ``transition_name``
    transition; issues with no such transition give no row."""
    asked = entries.where(F.col("description").contains(marker)).select("ticket_id").distinct()
    touched = links.join(asked, "ticket_id").select("issue_key").distinct()
    ways = first_transitions(transitions, transition_name)
    return (issues.join(touched, "issue_key", "left_semi")
            .join(ways, F.col("status") == F.col("from_status"))
            .select("issue_key", "transition_id", "to_status"))


def resolve_requests(issues: DataFrame, links: DataFrame, entries: DataFrame, transitions: DataFrame,
                     resolutions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Issues to resolve because a linked ticket's new history says
    `resolved`, with the transition and resolution to use."""
    asked = workflow_requests(issues, links, entries, "resolved", transitions, settings.resolve_transition)
    chosen = resolution_choice(resolutions, settings.resolve_resolution)
    if chosen is None:
        asked, chosen = asked.where(F.lit(False)), (None, None)
    return asked.select("issue_key", "transition_id", "to_status",
                        F.lit(chosen[0]).cast("string").alias("resolution_id"),
                        F.lit(chosen[1]).cast("string").alias("resolution"))


def reopen_requests(issues: DataFrame, links: DataFrame, entries: DataFrame, transitions: DataFrame,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Issues to reopen because a linked ticket's new history moves it away
    from resolved."""
    return workflow_requests(issues, links, entries, "Status changed from 'resolved'", transitions,
                             settings.reopen_transition)


def stale_cutoff(as_of: dt.datetime, days: int) -> dt.datetime:
    """Start of ``as_of``'s day, ``days`` days back."""
    return start_of_day(as_of) - dt.timedelta(days=days)


def filter_stale_issues(issues: DataFrame, as_of: dt.datetime, settings: Settings = DEFAULT) -> DataFrame:
    """Open in-scope issues created at or before the stale cutoff."""
    cutoff = stale_cutoff(as_of, settings.stale_days)
    return in_scope(issues, settings).where((F.col("status") == "Open") & (F.col("created") <= ts_lit(cutoff)))


def issue_acted_upon(stale: DataFrame, comments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``acted`` per stale issue: it has a comment, and it is assigned or a
    comment not written by the bot records human action.  A `Ticket created
    by` action counts only for a ticket other than the issue's origin."""
    origin = F.col("custom_fields").getItem(settings.origin_field)
    keys = stale.select("issue_key", "assignee", origin.alias("_origin"))
    action = tx.first_line_value("body", "Action: ")
    tid = F.when(F.col("body").rlike(r"Ticket ID: ([^\n]*?)\r?\n"),
                 F.regexp_extract("body", r"Ticket ID: ([^\n]*?)\r?\n", 1))
    human = (~F.col("body").contains(f"From: {settings.bot}\n")) & (
        F.coalesce(action.contains("Correspondence added") | action.contains("Status changed") |
                   action.contains("Taken by"), F.lit(False)) |
        (F.coalesce(action.contains("Ticket created by"), F.lit(False)) & ~tid.eqNullSafe(F.col("_origin"))))
    per_issue = (comments.join(keys, "issue_key")
                 .groupBy("issue_key").agg(F.bool_or(human).alias("_human")))
    acted = F.coalesce(F.col("_human").isNotNull() & (F.col("assignee").isNotNull() | F.col("_human")),
                       F.lit(False))
    return keys.join(per_issue, "issue_key", "left").select("issue_key", acted.alias("acted"))


def triage_stale_issues(stale: DataFrame, comments: DataFrame, transitions: DataFrame,
                        resolutions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Resolve every stale issue: `Fixed` when acted upon, else dropped, each
    with its message.  An issue with no resolve transition or resolution
    gives no row."""
    acted = issue_acted_upon(stale, comments, settings)
    ways = first_transitions(transitions, settings.resolve_transition)
    choices = first_resolution(resolutions, settings.acted_resolution).unionByName(
        first_resolution(resolutions, settings.dropped_resolution)).distinct()
    want = F.when(F.col("acted"), F.lit(settings.acted_resolution)).otherwise(F.lit(settings.dropped_resolution))
    message = F.when(F.col("acted"), F.lit(settings.acted_message())).otherwise(F.lit(settings.dropped_message()))
    return (stale.select("issue_key", "status").join(acted, "issue_key")
            .join(ways, F.col("status") == F.col("from_status"))
            .withColumn("_want", want).join(choices, "_want")
            .select("issue_key", "acted", "transition_id", "to_status", "resolution", message.alias("comment")))


def apply_triage(issues: DataFrame, outcomes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The issue snapshot with triage outcomes applied; other issues keep
    every value."""
    o = outcomes.select("issue_key", F.col("to_status").alias("_status"),
                        F.col("resolution").alias("_resolution"), F.lit(True).alias("_hit"))
    joined = issues.join(o, "issue_key", "left")
    hit = F.coalesce("_hit", F.lit(False))
    return joined.select(
        *[F.when(hit, F.col("_status")).otherwise(F.col("status")).alias("status") if c == "status" else
          F.when(hit, F.col("_resolution")).otherwise(F.col("resolution")).alias("resolution") if c == "resolution"
          else F.when(hit, ts_lit(as_of)).otherwise(F.col("updated")).alias("updated") if c == "updated"
          else F.col(c) for c in issues.columns])
