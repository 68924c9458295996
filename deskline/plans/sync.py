"""The sync job: changed tickets and new history since the mark become new
issues, links, comments and issue updates, committed as one batch, and the
mark advances last.  Also the smaller jobs that write one of those outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.functions import text as tx
from deskline.functions.time import EPOCH, ts_lit
from deskline.operators import fold, identity, lifecycle
from deskline.operators import history as hist
from deskline.operators.common import in_scope
from deskline.operators.correlate import correlate_tickets, mark_posting
from deskline.operators.fold import not_in_headers, not_yet_posted
from deskline.operators.history import comment_body, description_links, not_system, render_descriptions
from deskline.operators.linkage import ranges_named
from deskline.plans.state import DeskState, fresh_store
from deskline.session import stored
from deskline.settings import DEFAULT, Settings
from deskline.sources import feed
from deskline.sources.store import latest_version
from deskline.sources.tables import SCHEMAS


def new_issue_rows(opened: DataFrame, raw_tickets: DataFrame, history: DataFrame, users: DataFrame,
                   settings: Settings = DEFAULT) -> DataFrame:
    """Full issue rows for tickets that open an issue: summary, description,
    reporter, custom fields, initial security level and the new-issue label;
    created and updated are the ticket's last update."""
    title = tx.strip_subject_prefix("subject")
    key = (F.col("issue_key") if "issue_key" in opened.columns
           else F.concat(F.lit(settings.project + "-"), F.col("ticket_id").cast("string")))
    base = opened.select(
        "ticket_id", key.alias("issue_key"),
        F.lit(settings.project).alias("project"), F.lit(settings.component).alias("component"),
        F.lit(settings.issue_type).alias("issue_type"), tx.issue_summary(title, "ticket_id").alias("summary"),
        F.lit("Open").alias("status"), F.lit(None).cast("string").alias("resolution"),
        F.lit(None).cast("string").alias("assignee"),
        F.array(F.lit(settings.new_issue_label)).alias("labels"),
        F.col("last_updated").alias("created"), F.col("last_updated").alias("updated"))
    rows = (raw_tickets.select(tx.ticket_number("id").alias("ticket_id"), "subject")
            .join(opened.select("ticket_id"), "ticket_id", "left_semi"))
    history = history.join(opened.select("ticket_id"), "ticket_id", "left_semi")
    security = lifecycle.initial_security_level(opened.select("ticket_id"), rows, history, settings)
    return (base.join(render_descriptions(opened, settings), "ticket_id")
            .join(identity.assign_reporter(opened, users, settings), "ticket_id", "left")
            .join(security, "ticket_id", "left")
            .join(lifecycle.derive_custom_fields(opened, settings), "ticket_id")
            .select(*SCHEMAS["issues"].names))


def _posted_comments(fresh: DataFrame, settings: Settings) -> DataFrame:
    """Comment rows for fresh entries that are not the bot's own echo; the
    id is a hash of (issue, entry), so a retried batch writes the same ids."""
    echo = F.coalesce(F.col("description").contains(f"Comments added by {settings.bot}"), F.lit(False))
    posted = fresh.where(~echo)
    return posted.select(
        "txn_id", F.xxhash64("issue_key", "txn_id").alias("comment_id"), "issue_key", "created",
        comment_body(posted, settings).alias("body"))


def unique_new_keys(linked: DataFrame, issues: DataFrame, batch: int) -> DataFrame:
    """Rename new issue keys that an existing issue already uses.

    A new issue is keyed ``<project>-<ticket id>``; a hand-made issue may
    hold that key already.  Such a key gets the suffix ``-<batch>``, the
    same on a retry of the batch, in every link that points to it.
    """
    new_keys = linked.where("is_new").select("issue_key").distinct()
    taken = (new_keys.join(issues.select("issue_key"), "issue_key", "left_semi")
             .select("issue_key", F.lit(True).alias("_taken")))
    renamed = F.when(F.col("_taken"), F.concat("issue_key", F.lit(f"-{batch}"))).otherwise(F.col("issue_key"))
    return linked.join(taken, "issue_key", "left").select("ticket_id", renamed.alias("issue_key"), "is_new")


def open_issues(state: DeskState, changed: DataFrame, history: DataFrame, issues: DataFrame, links: DataFrame,
                headers: DataFrame, rows: DataFrame, mark: dt.datetime, batch: int,
                settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Link the ``changed`` tickets, whose entries ``history`` holds, to issues in feed order and make the issues
    that are missing.  ``headers`` are those of all comments.

    Returns the links, the tickets that open an issue, and the new issues' full rows.
    """
    tickets = mark_posting(changed.select("ticket_id", "subject", "last_updated"), history, mark, settings)
    linked = correlate_tickets(tickets, in_scope(issues, settings), ranges_named(issues, headers), links,
                               settings, known=issues)
    linked = stored(unique_new_keys(linked, issues, batch), "linked")
    opened = stored(changed.join(linked.where("is_new").select("ticket_id", "issue_key"), "ticket_id"), "opened")
    created = stored(new_issue_rows(opened, rows, history, state.tables.directory_users, settings), "created")
    return linked, opened, created


def sync_new_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rows of the issues that one sync run opens."""
    state = DeskState(spark, tables_dir, fresh_store(spark, "new-issues"))
    rows, mark = state.tables.raw_tickets, state.mark(DEFAULT.feed)
    changed = stored(feed.queue_tickets(rows, DEFAULT.feed).where(F.col("last_updated") > ts_lit(mark)), "changed")
    history = state.tables.ticket_history.join(changed, "ticket_id", "left_semi")
    issues, headers = state.issues(), state.comment_headers()
    return open_issues(state, changed, history, issues, state.links(issues, headers), headers, rows, mark,
                       state.store.next_batch())[2]


def run_sync(state: DeskState, settings: Settings = DEFAULT, mark: dt.datetime | None = None,
             as_of: dt.datetime | None = None, lookback_days: int | None = None, job: str = "sync",
             feed_rows: DataFrame | None = None, marks_table: str = "marks") -> int:
    """One sync run; returns the committed batch id.

    ``mark`` overrides the stored mark (a replay passes the epoch);
    ``as_of`` and ``lookback_days`` bound the feed scan.  ``feed_rows``
    replaces the whole polled feed with some of its rows (one micro-batch of
    a stream), and ``marks_table`` names where the run's next mark goes.
    Tickets already linked keep their issue and entries already posted are
    skipped, so a rerun or replay adds only what is missing.
    """
    t, store = state.tables, state.store
    batch = store.next_batch()
    old_mark = state.mark(settings.feed) if mark is None else mark
    rows = t.raw_tickets if feed_rows is None else feed_rows
    changed = feed.queue_tickets(rows, settings.feed).where(F.col("last_updated") > ts_lit(old_mark))
    if as_of is not None and lookback_days is not None:
        changed = feed.scan_ticket_feed(changed, settings.feed, as_of, lookback_days)
    changed = stored(changed, "changed", state.spark)  # a stream's rows come with a session of their own

    issues = stored(state.issues(), "issues")
    headers = state.comment_headers()
    links = stored(state.links(issues, headers), "links")
    # The history of the changed tickets is picked out once; everything below reads only that.
    history = stored(feed.dedup_history_rows(t.ticket_history.join(changed.select("ticket_id"), "ticket_id", "left_semi")),
                     "history")
    linked, opened, created = open_issues(state, changed, history, issues, links, headers, rows, old_mark, batch, settings)

    entries = history.where((F.col("created") > ts_lit(old_mark)) & not_system(settings))
    latest = entries.agg(F.max(F.unix_micros("created")).alias("m")).first()["m"]
    new_mark = max(old_mark, EPOCH + dt.timedelta(microseconds=latest)) if latest is not None else old_mark
    # Texts are joined to the entries that are left at the end, so they are shuffled once.
    texts = entries.select(F.col("txn_id").alias("_id"), "description", "content")
    placed = fold.issue_entries(entries.drop("description", "content"), linked, changed)
    # Entries this store already posted are skipped by id as well, which also
    # covers entries whose header key cannot be recovered (no author).
    done = state.stored("posted").select("txn_id", "issue_key")
    fresh = fold.first_ticket_only(not_in_headers(placed, headers).join(done, ["txn_id", "issue_key"], "left_anti"))
    fresh = stored(fresh.join(texts, F.col("txn_id").eqNullSafe(F.col("_id"))).drop("_id"), "fresh")
    posted = _posted_comments(fresh, settings)

    current = issues.unionByName(created)
    touched = fresh.select("issue_key").unionByName(created.select("issue_key")).distinct()
    affected = stored(current.join(touched, "issue_key", "left_semi"), "affected")
    changes = stored(fold.issue_changes(fresh, affected, t.directory_users, t.user_aliases, t.workflow_transitions,
                                        t.resolutions, settings), "changes")
    folded = fold.fold_issue_state(affected, fresh, changes, settings)

    watchers = _watchers(created, opened, fresh, t, settings)
    new_links = linked.select("ticket_id", "issue_key").join(links, ["ticket_id", "issue_key"], "left_anti")

    store.write("issues", batch, folded)
    store.write("comments", batch, posted.drop("txn_id").unionByName(fold.transition_comments(changes, fresh)))
    store.write("posted", batch, posted.select("txn_id", "issue_key", "comment_id"))
    store.write("links", batch, new_links)
    store.write("watchers", batch, watchers)
    store.write(marks_table, batch,
                state.spark.createDataFrame([(settings.feed, new_mark)], "feed string, mark timestamp"))
    store.commit(batch, job)
    state.compact(settings.compact_after)
    return batch


def _watchers(created: DataFrame, opened: DataFrame, fresh: DataFrame, t, settings: Settings) -> DataFrame:
    """Default watchers and matched requesters of new issues, and matched
    authors of fresh entries."""
    defaults = created.select("issue_key", F.explode(F.array(*[F.lit(w) for w in settings.default_watchers]))
                              .alias("name"))
    logins = opened.select("issue_key", tx.first_requester("requestors").alias("requester"))
    req = identity.match_exact(logins, t.directory_users, "requester", settings).where(F.col("user_id").isNotNull())
    requesters = logins.join(req, "requester").select("issue_key", F.col("user_name").alias("name"))
    authors = fresh.where(F.col("creator").isNotNull()).select("issue_key", "creator").distinct()
    matched = identity.match_short(authors, t.directory_users, t.user_aliases, "creator", 1, settings)
    commenters = (authors.join(matched.where(F.col("user_id").isNotNull()), "creator")
                  .select("issue_key", F.col("user_name").alias("name")))
    return defaults.unionByName(requesters).unionByName(commenters).distinct()


def sync_report(state: DeskState, batch: int) -> DataFrame:
    """Rows written by ``batch``, per output table."""
    parts = []
    for table in ("issues", "comments", "links", "watchers", "marks"):
        rows = state.stored(table).where(F.col("batch_id") == batch)
        parts.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"),
                                                                         F.lit(batch).cast("long").alias("batch_id"),
                                                                         "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sync once into a new store; report the rows it wrote."""
    state = DeskState(spark, tables_dir, fresh_store(spark, "sync"))
    return sync_report(state, run_sync(state))


def replay_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync once, then replay with the mark cleared: the replay adds only
    what the first run left out (tickets and entries from before the mark)."""
    state = DeskState(spark, tables_dir, fresh_store(spark, "replay"), fixed_tables=True)
    run_sync(state)
    return sync_report(state, run_sync(state, mark=EPOCH, job="replay"))


def create_missing(state: DeskState, settings: Settings = DEFAULT) -> int:
    """Append an issue and a link for every feed ticket that no issue
    description or comment names on a `Ticket ID:` line."""
    t, store = state.tables, state.store
    batch = store.next_batch()
    named = (state.issues().select(F.explode(tx.reference_lines("description")).alias("_id"))
             .unionByName(state.comments().select(F.explode(tx.reference_lines("body")).alias("_id")))
             .distinct())
    tickets = feed.queue_tickets(t.raw_tickets, settings.feed)
    opened = (tickets.join(named, tickets["ticket_id"].cast("string") == named["_id"], "left_anti")
              .checkpoint(eager=True))
    created = new_issue_rows(opened, t.raw_tickets, t.ticket_history, t.directory_users, settings)
    # A hand-made issue may hold the key already; it must not be replaced.
    taken = state.issues().select("issue_key", F.lit(True).alias("_taken"))
    free = F.when(F.col("_taken"), F.concat("issue_key", F.lit(f"-{batch}"))).otherwise(F.col("issue_key"))
    created = (created.join(taken, "issue_key", "left").withColumn("issue_key", free)
               .select(created.columns).checkpoint(eager=True))
    store.write("issues", batch, created)
    store.write("links", batch, created.select(
        F.col("custom_fields").getItem(settings.origin_field).cast("bigint").alias("ticket_id"), "issue_key"))
    store.commit(batch, "create_missing_issues")
    return batch


def create_missing_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New issues for support tickets that no issue references yet, under the keys they ask for."""
    state = DeskState(spark, tables_dir, fresh_store(spark, "create"))
    batch = create_missing(state)
    origin = F.col("custom_fields").getItem(DEFAULT.origin_field)
    return state.stored("issues").where(F.col("batch_id") == batch).select(
        F.concat_ws("-", "project", origin).alias("issue_key"), "project", "component", "issue_type", "status", "summary",
        F.col("custom_fields").getItem(DEFAULT.origin_field).alias("origin_ticket"), "created", "labels")


def post_comments(state: DeskState, settings: Settings = DEFAULT) -> int:
    """Append the rendered comments of new, non-echo entries not yet posted
    on the issues whose description names their ticket."""
    t, store = state.tables, state.store
    batch = store.next_batch()
    mark = state.mark(settings.feed)
    entries = feed.dedup_history_rows(t.ticket_history.where((F.col("created") > ts_lit(mark)) & not_system(settings)))
    titles = (t.raw_tickets.select(tx.ticket_number("id").alias("ticket_id"), "subject",
                                   tx.parse_ticket_time("last_updated").alias("last_updated"))
              .where(F.col("ticket_id").isNotNull() & F.col("last_updated").isNotNull()))
    titles = feed.latest_per_ticket(titles, ["ticket_id", "subject", "last_updated"]).select(
        "ticket_id", tx.strip_subject_prefix("subject").alias("title"))
    placed = entries.join(description_links(state.issues()), "ticket_id").join(titles, "ticket_id", "left")
    done = state.stored("posted").select("txn_id", "issue_key")
    fresh = not_yet_posted(placed, state.comments()).join(done, ["txn_id", "issue_key"], "left_anti")
    posted = _posted_comments(fresh, settings)
    store.write("comments", batch, posted.drop("txn_id"))
    store.write("posted", batch, posted.select("txn_id", "issue_key", "comment_id"))
    store.commit(batch, "sink_comments")
    return batch


def sink_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments the sync appends, as written: (txn_id, issue_key, body)."""
    state = DeskState(spark, tables_dir, fresh_store(spark, "comments"))
    batch = post_comments(state)
    written = state.stored("comments").where(F.col("batch_id") == batch)
    return (state.stored("posted").where(F.col("batch_id") == batch)
            .join(written, ["issue_key", "comment_id"]).select("txn_id", "issue_key", "body"))


def fold_issue_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue state after replaying the changes of new history in order."""
    from deskline.operators.linkage import recover_ticket_links

    state = DeskState(spark, tables_dir, fresh_store(spark, "fold"))
    t = state.tables
    mark = state.mark(DEFAULT.feed)
    entries = feed.dedup_history_rows(t.ticket_history.where((F.col("created") > ts_lit(mark)) & not_system()))
    links = recover_ticket_links(t.issues, t.issue_comments).join(t.issues.select("issue_key"), "issue_key")
    tickets = feed.current_tickets(t.raw_tickets)
    placed = fold.first_ticket_only(not_yet_posted(fold.issue_entries(entries, links, tickets), t.issue_comments))
    changes = fold.issue_changes(placed, t.issues, t.directory_users, t.user_aliases, t.workflow_transitions,
                                 t.resolutions)
    return fold.fold_issue_state(t.issues, placed, changes).select(
        "issue_key", "status", "resolution", "assignee", "security_level", "labels", "updated")


def ingest(state: DeskState) -> int:
    """Write the typed ticket table and the quarantine of bad feed rows."""
    tickets, quarantine = feed.ingest_ticket_feed(state.tables.raw_tickets)
    batch = state.store.next_batch()
    state.store.write("tickets", batch, tickets)
    state.store.write("quarantine", batch, quarantine)
    state.store.commit(batch, "ingest_ticket_feed")
    return batch


def ingest_ticket_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ticket table, as written next to its quarantine."""
    state = DeskState(spark, tables_dir, fresh_store(spark, "ingest"))
    batch = ingest(state)
    return state.stored("tickets").where(F.col("batch_id") == batch).drop("batch_id")


def triage(state: DeskState, as_of: dt.datetime, settings: Settings = DEFAULT) -> DataFrame:
    """Resolve stale issues: write their new versions and one comment each;
    returns what was decided for each issue."""
    t, store = state.tables, state.store
    batch = store.next_batch()
    issues = state.issues().checkpoint(eager=True)
    stale = lifecycle.filter_stale_issues(issues, as_of, settings)
    outcomes = lifecycle.triage_stale_issues(stale, state.comments(), t.workflow_transitions, t.resolutions,
                                             settings).checkpoint(eager=True)
    changed = lifecycle.apply_triage(issues.join(outcomes.select("issue_key"), "issue_key", "left_semi"),
                                     outcomes, as_of)
    notes = outcomes.select(F.xxhash64(F.lit("triage"), "issue_key", F.lit(batch)).alias("comment_id"), "issue_key",
                            ts_lit(as_of).alias("created"), F.col("comment").alias("body"))
    store.write("issues", batch, changed)
    store.write("comments", batch, notes)
    store.commit(batch, "triage")
    return outcomes


def triage_stale_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve every stale issue; its resolution, transition and message."""
    from deskline.plans.issue_jobs import TRIAGE_AS_OF

    return triage(DeskState(spark, tables_dir, fresh_store(spark, "triage")), TRIAGE_AS_OF)


def advance_marks(state: DeskState) -> DataFrame:
    """Store the next mark of every feed; returns the old and new marks."""
    t, store = state.tables, state.store
    queues = (t.raw_tickets.select(tx.ticket_number("id").alias("ticket_id"), "queue")
              .where(F.col("ticket_id").isNotNull()))
    base = t.feed_marks.select("feed", "mark", F.lit(0).cast("long").alias("batch_id"))
    current = latest_version(base.unionByName(state.stored("marks")), ["feed"])
    marks = hist.high_water_mark(current, t.ticket_history, queues).checkpoint(eager=True)
    batch = store.next_batch()
    store.write("marks", batch, marks.select("feed", F.col("new_mark").alias("mark")))
    store.commit(batch, "high_water_mark")
    return marks


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next mark of every feed, as stored."""
    return advance_marks(DeskState(spark, tables_dir, fresh_store(spark, "marks")))


def apply_triage_to_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue snapshot after triage, read back from the new version."""
    from deskline.plans.issue_jobs import TRIAGE_AS_OF

    state = DeskState(spark, tables_dir, fresh_store(spark, "triage"))
    triage(state, TRIAGE_AS_OF)
    return state.issues().select("issue_key", "status", "resolution", "updated")

