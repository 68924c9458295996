"""Jobs that look after the tracker between sync runs: statuses that drifted from their tickets, issues that are one
conversation or several, and response times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.functions import text as tx
from deskline.operators import workflow
from deskline.operators.common import gap_islands
from deskline.operators.lifecycle import first_transitions
from deskline.plans.state import DeskState, fresh_store
from deskline.settings import DEFAULT, Settings
from deskline.sources.tables import Tables


WHOLE_LINE = r"(?:^|\n)Ticket ID: ([0-9]{1,18})\r?\n"


def whole_line_ticket(text: str) -> F.Column:
    """The number in the first whole line `Ticket ID: <number>` of a text, or null."""
    return F.when(F.col(text).rlike(WHOLE_LINE), F.regexp_extract(text, WHOLE_LINE, 1).cast("bigint"))


def whole_line_links(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct (issue_key, ticket_id) named by the descriptions and comments of ``issues``, see ``whole_line_ticket``."""
    texts = issues.select("issue_key", F.col("description").alias("body")).unionByName(
        comments.join(issues.select("issue_key"), "issue_key", "left_semi").select("issue_key", "body"))
    return (texts.select("issue_key", whole_line_ticket("body").alias("ticket_id"))
            .where(F.col("ticket_id").isNotNull()).distinct())


def ticket_states(history: DataFrame) -> DataFrame:
    """Whether each ticket's latest status change, whoever made it, left it ``resolved`` or ``reopened``."""
    changes = history.where(F.col("description").startswith("Status changed from '"))
    latest = changes.groupBy("ticket_id").agg(
        F.max_by("description", F.struct("created", "txn_id")).alias("last"), F.max("created").alias("changed"))
    resolved = F.col("last").contains(" to 'resolved'")
    return latest.select("ticket_id", "changed", resolved.alias("resolved"),
                         (~resolved & F.col("last").contains(" from 'resolved'")).alias("reopened"))


def drifted_statuses(issues: DataFrame, comments: DataFrame, history: DataFrame, transitions: DataFrame,
                     resolutions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Issues whose status disagrees with their tickets: the status and resolution they should have, and since when.

    An issue is resolved when all of its tickets are, and reopened when one of
    them was; a status from which the workflow offers no such transition stays.
    """
    states = whole_line_links(issues, comments).join(ticket_states(history), "ticket_id", "left")
    wanted = states.groupBy("issue_key").agg(
        F.bool_and(F.coalesce("resolved", F.lit(False))).alias("resolve"),
        F.bool_or(F.coalesce("reopened", F.lit(False))).alias("reopen"), F.max("changed").alias("changed"))
    fixed = workflow.chosen_resolution(resolutions, settings)
    ways = first_transitions(transitions, settings.reopen_transition).select(
        "from_status", "to_status", F.lit(True).alias("reopen"), F.lit(None).cast("string").alias("new_resolution"))
    if fixed is not None:
        ways = ways.unionByName(first_transitions(transitions, settings.resolve_transition).select(
            "from_status", "to_status", F.lit(False).alias("reopen"), F.lit(fixed).alias("new_resolution")))
    return (issues.select("issue_key", F.col("status").alias("from_status"))
            .join(wanted.where("resolve or reopen"), "issue_key").join(ways, ["from_status", "reopen"])
            .select("issue_key", "to_status", F.col("new_resolution").alias("resolution"), "changed"))


def mend_statuses(state: DeskState, settings: Settings = DEFAULT) -> DataFrame:
    """Write the issues that drifted from their tickets with their right status; returns what changed."""
    t, store = state.tables, state.store
    batch = store.next_batch()
    issues = state.issues().checkpoint(eager=True)
    found = drifted_statuses(issues, state.comments(), t.ticket_history, t.workflow_transitions, t.resolutions,
                             settings).checkpoint(eager=True)
    new = found.select("issue_key", F.col("to_status").alias("_status"), F.col("resolution").alias("_resolution"), "changed")
    store.write("issues", batch, issues.join(new, "issue_key").withColumns({
        "status": F.col("_status"), "resolution": F.col("_resolution"), "updated": F.greatest("updated", "changed"),
    }).select(issues.columns))
    store.commit(batch, "reconcile_statuses")
    return found.drop("changed")


def reconcile_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues brought back in line with their tickets, with their new status and resolution."""
    return mend_statuses(DeskState(spark, tables_dir, fresh_store(spark, "statuses")))


def duplicate_issues(issues: DataFrame, comments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(issue_key, merged_into): issues that are one conversation with an earlier one.

    They have the same scope, security level and search words, and their ranges of
    ticket ids overlap or lie at most ``band`` apart, directly or by way of others.
    Of each such group the issue created first stays.
    """
    ranges = whole_line_links(issues, comments).groupBy("issue_key").agg(
        F.min("ticket_id").alias("low"), F.max("ticket_id").alias("high"))
    words = tx.term_key(tx.search_terms("summary"))
    alike = F.to_json(F.struct("project", "component", F.coalesce(F.concat(F.lit("="), "security_level"), F.lit("")).alias("level"),
                               words.alias("words")))
    rows = issues.where(words != "").select("issue_key", "created", alike.alias("alike")).join(ranges, "issue_key")
    groups = gap_islands(rows, "alike", "low", "high", settings.band)
    first = groups.groupBy("alike", "island").agg(F.min_by("issue_key", F.struct("created", "issue_key")).alias("merged_into"))
    return groups.join(first, ["alike", "island"]).where("issue_key <> merged_into").select("issue_key", "merged_into")


def merge_issues(state: DeskState, settings: Settings = DEFAULT) -> DataFrame:
    """Merge issues that are one conversation; returns those that went.

    Their comments move to the issue that stays, and their descriptions become
    comments there, so that it names all of their tickets.
    """
    store = state.store
    batch = store.next_batch()
    issues, comments = state.issues().checkpoint(eager=True), state.comments()
    gone = duplicate_issues(issues, comments, settings).checkpoint(eager=True)
    told = (issues.join(gone, "issue_key").where(F.col("description").isNotNull())
            .select(F.xxhash64(F.lit("merged"), "issue_key").alias("comment_id"), F.col("merged_into").alias("issue_key"),
                    "created", F.concat("description", F.lit("\n")).alias("body")))
    store.write("comments", batch, told)
    store.write("moved_comments", batch, comments.join(gone, "issue_key").select("comment_id", F.col("merged_into").alias("issue_key")))
    store.write("merged_issues", batch, gone)
    store.commit(batch, "merge_duplicate_issues")
    return gone


def merge_duplicate_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues merged into an earlier one that is the same conversation."""
    return merge_issues(DeskState(spark, tables_dir, fresh_store(spark, "merge")))


def wrongly_merged(issues: DataFrame, comments: DataFrame, band: int) -> DataFrame:
    """(comment_id, issue_key, origin_ticket): comments on tickets that lie too far from the rest of their issue.

    A gap of more than ``band`` ids parts the tickets of an issue into groups,
    named by their lowest ticket.  The group of the description's ticket stays,
    else the lowest; the comments of all others leave.
    """
    described = issues.select("issue_key", whole_line_ticket("description").alias("described"))
    groups = gap_islands(whole_line_links(issues, comments), "issue_key", "ticket_id", "ticket_id", band)
    homes = (groups.join(described, "issue_key").groupBy("issue_key")
             .agg(F.coalesce(F.max(F.when(F.col("ticket_id") == F.col("described"), F.col("island"))), F.min("island")).alias("home")))
    leaving = groups.join(homes, "issue_key").where("island <> home")
    return (comments.select("comment_id", "issue_key", whole_line_ticket("body").alias("ticket_id"))
            .join(leaving, ["issue_key", "ticket_id"]).select("comment_id", "issue_key", F.col("island").alias("origin_ticket")))


def split_issues(state: DeskState, band: int, settings: Settings = DEFAULT) -> DataFrame:
    """Give groups of tickets that lie more than ``band`` apart issues of their own; returns the comments that moved.

    A new issue is a copy of the old one that names the group's lowest ticket,
    under the old key followed by that ticket.
    """
    store = state.store
    batch = store.next_batch()
    issues, comments = state.issues().checkpoint(eager=True), state.comments()
    left = wrongly_merged(issues, comments, band).checkpoint(eager=True)
    origin = F.col("origin_ticket").cast("string")
    new_key = F.concat_ws("-", "issue_key", origin)
    fields = workflow.set_fields(F.col("custom_fields"), F.create_map(F.lit(settings.origin_field), origin))
    made = issues.join(left.select("issue_key", "origin_ticket").distinct(), "issue_key").withColumns({
        "custom_fields": fields, "description": F.concat(F.lit("Ticket ID: "), origin, F.lit("\n")), "issue_key": new_key})
    store.write("issues", batch, made.select(issues.columns))
    store.write("moved_comments", batch, left.select("comment_id", new_key.alias("issue_key")))
    store.commit(batch, "split_merged_issues")
    return left


def split_merged_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments moved to new issues after the correlation range was reduced to 2."""
    return split_issues(DeskState(spark, tables_dir, fresh_store(spark, "split")), band=2)


def weekly_response_times(raw_tickets: DataFrame, history: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Median hours from a ticket's opening to the first action of somebody else and to its resolution.

    One row per queue and week of opening.  Neither the system nor the sync bot
    counts as somebody, and neither does who opened the ticket.
    """
    queues = (raw_tickets.select(tx.ticket_number("id").alias("ticket_id"), F.lower(F.trim("queue")).alias("queue"))
              .where(F.col("ticket_id").isNotNull()).distinct())
    entries = history.select("ticket_id", "txn_id", "created", "creator", "description")
    opening = (entries.where(F.col("description").contains("Ticket created by")).groupBy("ticket_id")
               .agg(F.min_by(F.struct("created", "creator"), F.struct("created", "txn_id")).alias("o"))
               .select("ticket_id", F.col("o.created").alias("opened"), F.lower(tx.local_part("o.creator")).alias("opener")))
    action = F.col("description")
    acts = action.contains("Correspondence added") | action.contains("Status changed") | action.contains("Taken by")
    other = (F.col("creator").isNull() | (~F.col("creator").isin(settings.system_user, settings.bot)
                                          & ~F.lower(tx.local_part("creator")).eqNullSafe(F.col("opener"))))
    later = entries.where(acts | action.contains(" to 'resolved'")).join(opening, "ticket_id").where("created >= opened")
    firsts = later.groupBy("ticket_id").agg(F.min(F.when(acts & other, F.col("created"))).alias("acted"),
                                            F.min(F.when(action.contains(" to 'resolved'"), F.col("created"))).alias("resolved"))

    def hours(since: str) -> F.Column:
        return F.median((F.unix_micros(since) - F.unix_micros("opened")) / 3_600_000_000)

    return (queues.join(opening, "ticket_id").join(firsts, "ticket_id", "left")
            .groupBy("queue", F.date_trunc("week", "opened").cast("date").alias("week"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.count("acted").alias("acted"), hours("acted").alias("action_hours"),
                 F.count("resolved").alias("resolved"), hours("resolved").alias("resolution_hours")))


def response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long tickets wait for an action and for their resolution, by queue and week."""
    t = Tables(spark, tables_dir)
    return weekly_response_times(t.raw_tickets, t.ticket_history)


RECONCILE_STATUSES = r"""
with texts as (select issue_key, description as body from issues union all select issue_key, body from issue_comments),
links as (select distinct issue_key, try_cast(regexp_extract(body, '(?:^|\n)Ticket ID: ([0-9]{1,18})\r?\n', 1) as bigint) as ticket_id from texts),
last as (select ticket_id, description from ticket_history where starts_with(description, 'Status changed from ''')
         qualify row_number() over (partition by ticket_id order by created desc, txn_id desc) = 1),
wanted as (select issue_key, bool_and(contains(coalesce(description, ''), ' to ''resolved''')) as resolve,
                  bool_or(contains(coalesce(description, ''), ' from ''resolved''') and not contains(description, ' to ''resolved''')) as reopen
           from links left join last using (ticket_id) where ticket_id is not null group by issue_key),
fixed as (select name from resolutions where contains(name, 'Fixed') order by position limit 1)
select i.issue_key, t.to_status, case when w.resolve then (select name from fixed) end as resolution
from issues i join wanted w using (issue_key) join workflow_transitions t on t.from_status = i.status
where (w.resolve and contains(t.name, 'Resolve') and exists (from fixed)) or (w.reopen and contains(t.name, 'Reopen Issue'))
qualify row_number() over (partition by i.issue_key order by t.position, t.id) = 1
"""

RESPONSE_TIMES = r"""
with queues as (select distinct try_cast(regexp_extract(id, '^ticket/([0-9]+)$', 1) as bigint) as ticket_id, lower(trim(queue, ' ')) as queue from raw_tickets),
opening as (select ticket_id, created as opened, creator as opener from ticket_history where contains(description, 'Ticket created by')
            qualify row_number() over (partition by ticket_id order by created, txn_id) = 1),
times as (select q.queue, q.ticket_id, any_value(opened) as opened,
                 min(created) filter (regexp_matches(description, 'Correspondence added|Status changed|Taken by') and (creator is null or (
                   creator not in ('RT_System', 'syncbot') and lower(split_part(creator, '@', 1)) is distinct from lower(split_part(opener, '@', 1))))) as acted,
                 min(created) filter (contains(description, ' to ''resolved''')) as resolved
          from queues q join opening o using (ticket_id) left join ticket_history h on h.ticket_id = q.ticket_id and h.created >= opened
          group by q.queue, q.ticket_id)
select queue, date_trunc('week', opened)::date as week, count(*) as tickets, count(acted) as acted, median(epoch(acted - opened) / 3600) as action_hours,
       count(resolved) as resolved, median(epoch(resolved - opened) / 3600) as resolution_hours
from times group by all
"""

MERGE_DUPLICATE_ISSUES = r"""
with texts as (select issue_key, description as body from issues union all select issue_key, body from issue_comments),
ranges as (select issue_key, min(t) as low, max(t) as high from (
             select issue_key, try_cast(regexp_extract(body, '(?:^|\n)Ticket ID: ([0-9]{1,18})\r?\n', 1) as bigint) as t from texts) group by 1),
terms as (select *, regexp_extract_all(lower(replace(replace(array_to_string(list_filter(
            string_split(regexp_replace(summary, '[^0-9A-Za-z. -]', ' ', 'g'), ' '), lambda x: length(x) > 3), ' '), '--', ''), ' -', ' ')), '[a-z0-9]+') as found from issues),
rows as (select issue_key, created, low, high, [project, component, security_level] || ['|'] || list_sort(list_distinct(found)) as alike
         from terms join ranges using (issue_key) where low is not null and len(found) > 0),
starts as (select *, coalesce(low > max(high) over (partition by alike order by low, high, issue_key rows between unbounded preceding and 1 preceding) + 10, true)::int as new from rows),
groups as (select *, sum(new) over (partition by alike order by low, high, issue_key) as n from starts),
stays as (select *, first_value(issue_key) over (partition by alike, n order by created, issue_key) as merged_into from groups)
select issue_key, merged_into from stays where issue_key <> merged_into
"""

SPLIT_MERGED_ISSUES = r"""
with marked as (select comment_id, c.issue_key, try_cast(regexp_extract(body, '(?:^|\n)Ticket ID: ([0-9]{1,18})\r?\n', 1) as bigint) as t
                from issue_comments c join issues using (issue_key)),
described as (select issue_key, try_cast(regexp_extract(description, '(?:^|\n)Ticket ID: ([0-9]{1,18})\r?\n', 1) as bigint) as d from issues),
tickets as (select issue_key, t from marked where t is not null union select issue_key, d from described where d is not null),
starts as (select *, case when t - lag(t) over (partition by issue_key order by t) <= 2 then null else t end as s from tickets),
groups as (select issue_key, t, max(s) over (partition by issue_key order by t) as origin from starts),
homes as (select g.issue_key, coalesce(max(origin) filter (t = d), min(origin)) as home from groups g join described using (issue_key) group by 1)
select comment_id, issue_key, origin as origin_ticket
from marked join groups using (issue_key, t) join homes using (issue_key) where origin <> home
"""
