"""The reply job: answer each unanswered requester of a flagged issue once,
with the issue's related and recent issues, record the answer in the
issue's ledger, and remove the trigger labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.operators import replies
from deskline.plans.state import OUTPUTS, DeskState, fresh_store
from deskline.session import stored
from deskline.settings import DEFAULT, Settings
from deskline.sources.tables import Tables


def stored_template(templates: DataFrame, settings: Settings = DEFAULT) -> str:
    """The reply template: the description of the issue that ``settings`` names.  Without it no reply can be written."""
    row = templates.where(F.col("issue_key") == settings.template_issue).first()
    if row is None:
        raise LookupError(f"there is no template issue {settings.template_issue}")
    return row["description"]


def fill_replies(targets: DataFrame, issues: DataFrame, said: DataFrame,
                 template: str = replies.DEFAULT_TEMPLATE, settings: Settings = DEFAULT) -> DataFrame:
    """Filled reply template of each target issue; ``said`` has the words of comments."""
    related = replies.latest_related_issues(targets, issues, said, settings)
    recent = replies.top_recent_issues(targets, issues, settings)
    return replies.render_replies(
        targets, replies.result_digest(targets, related, "related_key", settings),
        replies.result_digest(targets, recent, "recent_key", settings),
        replies.search_links(targets, settings), template, settings)


def run_reply(state: DeskState, settings: Settings = DEFAULT) -> int:
    """One reply run committed as one batch: outbox messages with the stored
    template's text, ledger comments and label updates are published together.

    So are the words of comments that no run had indexed yet: each comment is
    split into words once, however many runs search it.
    """
    store, template = state.store, stored_template(state.tables.template_issues, settings)
    batch = store.next_batch()
    issues = stored(state.issues(), "issues")
    comments = state.comments()
    store.write("words", batch, replies.comment_tokens(state.unindexed_comments()))
    said = state.words().unionByName(store.written("words", batch, OUTPUTS["words"]))
    targets = stored(replies.flagged_with_origin(issues, settings), "targets")
    pending = stored(replies.pending_recipients(targets, comments, settings), "pending")
    texts = fill_replies(targets.join(pending.select("issue_key").distinct(), "issue_key", "left_semi"),
                         issues, said, template, settings)
    outbox = replies.reply_outbox(targets, pending, texts)
    ledger = replies.render_notified_markers(pending)
    notes = ledger.select(F.xxhash64(F.lit("ledger"), "issue_key", F.lit(batch)).alias("comment_id"), "issue_key",
                          F.current_timestamp().alias("created"), "body")
    unflagged = targets.select(*[replies.cleared_labels(settings).alias("labels") if c == "labels" else F.col(c)
                                 for c in issues.columns])
    store.write("outbox", batch, outbox)
    store.write("comments", batch, notes)
    store.write("ledger", batch, pending.join(targets.select("issue_key", F.col("origin_ticket_id").alias("ticket_id")),
                                              "issue_key"))
    store.write("issues", batch, unflagged)
    store.commit(batch, "reply")
    return batch


def reply_summary(state: DeskState, batch: int, settings: Settings = DEFAULT) -> DataFrame:
    """Per issue unflagged by ``batch``: origin ticket, who was mailed,
    whether a message went out, and the labels left."""
    origin = replies.origin_ticket_id(settings)
    done = state.stored("issues").where(F.col("batch_id") == batch).select("issue_key", origin.alias("ticket_id"),
                                                                           "labels")
    sent = state.stored("outbox").where(F.col("batch_id") == batch).select("issue_key", "cc")
    return done.join(sent, "issue_key", "left").select(
        "issue_key", "ticket_id", F.coalesce("cc", F.lit("")).alias("cc"), F.col("cc").isNotNull().alias("sent"),
        "labels")


def reply_to_requestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reply job once into a new store; one row per processed issue."""
    state = DeskState(spark, tables_dir, fresh_store(spark, "reply"))
    return reply_summary(state, run_reply(state))


def render_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply text of every flagged issue."""
    t = Tables(spark, tables_dir)
    return fill_replies(replies.flagged(t.issues), t.issues, replies.comment_tokens(t.issue_comments))


def reply_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message that the requesters of each flagged issue get, from the stored template."""
    t = Tables(spark, tables_dir)
    return fill_replies(replies.flagged_with_origin(t.issues), t.issues, replies.comment_tokens(t.issue_comments),
                        stored_template(t.template_issues))


def reply_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing message of every flagged issue with unanswered requesters."""
    t = Tables(spark, tables_dir)
    targets = replies.flagged_with_origin(t.issues)
    pending = replies.pending_recipients(targets, t.issue_comments)
    return replies.reply_outbox(targets, pending, fill_replies(targets, t.issues, replies.comment_tokens(t.issue_comments)))


#: The same messages as ``reply_texts``, with every issue compared with every flagged one.
REPLY_TEXTS = r"""
with scope as (select *, regexp_replace(summary, '[^0-9A-Za-z. -]', ' ', 'g') as words from issues
               where project = 'ENG' and component = 'Other'),
said as (select issue_key, string_agg(body, ' ') as bodies from issue_comments group by issue_key),
texts as (select s.*, regexp_extract_all(lower(concat_ws(' ', summary, description, bodies)), '[a-z0-9]+') as tokens,
                 replace(replace(array_to_string(list_filter(string_split(words, ' '), lambda x: length(x) > 3), '+'), '--', ''), '+-', '+') as terms,
                 format(E'\n[{}] - {} - [{}]\nhttps://issues.example.com/browse/{}\n', issue_key, summary, status, issue_key) as entry
          from scope s left join said using (issue_key)),
flagged as (select *, regexp_extract_all(lower(terms), '[a-z0-9]+') as query from texts
            where list_has_any(labels, ['new-issue', 'new-comment'])
              and regexp_full_match(custom_fields['origin_ticket'], '[0-9]+')),
pairs as (select f.issue_key, o.issue_key as other, o.entry, len(f.query) > 0 and list_has_all(o.tokens, f.query) as related, o.created, o.updated
          from flagged f join texts o on o.issue_key <> f.issue_key and o.security_level is null),
recent as (select issue_key, string_agg(entry, '' order by created desc, other) as entries from (
             select * from pairs qualify row_number() over (partition by issue_key order by created desc, other) <= 5) group by 1),
related as (select issue_key, string_agg(entry, '' order by updated desc, other) as entries from (
              select * from pairs where related qualify row_number() over (partition by issue_key order by updated desc, other) <= 5) group by 1),
pieces as (select string_split(regexp_replace(replace(description, '%%', chr(1) || '%' || chr(1)), '%\((\w+)\)s', chr(1) || chr(2) || '\1' || chr(1), 'g'), chr(1)) as pieces
           from template_issues where issue_key = 'ENG-1'),
filled as (select f.issue_key, summary, coalesce(n.entries, '') as recent, coalesce(r.entries, '') as related,
                  'key+%21%3D+' || f.issue_key || '+AND+project+%3D+ENG+AND+component+%3D+%22Other%22' as search, terms
           from flagged f left join recent n using (issue_key) left join related r using (issue_key))
select issue_key, array_to_string(list_transform(pieces, lambda x: case x
         when chr(2) || 'issue_key' then issue_key when chr(2) || 'issue_summary' then summary
         when chr(2) || 'recent_results' then recent when chr(2) || 'related_results' then related
         when chr(2) || 'recent_query' then search || '+ORDER+BY+created+DESC'
         when chr(2) || 'related_query' then case when terms = '' then '' else search || '+AND+text+%7E+%22' || terms || '%22+ORDER+BY+updated+DESC' end
         else x end), '') as text
from filled, pieces
"""
