"""The reply job's operators: flagged issues, requesters still owed an
answer, related and recent suggestions, and the texts of the reply."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskline.functions import text as tx
from deskline.operators.common import global_position, in_scope, join_in_blocks, match_all_tokens
from deskline.session import stored
from deskline.settings import DEFAULT, Settings


def flagged(issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """In-scope issues carrying a reply trigger label."""
    trigger = F.array(*[F.lit(x) for x in settings.trigger_labels])
    return in_scope(issues, settings).where(F.coalesce(F.arrays_overlap("labels", trigger), F.lit(False)))


def origin_ticket_id(settings: Settings = DEFAULT):
    """The origin ticket custom field as a number, null unless digits only."""
    return tx.digits_or_null(F.col("custom_fields").getItem(settings.origin_field))


def flagged_with_origin(issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Flagged issues whose origin ticket field is a number."""
    return (flagged(issues, settings).withColumn("origin_ticket_id", origin_ticket_id(settings))
            .where(F.col("origin_ticket_id").isNotNull()))


def flagged_issues(issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Flagged issues with an origin, numbered by creation (then key)."""
    rows = flagged_with_origin(issues, settings).select("issue_key", "origin_ticket_id", "summary", "created")
    return global_position(rows, ["created", "issue_key"])


def public_issues(issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """In-scope issues without a security level; only these are suggested."""
    return in_scope(issues, settings).where(F.col("security_level").isNull())


def issue_requestors(comments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct in-domain header addresses that wrote on each issue."""
    return (comments.select("issue_key", tx.header_address("body", settings.domain).alias("address"))
            .where(F.col("address").isNotNull()).distinct())


def issue_notified(comments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct addresses already answered on each issue, from ledger lines."""
    return (comments.select("issue_key", F.explode(tx.notified_addresses("body", settings.domain)).alias("address"))
            .distinct())


def pending_recipients(targets: DataFrame, comments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(issue_key, address): requesters of the ``targets`` issues not yet
    answered on that issue."""
    mine = comments.join(targets.select("issue_key"), "issue_key", "left_semi")
    return (issue_requestors(mine, settings)
            .join(issue_notified(mine, settings), ["issue_key", "address"], "left_anti"))


def query_terms(issues: DataFrame) -> DataFrame:
    """Search terms of each issue summary (no prefix is stripped)."""
    return issues.withColumn("terms", tx.search_terms("summary"))


def comment_tokens(comments: DataFrame) -> DataFrame:
    """The distinct words of each comment: comment_id, issue_key, token."""
    return comments.select("comment_id", "issue_key", F.explode(tx.token_set("body")).alias("token"))


def issue_text_tokens(issues: DataFrame, said: DataFrame) -> DataFrame:
    """Distinct (issue_key, token) over summary, description and comments; ``said`` has those of comments."""
    own = issues.select("issue_key", F.explode(F.array_union(tx.token_set("summary"),
                                                             tx.token_set(F.coalesce("description", F.lit(""))))
                                               ).alias("token"))
    return own.unionByName(said.select("issue_key", "token").join(issues.select("issue_key"), "issue_key", "left_semi")).distinct()


def _term_sets(targets: DataFrame) -> DataFrame:
    """(issue_key, q, term_key): the query words of each target that has any."""
    q = query_terms(targets).select("issue_key", tx.token_set("terms").alias("q"))
    return q.where(F.size("q") > 0).withColumn("term_key", F.array_join("q", " "))


def _term_hits(q: DataFrame, candidates: DataFrame, said: DataFrame) -> DataFrame:
    """(term_key, related_key): the candidates whose text holds every word of a term set.

    Term sets are stored, since the planner then knows how few words they have
    and drops all other words of comments before it shuffles any.
    """
    query_tokens = stored(q.select("term_key", F.explode("q").alias("token")).distinct(), "terms")
    asked = said.join(query_tokens.select("token").distinct(), "token", "left_semi")
    docs = issue_text_tokens(candidates, asked).withColumnRenamed("issue_key", "related_key")
    return match_all_tokens(query_tokens, docs, query="term_key", doc="related_key")


def _related(targets: DataFrame, issues: DataFrame, said: DataFrame, latest: int | None, settings: Settings) -> DataFrame:
    """(issue_key, related_key, related_updated); see ``match_related_issues``."""
    q, candidates = _term_sets(targets), public_issues(issues, settings)
    hits = _term_hits(q, candidates, said).join(
        candidates.select(F.col("issue_key").alias("related_key"), F.col("updated").alias("related_updated")), "related_key")
    if latest is not None:
        newest = Window.partitionBy("term_key").orderBy(F.col("related_updated").desc(), F.col("related_key"))
        hits = hits.withColumn("rank", F.dense_rank().over(newest)).where(F.col("rank") <= latest + 1).drop("rank")
    return (join_in_blocks(q.select("issue_key", "term_key"), hits, "term_key")
            .where(F.col("issue_key") != F.col("related_key")).select("issue_key", "related_key", "related_updated"))


def match_related_issues(targets: DataFrame, issues: DataFrame, comments: DataFrame,
                         settings: Settings = DEFAULT, latest: int | None = None) -> DataFrame:
    """(issue_key, related_key, related_updated): other public in-scope
    issues whose text holds every query token of the target's summary.

    With ``latest``, only so many of the most recently updated ones are certain
    to be there.  Targets with the same words have the same hits but for
    themselves, so these are chosen once per set of words, before they are paired.
    """
    return _related(targets, issues, comment_tokens(comments), latest, settings)


def latest_related_issues(targets: DataFrame, issues: DataFrame, said: DataFrame,
                          settings: Settings = DEFAULT) -> DataFrame:
    """The ``top_k`` most recently updated related issues per target, with rank, summary and status.

    ``said`` has the words of comments (see ``comment_tokens``).
    """
    return top_related_issues(_related(targets, issues, said, settings.top_k, settings), issues, settings)


def top_related_issues(related: DataFrame, issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The ``top_k`` most recently updated related issues per target."""
    w = Window.partitionBy("issue_key").orderBy(F.col("related_updated").desc(), F.col("related_key"))
    ranked = related.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= settings.top_k)
    info = issues.select(F.col("issue_key").alias("related_key"), "summary", "status")
    return ranked.join(info, "related_key").select("issue_key", "rank", "related_key", "summary", "status")


def top_recent_issues(targets: DataFrame, issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The ``top_k`` newest other public issues of the scope per target.

    Only the ``top_k + 1`` newest public issues can be anybody's answer, so
    they are taken once (a bounded top-k) and broadcast; each target then
    drops itself and keeps ``top_k``.
    """
    k = settings.top_k
    newest = (public_issues(issues, settings)
              .orderBy(F.col("created").desc(), F.col("issue_key")).limit(k + 1)
              .select("project", "component", F.col("issue_key").alias("recent_key"), "summary", "status",
                      "created"))
    pairs = (targets.select("issue_key", "project", "component")
             .join(F.broadcast(newest), ["project", "component"])
             .where(F.col("issue_key") != F.col("recent_key")))
    w = Window.partitionBy("issue_key").orderBy(F.col("created").desc(), F.col("recent_key"))
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("issue_key", "rank", "recent_key", "summary", "status"))


def result_digest(targets: DataFrame, ranked: DataFrame, key: str, settings: Settings = DEFAULT) -> DataFrame:
    """Printable list of each target's ranked hits (``key`` names the hit's
    key column); no hits gives the empty string."""
    entry = F.concat(F.lit("\n["), F.col(key), F.lit("] - "), F.coalesce("summary", F.lit("")),
                     F.lit(" - ["), F.coalesce("status", F.lit("")), F.lit("]\n" + settings.issue_base_url + "/browse/"),
                     F.col(key), F.lit("\n"))
    lists = (ranked.groupBy("issue_key")
             .agg(F.array_sort(F.collect_list(F.struct("rank", entry.alias("e")))).alias("_l"))
             .select("issue_key", F.array_join(F.transform("_l", lambda x: x["e"]), "").alias("digest")))
    return (targets.select("issue_key").join(lists, "issue_key", "left")
            .select("issue_key", F.coalesce("digest", F.lit("")).alias("digest")))


def search_links(targets: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The related and recent searches of each target, as text and encoded."""
    terms = tx.search_terms("summary")
    scope = F.concat(F.lit("key != "), F.col("issue_key"),
                     F.lit(f' AND project = {settings.project} AND component = "{settings.component}"'))
    related = F.when(terms != "", F.concat(scope, F.lit(' AND text ~ "'), terms,
                                            F.lit('" ORDER BY updated DESC'))).otherwise(F.lit(""))
    recent = F.concat(scope, F.lit(" ORDER BY created DESC"))
    return targets.select("issue_key", related.alias("related_query"), recent.alias("recent_query")).select(
        "issue_key", "related_query", "recent_query",
        tx.form_encode("related_query").alias("related_encoded"),
        tx.form_encode("recent_query").alias("recent_encoded"))


# Placeholders a reply template may use, each written `%(name)s`.
TEMPLATE_FIELDS = ("jira_url_prefix", "issue_key", "issue_summary", "related_results", "recent_results",
                   "related_query", "recent_query")
DEFAULT_TEMPLATE = "\n".join(f"{name}=%({name})s" for name in TEMPLATE_FIELDS)


def fill_template(template: str, values: dict[str, F.Column]) -> F.Column:
    """One ``concat`` of the template's literal pieces and value columns.

    `%(name)s` stands for a value and `%%` for a percent sign; inserted text stays
    as it is.  An unknown placeholder is an error.
    """
    pieces, pos = [], 0
    for m in re.finditer(r"%\((\w+)\)s|%%", template):
        pieces.append(F.lit(template[pos:m.start()]))
        pos = m.end()
        if m.group() == "%%":
            pieces.append(F.lit("%"))
            continue
        if m.group(1) not in values:
            raise KeyError(f"reply template names unknown field {m.group(1)!r}")
        pieces.append(F.coalesce(values[m.group(1)], F.lit("")))
    pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces)


def render_replies(targets: DataFrame, related_digest: DataFrame, recent_digest: DataFrame,
                   links: DataFrame, template: str = DEFAULT_TEMPLATE, settings: Settings = DEFAULT) -> DataFrame:
    """Reply text of each target issue from the template."""
    base = (targets.select("issue_key", "summary")
            .join(related_digest.withColumnRenamed("digest", "related_results"), "issue_key", "left")
            .join(recent_digest.withColumnRenamed("digest", "recent_results"), "issue_key", "left")
            .join(links, "issue_key", "left"))
    values = {"jira_url_prefix": F.lit(settings.issue_base_url), "issue_key": F.col("issue_key"),
              "issue_summary": F.col("summary"), "related_results": F.col("related_results"),
              "recent_results": F.col("recent_results"), "related_query": F.col("related_encoded"),
              "recent_query": F.col("recent_encoded")}
    return base.select("issue_key", fill_template(template, values).alias("text"))


def address_lists(pending: DataFrame) -> DataFrame:
    """Per issue, its distinct pending addresses in code point order."""
    return pending.groupBy("issue_key").agg(F.array_sort(F.collect_set("address")).alias("addresses"))


def render_notified_markers(pending: DataFrame) -> DataFrame:
    """One ledger comment per issue naming every address about to be answered."""
    return address_lists(pending).select(
        "issue_key", F.array_join(F.transform("addresses", lambda a: F.concat(F.lit("KB Notified: "), a)),
                                  "\n").alias("body"))


def reply_outbox(targets: DataFrame, pending: DataFrame, texts: DataFrame) -> DataFrame:
    """One message per target with pending addresses, on its origin ticket."""
    return (targets.select("issue_key", F.col("origin_ticket_id").alias("ticket_id"))
            .join(address_lists(pending), "issue_key")
            .join(texts, "issue_key", "left")
            .select("issue_key", "ticket_id", F.lit("comment").alias("action"),
                    F.array_join("addresses", ", ").alias("cc"), F.lit("").alias("bcc"), "text"))


def cleared_labels(settings: Settings = DEFAULT) -> F.Column:
    """Stored labels minus both trigger labels, later repeats dropped."""
    a, b = settings.trigger_labels
    return F.array_distinct(F.filter(F.coalesce("labels", F.array().cast("array<string>")),
                                     lambda x: ~x.eqNullSafe(a) & ~x.eqNullSafe(b)))


def clear_labels(issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Processed flagged issues (origin present and not empty) with both
    trigger labels removed, each independently."""
    trigger = F.array(*[F.lit(x) for x in settings.trigger_labels])
    origin = F.col("custom_fields").getItem(settings.origin_field)
    done = issues.where(F.coalesce(F.arrays_overlap("labels", trigger), F.lit(False)) &
                        origin.isNotNull() & (origin != ""))
    return done.select("issue_key", cleared_labels(settings).alias("labels"))
