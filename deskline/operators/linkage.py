"""Ticket-to-issue linkage: markers, id ranges, title matches, id bands,
the chosen issue, threads and subject components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.functions import text as tx
from deskline.operators.common import (connected_components, gap_islands, in_scope, join_in_blocks, marker_links,
                                       match_all_tokens)
from deskline.operators.ranges import cell, cell_size
from deskline.settings import DEFAULT, Settings


def recover_ticket_links(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct (ticket_id, issue_key) named by description or comment
    markers; ``from_description`` when the description names the ticket."""
    return (marker_links(issues, comments).groupBy("ticket_id", "issue_key")
            .agg(F.bool_or("from_description").alias("from_description")))


def issue_id_range(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Lowest and highest ticket id each issue covers.  Only issues whose
    description carries a marker have a range; comments are reduced to one
    (min, max) per issue before they meet the issues."""
    return ranges_named(issues, comments.select("issue_key", tx.marker_ticket("body").alias("ticket_id")))


def ranges_named(issues: DataFrame, headers: DataFrame) -> DataFrame:
    """``issue_id_range`` from comments whose markers were read already (issue_key, ticket_id)."""
    described = (issues.select("issue_key", tx.marker_ticket("description").alias("d"))
                 .where(F.col("d").isNotNull()))
    commented = (headers.select("issue_key", F.col("ticket_id").alias("c"))
                 .where(F.col("c").isNotNull())
                 .groupBy("issue_key").agg(F.min("c").alias("cmin"), F.max("c").alias("cmax")))
    return described.join(commented, "issue_key", "left").select(
        "issue_key",
        F.least("d", F.coalesce("cmin", "d")).alias("min_id"),
        F.greatest("d", F.coalesce("cmax", "d")).alias("max_id"))


def with_summary_key(issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(issue_key, summary_key) of in-scope issues, ``summary_key`` being the summary's token set as one text."""
    return in_scope(issues, settings).select("issue_key", F.array_join(tx.token_set("summary"), " ").alias("summary_key"))


def with_term_key(subjects: DataFrame) -> DataFrame:
    """``subjects`` that have search tokens, with ``term_key``, the token set as one text."""
    return subjects.where(F.size("terms") > 0).withColumn("term_key", F.array_join("terms", " "))


def found_titles(keyed: DataFrame, issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(term_key, summary_key) where an in-scope summary holds every token of the title.

    ``keyed`` comes from ``with_term_key``.  Equal token sets are matched once,
    however many tickets and issues share them.
    """
    queries = keyed.select("term_key", F.explode("terms").alias("token")).distinct()
    summaries = with_summary_key(issues, settings).select("summary_key").distinct()
    held = summaries.select("summary_key", F.explode(F.split("summary_key", " ")).alias("token"))
    return match_all_tokens(queries, held, query="term_key", doc="summary_key")


def title_hits(keyed: DataFrame, issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(term_key, issue_key) where the in-scope issue summary holds every token of the key."""
    return (found_titles(keyed, issues, settings).join(with_summary_key(issues, settings), "summary_key")
            .select("term_key", "issue_key"))


def match_summary_text(subjects: DataFrame, issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (ticket_id, issue_key) title matches.

    ``subjects`` carries ticket_id, subject and ``terms``, the title's token set.
    A ticket may have several titles.  Tickets with the same ones match the same
    issues, which are made distinct once for all of them, before they are paired.
    """
    keyed = with_term_key(subjects)
    tickets = keyed.groupBy("ticket_id").agg(F.array_sort(F.collect_set("term_key")).alias("titles"))
    titles = tickets.select("titles").distinct().select("titles", F.explode("titles").alias("term_key"))
    matched = titles.join(title_hits(keyed, issues, settings), "term_key").select("titles", "issue_key").distinct()
    return join_in_blocks(tickets, matched, "titles").select("ticket_id", "issue_key")


def without_title_hit(subjects: DataFrame, issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``subjects`` of tickets none of whose titles matches an issue; no pairs of tickets and issues are made."""
    keyed = with_term_key(subjects)
    found = keyed.join(found_titles(keyed, issues, settings), "term_key", "left_semi")
    return subjects.join(found, "ticket_id", "left_anti")


def title_matches_in_band(subjects: DataFrame, issues: DataFrame, ranges: DataFrame,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Distinct (ticket_id, issue_key, min_id, max_id): title matches whose issue range, widened, holds the ticket.

    Tickets meet issues by cell of ids and the rarest token of their title, so
    neither a common title nor a common word pairs all tickets with all issues.
    An issue has two cells at most, however wide its range is; tickets look in
    cells of the sizes that issues with their token use.
    """
    low, high = F.col("min_id") - settings.band, F.col("max_id") + settings.band
    spans = (with_summary_key(issues, settings).join(ranges, "issue_key").withColumn("size", cell_size(low, high))
             .withColumn("held", F.split("summary_key", " ")).withColumn("token", F.explode("held")).drop("summary_key"))
    uses = spans.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.collect_set("size").alias("sizes"))
    titles = with_term_key(subjects).select("ticket_id", "terms", "term_key").distinct()
    rarest = (titles.select("term_key", F.explode("terms").alias("token")).distinct().join(uses, "token", "left")
              .groupBy("term_key").agg(F.min_by(F.struct("token", "sizes"), F.struct(F.coalesce("n", F.lit(0)), "token")).alias("r"))
              .select("term_key", "r.token", F.explode("r.sizes").alias("size")))
    tickets = titles.join(rarest, "term_key").withColumn("cell", cell(F.col("ticket_id"), F.col("size")))
    cells = F.array_distinct(F.array(cell(low, F.col("size")), cell(high, F.col("size"))))
    return (tickets.join(spans.withColumn("cell", F.explode(cells)), ["token", "size", "cell"])
            .where(F.col("ticket_id").between(low, high) & (F.size(F.array_except("terms", "held")) == 0))
            .select("ticket_id", "issue_key", "min_id", "max_id").distinct())


def reference_hits(tickets: DataFrame, issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(ticket_id, issue_key): in-scope issues whose description has a line
    `Ticket ID: <ticket_id>`."""
    lines = (in_scope(issues, settings)
             .select("issue_key", F.explode(tx.reference_lines("description")).alias("_ref")).distinct())
    return (tickets.select("ticket_id").distinct()
            .join(lines, F.col("ticket_id").cast("string") == F.col("_ref"))
            .select("ticket_id", "issue_key"))


def match_ticket_reference(subjects: DataFrame, issues: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Reference hits of tickets that have no title hit for any subject."""
    return reference_hits(without_title_hit(subjects, issues, settings), issues, settings).distinct()


def in_band(pairs: DataFrame, ranges: DataFrame, band: int) -> DataFrame:
    """Pairs whose issue range, widened by ``band``, holds the ticket id.
    The range join runs behind the issue_key equi-key."""
    return (pairs.join(ranges, "issue_key")
            .where(F.col("ticket_id").between(F.col("min_id") - band, F.col("max_id") + band)))


def band_candidates(subjects: DataFrame, issues: DataFrame, comments: DataFrame,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Title matches whose widened id range holds the ticket id."""
    return title_matches_in_band(subjects, issues, issue_id_range(issues, comments), settings)


def first_matching_issue(candidates: DataFrame, issues: DataFrame) -> DataFrame:
    """Per ticket, the candidate issue created first (ties: smallest key)."""
    created = issues.select("issue_key", "created")
    return (candidates.select("ticket_id", "issue_key").join(created, "issue_key")
            .groupBy("ticket_id")
            .agg(F.min_by("issue_key", F.struct("created", "issue_key")).alias("issue_key")))


def unmatched_tickets(latest: DataFrame, issues: DataFrame, comments: DataFrame,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Tickets (ticket_id, subject) that no existing issue can take: no
    title hit, or failing that no reference hit, is inside its widened range."""
    subjects = latest.withColumn("terms", tx.token_set(tx.search_terms(tx.strip_subject_prefix("subject"))))
    ranges = issue_id_range(issues, comments)
    titled = title_matches_in_band(subjects, issues, ranges, settings)
    fallback = in_band(reference_hits(without_title_hit(subjects, issues, settings), issues, settings), ranges,
                       settings.band)
    placed = titled.select("ticket_id").unionByName(fallback.select("ticket_id"))
    return latest.join(placed, "ticket_id", "left_anti").select("ticket_id", "subject")


def thread_tickets(latest: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Threads of a bulk migration: tickets with equal token keys whose ids
    are at most ``band`` apart; tickets without tokens stand alone.

    Runs of close ids come from ``gap_islands``, so one token key shared by
    a large share of the tickets is still spread over many tasks.
    """
    keyed = latest.select("ticket_id", tx.subject_term_key("subject").alias("term_key"))
    single = keyed.where(F.col("term_key") == "").select(
        "term_key", F.col("ticket_id").alias("first_id"), F.col("ticket_id").alias("last_id"),
        F.lit(1).cast("bigint").alias("size"))
    runs = gap_islands(keyed.where(F.col("term_key") != ""), "term_key", "ticket_id", "ticket_id", settings.band)
    threads = runs.groupBy("term_key", "island").agg(
        F.min("ticket_id").alias("first_id"), F.max("ticket_id").alias("last_id"),
        F.count(F.lit(1)).alias("size")).drop("island")
    return threads.unionByName(single)


def subject_match_components(term_keys: DataFrame) -> DataFrame:
    """Connected components of distinct non-empty token keys, two keys being
    joined when every token of one is a token of the other.

    Containment edges come from ``match_all_tokens`` (each key against all
    keys, through its rarest token); components from ``connected_components``.
    Each row carries ``component``, the smallest key of its component, and
    the component's size.
    """
    nodes = term_keys.where(F.col("term_key") != "").select(F.col("term_key").alias("node")).distinct()
    node_tokens = nodes.select("node", F.explode(F.split("node", " ")).alias("token")).distinct()
    contained = match_all_tokens(node_tokens, node_tokens.withColumnRenamed("node", "other"),
                                 query="node", doc="other")
    edges = contained.where(F.col("node") != F.col("other")).select(F.col("node").alias("a"),
                                                                    F.col("other").alias("b"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("term_key"), "component", "component_size")
