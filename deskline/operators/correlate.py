"""Order-dependent linkage of changed tickets to issues.

Tickets are taken in feed order (last update, then id).  A ticket joins the
oldest issue whose summary holds all its search tokens and whose id range,
widened by the band, holds the ticket id; failing that, the oldest in-band
issue whose description names the ticket; failing that, it opens a new
issue whose range is its own id.  A ticket that joins an issue widens the
issue's range as soon as one of its entries is posted there, so the outcome
depends on order and cannot be one join.

The work is split into blocks that cannot affect each other:

1. Tickets, issues and their token keys form a graph (containment of a
   ticket's tokens in a summary's tokens, a ticket and its own future
   summary, and description references).  Only tickets and issues of one
   connected component can ever meet.
2. Inside a component, ids and ranges that lie more than the band apart can
   never meet either, because a range only grows by tickets within the band.
   Sorting the component by range start and cutting at such gaps gives
   islands.

Rows are then sorted by block and feed order, and each task walks its rows once
(``fold_blocks``) with the issues of the current block in memory, never more.
Blocks with one ticket and no issue open a new issue without leaving the JVM.
Tickets already linked to an issue keep it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskline.functions import text as tx
from deskline.functions.time import ts_lit
from deskline.operators.common import connected_components, gap_islands, match_all_tokens
from deskline.operators.history import not_system
from deskline.operators.ranges import IdRange, RangeIndex
from deskline.session import stored
from deskline.settings import DEFAULT, Settings

LINK_SCHEMA = T.StructType([T.StructField("ticket_id", T.LongType()), T.StructField("issue_key", T.StringType()),
                            T.StructField("is_new", T.BooleanType())])


class IssueRange(IdRange):
    """An issue as tickets look for it."""

    __slots__ = ("created", "key", "refs", "summary", "tokens")

    def __init__(self, key: str, created: int, summary: str, low: int, high: int, refs: list[int]):
        super().__init__(low, high)
        self.key, self.created, self.summary, self.refs = key, created, summary, refs
        self.tokens: frozenset[str] | None = None

    def holds(self, terms: frozenset[str]) -> bool:
        """Whether the summary has all ``terms``; it is taken apart when a ticket first asks."""
        if self.tokens is None:
            self.tokens = frozenset(self.summary.split())
        return terms <= self.tokens


def fold_blocks(band: int, project: str):
    """Links tickets to issues in one walk over sorted rows (see the module notes).

    Rows come block by block, each block's issues (``issue_key`` set) before its
    tickets, and the tickets in feed order.  ``terms`` and ``stokens`` are words
    joined by spaces.
    """
    names = ("block", "issue_key", "ticket_id", "at", "posts", "terms", "stokens", "min_id", "max_id", "refs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, issues = None, RangeIndex(band)
        for batch in batches:
            tickets, keys, new = [], [], []
            for home, key, ticket, at, posts, terms, summary, low, high, refs in zip(*(batch[c].to_pylist() for c in names)):
                if home != block:
                    block, issues = home, RangeIndex(band)
                if key is not None:
                    issues.add(IssueRange(key, at, summary, low, high, refs))
                    continue
                hits = near = list(issues.near(ticket))
                if near:
                    asked = frozenset(terms.split())
                    hits = [x for x in near if asked and x.holds(asked)] or [x for x in near if ticket in x.refs]
                if hits:
                    issue = min(hits, key=lambda x: (x.created, x.key))
                    if posts:
                        issues.widen(issue, ticket)
                else:
                    issue = IssueRange(f"{project}-{ticket}", at, summary, ticket, ticket, [])
                    issues.add(issue)
                tickets.append(ticket)
                keys.append(issue.key)
                new.append(not hits)
            yield pa.record_batch([pa.array(tickets, pa.int64()), pa.array(keys, pa.string()), pa.array(new, pa.bool_())],
                                  ["ticket_id", "issue_key", "is_new"])
    return run


def mark_posting(tickets: DataFrame, history: DataFrame, mark: dt.datetime, settings: Settings = DEFAULT) -> DataFrame:
    """``tickets`` with ``posts``: whether the ticket has an entry after ``mark`` that becomes a comment."""
    echo = F.coalesce(F.col("description").contains(f"Comments added by {settings.bot}"), F.lit(False))
    posting = (history.where((F.col("created") > ts_lit(mark)) & not_system(settings) & ~echo)
               .select("ticket_id").distinct().withColumn("posts", F.lit(True)))
    return tickets.join(posting, "ticket_id", "left").withColumn("posts", F.coalesce("posts", F.lit(False)))


def ticket_features(tickets: DataFrame) -> DataFrame:
    """ticket_id, last_updated, posts, ``terms`` (title search tokens) and
    ``stokens`` (tokens of the summary a new issue would get)."""
    title = tx.strip_subject_prefix("subject")
    return tickets.select(
        "ticket_id", "last_updated", "posts",
        tx.token_set(tx.search_terms(title)).alias("terms"),
        tx.token_set(tx.issue_summary(title, "ticket_id")).alias("stokens"))


def issue_features(issues: DataFrame, ranges: DataFrame) -> DataFrame:
    """In-scope issues with a range: key, created, summary tokens, range and
    the ticket ids their description names on a `Ticket ID:` line."""
    refs = F.transform(tx.reference_lines("description"), lambda x: x.try_cast("bigint"))
    return issues.join(ranges, "issue_key").select(
        "issue_key", "created", tx.token_set("summary").alias("stokens"), "min_id", "max_id",
        F.filter(refs, lambda x: x.isNotNull()).alias("refs"))


def _blocks(todo: DataFrame, feats: DataFrame, band: int) -> tuple[DataFrame, DataFrame]:
    """Block id of every pending ticket and every issue of its component.

    Graph nodes are token sets (``N:``), not tickets or issues: a ticket
    ties its title's token set to the summary token set its new issue would
    have, a title token set is tied to every summary token set holding it,
    and an issue or a ticket sits on its own token set.  Tickets and issues
    with no tokens get a node of their own (``K:``, ``I:``), as does any
    ticket an issue names on a `Ticket ID:` line, tied to that issue's node.
    Keeping tickets and issues off the graph keeps it small and its paths
    short, so the components take fewer rounds.
    """
    def tokens_node(c: str) -> F.Column:
        return F.concat(F.lit("N:"), F.array_join(c, " "))

    t_home = (F.when(F.size("terms") > 0, tokens_node("terms"))
              .when(F.size("stokens") > 0, tokens_node("stokens"))
              .otherwise(F.concat(F.lit("K:"), F.col("ticket_id").cast("string"))))
    i_home = F.when(F.size("stokens") > 0, tokens_node("stokens")).otherwise(F.concat(F.lit("I:"), F.col("issue_key")))
    todo = todo.withColumn("node", t_home)
    feats = feats.withColumn("node", i_home)
    own = (todo.where((F.size("terms") > 0) & (F.size("stokens") > 0))
           .select(tokens_node("terms").alias("a"), tokens_node("stokens").alias("b")))
    queries = (todo.where(F.size("terms") > 0)
               .select(tokens_node("terms").alias("q"), F.explode("terms").alias("token")).distinct())
    docs = (todo.select(tokens_node("stokens").alias("d"), "stokens")
            .unionByName(feats.select(tokens_node("stokens").alias("d"), "stokens"))
            .where(F.size("stokens") > 0).select("d", F.explode("stokens").alias("token")).distinct())
    contained = match_all_tokens(queries, docs, query="q", doc="d").select(F.col("q").alias("a"),
                                                                           F.col("d").alias("b"))
    referenced = (feats.select(F.col("node").alias("b"), F.explode("refs").alias("ticket_id"))
                  .join(todo.select("ticket_id", F.col("node").alias("a")), "ticket_id")
                  .select("a", "b"))
    edges = own.unionByName(contained).unionByName(referenced)
    nodes = todo.select("node").unionByName(feats.select("node")).distinct()
    comp = connected_components(nodes, edges)
    t_comp = todo.join(comp, "node").drop("node")
    i_comp = feats.join(comp, "node").drop("node")
    points = (t_comp.select("component", F.lit("t").alias("_kind"), F.col("ticket_id").cast("string").alias("_id"),
                            F.col("ticket_id").alias("lo"), F.col("ticket_id").alias("hi"))
              .unionByName(i_comp.select("component", F.lit("i").alias("_kind"), F.col("issue_key").alias("_id"),
                                         F.col("min_id").alias("lo"), F.col("max_id").alias("hi"))))
    blocks = (gap_islands(points, "component", "lo", "hi", band)
              .select("_kind", "_id", F.concat_ws("#", "component", F.col("island").cast("string")).alias("block")))
    t_blk = t_comp.join(blocks.where(F.col("_kind") == "t").select(F.col("_id").cast("bigint").alias("ticket_id"),
                                                                   "block"), "ticket_id").drop("component")
    i_blk = i_comp.join(blocks.where(F.col("_kind") == "i").select(F.col("_id").alias("issue_key"), "block"),
                        "issue_key").drop("component")
    return t_blk, i_blk


def correlate_tickets(tickets: DataFrame, issues: DataFrame, ranges: DataFrame, links: DataFrame,
                      settings: Settings = DEFAULT, known: DataFrame | None = None) -> DataFrame:
    """(ticket_id, issue_key, is_new) for every ticket of ``tickets``
    (ticket_id, subject, last_updated, posts; see ``mark_posting``), against
    the in-scope ``issues`` with their ``ranges``.

    Tickets in ``links`` keep the oldest issue they are linked to among
    ``known`` (issue_key, created: every issue of the tracker, in scope or
    not; the in-scope ``issues`` when not given), so an issue moved to
    another component keeps its tickets."""
    known_keys = (known if known is not None else issues).select("issue_key", "created")
    kept = (links.join(tickets.select("ticket_id"), "ticket_id").join(known_keys, "issue_key")
            .groupBy("ticket_id").agg(F.min_by("issue_key", F.struct("created", "issue_key")).alias("issue_key"))
            .withColumn("is_new", F.lit(False)))
    todo = stored(ticket_features(tickets.join(kept.select("ticket_id"), "ticket_id", "left_anti")), "todo")
    feats = stored(issue_features(issues, ranges), "features")
    t_blk, i_blk = _blocks(todo, feats, settings.band)
    sizes = (t_blk.groupBy("block").agg(F.count(F.lit(1)).alias("_nt"))
             .join(i_blk.groupBy("block").agg(F.count(F.lit(1)).alias("_ni")), "block", "left")
             .fillna(0, ["_ni"]))
    t_blk = stored(t_blk.join(sizes, "block"), "blocks")
    alone = t_blk.where((F.col("_nt") == 1) & (F.col("_ni") == 0))
    opened = alone.select("ticket_id", F.concat(F.lit(settings.project + "-"), F.col("ticket_id").cast("string"))
                          .alias("issue_key"), F.lit(True).alias("is_new"))
    busy = t_blk.where((F.col("_nt") > 1) | (F.col("_ni") > 0))
    summary = F.array_join("stokens", " ").alias("stokens")
    rows = (busy.select("block", F.unix_micros("last_updated").alias("at"), "ticket_id", "posts",
                        F.array_join("terms", " ").alias("terms"), summary)
            .unionByName(i_blk.join(busy.select("block").distinct(), "block")
                         .select("block", F.unix_micros("created").alias("at"), "issue_key", summary, "min_id", "max_id",
                                 "refs"), allowMissingColumns=True))
    # Issues have no ticket_id and so come first.
    in_order = rows.repartition("block").sortWithinPartitions("block", F.col("ticket_id").isNotNull(), "at", "ticket_id")
    folded = in_order.mapInArrow(fold_blocks(settings.band, settings.project), LINK_SCHEMA)
    # Whoever reads the links more than once must not walk the tickets again.
    return stored(kept.select("ticket_id", "issue_key", "is_new").unionByName(opened).unionByName(folded), "links")
