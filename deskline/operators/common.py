"""Building blocks shared by the operators.

* ``global_position`` numbers rows in one global order without moving every
  row into a single task.
* ``match_all_tokens`` finds documents that hold every token of a query by
  joining each query on its rarest token only, then checking the rest.
* ``join_in_blocks`` spreads the pairs of very frequent keys over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskline.settings import Settings
from deskline.functions.text import marker_ticket


def in_scope(issues: DataFrame, settings: Settings) -> DataFrame:
    """Issues of the settings' project and component, exact text."""
    return issues.where((F.col("project") == settings.project) & (F.col("component") == settings.component))


def global_position(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order`` (which must
    be unique).

    Rows are range-partitioned on the order and numbered inside each
    partition; partition sizes (one small row per partition) give each
    partition's offset.  The numbered rows are checkpointed first so that
    both uses see the same partitioning even if a task is retried.
    """
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def position_within(df: DataFrame, key: str, order: str, name: str = "position") -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order`` within its ``key``.

    Rows are sorted over all partitions, so a key with very many rows spans
    several of them and is numbered by several tasks.  Row counts per key and
    partition give each piece its offset.
    """
    ranged = df.repartitionByRange(key, order).withColumn("_part", F.spark_partition_id())
    local = (ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part", key).orderBy(order)))
             .checkpoint(eager=True))
    pieces = local.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.select(key, "_part", before.alias("_offset")).where(F.col("_offset").isNotNull())
    return (local.join(offsets, [key, "_part"], "left")
            .withColumn(name, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def marker_links(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """(issue_key, ticket_id, from_description) for the first `Ticket ID:`
    marker of every issue description and every comment body."""
    return links_named(issues, comments.select("issue_key", marker_ticket("body").alias("ticket_id")))


def links_named(issues: DataFrame, headers: DataFrame) -> DataFrame:
    """``marker_links`` from comments whose markers were read already (issue_key, ticket_id)."""
    described = issues.select("issue_key", marker_ticket("description").alias("ticket_id"),
                              F.lit(True).alias("from_description"))
    commented = headers.select("issue_key", "ticket_id", F.lit(False).alias("from_description"))
    return described.unionByName(commented).where(F.col("ticket_id").isNotNull())


def linked_tickets(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct (issue_key, ticket_id) pairs named by markers of the issues'
    descriptions and of their comments."""
    keys = issues.select("issue_key")
    return (marker_links(issues, comments.join(keys, "issue_key", "left_semi"))
            .select("issue_key", "ticket_id").distinct())


def match_all_tokens(query_tokens: DataFrame, doc_tokens: DataFrame,
                     query: str = "query", doc: str = "doc") -> DataFrame:
    """Pairs (query, doc) where the doc holds every token of the query.

    ``query_tokens`` has distinct (query, token) rows and ``doc_tokens``
    distinct (doc, token) rows.  A query with no tokens matches nothing.
    Each query is joined to docs through its rarest token only, so a common
    word never fans out.  The other tokens travel with the pair as one list,
    which is compared with what the doc holds of all queries' words.
    """
    held = doc_tokens.join(query_tokens.select("token").distinct(), "token", "left_semi")
    freq = held.groupBy("token").agg(F.count(F.lit(1)).alias("_df"))
    need = (query_tokens.join(freq, "token", "left").fillna(0, ["_df"]).groupBy(query)
            .agg(F.array_sort(F.collect_list(F.struct("_df", "token"))).alias("_by_df"))
            .where(F.col("_by_df")[0]["_df"] > 0)
            .select(query, F.col("_by_df")[0]["token"].alias("token"), F.col("_by_df")["token"].alias("_need")))
    candidates = need.join(held, "token").select(query, doc, "_need")
    docs = held.groupBy(doc).agg(F.collect_list("token").alias("_held"))
    return candidates.join(docs, doc).where(F.size(F.array_except("_need", "_held")) == 0).select(query, doc)


def join_in_blocks(left: DataFrame, right: DataFrame, key: str, size: int = 2000) -> DataFrame:
    """``left`` joined to ``right`` on ``key``, also where a key has very many rows on both sides.

    The rows of a key are cut into blocks of about ``size`` on each side, and
    each pair of blocks is joined on its own, so that many tasks share the
    pairs of one key.  The number of partitions is set, since few rows that
    make many pairs would else be put together again.
    """
    pair, parts = [key, "_left", "_right"], int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    cuts = blocks(left, "_lefts").join(blocks(right, "_rights"), key)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), F.col(f"{own}s")).cast("int")
        return (rows.join(cuts, key).withColumn(own, block)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("_lefts", "_rights")
                .repartition(parts, *pair))

    return dealt(left, "_left", "_right").join(dealt(right, "_right", "_left").hint("merge"), pair).drop("_left", "_right")


def gap_islands(rows: DataFrame, group: str, lo: str, hi: str, gap: int, width: int = 4096) -> DataFrame:
    """Add ``island``: within each ``group``, rows ordered by (``lo``, ``hi``)
    start a new island when ``lo`` is more than ``gap`` above the highest
    ``hi`` of every earlier row; ``island`` is the ``lo`` of its first row.

    A hot group is never one task: windows run over (group, bucket of
    ``width`` ids of ``lo``), and what a bucket needs from the buckets before
    it comes from a per-bucket summary, one small row per bucket, through a
    running maximum.  Points (``lo`` and ``hi`` the same column) need the
    summary only for each bucket's leading rows, so it is joined back once;
    intervals can reach across buckets, so every row also sees the highest
    ``hi`` of the earlier buckets.
    """
    unbounded = Window.unboundedPreceding
    r = rows.withColumn("_b", F.floor(F.col(lo) / width).cast("bigint"))
    w = Window.partitionBy(group, "_b").orderBy(lo, hi)
    wb = Window.partitionBy(group).orderBy("_b")
    before = F.max(hi).over(w.rowsBetween(unbounded, -1))
    if lo != hi:
        reach = (r.groupBy(group, "_b").agg(F.max(hi).alias("_bmax"))
                 .select(group, "_b", F.max("_bmax").over(wb.rowsBetween(unbounded, -1)).alias("_carry")))
        r = r.join(reach, [group, "_b"])
        before = F.greatest(before, F.col("_carry"))
        r = r.withColumn("_s", F.when(before.isNull() | (F.col(lo) > before + gap), F.col(lo)))
        r = r.withColumn("_local", F.max("_s").over(w.rowsBetween(unbounded, 0)))
        carried = (r.groupBy(group, "_b").agg(F.max("_s").alias("_last"))
                   .select(group, "_b", F.max("_last").over(wb.rowsBetween(unbounded, -1)).alias("_head")))
        return (r.join(carried, [group, "_b"]).withColumn("island", F.coalesce("_local", "_head"))
                .drop("_b", "_carry", "_s", "_local", "_head"))
    r = r.withColumn("_s", F.when(before.isNotNull() & (F.col(lo) > before + gap), F.col(lo)))
    r = r.withColumn("_local", F.max("_s").over(w.rowsBetween(unbounded, 0)))
    summary = (r.groupBy(group, "_b").agg(F.min(lo).alias("_first"), F.max(hi).alias("_bmax"),
                                          F.max("_s").alias("_last"))
               .withColumn("_carry", F.max("_bmax").over(wb.rowsBetween(unbounded, -1))))
    summary = summary.withColumn("_fs", F.when(F.col("_carry").isNull() | (F.col("_first") > F.col("_carry") + gap),
                                               F.col("_first")))
    summary = summary.withColumn("_prev", F.max(F.coalesce("_last", "_fs")).over(wb.rowsBetween(unbounded, -1)))
    heads = summary.select(group, "_b", F.coalesce("_fs", "_prev").alias("_head"))
    return (r.join(heads, [group, "_b"]).withColumn("island", F.coalesce("_local", "_head"))
            .drop("_b", "_s", "_local", "_head"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node of each node's connected
    component.  ``nodes`` has a string column ``node``; ``edges`` has ``a``
    and ``b`` and is read as undirected.

    Each round a node takes the smallest label among itself and its
    neighbours, then jumps to the label of that label (pointer jumping), so
    labels travel about twice as far per round as plain propagation.  The
    round's labels, with a flag for those that moved, are checkpointed to
    the shared checkpoint folder: lineage stays one round long, a lost
    executor recomputes one round, and the stop test reads the checkpoint
    instead of recomputing the round.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where(F.col("a") != F.col("b")).distinct().checkpoint(eager=True)
    ends = both.select(F.col("a").alias("node"))
    labels = (nodes.select("node").unionByName(ends).distinct()
              .select(F.col("node").alias("a"), F.col("node").alias("label")).checkpoint(eager=True))
    while True:  # labels only get smaller, so this ends
        offered = both.join(labels, "a").select(F.col("b").alias("a"), "label", F.lit(None).cast("string").alias("_old"))
        best = (labels.withColumn("_old", F.col("label")).unionByName(offered)
                .groupBy("a").agg(F.min("label").alias("label"), F.max("_old").alias("_old")))
        hop = best.select(F.col("a").alias("label"), F.col("label").alias("_next"))
        step = (best.join(hop, "label", "left")
                .select("a", F.least("label", F.coalesce("_next", "label")).alias("label"), "_old")
                .withColumn("_moved", F.col("label") != F.col("_old")).drop("_old")
                .checkpoint(eager=True))
        labels = step.select("a", "label")
        if step.where("_moved").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
