"""Work on groups of rows of any size, and components of a graph, without one task per group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskline.llm.scratch import stored

#: Links of a graph that a task takes, and the tasks at least; small graphs would lose their time in tasks without rows.
TASK_LINKS, LEAST_TASKS = 500_000, 8


def in_tiles(rows: DataFrame, group: str, row_id: str, size: int) -> DataFrame:
    """``rows`` dealt out so that any two rows of a group meet, in tiles of at most about ``2 * size`` rows.

    A group of n rows is cut into n / size blocks, and each pair of blocks is a
    tile.  Added: ``tile``, a hash that names group and blocks, and ``part``:
    -1 in a tile of one block, else 0 or 1 for the first or second block, so
    that a pair of rows with parts (-1, -1) or (0, 1) occurs in one tile only.
    """
    large = (rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size)
             .select(group, F.ceil(F.col("n") / size).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (rows.join(large, group, "left").withColumn("block", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return dealt.select(
        *rows.columns,
        F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
        F.when(F.col("block") == F.col("other"), -1).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("part"))


def map_groups(rows: DataFrame, group: str, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``work`` on the rows of each value of ``group``, one group in memory at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done() -> Iterator[pa.RecordBatch]:
            if held and (out := work(pa.Table.from_batches(held))) is not None:
                yield out
            held.clear()

        for batch in batches:
            keys = batch[group].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                if held and held[-1][group][0].as_py() != keys[start]:
                    yield from done()
                held.append(batch.slice(start, end - start))
        yield from done()

    return rows.repartition(group).sortWithinPartitions(group).mapInArrow(run, schema)


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    ``links`` has ids ``a`` and ``b``.  Each round links all larger neighbours
    of a node to its smallest neighbour, then all smaller ones, until only
    stars are left.  Rounds grow with the logarithm of a component's size, and
    no component is ever gathered in one place.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    tasks = max(LEAST_TASKS, pairs.count() // TASK_LINKS)  # links never get more
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low, high = F.min("b"), F.max("b")
        nodes = stored(both.groupBy("a").agg(F.least("a", low).alias("low"), ((low < F.col("a")) & (low < high)).alias("between"))
                       .coalesce(tasks), "nodes")
        if nodes.where("between").isEmpty():  # a leaf of a star has one neighbour, its centre only larger ones
            return nodes.select(F.col("a").alias("node"), F.col("low").alias("component"))
        larger = (both.where("b > a").join(nodes, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .repartition("a").distinct().withColumn("low", F.min("b").over(Window.partitionBy("a"))))
        moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        pairs = stored(larger.select(moved.alias("a"), F.col("low").alias("b")).coalesce(tasks), "links")
