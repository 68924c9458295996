"""Near-duplicate vectors by exact cosine, without comparing all pairs in full.

Vectors are turned onto their principal axes, so the first coordinates carry
most of each product.  At cosine t, two unit vectors differ by at most
sqrt(2 - 2 t) in any coordinate.  Vectors of a label are therefore dealt into
cells of that width on the first two axes, and only neighbouring cells meet.
In a tile of vectors, products are summed over the leading axes first.  What
the other axes can still add is at most the product of the two remaining
norms; rows and columns where that cannot reach the threshold are left out of
the further axes.  Nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.llm.groups import components, in_tiles, map_groups
from deskline.llm.scratch import stored

THRESHOLD = 0.98
TILE_ROWS = 1024
#: Axes summed between two looks at the bound.
AXES_AT_ONCE = 16
#: Room for rounding in bounds; the threshold itself is exact.
SLACK = 1e-9


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The axes of the vectors' second moments, strongest first, as columns; empty without vectors."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                unit = _unit(batch["embedding"])
                total = unit.T @ unit if total is None else total + unit.T @ unit
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.record_batch([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    sums = (vectors.select("embedding").mapInArrow(moments, "i long, j long, v double")
            .groupBy("i", "j").agg(F.sum("v").alias("v")).orderBy("i", "j").toArrow())  # dimension squared
    size = int(len(sums) ** 0.5)
    return np.linalg.eigh(sums["v"].to_numpy().reshape(size, size))[1][:, ::-1]


def close_pairs(one: np.ndarray, two: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``one`` and ``two``, unit vectors on principal axes, have a cosine of ``threshold``."""
    result = np.zeros((len(one), len(two)), bool)
    rows, columns = np.arange(len(one)), np.arange(len(two))
    sums = np.zeros(result.shape)
    for at in range(0, one.shape[1], AXES_AT_ONCE):
        sums += one[rows, at:at + AXES_AT_ONCE] @ two[columns, at:at + AXES_AT_ONCE].T
        rest = (np.linalg.norm(m[k, at + AXES_AT_ONCE:], axis=1) for m, k in ((one, rows), (two, columns)))
        possible = sums + np.multiply.outer(*rest) >= threshold - SLACK
        some_rows, some_columns = possible.any(1), possible.any(0)
        rows, columns, sums = rows[some_rows], columns[some_columns], sums[some_rows][:, some_columns]
        if not len(rows):
            return result
    result[np.ix_(rows, columns)] = sums >= threshold - 1e-15
    return result


def _compare(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links between the vectors of a tile: (vec_id, other, n), n rows linked, one ``other`` of the same component."""
    ids, copies, part, x, y = (rows[c].to_numpy() for c in ("vec_id", "copies", "part", "x", "y"))
    unit = _unit(rows["turned"])
    alone = part[0] < 0
    one, two = (np.arange(len(ids)),) * 2 if alone else (np.flatnonzero(part == 0), np.flatnonzero(part == 1))
    links = close_pairs(unit[one], unit[two], threshold)
    for own, group in ((x, rows["group_x"][0].as_py()), (y, rows["group_y"][0].as_py())):
        links &= np.maximum.outer(own[one], own[two]) == group  # a pair counts in one of the groups that it shares
    if alone:
        np.fill_diagonal(links, False)
    left, right = ids[one].copy(), ids[two].copy()
    top = np.iinfo(np.int64).max
    while links.any():
        new_left = np.minimum(left, np.where(links, right[None, :], top).min(1))
        new_right = np.minimum(right, np.where(links, new_left[:, None], top).min(0))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    sides = [(ids[one], left, links @ copies[two])] + ([] if alone else [(ids[two], right, links.T @ copies[one])])
    vec, other, n = (np.concatenate(parts) for parts in zip(*sides))
    return pa.record_batch([pa.array(c[n > 0]) for c in (vec, other, n)], ["vec_id", "other", "n"])


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns
    are not read.  Only vectors of equal labels are compared.  Vectors that are
    null, empty, zero or hold null or non-finite parts, and those without a
    label, have no links, nor have vectors of different lengths.  Equal vectors
    are compared once and counted each.  Rows that repeat a vec_id or have none
    are vectors of their own; ``component_id`` is null where no vector that
    links reach has an id.
    """
    number = F.transform("embedding", lambda v: v.cast("double"))
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists(number, lambda v: v != 0))
    keyed = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = stored(keyed.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("vec_id", F.monotonically_increasing_id()), "vectors")  # ids may be missing or repeated; numbers are not
    size = F.size("embedding")
    shortest, longest = classes.agg(F.min(size), F.max(size)).first()
    filled = F.col("embedding") if shortest == longest else F.concat(
        F.transform("embedding", lambda v: v.cast("double")), F.array_repeat(F.lit(0.0), F.lit(longest) - size))
    points = classes.select("vec_id", F.xxhash64("label", size).alias("label"), "copies", filled.alias("embedding"))
    axes = principal_axes(points)
    width = float(np.sqrt(2 - 2 * threshold)) + SLACK

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                turned = _unit(batch["embedding"]) @ axes
                cells = np.floor(np.hstack([turned, np.zeros((len(turned), 1))])[:, :2] / width).astype(np.int64)
                flat = pa.ListArray.from_arrays(pa.array(np.arange(len(turned) + 1, dtype=np.int32) * turned.shape[1]),
                                                pa.array(turned.ravel()))
                yield pa.record_batch([batch["vec_id"], batch["label"], batch["copies"], flat, pa.array(cells[:, 0]),
                                       pa.array(cells[:, 1])], ["vec_id", "label", "copies", "turned", "x", "y"])

    dealt = (points.mapInArrow(turn, "vec_id long, label long, copies long, turned array<double>, x long, y long")
             .withColumn("group_x", F.explode(F.array("x", F.col("x") + 1)))
             .withColumn("group_y", F.explode(F.array("y", F.col("y") + 1)))
             .withColumn("cell", F.xxhash64("label", "group_x", "group_y")))
    found = stored(map_groups(in_tiles(dealt, "cell", "vec_id", TILE_ROWS), "tile", lambda rows: _compare(rows, threshold),
                              "vec_id long, other long, n long"), "similar")
    reached = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    least = (reached.join(classes.select(F.col("vec_id").alias("node"), "least_id"), "node")
             .groupBy("component").agg(F.min("least_id").alias("component_id")))
    reached = reached.join(least, "component").select("node", "component_id")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    whole = (classes.join(counts, "vec_id", "left").join(reached, F.col("vec_id") == reached["node"], "left")
             .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "least_id").alias("component_id")))
    answered = keyed.where("usable").join(whole, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    others = keyed.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                              F.col("vec_id").alias("component_id"))
    return answered.unionByName(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every embedding."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
