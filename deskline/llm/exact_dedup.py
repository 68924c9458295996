"""Exact de-duplication of documents that differ at most in white space.

Two passes over a counting Bloom filter find the texts that may repeat.  The
first pass counts how many documents set each cell; cells set at least twice
make the filter.  In the second pass a document whose cells are all in the
filter may have a copy: only such rows are shuffled and grouped.  The others
are unique and pass straight through.

The filter has a fixed number of blocks of 4 KB, so its broadcast size is
bounded (``blocks * 4`` KB).  With more documents than it can tell apart, more
rows are shuffled; the result stays exact.  About 10,000 documents a block
keep false alarms rare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_BITS = 32768
RESULT = ("keep_id", "group_size", "kept", "text_sha256")


def normalised_sha256(text: Column) -> Column:
    """SHA-256 of a text without white space; a missing text counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _cells(key: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a key and its two bits there."""
    h, g = F.xxhash64(key), F.xxhash64(key, F.lit("second"))
    bits = F.array_distinct(F.array(F.pmod(g, F.lit(BLOCK_BITS)),
                                    F.pmod(F.shiftright(g, 32), F.lit(BLOCK_BITS))))
    return F.pmod(h, F.lit(blocks)), bits


def _bit_set(bitmap: Column, bit: Column) -> Column:
    byte = F.substring(bitmap, (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.pmod(F.floor(value / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1


def mark_copies(docs: DataFrame, blocks: int = 2048) -> DataFrame:
    """``docs`` with the group of equal texts that each row belongs to.

    ``docs`` needs ``doc_id`` and ``text``.  Added: ``keep_id`` (the row that
    stays: the longest original text, then the smallest doc_id), ``group_size``,
    ``kept`` and ``text_sha256``; input columns of these names are replaced.
    Null, empty and all-white texts are equal to one another.  Rows that repeat
    a doc_id count each in ``group_size`` and get the same answer.  An empty
    table gives an empty table.
    """
    docs = docs.drop(*RESULT)
    keyed = docs.withColumn("text_sha256", normalised_sha256(F.col("text")))
    block, bits = _cells(F.col("text_sha256"), blocks)
    twice = (keyed.select(block.alias("block"), F.explode(bits).alias("bit"))
             .groupBy("block", "bit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .groupBy("block").agg(F.expr("bitmap_construct_agg(bit)").alias("bitmap"))
             .select(F.struct("block", "bitmap").alias("text_filter")))
    flagged = keyed.join(F.broadcast(twice), block == F.col("text_filter.block"), "left")
    maybe = F.coalesce(F.forall(bits, lambda b: _bit_set(F.col("text_filter.bitmap"), b)), F.lit(False))
    unique = (flagged.where(~maybe).drop("text_filter")
              .withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}))
    repeated = flagged.where(maybe).drop("text_filter")
    groups = (repeated.groupBy("text_sha256")
              .agg(F.max(F.struct(F.length(F.coalesce("text", F.lit(""))).alias("n"), (-F.col("doc_id")).alias("id"))).alias("best"),
                   F.count(F.lit(1)).alias("group_size"))
              .select("text_sha256", (-F.col("best.id")).alias("keep_id"), "group_size"))
    grouped = repeated.join(groups, "text_sha256").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return unique.unionByName(grouped)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mark_copies(docs.select("doc_id", "text")).select("doc_id", *RESULT)


#: The same result as ``exact_copies`` as one grouping.
EXACT_COPIES = r"""
with t as (select doc_id, coalesce(text, '') as text,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
           from documents)
select doc_id,
       first_value(doc_id) over (partition by text_sha256 order by length(text) desc, doc_id) as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       doc_id = first_value(doc_id) over (partition by text_sha256 order by length(text) desc, doc_id) as kept,
       text_sha256
from t
"""
