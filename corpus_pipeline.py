"""From raw documents to packed training sequences.

Low-quality documents go first, then exact copies, then near copies; the rest
is packed.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.llm.exact_dedup import mark_copies
from deskline.llm.near_dedup import near_groups
from deskline.llm.packing import pack_documents
from deskline.llm.quality import GOOD, fit_machine, score_quality
from deskline.llm.scratch import ROW, numbered, stored
from deskline.llm.tokens import tokenizer_file

#: Percent of their shingles that documents share from which on one of them is left out.
SIMILAR = 80


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality score accepts."""
    machine = fit_machine(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, machine).where(f"score >= {GOOD}").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    marked = stored(mark_copies(docs).where("kept"), "marked")
    # Rows that repeat a doc_id are marked alike; the longest of them stays.
    repeated = (marked.where("group_size > 1").groupBy("text_sha256")
                .agg(F.max_by(F.struct(*docs.columns), F.length(F.coalesce("text", F.lit("")))).alias("longest")))
    return marked.where("group_size = 1").select(docs.columns).unionByName(repeated.select("longest.*"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = numbered(docs)
    dropped = stored(near_groups(rows, SIMILAR).where("not kept").select(ROW), "dropped")
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("MinHash near-dedup", dissimilar_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
