"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def test_documents_that_share_four_fifths_are_near_copies(spark):
    words = [f"w{i}" for i in range(100)]
    other = [f"x{i}" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other)), (3, "another text")], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.dissimilar_documents(spark, docs, "").collect()} == {1, 3}


def test_one_row_stays_of_repeated_rows(spark):
    texts = [" ".join(f"{c}{i}" for i in range(100)) for c in "abc"]
    near = texts[0].replace("a50 ", "changed ")
    rows = [(1, texts[0]), (1, texts[0]), (1, f" {texts[0]}"), (2, texts[1]), (2, near), (None, texts[2]), (None, texts[2])]
    once = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r["text"] for r in once.collect()) == sorted([f" {texts[0]}", texts[1], texts[2], near])
    for docs in (once, spark.createDataFrame(rows, SCHEMA)):
        left = [r["text"].strip() for r in corpus_pipeline.dissimilar_documents(spark, docs, "").collect()]
        assert sorted(left) == texts
