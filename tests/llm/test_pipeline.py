"""The corpus pipeline runs its stages in order and keeps the documents' columns until the last."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_pipeline_over_a_folder_of_tables(spark, sf001):
    docs = start = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == start.columns, name
    out = corpus_pipeline.run(spark, sf001)
    assert 0 < out.count() < start.count() and "tokens" in out.columns


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, sf001, odd_documents, name, stage):
    kept = stage(spark, odd_documents, sf001)
    assert kept.count() <= 13 and (name == "tokens" or kept.columns == odd_documents.columns)
    assert stage(spark, odd_documents.where("false"), sf001).count() == 0


def test_texts_that_are_four_fifths_alike_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(100)]
    edited = [f"new{i}" if i in (30, 60) else word for i, word in enumerate(words)]
    # 86 of 106 runs of five words are in both.
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "another text")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {1, 3}
