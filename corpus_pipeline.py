"""The corpus pipeline: five stages from raw documents to token ids.

Each stage takes (spark, docs, root) and returns a table. ``run`` writes each
stage's result as Parquet and reads it again for the next, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepoints.llm import bpe, decontamination, line_dedup, near_dedup, quality
from carepoints.llm.common import documents
from carepoints.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the labels among the given documents."""
    model = quality.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.keep_good(docs, model)


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out the lines that a source repeats on many pages. Every document stays."""
    return line_dedup.drop_boilerplate(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates. Rows that repeat an id stay or go together."""
    groups = near_dedup.near_groups(docs, percent=line_dedup.NEAR_PERCENT)
    dropped = stored(groups.where("NOT kept").select("doc_id").distinct(), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Equal texts are judged alike, whatever their ids."""
    packed = docs.select(F.struct("*").alias("row"), F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    found = decontamination.find_passages(packed, spark.read.parquet(f"{root}/benchmark.parquet"), id_col="text_key")
    leaked = stored(found.where(F.size("hits") > 0).select("text_key").distinct(), "leaked-texts")
    return packed.join(leaked, "text_key", "left_anti").select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every document, and decode it again for a digest to check copies of the tokens against."""
    return bpe.training_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("lines", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
