"""The corpus operators as jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepoints.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    near_dedup,
    privacy,
    quality,
    search,
    sharding,
    toxicity,
    url_filter,
    whitening,
)
from carepoints.llm.common import documents
from carepoints.llm.url_labels import url_labels

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by classifier."""
    return url_filter.judge_urls(spark.read.parquet(f"{root}/pages.parquet"), url_labels(spark), URL_RULES)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded with the vocabulary in the folder TOKENIZER_DIR names."""
    return bpe.token_digests(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dedup.near_groups(documents(spark, root))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that each document belongs to; the newest document stays."""
    return exact_dedup.exact_groups(documents(spark, root), keep="max")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that their source repeats on many pages."""
    return line_dedup.drop_boilerplate(documents(spark, root))


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The shard that each document is written to."""
    return sharding.assign_shards(documents(spark, root))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    return decontamination.passage_digests(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score. Labels of one fold of four are held out for evaluation."""
    docs, held_out = documents(spark, root), quality.fold(F.col("doc_id"), 4) == 2
    model = quality.train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return quality.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic. Labels of one fold of four are held out for evaluation."""
    docs, held_out = documents(spark, root), quality.fold(F.col("doc_id"), 4) == 2
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's place along the 16 leading components of all distinct ones, in standard deviations."""
    return whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The documents that are closest to each benchmark item by their words."""
    return search.top_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language. One fold of five is held out for evaluation."""
    docs, held_out = documents(spark, root), quality.fold(F.col("doc_id"), 5) == 0
    found = language.identify(docs, training=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced. The key comes from the setting carepoints.privacy.key, or is random for this run."""
    key = spark.conf.get("carepoints.privacy.key", None) or secrets.token_hex(32)
    return privacy.replace_personal_data(documents(spark, root), key)
