"""Judge URLs by fixed rules and, where none fits, by a classifier on character n-grams.

The classifier is a logistic regression on hashed character n-grams of the
host and the path, trained from a small labelled table. Scoring is a map over
the rows: no shuffle, and nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ngrams(text: Column, mark: str) -> Column:
    """All character n-grams of ``text`` between boundary marks, told apart by ``mark``."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.when(F.length(framed) >= n, F.sequence(F.lit(1), F.length(framed) - (n - 1)))
        grams = F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))))
        return F.coalesce(grams, F.array().cast("array<string>"))

    return F.concat(*[of_size(n) for n in NGRAM_SIZES])


def _features(urls: DataFrame, host: str, path: str) -> DataFrame:
    """Add ``_features``. Digits count as one symbol, so page numbers carry no weight of their own."""
    plain = F.regexp_replace(F.lower(F.col(path)), r"\d", "0")
    grams = urls.withColumn("_grams", F.concat(_ngrams(F.col(host), "h:"), _ngrams(plain, "p:")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(grams)


def train(labelled: DataFrame, regularisation: float = 0.001) -> LogisticRegressionModel:
    """Fit the classifier on a table of (url, blocked 0/1)."""
    rows = labelled.select(
        url_host(F.col("url")).alias("_host"), url_path(F.col("url")).alias("_path"), F.col("blocked").cast("double")
    )
    fit = LogisticRegression(
        featuresCol="_features", labelCol="blocked", regParam=regularisation, maxIter=50, standardization=False
    )
    return fit.fit(_features(rows, "_host", "_path"))


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both NULL if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, action).otherwise(verdict)
    return name, verdict


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """One row per input row: id, host, path, rule, verdict (``allow`` or ``block``) and score.

    ``rules`` holds a few (``allow`` or ``block``, ``host/path``) pairs. A rule
    fits its host and every subdomain of it when the path starts with the
    rule's; the longest rule that fits decides. Other URLs are blocked when the
    classifier's score reaches ``threshold``. NULL and malformed URLs have an
    empty host and path and are judged by those. Repeated rows are judged alike,
    other columns are ignored, and an empty table gives an empty result.
    """
    rows = pages.select(
        F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )
    scored = train(labelled).transform(_features(rows, "host", "path"))
    rule, verdict = _rule(F.col("host"), F.col("path"), rules)
    score = vector_to_array("probability")[1]
    by_score = F.when(score >= threshold, "block").otherwise("allow")
    return scored.select(
        id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, by_score).alias("verdict"), score.alias("score")
    )
