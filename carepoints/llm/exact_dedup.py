"""Exact deduplication by a 128-bit content hash, with the texts compared byte by byte inside each hash group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepoints.llm.common import ascii_lower


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; NULL counts as the
    empty text. ``keep`` says whether the smallest (``min``) or largest
    (``max``) id of a group stays.

    Grouping by (hash, text) lets Spark compare the hash first and the bytes
    only where hashes agree, so two texts that share a hash stay apart. Equal
    texts are combined within each map task before the shuffle, so a text held
    by a third of all rows moves once per task. Each row then finds its group by
    the two digests; that join moves no texts, and a hot group is split by
    adaptive execution.

    Rows that repeat an id and text belong to one group, are each counted and
    each marked kept. A NULL id is kept only if all ids of its group are NULL.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
    chosen = {"min": F.min, "max": F.max}[keep]("_id")
    groups = (
        rows.groupBy(F.unhex(F.md5("_text")).alias("_hash"), "_text")
        .agg(chosen.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("_sha"), "keep_id", "group_size")
    )
    keyed = rows.select("_id", F.unhex(F.md5("_text")).alias("_hash"), F.sha2("_text", 256).alias("_sha"))
    return keyed.join(groups, ["_hash", "_sha"]).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )
