"""Byte-limited shards by extendible hashing.

A directory is indexed by the leading bits of a hash of the row's id. A bucket
that exceeds the byte limit is split on the next bit; others stay as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepoints.operators.ordering import number_within
from carepoints.session import stored

SHARD_BYTES = 64 * 1024 * 1024

# Bits resolved in one pass over the rows that are still in oversized buckets.
_STEP = 6
_BITS = 64


def _prefix(bits: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits, as a number."""
    shift = F.lit(_BITS) - F.lit(depth) if isinstance(depth, int) else F.lit(_BITS) - depth
    # A shift by all 64 bits would leave a Java long as it is.
    return F.when(shift >= _BITS, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", bits, shift.cast("int")))


def _label(prefix: Column, depth: Column) -> Column:
    return F.when(depth == 0, F.lit("")).otherwise(F.lpad(F.bin(prefix), depth, F.lit("0")))


def _split(rows: DataFrame, top: int, bottom: int, limit: int) -> DataFrame:
    """Directory entries for the prefixes of ``bottom`` bits: the least depth from ``top`` on at which the bucket fits.

    ``depth`` is NULL where even ``bottom`` bits leave too much.
    """
    cells = rows.groupBy(_prefix(F.col("bits"), bottom).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
    nodes = cells.select(
        "cell", "n_bytes", F.explode(F.sequence(F.lit(top), F.lit(bottom))).alias("depth")
    ).withColumn("node", F.expr(f"shiftrightunsigned(cell, {bottom} - depth)"))
    sums = nodes.groupBy("depth", "node").agg(F.sum("n_bytes").alias("shard_bytes"))
    fits = F.when(F.col("shard_bytes") <= limit, F.struct("depth", "node", "shard_bytes"))
    return (
        nodes.drop("n_bytes").join(sums, ["depth", "node"])
        .groupBy("cell")
        .agg(F.min(fits).alias("at"))
        .select("cell", F.col("at.depth").alias("depth"), F.col("at.node").alias("node"), F.col("at.shard_bytes").alias("shard_bytes"))
    )


def assign_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES
) -> DataFrame:
    """One row per input row: id, shard, n_bytes (of the text), shard_bytes (of the whole shard).

    ``shard`` is the bucket's hash prefix in bits. No shard holds more than
    ``limit`` bytes, except one that holds a single text larger than that.
    The directory starts at the depth where a bucket holds eight limits on
    average, and only rows of oversized buckets are looked at again.

    Rows that repeat an id (or have none) share all hash bits. If such rows
    alone exceed the limit they fill a chain of overflow shards, labelled
    ``bits+number``. A NULL text has 0 bytes. Other columns are ignored, and an
    empty table gives an empty result.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("bits"), size.alias("n_bytes")), "shard-rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    top = max(0, math.ceil(math.log2(max(1, total / limit))) - 3)
    done, left = [], rows
    while True:
        bottom = min(_BITS, top + _STEP)
        directory = stored(_split(left, top, bottom, limit), "shard-directory")
        placed = left.withColumn("cell", _prefix(F.col("bits"), bottom)).join(directory, "cell")
        done.append(
            placed.where("depth IS NOT NULL").select(
                "id", _label(F.col("node"), F.col("depth")).alias("shard"), "n_bytes", "shard_bytes"
            )
        )
        if directory.where("depth IS NULL").isEmpty():
            break
        left = placed.where("depth IS NULL").select("id", "bits", "n_bytes")
        # Rows with all bits in common can't be split further.
        alike = left.groupBy("bits").agg(F.sum("n_bytes").alias("alike_bytes")).where(F.col("alike_bytes") > limit)
        left = left.join(stored(alike, "shard-overflow"), "bits", "left")
        done.append(_overflow(left.where("alike_bytes IS NOT NULL").drop("alike_bytes"), limit))
        if bottom == _BITS:
            break
        left = stored(left.where("alike_bytes IS NULL").drop("alike_bytes"), "shard-rest")
        top = bottom
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed("id", id_col)


def _overflow(rows: DataFrame, limit: int) -> DataFrame:
    """Chains of shards for rows with equal hash bits: each shard takes as many rows as fit if all were the largest."""
    numbered = number_within(rows, ["bits"], [F.col("n_bytes").desc()], "row_no")
    largest = rows.groupBy("bits").agg(F.max("n_bytes").alias("largest"))
    per_shard = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest(F.lit(1), F.col("largest"))))
    chained = numbered.join(largest, "bits").select(
        "id",
        F.concat(_label(F.col("bits"), F.lit(_BITS)), F.lit("+"), F.floor((F.col("row_no") - 1) / per_shard)).alias("shard"),
        "n_bytes",
    )
    return chained.join(chained.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")), "shard").select(
        "id", "shard", "n_bytes", "shard_bytes"
    )


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as Parquet, one folder per shard (``shard=bits``), with all columns. Ids must be unique and not NULL."""
    shards = assign_shards(docs, id_col, text_col, limit).select(id_col, "shard")
    docs.join(shards, id_col).repartition("shard").write.partitionBy("shard").parquet(path)
