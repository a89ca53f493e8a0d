"""Load raw service-line exports with the declared schema and keep a quarantine of unusable rows.

The file stream source records every file it has read in its checkpoint,
and the file sink commits a batch's files to its metadata log only when the
batch completes. So a rerun after a stop loads no file twice, and readers
of the output (which honour that log) only ever see whole batches.
Accepted rows are stored as the service-line table of the target folder,
partitioned by ``vstdate``, so ``Tables(spark, target)`` reads them directly
and a report's date range prunes partitions. Each batch is dealt by ranges of
date and patient before it is written: a date has one file, plus one for each
range border within it, and a very large date is shared by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carepoints.functions import expr as X
from carepoints.schemas import SERVICE_LINES
from carepoints.sources.tables import table_path

# Table names of the ingest outputs under the target folder.
ACCEPTED = "opitemrece"
QUARANTINE = "opitemrece_quarantine"


def quarantine_reason() -> Column:
    """Why a raw line is unusable, or NULL when it is accepted."""
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (X.trim_spaces(c) == F.lit(""))

    return (
        F.when(F.col("vstdate").isNull(), F.lit("missing_vstdate"))
        .when(blank("icode"), F.lit("missing_icode"))
        .when(blank("hn"), F.lit("missing_hn"))
    )


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, quarantined rows with a ``reason``)."""
    tagged = lines.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def start_ingest(spark: SparkSession, source: str, target: str, checkpoint_root: str) -> list[StreamingQuery]:
    """Start the accepted and quarantine writers over the export files under ``source``."""
    raw = spark.readStream.schema(SERVICE_LINES).parquet(source)
    accepted, quarantined = split_lines(raw)
    root = target.rstrip("/")
    acc = (
        accepted.repartitionByRange("vstdate", "hn").writeStream.format("parquet")
        .partitionBy("vstdate")
        .option("path", table_path(root, ACCEPTED))
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/accepted")
        .trigger(availableNow=True)
        .start()
    )
    quar = (
        quarantined.writeStream.format("parquet")
        .option("path", table_path(root, QUARANTINE))
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    return [acc, quar]


def read_accepted(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(SERVICE_LINES).parquet(table_path(target, ACCEPTED)).select(*SERVICE_LINES.fieldNames())


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType(SERVICE_LINES.fields + [T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(table_path(target, QUARANTINE))
