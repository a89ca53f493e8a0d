"""Running daily points per doctor from a stream of service-line exports.

Lines are joined to the static rate card as they arrive and aggregated by
(vstdate, doctor). There is deliberately no watermark: a line recorded
weeks late still updates its day, so the state holds one row per
(day, doctor), which grows with the calendar and the staff, not the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carepoints.functions import expr as X
from carepoints.schemas import POINT_SUM, SERVICE_LINES
from carepoints.streaming.common import read_latest, upsert_sink

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("vstdate", T.DateType()),
        T.StructField("doctor", T.StringType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("total_point", POINT_SUM),
    ]
)


def daily_points(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Pairs of lines and rate rows of the same icode, counted and summed per (vstdate, doctor).

    Works on a batch or a streaming ``lines`` frame alike.
    """
    rate_side = rates.where(F.col("icode").isNotNull()).select("icode", "point")
    pairs = lines.select("vstdate", "doctor", "icode").join(rate_side, "icode")
    return pairs.groupBy("vstdate", "doctor").agg(
        F.count(F.lit(1)).alias("line_count"), X.sum_or_zero("point").alias("total_point")
    )


def start_daily_points(
    spark: SparkSession,
    source: str,
    rates: DataFrame,
    target: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream: read export files under ``source``, upsert updated day rows into ``target``."""
    reader = spark.readStream.schema(SERVICE_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    lines = reader.parquet(source)
    writer = (
        daily_points(lines, rates)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_sink(target, "daily_points", ["vstdate", "doctor"], DAILY_SCHEMA))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_points(spark: SparkSession, target: str) -> DataFrame:
    found = read_latest(spark, target, "daily_points", DAILY_SCHEMA)
    return found if found is not None else spark.createDataFrame([], DAILY_SCHEMA)
