"""Each item's latest audited point, maintained from the audit log read as a stream.

The grouped ``max_by`` keeps one state row per item; a row arriving out of
time order still wins when it ranks first (newest time, then highest id,
NULL first for both).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carepoints.schemas import AUDIT_LOG, POINT, TS
from carepoints.streaming.common import read_latest, upsert_sink

FEED_SCHEMA = T.StructType(
    [
        T.StructField("icode", T.StringType()),
        T.StructField("point_new", POINT),
        T.StructField("update_datetime", TS),
        T.StructField("officer_name", T.StringType()),
        T.StructField("p4p_point_log_id", T.LongType()),
        T.StructField("changes", T.LongType()),
    ]
)


def latest_points(log: DataFrame) -> DataFrame:
    """Per icode: the rank-1 audit row's point, time, officer and id, and the number of rows."""
    key = F.struct(
        F.col("update_datetime").isNull().alias("t_null"),
        F.col("update_datetime").alias("t"),
        F.col("p4p_point_log_id").isNull().alias("i_null"),
        F.col("p4p_point_log_id").alias("i"),
    )
    agg = log.groupBy("icode").agg(
        F.max_by(F.struct("point_new", "update_datetime", "officer_name", "p4p_point_log_id"), key).alias("latest"),
        F.count(F.lit(1)).alias("changes"),
    )
    return agg.select(
        "icode",
        "latest.point_new",
        "latest.update_datetime",
        "latest.officer_name",
        "latest.p4p_point_log_id",
        "changes",
    )


def start_point_feed(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    reader = spark.readStream.schema(AUDIT_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return (
        latest_points(reader.parquet(source))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_sink(target, "latest_points", ["icode"], FEED_SCHEMA))
        .trigger(availableNow=True)
        .start()
    )


def current_feed(spark: SparkSession, target: str) -> DataFrame:
    found = read_latest(spark, target, "latest_points", FEED_SCHEMA)
    return found if found is not None else spark.createDataFrame([], FEED_SCHEMA)
