"""Keep a table of daily points per doctor current by upserting the days new lines touch.

A batch is the lines recorded in (record_from, record_to] (a line without a
record time counts as recorded on its service date). Every service date
the batch touches is recomputed in full from all lines known for that date,
and only those days' rows are written, as one published version of the
table. The table's content is, for each date, the rows of the newest
version holding that date: an upsert by day, merged on read, that never
rewrites or deletes earlier files. The table has one row per (day, doctor),
so a version is small however many lines its days hold. Recomputing instead
of adding makes a rerun of any batch harmless, and a late line simply updates
its day. After rate edits, the days that hold an edited item are rescored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepoints.functions import expr as X
from carepoints.schemas import POINT_SUM, TS
from carepoints.sources.publish import next_version, publish, version_roots
from carepoints.sources.tables import table_path

DAILY_UPSERT_SCHEMA = T.StructType(
    [
        T.StructField("doctor", T.StringType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("total_point", POINT_SUM),
        T.StructField("last_recorded", TS),
        T.StructField("vstdate", T.DateType()),
    ]
)


def record_time(lines: DataFrame):
    return F.coalesce(F.col("rxdatetime"), F.col("vstdate").cast(TS))


def daily_rows(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """(vstdate, doctor) rows over lines paired with rate rows: pairs, point sum, last record time."""
    rate_side = rates.where(F.col("icode").isNotNull()).select("icode", "point")
    pairs = lines.select("vstdate", "doctor", "icode", "rxdatetime").join(rate_side, "icode")
    return pairs.groupBy("vstdate", "doctor").agg(
        F.count(F.lit(1)).alias("line_count"),
        X.sum_or_zero("point").alias("total_point"),
        F.max("rxdatetime").alias("last_recorded"),
    )


def _recorded_between(record_from: dt.datetime, record_to: dt.datetime) -> Column:
    """Lines recorded in (record_from, record_to], stated on the plain columns so that the scan can apply it."""
    at, day = F.col("rxdatetime"), F.col("vstdate")
    undated = at.isNull() & (day > F.lit(record_from.date())) & (day <= F.lit(record_to.date()))
    return ((at > F.lit(record_from).cast(TS)) & (at <= F.lit(record_to).cast(TS))) | undated


def publish_days(rows: DataFrame, target: str, name: str) -> None:
    """Publish whole days as a new version. Every run has a version of its own, so the latest figures always win."""
    publish({name: rows}, target, next_version(rows.sparkSession, target, uuid.uuid4().hex))


def read_days(spark: SparkSession, target: str, name: str, schema: T.StructType) -> DataFrame:
    """For each service date, the rows of the newest version that holds it. All versions are read in one scan."""
    paths = [table_path(root, name) for _, root in sorted(version_roots(spark, target).items())]
    if not paths:
        return spark.createDataFrame([], schema)
    version = F.regexp_extract("_metadata.file_path", r"/versions/([^/]+)/attempt-", 1)
    rows = spark.read.schema(schema).parquet(*paths).withColumn("_version", version)
    newest = rows.groupBy("vstdate").agg(F.max("_version").alias("_version"))
    return rows.join(newest, ["vstdate", "_version"], "left_semi").select(*schema.fieldNames())


def touched_days(lines: DataFrame, record_from: dt.datetime, record_to: dt.datetime) -> list[dt.date]:
    """The service dates of the lines recorded in (record_from, record_to]."""
    batch = lines.where(_recorded_between(record_from, record_to))
    return [r["vstdate"] for r in batch.select("vstdate").distinct().collect()]


def _publish_points(rows: DataFrame, target: str) -> None:
    publish_days(rows.select(*DAILY_UPSERT_SCHEMA.fieldNames()), target, "daily_points")


def upsert_daily_points(
    spark: SparkSession, lines: DataFrame, rates: DataFrame, target: str, record_from: dt.datetime, record_to: dt.datetime
) -> int:
    """Upsert the days touched by lines recorded in (record_from, record_to]; returns the number of days."""
    touched = touched_days(lines, record_from, record_to)
    if touched:
        _publish_points(daily_rows(lines.where(F.col("vstdate").isin(touched)), rates), target)
    return len(touched)


def refresh_daily_points(
    spark: SparkSession, lines: DataFrame, rates: DataFrame, edited: DataFrame, target: str
) -> int:
    """Rescore the stored days that hold an edited item (``edited``: icode); returns the number of days rewritten.

    Only days whose figures differ are published, so a second refresh with the same rate card writes nothing.
    """
    days = lines.join(edited.select("icode").distinct(), "icode", "left_semi").select("vstdate").distinct()
    fresh = daily_rows(lines.join(days, "vstdate", "left_semi"), rates).checkpoint(eager=True)
    columns = ["vstdate", "doctor", "line_count", "total_point"]
    differing = fresh.select(*columns).exceptAll(read_daily_points(spark, target).select(*columns))
    changed = [r["vstdate"] for r in differing.select("vstdate").distinct().collect()]
    if changed:
        _publish_points(fresh.where(F.col("vstdate").isin(changed)), target)
    return len(changed)


def read_daily_points(spark: SparkSession, target: str) -> DataFrame:
    """The current table: for each service date, the rows of the newest version holding it."""
    columns = ["vstdate", "doctor", "line_count", "total_point", "last_recorded"]
    return read_days(spark, target, "daily_points", DAILY_UPSERT_SCHEMA).select(*columns)


def monthly_batches(first: dt.datetime, last: dt.datetime, months: int = 3) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive (from, to] record-time windows of ``months`` calendar months covering [first, last]."""
    tick = dt.timedelta(microseconds=1)

    def boundary(k: int) -> dt.datetime:
        index = first.year * 12 + (first.month - 1) + k * months
        return dt.datetime(index // 12, index % 12 + 1, 1)

    out = []
    k = 0
    while boundary(k) <= last:
        out.append((boundary(k) - tick, boundary(k + 1) - tick))
        k += 1
    return out
