"""Visits and operations derived from service lines, and per-day doctor workload."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Revenue category of procedures and anesthesia; its lines are the operations.
PROCEDURE_INCOME = "10"


def visits_from_lines(lines: DataFrame) -> DataFrame:
    """Visits: the distinct (vn, hn, vstdate, vsttime) of the service lines."""
    return lines.select("vn", "hn", "vstdate", "vsttime").distinct()


def newest_by_date(df: DataFrame, date_col: str, order, limit: int, first_window_days: int = 7) -> DataFrame:
    """The first ``limit`` rows of ``df`` in ``order``, whose first key is ``date_col`` descending.

    Rows of later dates always come first, so only the newest dates are
    read: the search starts with the last ``first_window_days`` days and
    doubles the window until it holds ``limit`` rows or covers all dates.
    With date-partitioned tables each try reads only the partitions it needs.
    """
    bounds = df.agg(F.max(date_col).alias("hi"), F.min(date_col).alias("lo")).first()
    candidates = df
    if bounds is not None and bounds["hi"] is not None:
        hi, lo = bounds["hi"], bounds["lo"]
        days = first_window_days
        while hi - dt.timedelta(days=days) > lo:
            start = hi - dt.timedelta(days=days)
            recent = df.where((F.col(date_col) >= F.lit(start)) | F.col(date_col).isNull())
            if recent.limit(limit).count() >= limit:
                candidates = recent
                break
            days *= 2
    head = candidates.orderBy(*order).limit(limit)
    return head.withColumn("row_no", F.row_number().over(Window.orderBy(*order)))


def latest_visits(lines: DataFrame, vstdate: dt.date | None = None, limit: int = 100) -> DataFrame:
    """The newest visits by date then time (NULL first), optionally for one date."""
    visits = visits_from_lines(lines if vstdate is None else lines.where(F.col("vstdate") == F.lit(vstdate)))
    order = [
        F.col("vstdate").desc_nulls_first(),
        F.col("vsttime").desc_nulls_first(),
        F.col("vn").desc_nulls_first(),
        F.col("hn").desc_nulls_first(),
    ]
    top = newest_by_date(visits, "vstdate", order, limit)
    return top.select(F.col("row_no").cast("int"), "vn", "hn", "vstdate", "vsttime")


def operations_from_lines(lines: DataFrame, income: str = PROCEDURE_INCOME) -> DataFrame:
    """Operations: procedure lines, one per (vn, hn, icode, doctor, start time)."""
    stamp = F.concat_ws(" ", F.col("vstdate").cast("string"), F.col("vsttime"))
    parsed = F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss"))
    start = F.coalesce(parsed, F.col("vstdate").cast("timestamp")).cast("timestamp_ntz")
    return (
        lines.where(F.col("income") == F.lit(income))
        .select("vn", "hn", "icode", "doctor", "vstdate", start.alias("begin_date_time"))
        .distinct()
    )


def latest_operations(lines: DataFrame, start_date: dt.date | None = None, limit: int = 100) -> DataFrame:
    """The newest operations by start time, optionally from ``start_date`` on."""
    ops = operations_from_lines(lines)
    if start_date is not None:
        ops = ops.where(F.to_date("begin_date_time") >= F.lit(start_date))
    order = [
        F.col("begin_date_time").desc_nulls_first(),
        F.col("vn").desc_nulls_first(),
        F.col("icode").desc_nulls_first(),
        F.col("hn").desc_nulls_first(),
        F.col("doctor").desc_nulls_first(),
    ]
    top = newest_by_date(ops, "vstdate", order, limit)
    return top.select(F.col("row_no").cast("int"), "vn", "hn", "icode", "doctor", "begin_date_time")


def doctor_visit_counts(lines: DataFrame) -> DataFrame:
    """Per (vstdate, doctor as recorded): distinct visits, distinct patients and all lines."""
    return lines.groupBy("vstdate", "doctor").agg(
        F.count_distinct("vn").alias("visits"),
        F.count_distinct("hn").alias("patients"),
        F.count(F.lit(1)).alias("line_count"),
    )
