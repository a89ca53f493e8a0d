"""Working days and patients of every doctor for any period, from stored daily summaries.

A summary is one row per doctor and day with a mergeable sketch of the patients
seen. A period's figures come from the summaries alone, and new lines replace
only the summaries of their days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepoints.functions import expr as X
from carepoints.plans.incremental import publish_days, read_days, touched_days
from carepoints.plans.reports import HISTORY_FROM, HISTORY_TO
from carepoints.session import scratch_folder
from carepoints.sources.tables import Tables, open_tables

# Sketches of 2^12 registers have a standard error of 1.6%.
SKETCH_BITS = 12
SUMMARY = T.StructType(
    [T.StructField("vstdate", T.DateType()), T.StructField("doctor", T.StringType()), T.StructField("patients", T.BinaryType())]
)


def daily_summaries(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per doctor and day with lines of rated items."""
    rated = lines.select("vstdate", "doctor", "hn", "icode").join(rates.select("icode"), "icode", "left_semi")
    return rated.groupBy("vstdate", "doctor").agg(F.hll_sketch_agg("hn", SKETCH_BITS).alias("patients"))


def store_summaries(spark: SparkSession, lines: DataFrame, rates: DataFrame, target: str) -> None:
    """Store the summaries of all days."""
    publish_days(daily_summaries(lines, rates), target, "daily_activity")


def update_summaries(
    spark: SparkSession, lines: DataFrame, rates: DataFrame, target: str, record_from: dt.datetime, record_to: dt.datetime
) -> int:
    """Renew the summaries of the days that lines recorded in (record_from, record_to] belong to; returns their number."""
    days = touched_days(lines, record_from, record_to)
    if days:
        publish_days(daily_summaries(lines.where(F.col("vstdate").isin(days)), rates), target, "daily_activity")
    return len(days)


def read_summaries(spark: SparkSession, target: str) -> DataFrame:
    return read_days(spark, target, "daily_activity", SUMMARY)


def period_activity(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(from_month, to_month, doctor, active_days, patients_estimate) for every run of whole months within ``first`` to ``last``.

    Each period extends the one that ends a month earlier, so a sketch is merged once per period. A period that
    ends in months without lines has the figures of the last month that has some.
    """
    day, month = F.col("vstdate"), F.expr("INTERVAL 1 MONTH")
    months = summaries.where(day.between(first, last)).groupBy(X.month_start(day).alias("month"), "doctor").agg(
        F.hll_union_agg("patients").alias("patients"), F.count(F.lit(1)).alias("days")
    )
    starts = F.sequence(F.trunc(F.lit(first), "month"), F.col("month"), month)
    order = Window.partitionBy("from_month", "doctor").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("month").over(order), -1), F.trunc(F.lit(last), "month"))
    running = months.withColumn("from_month", F.explode(starts)).select(
        "from_month",
        "doctor",
        F.sum("days").over(so_far).alias("active_days"),
        F.greatest(F.hll_sketch_estimate(F.hll_union_agg("patients").over(so_far)), F.lit(1)).cast("long").alias("patients_estimate"),
        F.sequence("month", until, month).alias("ends"),
    )
    return running.select("from_month", F.explode("ends").alias("to_month"), "doctor", "active_days", "patients_estimate")


def doctor_period_activity(
    spark: SparkSession, root: str | Tables, target: str | None = None, date_from=HISTORY_FROM, date_to=HISTORY_TO
) -> DataFrame:
    """Every doctor's activity in all periods of whole months, after storing the daily summaries under ``target`` or a new folder."""
    t, target = open_tables(spark, root), target or scratch_folder(spark, "daily-activity")
    store_summaries(spark, t.opitemrece, t.p4p_doctor_point, target)
    return period_activity(read_summaries(spark, target), dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to))
