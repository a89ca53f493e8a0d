"""The point report and the aggregates built on it.

Every service line of a period earns its item's *current* point once: lines
are inner-joined to the rate card on the exact item code, then enriched with
item, income and doctor names. Rate status and dates, and the doctor's
active flag, are deliberately ignored, so an edit rescores past periods.

Plan shape: the fact scan is filtered on ``vstdate`` (pushed to Parquet and,
for date-partitioned tables, pruned by partition); the rate card and the
dimensions are broadcast after a bounded size check, so the report itself
is a map-only stage with no shuffle of service lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepoints.functions import expr as X

REPORT_COLUMNS = [
    "vstdate",
    "hn",
    "icode",
    "item_name",
    "point",
    "income",
    "income_name",
    "doctor_code",
    "doctor_name",
]


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def scored_lines(lines: DataFrame, rates: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Service lines paired with rate-card rows of the same icode (repeats on both sides repeat).

    Keeps every line column plus ``point`` and the rate's ``income`` as ``rate_income``.
    With both dates given, only lines with ``vstdate`` in the inclusive range.
    """
    if date_from is not None and date_to is not None:
        lines = lines.where(F.col("vstdate").between(F.lit(_as_date(date_from)), F.lit(_as_date(date_to))))
    rate_side = rates.where(F.col("icode").isNotNull()).select(
        "icode", "point", F.col("income").alias("rate_income")
    )
    return lines.join(rate_side, "icode")


def point_report(
    lines: DataFrame,
    rates: DataFrame,
    catalog: DataFrame,
    income: DataFrame,
    doctor: DataFrame,
    date_from,
    date_to,
    doctor_code: str | None = None,
    income_code: str | None = None,
    position_ids: Iterable[int] | None = None,
) -> DataFrame:
    """The flagship report: one row per (service line, rate row) pair of the period.

    Both dates are required and inclusive. Optional filters: the line's own
    doctor value, the rate's income, and the matched doctor's position (which
    drops lines of unknown doctors). An empty position list means no filter.
    """
    if date_from is None or date_to is None:
        raise ValueError("the point report needs both date_from and date_to")
    start, end = _as_date(date_from), _as_date(date_to)
    base = lines.where(F.col("vstdate").between(F.lit(start), F.lit(end)))
    if doctor_code is not None:
        base = base.where(F.col("doctor") == F.lit(doctor_code))
    pairs = scored_lines(base.select("vstdate", "hn", "icode", "doctor"), rates)
    if income_code is not None:
        pairs = pairs.where(F.col("rate_income") == F.lit(income_code))

    items = catalog.select("icode", F.col("name").alias("catalog_name"))
    incomes = income.select(F.col("income").alias("rate_income"), F.col("name").alias("income_label"))
    doctors = doctor.select(
        F.col("code").alias("doctor"),
        F.col("code").alias("doctor_code"),
        F.col("name").alias("doctor_name"),
        "position_id",
    )
    ids = sorted(set(position_ids or []))
    if ids:
        doctors = doctors.where(F.col("position_id").isin(ids))
        how = "inner"
    else:
        how = "left"
    doctors = doctors

    joined = (
        pairs.join(items, "icode", "left")
        .join(incomes, "rate_income", "left")
        .join(doctors, "doctor", how)
    )
    return joined.select(
        "vstdate",
        "hn",
        "icode",
        F.coalesce(F.col("catalog_name"), F.col("icode")).alias("item_name"),
        "point",
        F.col("rate_income").alias("income"),
        F.coalesce(F.col("income_label"), F.col("rate_income")).alias("income_name"),
        "doctor_code",
        "doctor_name",
    )


def group_report(report: DataFrame, members: DataFrame, group_id: int) -> DataFrame:
    """Report lines of the doctors stored as members of one work group (by exact doctor code)."""
    codes = members.where(F.col("group_id") == F.lit(group_id)).select(F.col("doctor_code")).distinct()
    return report.join(codes, "doctor_code", "left_semi").select(*REPORT_COLUMNS)


def report_total(report: DataFrame) -> DataFrame:
    """Line count (zero and NULL points included) and exact point total; empty input gives 0 and 0."""
    return report.agg(
        F.count(F.lit(1)).alias("line_count"),
        X.sum_or_zero("point").alias("total_point"),
    )


def nonzero_lines(report: DataFrame) -> DataFrame:
    """Report lines whose point is not exactly 0; NULL and negative points stay."""
    return report.where(X.is_not_zero("point"))


def with_doctor_group(report: DataFrame) -> DataFrame:
    """Add ``doctor_key`` (code, else name, else the unknown bucket) and the display ``group_name``."""
    return report.withColumn("doctor_key", X.doctor_group_key("doctor_code", "doctor_name")).withColumn(
        "group_name", X.doctor_display_name("doctor_name")
    )


def doctor_groups(report: DataFrame) -> DataFrame:
    """Per statement group of non-zero lines: doctor_key, doctor_name, line_count, total_point.

    The lines are aggregated by (key, display name) - the name follows from
    the key, and grouping on it keeps the aggregation hash-based with
    partial aggregation before the shuffle, so a doctor holding a large
    share of the lines costs one small row per task. A second, tiny
    aggregation guarantees one row per key.
    """
    grouped = with_doctor_group(nonzero_lines(report))
    partial = grouped.groupBy("doctor_key", "group_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        X.sum_or_zero("point").alias("total_point"),
    )
    # max_by keeps the lower aggregate: a duplicate-agnostic max would let the optimizer fold the
    # two levels into one sort-based aggregate over every line.
    return partial.groupBy("doctor_key").agg(
        F.max_by("group_name", "line_count").alias("doctor_name"),
        F.sum("line_count").cast("bigint").alias("line_count"),
        X.sum_or_zero("total_point").alias("total_point"),
    )


def doctor_point_summary(report: DataFrame) -> DataFrame:
    """Per-doctor subtotals of non-zero lines plus one grand-total row (none for an empty report)."""
    groups = doctor_groups(report)
    group_rows = groups.select(
        "doctor_key",
        "doctor_name",
        "line_count",
        F.lit(1).cast("bigint").alias("doctor_count"),
        "total_point",
        F.lit(False).alias("is_total"),
    )
    total = (
        groups.agg(
            F.coalesce(F.sum("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
            F.count(F.lit(1)).alias("doctor_count"),
            X.sum_or_zero("total_point").alias("total_point"),
        )
        .where(F.col("doctor_count") > 0)
        .select(
            F.lit(None).cast("string").alias("doctor_key"),
            F.lit(None).cast("string").alias("doctor_name"),
            "line_count",
            "doctor_count",
            "total_point",
            F.lit(True).alias("is_total"),
        )
    )
    return group_rows.unionByName(total)


def month_start_of(as_of) -> dt.date:
    d = _as_date(as_of)
    return d.replace(day=1)
