"""Data-quality reports over the service lines: unrated items, repeated rates, orphans, late and resent lines.

Each report is one scan of the service lines with the small dimensions
broadcast after a size check; multiplicities from repeated rate rows are
pre-aggregated per item so they multiply counts, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepoints.functions import expr as X
from carepoints.schemas import SERVICE_LINES
from carepoints.session import stored


def _rate_items(rates: DataFrame) -> DataFrame:
    """Per rated icode: the number of rate rows and their point sum (NULL as 0)."""
    return (
        rates.where(F.col("icode").isNotNull())
        .groupBy("icode")
        .agg(F.count(F.lit(1)).alias("rate_rows"), X.sum_or_zero("point").alias("rate_points"))
    )


def unrated_service_lines(lines: DataFrame, rates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Service-line items without any rate: lines, date span, doctors and catalog details."""
    rated = rates.where(F.col("icode").isNotNull()).select("icode").distinct()
    unrated = lines.join(rated, "icode", "left_anti").groupBy("icode").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("vstdate").alias("first_date"),
        F.max("vstdate").alias("last_date"),
        F.count_distinct("doctor").alias("doctors"),
    )
    items = catalog.select("icode", "name", "income", F.lit(True).alias("_known"))
    return unrated.join(items, "icode", "left").select(
        "icode",
        "line_count",
        "first_date",
        "last_date",
        "doctors",
        F.coalesce("_known", F.lit(False)).alias("in_catalog"),
        "name",
        "income",
    )


def duplicate_rate_fanout(lines: DataFrame, rates: DataFrame, date_from, date_to) -> DataFrame:
    """Items with two or more rate rows and the extra report rows and points the repeats create."""
    repeated = (
        rates.where(F.col("icode").isNotNull())
        .groupBy("icode")
        .agg(
            F.count(F.lit(1)).alias("rate_rows"),
            F.count_distinct("point").alias("distinct_points"),
            F.max(F.col("point").isNull()).alias("has_null_point"),
            X.sum_or_zero("point").alias("rate_points"),
        )
        .where(F.col("rate_rows") >= 2)
    )
    period = lines.where(F.col("vstdate").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")))
    counts = (
        period.select("icode")
        .join(repeated.select("icode"), "icode", "left_semi")
        .groupBy("icode")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    joined = repeated.join(counts, "icode", "left").withColumn("lines", F.coalesce("lines", F.lit(0)).cast("bigint"))
    return joined.select(
        "icode",
        "rate_rows",
        "distinct_points",
        "has_null_point",
        "lines",
        (F.col("lines") * (F.col("rate_rows") - 1)).cast("bigint").alias("extra_rows"),
        (F.col("lines").cast("decimal(20,0)") * F.col("rate_points")).cast("decimal(38,3)").alias("report_points"),
    )


def orphan_service_lines(
    lines: DataFrame, doctor: DataFrame, catalog: DataFrame, rates: DataFrame, patient: DataFrame
) -> DataFrame:
    """Line counts per problem: null_doctor, unknown_doctor, unknown_item, unrated_item, unknown_patient, bad_qty.

    One pass over the lines: doctor, item and rate references are flagged by
    broadcast joins to their (size-checked) key sets, and the flags are summed
    per patient number with partial aggregation. Only those per-patient rows,
    not the lines, are shuffled to meet the patient table, which grows with
    the data.
    """
    doctors = doctor.select(F.col("code").alias("doctor"), F.lit(True).alias("_doc")).distinct()
    items = catalog.select("icode", F.lit(True).alias("_item")).distinct()
    rated = rates.where(F.col("icode").isNotNull()).select("icode", F.lit(True).alias("_rate")).distinct()
    flagged = (
        lines.select("hn", "icode", "doctor", "qty")
        .join(doctors, "doctor", "left")
        .join(items, "icode", "left")
        .join(rated, "icode", "left")
    )

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    per_patient = flagged.groupBy("hn").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("doctor").isNull()).alias("null_doctor"),
        count_if(F.col("doctor").isNotNull() & F.col("_doc").isNull()).alias("unknown_doctor"),
        count_if(F.col("_item").isNull()).alias("unknown_item"),
        count_if(F.col("_rate").isNull()).alias("unrated_item"),
        count_if(F.col("qty").isNull() | (F.col("qty") <= 0)).alias("bad_qty"),
    )
    known = patient.select("hn", F.lit(True).alias("_pat")).distinct()
    checked = per_patient.join(known, "hn", "left")
    reasons = ["null_doctor", "unknown_doctor", "unknown_item", "unrated_item", "unknown_patient", "bad_qty"]
    totals = checked.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_pat").isNull(), F.col("lines")).otherwise(0)), F.lit(0)).cast("bigint").alias(r)
            if r == "unknown_patient"
            else F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r)
            for r in reasons
        ]
    )
    return totals.unpivot([], reasons, "reason", "line_count")


def late_service_lines(lines: DataFrame, rates: DataFrame, close_day: int = 5) -> DataFrame:
    """Per service month: lines recorded after the month closed (end of day ``close_day`` of the next month)."""
    closes_at = F.date_add(F.add_months(X.month_start("vstdate"), 1), close_day).cast("timestamp_ntz")
    late = lines.where(F.col("rxdatetime").isNotNull() & (F.col("rxdatetime") >= closes_at))
    items = _rate_items(rates)
    joined = late.select("icode", "vstdate", "rxdatetime").join(items, "icode", "left")
    return joined.groupBy(X.month_start("vstdate").alias("month")).agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.count("rate_rows").alias("late_rated_lines"),
        X.sum_or_zero("rate_points").alias("late_points"),
        F.max(F.datediff(F.to_date("rxdatetime"), F.col("vstdate"))).cast("int").alias("max_delay_days"),
    )


def repeated_service_lines(lines: DataFrame) -> DataFrame:
    """Groups of identical service lines (NULL equal to NULL) with two or more copies.

    Resent lines are rare, so hashes are counted first and only lines whose hash repeats are compared in full.
    """
    cols = SERVICE_LINES.fieldNames()
    hashed = lines.withColumn("line_hash", F.xxhash64(*cols))
    repeated = hashed.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line_hash")
    suspects = hashed.join(stored(repeated, "repeated-hashes"), "line_hash", "left_semi")
    return suspects.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
