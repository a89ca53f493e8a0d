"""What later changes do to months that are already paid: late lines and changed rates.

A month's points are settled at its closing, with the rate card as it then stood.
The rate card of every closing is rebuilt in one pass over the audit log: an item
keeps one row with its points at each closing, however often it was edited.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepoints.functions import expr as X
from carepoints.schemas import POINT_SUM, TS

# A month closes at midnight before this day of the next month.
CLOSING_DAY = 6
AMOUNT = "decimal(26,3)"


def closing_of(month: dt.date) -> dt.datetime:
    """When the statements of a month close."""
    return dt.datetime(month.year + month.month // 12, month.month % 12 + 1, CLOSING_DAY)


def month_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first day of every month from ``first``'s to ``last``'s."""
    start, end = (d.year * 12 + d.month - 1 for d in (first, last))
    return [dt.date(k // 12, k % 12 + 1, 1) for k in range(start, end + 1)]


def points_at(rates: DataFrame, log: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """(icode, points, points_now): each rated item's points at each of the rising ``times``, and on the stored rate card.

    Repeated rate rows of an item add up. At a time, the item has the new point of its last audit entry up to
    then; else the old point of its first later entry; else the stored point. An item whose first entry is
    a later creation (no old point) adds nothing yet.
    """
    cuts = F.array(*[F.lit(t).cast(TS) for t in times])
    entries = log.where("icode IS NOT NULL AND update_datetime IS NOT NULL")
    since = F.size(F.filter(cuts, lambda t: t < F.col("update_datetime")))
    order = F.struct("update_datetime", "p4p_point_log_id")
    steps = entries.groupBy("icode", since.alias("since")).agg(
        F.max_by(F.struct("point_new"), order).alias("left"), F.min_by(F.struct("point_old"), order).alias("found")
    )
    histories = steps.groupBy("icode").agg(F.array_sort(F.collect_list(F.struct("since", "left", "found"))).alias("steps"))
    stored = rates.where("icode IS NOT NULL").groupBy("icode").agg(
        F.count(F.lit(1)).alias("rows"), X.sum_or_zero("point").alias("points_now")
    )

    def at(k: Column) -> Column:
        done, later = F.filter("steps", lambda s: s["since"] <= k), F.filter("steps", lambda s: s["since"] > k)
        single = (
            F.when(F.size(done) > 0, F.try_element_at(done, F.lit(-1))["left"]["point_new"])
            .when(F.size(later) > 0, F.try_element_at(later, F.lit(1))["found"]["point_old"])
        )
        changed = F.coalesce(F.col("rows") * single, F.lit(0)).cast(POINT_SUM)
        return F.when(F.col("steps").isNull(), F.col("points_now")).otherwise(changed)

    return stored.join(histories, "icode", "left").select(
        "icode", F.transform(F.sequence(F.lit(0), F.lit(len(times) - 1)), at).alias("points"), "points_now"
    )


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def closed_month_adjustments(lines: DataFrame, rates: DataFrame, log: DataFrame) -> DataFrame:
    """Per month and doctor with rated lines: points at the month's closing, and what late lines and rate changes added since.

    A line recorded at or after its month's closing is late; one without a record time is not. ``log`` holds
    the audit entries that change scores.
    """
    first, last = lines.agg(F.min("vstdate"), F.max("vstdate")).first()
    months = month_range(first or dt.date(2000, 1, 1), last or dt.date(2000, 1, 1))
    points = points_at(rates, log, [closing_of(m) for m in months])
    month = X.month_start("vstdate")
    late = F.col("rxdatetime") >= F.date_add(F.add_months(month, 1), CLOSING_DAY - 1).cast(TS)
    counted = lines.groupBy(month.alias("month"), "doctor", "icode").agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late"))
    then = F.get("points", _month_number(F.col("month")) - (months[0].year * 12 + months[0].month))
    sums = counted.join(points, "icode").groupBy("month", "doctor").agg(
        X.sum_or_zero((F.col("lines") - F.col("late")) * then).alias("points_closed"),
        X.sum_or_zero(F.col("late") * F.col("points_now")).alias("late_points"),
        X.sum_or_zero(F.col("lines") * F.col("points_now")).alias("points_now"),
    )
    change = (F.col("points_now") - F.col("late_points") - F.col("points_closed")).cast(AMOUNT)
    return sums.select("month", "doctor", "points_closed", "late_points", change.alias("rate_change_points"), "points_now")


def pay_amounts(lines: DataFrame, rates: DataFrame, log: DataFrame, closings: Sequence[dt.datetime]) -> DataFrame:
    """(run_date, month, doctor, amount): what each monthly pay run pays for each month before its own.

    A run's due for a month is the sum over the lines recorded before its closing, at the rate card of that
    time; it pays what its due exceeds that of the run before. So a line counts in
    full at the first run that knows it, and later only where its item's points changed. ``closings`` are those of consecutive months.
    """
    first_run = closings[0].year * 12 + closings[0].month
    cuts = F.array(*[F.lit(t).cast(TS) for t in closings])
    recorded = F.coalesce(F.size(F.filter(cuts, lambda t: t <= F.col("rxdatetime"))), F.lit(0))
    starts = F.greatest(recorded, _month_number(F.col("vstdate")) + 1 - first_run, F.lit(0))
    starts = F.when(F.col("rxdatetime").isNull(), F.greatest(_month_number(F.col("vstdate")) + 1 - first_run, F.lit(0))).otherwise(starts)
    counted = lines.groupBy(X.month_start("vstdate").alias("month"), "doctor", "icode", starts.alias("run")).agg(F.count(F.lit(1)).alias("lines"))
    changes = F.filter(
        F.transform("points", lambda p, k: F.struct(k.alias("run"), (p - F.when(k > 0, F.get("points", k - 1)).otherwise(p)).cast(AMOUNT).alias("points"))),
        lambda c: c["points"] != 0,
    )
    points = points_at(rates, log, closings).select("icode", "points", changes.alias("changes"))
    known = F.struct(F.col("run"), F.get("points", F.col("run")).cast(AMOUNT).alias("points"))
    paid = (
        counted.where(F.col("run") < len(closings))
        .join(points, "icode")
        .select("month", "doctor", "lines", F.explode(F.concat(F.array(known), F.filter("changes", lambda c: c["run"] > F.col("run")))).alias("x"))
        .groupBy("x.run", "month", "doctor")
        .agg(X.sum_or_zero(F.col("lines") * F.col("x.points"), AMOUNT).alias("amount"))
    )
    dates = F.array(*[F.lit(t.date()) for t in closings])
    return paid.where("amount <> 0").select(F.get(dates, F.col("run")).alias("run_date"), "month", "doctor", "amount")
