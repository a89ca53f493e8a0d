"""The ledger of monthly pay runs. Runs are appended as published versions; earlier ones never change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepoints.operators.settlement import AMOUNT, CLOSING_DAY, month_range, pay_amounts
from carepoints.sources.publish import publish, version_roots
from carepoints.sources.tables import table_path

LEDGER_SCHEMA = f"run_date date, month date, doctor string, amount {AMOUNT}"


def run_closings(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """The closing of every monthly run from ``first``'s month to ``last``'s."""
    return [dt.datetime(m.year, m.month, CLOSING_DAY) for m in month_range(first, last)]


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    paths = [table_path(root, "pay_ledger") for _, root in sorted(version_roots(spark, target).items())]
    return spark.read.schema(LEDGER_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LEDGER_SCHEMA)


def append_pay_runs(
    spark: SparkSession, lines: DataFrame, rates: DataFrame, log: DataFrame, target: str, closings: list[dt.datetime]
) -> int:
    """Append the runs that the ledger lacks; returns their number. ``closings`` start with the ledger's first run.

    The first new run also settles what the ledger owes: it pays all dues so far less what earlier runs really paid,
    so the amounts add up to the due even if lines or edits with an old date came in since.
    """
    done = max(version_roots(spark, target), default="")
    new = [t for t in closings if t.date().isoformat() > done]
    if not new:
        return 0
    first = F.lit(new[0].date())
    due = pay_amounts(lines, rates, log, closings).withColumn("run_date", F.greatest("run_date", first))
    paid = read_ledger(spark, target).select(first.alias("run_date"), "month", "doctor", (-F.col("amount")).alias("amount"))
    rows = due.unionByName(paid).groupBy("run_date", "month", "doctor").agg(F.sum("amount").cast(AMOUNT).alias("amount"))
    publish({"pay_ledger": rows.where("amount <> 0")}, target, new[-1].date().isoformat())
    return len(new)
