"""Catalog coverage: which billable items are on the rate card, per income and per item.

Counts come from distinct keys joined once; an inactive item is excluded in
the join condition so that incomes without active items still appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def active_items(catalog: DataFrame, income: str) -> DataFrame:
    """Catalog rows of one income whose status is exactly 'Y'."""
    return catalog.where((F.col("income") == F.lit(income)) & (F.col("istatus") == F.lit("Y")))


def rated_icodes(rates: DataFrame) -> DataFrame:
    """Distinct non-NULL item codes on the rate card."""
    return rates.where(F.col("icode").isNotNull()).select("icode").distinct()


def catalog_status(catalog: DataFrame, rates: DataFrame, income: str, limit: int | None = None) -> DataFrame:
    """Active items of one income, one row per matching rate row (or one row when unrated),
    flagged ``already_imported``; with ``limit``, the first rows by name."""
    items = active_items(catalog, income).select("icode", "name", "income", "istatus", "unitprice")
    matches = rates.where(F.col("icode").isNotNull()).select("icode", F.lit(True).alias("matched"))
    status = items.join(matches, "icode", "left").select(
        "icode", "name", "income", "istatus", "unitprice", F.col("matched").isNotNull().alias("already_imported")
    )
    if limit is not None:
        status = status.orderBy(F.col("name").asc_nulls_last(), F.col("icode").asc_nulls_last()).limit(limit)
    return status


def pending_items(catalog: DataFrame, rates: DataFrame, income: str) -> DataFrame:
    """Active items of one income not yet on the rate card."""
    items = active_items(catalog, income).select("icode", "name", "income", "istatus", "unitprice")
    return items.join(rated_icodes(rates), "icode", "left_anti")


def catalog_page(status: DataFrame, page: int = 1, size: int = 20) -> DataFrame:
    """One page of catalog status rows ordered by name (NULL last), icode, unflagged first.

    A page past the end shows the last page; there is always at least one page.
    """
    order = [F.col("name").asc_nulls_last(), F.col("icode").asc_nulls_last(), F.col("already_imported").asc()]
    page_count = max(1, -(-status.count() // size))
    page_no = min(max(page, 1), page_count)
    before = (page_no - 1) * size
    rows = status.orderBy(*order).offset(before).limit(size)
    return rows.select(
        (F.row_number().over(Window.orderBy(*order)) + F.lit(before)).cast("bigint").alias("row_no"),
        F.lit(page_no).cast("int").alias("page_no"),
        F.lit(page_count).cast("int").alias("page_count"),
        "icode",
        "name",
        "income",
        "istatus",
        "unitprice",
        "already_imported",
    )


def _income_counts(income: DataFrame, catalog: DataFrame, rates: DataFrame) -> DataFrame:
    incomes = income.where(F.col("income").isNotNull() & F.col("name").isNotNull())
    active = catalog.where(F.col("istatus") == F.lit("Y")).select("icode", "income")
    flagged = active.join(
        rated_icodes(rates).withColumn("rated", F.lit(True)), "icode", "left"
    )
    per_income = flagged.groupBy("income").agg(
        F.count_distinct("icode").alias("item_count"),
        F.count_distinct(F.when(F.col("rated"), F.col("icode"))).alias("imported_count"),
    )
    return incomes.join(per_income, "income", "left").select(
        "income",
        "name",
        "income_group",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("imported_count", F.lit(0)).cast("bigint").alias("imported_count"),
    )


def income_coverage(income: DataFrame, catalog: DataFrame, rates: DataFrame) -> DataFrame:
    """Per income: active items, how many are rated, how many remain, and pending/complete/empty."""
    counts = _income_counts(income, catalog, rates)
    remaining = F.col("item_count") - F.col("imported_count")
    return counts.select(
        "income",
        "name",
        "income_group",
        "item_count",
        "imported_count",
        remaining.alias("remaining"),
        F.when(remaining > 0, "pending").when(F.col("item_count") > 0, "complete").otherwise("empty").alias("status"),
    )


def imported_incomes(income: DataFrame, catalog: DataFrame, rates: DataFrame) -> DataFrame:
    """Incomes with at least one active item on the rate card, with imported and total counts."""
    counts = _income_counts(income, catalog, rates)
    return counts.where(F.col("imported_count") >= 1).select(
        "income",
        F.col("name").alias("income_name"),
        "imported_count",
        F.col("item_count").alias("total_count"),
    )


def rate_counts(rates: DataFrame, income: DataFrame) -> DataFrame:
    """Rate rows with an item code per non-NULL rate-card income, with the income's name."""
    per = rates.where(F.col("income").isNotNull()).groupBy("income").agg(F.count("icode").alias("rate_count"))
    names = income.select("income", F.col("name").alias("income_name"))
    return per.join(names, "income", "left").select("income", "income_name", "rate_count")
