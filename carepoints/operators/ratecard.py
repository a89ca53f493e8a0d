"""Rate card listings, totals and the catalog import.

An import offers one income's active catalog items. Items missing from the
rate card are added at point 0 with ids continuing from the current maximum;
items missing from the worksheet are added with their names and prices (the
two checks are independent); each new rate gets one creation audit row.
Existing rows are never changed.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepoints.functions import constants as C
from carepoints.functions import expr as X
from carepoints.operators.catalog import active_items
from carepoints.operators.ordering import number_within
from carepoints.schemas import AUDIT_LOG, POINT, POINT_SUM, PRICE, RATE_CARD, TS, WORKSHEET


def rate_card_listing(
    rates: DataFrame, catalog: DataFrame, income: DataFrame, income_code: str | None = None, limit: int | None = None
) -> DataFrame:
    """Rate rows with the catalog's item name and the income's name (NULL when missing).

    Optionally one income only, and with ``limit`` the first rows by (income, icode).
    """
    if income_code is not None:
        rates = rates.where(F.col("income") == F.lit(income_code))
    items = catalog.select("icode", F.col("name").alias("item_name"))
    names = income.select("income", F.col("name").alias("income_name"))
    listing = rates.join(items, "icode", "left").join(names, "income", "left").select(
        *RATE_CARD.fieldNames(), "item_name", "income_name"
    )
    if limit is not None:
        order = [F.col("income").asc_nulls_last(), F.col("icode").asc_nulls_last(), F.col("p4p_items_point_id").asc_nulls_last()]
        listing = listing.orderBy(*order).limit(limit)
    return listing


def rate_card_total(rates: DataFrame, income_code: str | None = None) -> DataFrame:
    """Row count and exact point sum of the rate card, inactive rows included (0 and 0 when empty)."""
    if income_code is not None:
        rates = rates.where(F.col("income") == F.lit(income_code))
    return rates.agg(F.count(F.lit(1)).alias("rate_count"), X.sum_or_zero("point").alias("total_point"))


def rate_card_export_rows(rates: DataFrame, catalog: DataFrame, income: DataFrame) -> DataFrame:
    """The export's rows: numbered by income, icode, id and point (NULL last), NULL points as 0."""
    listing = rate_card_listing(rates, catalog, income).select(
        "p4p_items_point_id", "icode", "item_name", "income", "income_name", "point", "istatus", "update_datetime"
    )
    numbered = number_within(
        listing,
        [],
        [
            F.col("income").asc_nulls_last(),
            F.col("icode").asc_nulls_last(),
            F.col("p4p_items_point_id").asc_nulls_last(),
            F.col("point").asc_nulls_last(),
        ],
        name="row_no",
    )
    return numbered.select(
        "row_no",
        "icode",
        "item_name",
        "income",
        "income_name",
        F.coalesce(F.col("point"), F.lit(0)).cast(POINT).alias("point"),
        "istatus",
        "update_datetime",
    )


def next_id_base(df: DataFrame, id_col: str):
    """Scalar column: the largest existing id, or 0 when there is none."""
    return F.coalesce(df.agg(F.max(id_col).alias("m")).scalar(), F.lit(0))


class ImportResult:
    """Everything one import produces, from one snapshot of the tables. Rows that need new ids are numbered only when asked for."""

    def __init__(
        self, summary: DataFrame, absent: DataFrame, new_worksheet: DataFrame, rates: DataFrame, worksheet: DataFrame,
        log: DataFrame, now: dt.datetime, officer_id: int | None, officer_name: str | None,
    ):
        self.summary = summary
        self.new_worksheet = new_worksheet
        self._absent, self._rates, self._worksheet, self._log = absent, rates, worksheet, log
        self._now, self._officer = now, (officer_id, officer_name)

    @cached_property
    def new_rates(self) -> DataFrame:
        return new_rates(self._absent, self._rates, self._now)

    @cached_property
    def new_audit(self) -> DataFrame:
        return creation_audit_rows(self._absent, self._log, self._now, *self._officer)

    @property
    def next_rates(self) -> DataFrame:
        return self._rates.select(*RATE_CARD.fieldNames()).unionByName(self.new_rates)

    @property
    def next_worksheet(self) -> DataFrame:
        return self._worksheet.select(*WORKSHEET.fieldNames()).unionByName(self.new_worksheet)

    @property
    def next_audit(self) -> DataFrame:
        return self._log.select(*AUDIT_LOG.fieldNames()).unionByName(self.new_audit)


def unrated_items(offered: DataFrame, rates: DataFrame) -> DataFrame:
    """Offered items absent from the rate card, one row per icode."""
    firsts = offered.groupBy("icode").agg(F.min_by(F.struct("istatus", "income"), F.struct("name", "istatus", "income")).alias("item"))
    return firsts.join(rates.where(F.col("icode").isNotNull()).select("icode"), "icode", "left_anti")


def new_rates(absent: DataFrame, rates: DataFrame, now: dt.datetime) -> DataFrame:
    """The rows of :func:`unrated_items` as new rate rows with continuing ids (by icode)."""
    numbered = number_within(absent, [], [F.col("icode").asc()], name="_n")
    base = next_id_base(rates, "p4p_items_point_id")
    return numbered.select(
        (base + F.col("_n")).cast("int").alias("p4p_items_point_id"),
        "icode",
        F.lit(None).cast("int").alias("p4p_items_type_id"),
        F.lit(0).cast(POINT).alias("point"),
        X.default_if_blank("item.istatus", "Y").alias("istatus"),
        F.col("item.income").alias("income"),
        F.lit(None).cast("date").alias("begin_date"),
        F.lit(None).cast("date").alias("finish_date"),
        F.lit(now).cast(TS).alias("update_datetime"),
    )


def new_worksheet_rows(offered: DataFrame, worksheet: DataFrame, income: DataFrame, income_code: str) -> DataFrame:
    """Offered items absent from the worksheet, with the requested income's name, item name and price."""
    firsts = offered.groupBy("icode").agg(F.min_by(F.struct("name", "unitprice"), F.struct("name", "unitprice")).alias("item"))
    absent = firsts.join(
        worksheet.where(F.col("icode").isNotNull()).select("icode").distinct(), "icode", "left_anti"
    )
    income_name = income.where(F.col("income") == F.lit(income_code)).agg(F.max("name").alias("n")).scalar()
    return absent.select(
        F.coalesce(income_name, F.lit("")).alias("income_name"),
        "icode",
        F.coalesce(F.col("item.name"), F.lit("")).alias("meaning"),
        F.coalesce(F.col("item.unitprice"), F.lit(0)).cast(PRICE).alias("price"),
        F.lit(None).cast(POINT).alias("point_old"),
        F.lit(None).cast(POINT).alias("point_new"),
        F.lit(None).cast("string").alias("icd9cm"),
    )


def creation_audit_rows(
    inserted: DataFrame, log: DataFrame, now: dt.datetime, officer_id: int | None = None, officer_name: str | None = None
) -> DataFrame:
    """One audit row per inserted rate (NULL -> 0), ids continuing from the log's maximum by icode."""
    numbered = number_within(inserted.select("icode"), [], [F.col("icode").asc()], name="_n")
    base = next_id_base(log, "p4p_point_log_id")
    return numbered.select(
        (base + F.col("_n")).cast("bigint").alias("p4p_point_log_id"),
        "icode",
        F.lit(None).cast(POINT).alias("point_old"),
        F.lit(0).cast(POINT).alias("point_new"),
        F.lit(now).cast(TS).alias("update_datetime"),
        F.lit(officer_id).cast("int").alias("officer_id"),
        F.lit(officer_name or C.SYSTEM_OFFICER).alias("officer_name"),
    )


def import_income(
    catalog: DataFrame,
    income: DataFrame,
    rates: DataFrame,
    worksheet: DataFrame,
    log: DataFrame,
    income_code: str | None,
    now: dt.datetime,
    officer_id: int | None = None,
    officer_name: str | None = None,
    check_offer: bool = True,
) -> ImportResult:
    """Import one income's active catalog items into the rate card and the worksheet, with audit rows.

    Refuses a run without an income, or (with ``check_offer``) with nothing
    to offer. Running it again on its own output inserts nothing.
    """
    if not income_code:
        raise ValueError("an import needs an income code")
    offered = active_items(catalog, income_code).select("icode", "name", "income", "istatus", "unitprice")
    if check_offer and offered.isEmpty():
        raise ValueError(f"income {income_code!r} offers no active items")
    absent = unrated_items(offered, rates)
    sheet_new = new_worksheet_rows(offered, worksheet, income, income_code)
    offered_n = offered.agg(F.count(F.lit(1)).alias("n")).scalar()
    inserted_n = absent.agg(F.count(F.lit(1)).alias("n")).scalar()
    sheet_n = sheet_new.agg(F.count(F.lit(1)).alias("n")).scalar()
    spark = catalog.sparkSession
    summary = spark.range(1).select(
        F.lit(income_code).alias("income"),
        offered_n.cast("bigint").alias("offered"),
        inserted_n.cast("bigint").alias("rates_inserted"),
        (offered_n - inserted_n).cast("bigint").alias("rates_skipped"),
        sheet_n.cast("bigint").alias("worksheet_inserted"),
        F.lit(0).cast("bigint").alias("updated"),
    )
    return ImportResult(summary, absent, sheet_new, rates, worksheet, log, now, officer_id, officer_name)


def worksheet_counts(worksheet: DataFrame) -> DataFrame:
    """Worksheet rows per non-NULL income name ('' is its own group)."""
    return worksheet.where(F.col("income_name").isNotNull()).groupBy("income_name").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def worksheet_total(worksheet: DataFrame, income_name: str | None = None, limit: int | None = None) -> DataFrame:
    """Row count and exact sum of point_new; with ``limit``, over the first rows of the worksheet page order."""
    if limit is not None:
        worksheet = worksheet_page(worksheet, income_name, limit).drop("row_no")
    elif income_name is not None:
        worksheet = worksheet.where(F.col("income_name") == F.lit(income_name))
    return worksheet.agg(
        F.count(F.lit(1)).alias("row_count"), X.sum_or_zero("point_new", POINT_SUM).alias("total_point_new")
    )


def worksheet_page(worksheet: DataFrame, income_name: str | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of the worksheet by icode descending (NULL first), every column as a tie-breaker."""
    rows = worksheet if income_name is None else worksheet.where(F.col("income_name") == F.lit(income_name))
    order = [F.col(c).desc_nulls_first() for c in ["icode", "income_name", "meaning", "price", "point_old", "point_new", "icd9cm"]]
    return top_rows(rows, order, limit, offset).select("row_no", *WORKSHEET.fieldNames())


def top_rows(df: DataFrame, order, limit: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` in ``order``, numbered from ``offset+1``.

    Spark plans the sort-and-limit as a per-task top-k followed by one
    merge, so only ``offset + limit`` rows per task ever move.
    """
    head = df.orderBy(*order).limit(offset + limit)
    numbered = head.withColumn("row_no", F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col("row_no") > offset)


def cleared_worksheet(worksheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deleted count, empty worksheet with the same columns)."""
    count = worksheet.agg(F.count(F.lit(1)).alias("deleted_count"))
    return count, worksheet.limit(0)
