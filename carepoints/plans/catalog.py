"""Catalog, rate-card and worksheet jobs, including the income import."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carepoints.operators import catalog as K
from carepoints.operators import ratecard as RC
from carepoints.sources.tables import Tables, open_tables

# Income and time used by the standard import run.
IMPORT_INCOME = "06"
IMPORT_TIME = dt.datetime(2025, 10, 1, 0, 0, 0)


def _import(spark: SparkSession, root: str | Tables, income: str, now: dt.datetime) -> RC.ImportResult:
    t = open_tables(spark, root)
    return RC.import_income(t.nondrugitems, t.income, t.p4p_doctor_point, t.tmp_p4p_point, t.p4p_point_log, income, now)


def catalog_import(spark: SparkSession, root: str | Tables, income: str = IMPORT_INCOME, now: dt.datetime = IMPORT_TIME) -> DataFrame:
    """Summary of importing one income: offered, inserted, skipped and worksheet rows added."""
    return _import(spark, root, income, now).summary


def rate_import(spark: SparkSession, root: str | Tables, income: str = IMPORT_INCOME, now: dt.datetime = IMPORT_TIME) -> DataFrame:
    return _import(spark, root, income, now).new_rates


def worksheet_import(spark: SparkSession, root: str | Tables, income: str = IMPORT_INCOME, now: dt.datetime = IMPORT_TIME) -> DataFrame:
    return _import(spark, root, income, now).new_worksheet


def import_audit_rows(spark: SparkSession, root: str | Tables, income: str = IMPORT_INCOME, now: dt.datetime = IMPORT_TIME) -> DataFrame:
    return _import(spark, root, income, now).new_audit


def catalog_status(spark: SparkSession, root: str | Tables, income: str = IMPORT_INCOME) -> DataFrame:
    t = open_tables(spark, root)
    return K.catalog_status(t.nondrugitems, t.p4p_doctor_point, income)


def pending_items(spark: SparkSession, root: str | Tables, income: str = IMPORT_INCOME) -> DataFrame:
    t = open_tables(spark, root)
    return K.pending_items(t.nondrugitems, t.p4p_doctor_point, income)


def catalog_page(spark: SparkSession, root: str | Tables, income: str = IMPORT_INCOME, page: int = 3, size: int = 20) -> DataFrame:
    t = open_tables(spark, root)
    return K.catalog_page(K.catalog_status(t.nondrugitems, t.p4p_doctor_point, income), page, size)


def income_coverage(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return K.income_coverage(t.income, t.nondrugitems, t.p4p_doctor_point)


def imported_incomes(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return K.imported_incomes(t.income, t.nondrugitems, t.p4p_doctor_point)


def rate_counts(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return K.rate_counts(t.p4p_doctor_point, t.income)


def rate_card_listing(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return RC.rate_card_listing(t.p4p_doctor_point, t.nondrugitems, t.income)


def rate_card_total(spark: SparkSession, root: str | Tables) -> DataFrame:
    return RC.rate_card_total(open_tables(spark, root).p4p_doctor_point)


def rate_card_export(spark: SparkSession, root: str | Tables) -> DataFrame:
    """The rows the rate-card CSV export holds (see :func:`carepoints.sources.export.export_rate_card`)."""
    t = open_tables(spark, root)
    return RC.rate_card_export_rows(t.p4p_doctor_point, t.nondrugitems, t.income)


def worksheet_counts(spark: SparkSession, root: str | Tables) -> DataFrame:
    return RC.worksheet_counts(open_tables(spark, root).tmp_p4p_point)


def worksheet_total(spark: SparkSession, root: str | Tables) -> DataFrame:
    return RC.worksheet_total(open_tables(spark, root).tmp_p4p_point)


def worksheet_page(spark: SparkSession, root: str | Tables, limit: int = 100, offset: int = 0) -> DataFrame:
    return RC.worksheet_page(open_tables(spark, root).tmp_p4p_point, None, limit, offset)


def worksheet_clear(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Rows a clear removes; :func:`carepoints.plans.publish_jobs.clear_worksheet` writes the empty table."""
    count, _ = RC.cleared_worksheet(open_tables(spark, root).tmp_p4p_point)
    return count
