"""Audited edit jobs and the histories and checks over the audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carepoints.operators import audit as A
from carepoints.operators import edits as E
from carepoints.operators.settlement import closed_month_adjustments as adjustments
from carepoints.plans.ledger import append_pay_runs, read_ledger, run_closings
from carepoints.plans.reports import HISTORY_FROM, HISTORY_TO
from carepoints.session import scratch_folder
from carepoints.sources.tables import Tables, open_tables

# Point in time used by the standard as-of rebuild.
AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def _rate_edits(t: Tables) -> E.RateEditResult:
    return E.apply_rate_edits(t.p4p_point_edit, t.p4p_doctor_point, t.tmp_p4p_point, t.p4p_point_log)


def rate_edit_batch(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Audit rows of applying every stored edit in seq order."""
    return _rate_edits(open_tables(spark, root)).audit_rows


def worksheet_after_rate_edits(spark: SparkSession, root: str | Tables) -> DataFrame:
    return _rate_edits(open_tables(spark, root)).next_worksheet


def rate_card_after_edits(spark: SparkSession, root: str | Tables) -> DataFrame:
    return _rate_edits(open_tables(spark, root)).next_rates


def edit_attribution(spark: SparkSession, root: str | Tables) -> DataFrame:
    return E.edit_attribution(open_tables(spark, root).p4p_point_edit)


def point_history(spark: SparkSession, root: str | Tables) -> DataFrame:
    return E.point_history(open_tables(spark, root).p4p_point_log)


def audit_consistency_check(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return E.audit_consistency_check(t.p4p_doctor_point, t.p4p_point_log)


def audit_origin(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Whether an import, a rate edit or a worksheet edit wrote each audit row."""
    t = open_tables(spark, root)
    return A.audit_origin(t.p4p_point_log, t.tmp_p4p_point_log)


def closed_month_adjustments(spark: SparkSession, root: str | Tables) -> DataFrame:
    """How late lines and changed rates move the points of every doctor's closed months."""
    t = open_tables(spark, root)
    return adjustments(t.opitemrece, t.p4p_doctor_point, A.scoring_entries(t.p4p_point_log, t.tmp_p4p_point_log))


def monthly_pay_ledger(
    spark: SparkSession,
    root: str | Tables,
    target: str | None = None,
    first_run: dt.date = dt.date(2023, 11, 1),
    last_run: dt.date = dt.date(2025, 10, 1),
) -> DataFrame:
    """The ledger under ``target`` (or a new folder) after appending all monthly pay runs that it lacks."""
    t, target = open_tables(spark, root), target or scratch_folder(spark, "pay-ledger")
    log = A.scoring_entries(t.p4p_point_log, t.tmp_p4p_point_log)
    append_pay_runs(spark, t.opitemrece, t.p4p_doctor_point, log, target, run_closings(first_run, last_run))
    return read_ledger(spark, target)


def rate_card_as_of(spark: SparkSession, root: str | Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    t = open_tables(spark, root)
    return E.rate_card_as_of(t.p4p_doctor_point, t.p4p_point_log, as_of)


def as_of_rescore(
    spark: SparkSession,
    root: str | Tables,
    as_of: dt.datetime = AS_OF,
    date_from: str = "2024-10-01",
    date_to: str = "2024-12-31",
) -> DataFrame:
    """Per doctor: a past period's points under the rate card as it stood at ``as_of`` and under today's.

    ``points_before`` uses the rebuilt card, ``points_after`` the current one, and ``delta`` how much later
    edits changed that period's pay.
    """
    t = open_tables(spark, root)
    then = E.rate_card_as_of(t.p4p_doctor_point, t.p4p_point_log, as_of).drop("as_of_source")
    return E.rescore_impact(t.opitemrece, t.doctor, then, t.p4p_doctor_point, date_from, date_to)


def edit_rescore_impact(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Per doctor: report points on the stored rate card and after applying every stored edit."""
    t = open_tables(spark, root)
    after = _rate_edits(t).next_rates
    return E.rescore_impact(t.opitemrece, t.doctor, t.p4p_doctor_point, after, HISTORY_FROM, HISTORY_TO)


def latest_audit_points(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Each item's latest audited point, from the stored log (the batch form of the audit feed)."""
    latest = E.latest_audit_entries(open_tables(spark, root).p4p_point_log)
    return latest.select(
        "icode",
        "latest.point_new",
        "latest.update_datetime",
        "latest.officer_name",
        "latest.p4p_point_log_id",
        "changes",
    )
