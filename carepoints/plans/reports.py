"""Point report jobs: the flagship report, its totals, statements and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepoints.functions.expr import lenient_int_list
from carepoints.operators import analytics as A
from carepoints.operators import report as R
from carepoints.operators import statements as S
from carepoints.plans.jobs import export_statements
from carepoints.session import scratch_folder
from carepoints.sources.tables import Tables, open_tables

# Full service history covered by the standard runs (inclusive).
HISTORY_FROM = "2023-10-01"
HISTORY_TO = "2025-09-30"


def report_for(t: Tables, date_from=HISTORY_FROM, date_to=HISTORY_TO, **filters) -> DataFrame:
    return R.point_report(
        t.opitemrece, t.p4p_doctor_point, t.nondrugitems, t.income, t.doctor, date_from, date_to, **filters
    )


def doctor_point_report(spark: SparkSession, root: str | Tables, date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    """Every service line of the period scored with its item's current rate."""
    return report_for(open_tables(spark, root), date_from, date_to)


def filtered_point_report(
    spark: SparkSession,
    root: str | Tables,
    date_from="2024-10-01",
    date_to="2025-03-31",
    doctor_code="0137",
    income_code="06",
    position_text="1,x,3abc",
) -> DataFrame:
    """The report narrowed to one doctor, one income and a leniently parsed position list."""
    return report_for(
        open_tables(spark, root),
        date_from,
        date_to,
        doctor_code=doctor_code,
        income_code=income_code,
        position_ids=lenient_int_list(position_text),
    )


def group_point_report(
    spark: SparkSession, root: str | Tables, group_id: int = 3, date_from=HISTORY_FROM, date_to=HISTORY_TO
) -> DataFrame:
    """The point report of one work group's member doctors."""
    t = open_tables(spark, root)
    return R.group_report(report_for(t, date_from, date_to), t.p4p_work_group_doctor, group_id)


def report_total(spark: SparkSession, root: str | Tables, date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    return R.report_total(report_for(open_tables(spark, root), date_from, date_to))


def doctor_point_summary(spark: SparkSession, root: str | Tables, date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    return R.doctor_point_summary(report_for(open_tables(spark, root), date_from, date_to))


def month_to_date_report(spark: SparkSession, root: str | Tables, as_of="2025-09-17") -> DataFrame:
    """The default statement run: from the first day of the as-of month to the as-of date."""
    return R.doctor_point_summary(report_for(open_tables(spark, root), R.month_start_of(as_of), as_of))


def statement_names(spark: SparkSession, root: str | Tables, date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    groups = R.doctor_groups(report_for(open_tables(spark, root), date_from, date_to))
    return S.statement_names(groups.select("doctor_key", "doctor_name"))


def doctor_statements(spark: SparkSession, root: str | Tables, date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    return S.doctor_statements(report_for(open_tables(spark, root), date_from, date_to))


def statement_export_files(
    spark: SparkSession, root: str, path: str | None = None, date_from=HISTORY_FROM, date_to=HISTORY_TO
) -> DataFrame:
    """The records of every doctor's statement file, written under ``path`` or a new folder of its own."""
    return export_statements(spark, root, path or f"{scratch_folder(spark, 'statements')}/files", date_from, date_to)


def monthly_doctor_points(spark: SparkSession, root: str | Tables) -> DataFrame:
    return A.monthly_doctor_points(report_for(open_tables(spark, root)))


def income_monthly_points(spark: SparkSession, root: str | Tables) -> DataFrame:
    return A.income_monthly_points(report_for(open_tables(spark, root)))


def department_points(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return A.department_points(report_for(t), t.doctor)


def doctor_month_rank(spark: SparkSession, root: str | Tables, top: int = 10) -> DataFrame:
    return A.doctor_month_rank(report_for(open_tables(spark, root)), top)


def top_items_by_points(spark: SparkSession, root: str | Tables, top: int = 5) -> DataFrame:
    return A.top_items_by_points(report_for(open_tables(spark, root)), top)


def patient_points(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return A.patient_points(t.opitemrece, t.p4p_doctor_point, HISTORY_FROM, HISTORY_TO)


def position_points(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return A.position_points(report_for(t), t.doctor, t.doctor_position)


def work_group_points(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return A.work_group_points(report_for(t), t.p4p_work_group, t.p4p_work_group_doctor)


def approx_distinct_patients(spark: SparkSession, root: str | Tables) -> DataFrame:
    return A.approx_distinct_patients(open_tables(spark, root).opitemrece)


def approx_point_quantiles(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return A.approx_point_quantiles(t.opitemrece, t.p4p_doctor_point, HISTORY_FROM, HISTORY_TO)


def heavy_hitter_items(spark: SparkSession, root: str | Tables, share: float = 0.01) -> DataFrame:
    return A.heavy_hitter_items(open_tables(spark, root).opitemrece, share)


def point_suggestion(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return A.point_suggestion(t.nondrugitems, t.p4p_doctor_point)
