"""Report queries over the small hand-built tables, worked out by hand, and over the given tables where SQL states them.

The tables hold six rated lines: item A (2.5 points) three times by D1, in
January twice and once in February; item B (0 points) by D1; item C (10) by
D2; and item Z (no points) by a doctor who is not on record.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carepoints.plans import reports as P
from carepoints.sources.tables import table_path
from tests import fixtures as FX
from tests.oracle import assert_matches_sql, sql_text
from tests.test_jobs import _hospital

EXPECTED = {
    "report_total": [(6, "17.5")],
    "doctor_point_summary": [
        ("D1", "เกษม", 3, 1, "7.5", False),
        ("D2", "ขวัญ", 1, 1, "10", False),
        ("_unknown", "ไม่ระบุแพทย์", 1, 1, "0", False),
        (None, None, 5, 3, "17.5", True),
    ],
    "monthly_doctor_points": [
        ("2024-01-01", "D1", "01", 3, 2, "5"),
        ("2024-02-01", "D1", "01", 1, 1, "2.5"),
        ("2024-01-01", "D2", "02", 1, 1, "10"),
        ("2024-01-01", None, "99", 1, 1, "0"),
    ],
    "income_monthly_points": [
        ("2024-01-01", "01", "Lab", 3, 2, "5"),
        ("2024-02-01", "01", "Lab", 1, 1, "2.5"),
        ("2024-01-01", "02", "Surgery", 1, 1, "10"),
        ("2024-01-01", "99", "99", 1, 1, "0"),
    ],
    "top_items_by_points": [
        ("01", 1, "A", "CBC", "7.5", 3),
        ("01", 2, "B", "X-ray", "0", 1),
        ("02", 1, "C", "Suture", "10", 1),
        ("99", 1, "Z", "Z", "0", 1),
    ],
    "position_points": [(1, "P1", 1, 3, "7.5"), (2, "P2", 1, 1, "10"), (None, None, 0, 1, "0")],
    "department_points": [("1", 1, 3, "7.5"), ("2", 1, 3, "7.5"), ("4", 1, 1, "10")],
    "doctor_month_rank": [
        ("2024-01-01", 1, "D2", "ขวัญ", "10", 1),
        ("2024-01-01", 2, "D1", "เกษม", "5", 2),
        ("2024-02-01", 1, "D1", "เกษม", "2.5", 1),
    ],
}


def _plain(row) -> tuple:
    return tuple(
        format(v.normalize(), "f") if isinstance(v, Decimal) else v if v is None or isinstance(v, (int, str)) else str(v)
        for v in row
    )


@pytest.fixture(scope="module")
def hospital(spark, tmp_path_factory) -> str:
    return _hospital(spark, str(tmp_path_factory.mktemp("hospital") / "root"))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_worked_by_hand(spark, hospital, name):
    got = [_plain(r) for r in getattr(P, name)(spark, hospital).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED[name], key=str)


def test_statements_worked_by_hand(spark, hospital):
    rows = P.doctor_statements(spark, hospital).orderBy("doctor_key", F.col("line_no").asc_nulls_last())
    got = [_plain(r) for r in rows.select("doctor_key", "line_no", "date_th", "item", "point").collect()]
    assert got == [
        ("D1", 1, "01/01/2567", "CBC", "2.5"),
        ("D1", 2, "01/01/2567", "CBC", "2.5"),
        ("D1", 3, "01/02/2567", "CBC", "2.5"),
        ("D1", None, None, None, "7.5"),
        ("D2", 1, "31/01/2567", "Suture", "10"),
        ("D2", None, None, None, "10"),
        ("_unknown", 1, "20/01/2567", "Z", "0"),
        ("_unknown", None, None, None, "0"),
    ]


def test_group_points_count_member_doctors_only(spark, hospital):
    from carepoints import schemas as S

    made = FX.dt.datetime(2024, 1, 1)
    spark.createDataFrame([(1, "G", None, made), (2, "None", None, made)], S.WORK_GROUP).write.parquet(table_path(hospital, "p4p_work_group"))
    spark.createDataFrame([(1, 1, "D2", None)], S.WORK_GROUP_MEMBER).write.parquet(table_path(hospital, "p4p_work_group_doctor"))
    got = {r.group_id: (r.line_count, r.total_point) for r in P.work_group_points(spark, hospital).collect()}
    assert got[1] == (1, Decimal("10.000"))


def test_patient_points_match_sql(spark, sf001):
    assert_matches_sql(P.patient_points(spark, sf001), sf001, sql_text("patient_points"))


def test_statements_carry_unique_names(spark, sf001):
    rows = P.doctor_statements(spark, sf001)
    names = rows.select("doctor_key", "sheet_name").distinct()
    assert names.count() == names.select("doctor_key").distinct().count() == names.select("sheet_name").distinct().count()
