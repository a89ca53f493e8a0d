"""Hand-worked cases of the scoring, import, edit, department and naming rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carepoints import schemas as S
from carepoints.functions import expr as X
from carepoints.operators import catalog as K
from carepoints.operators import edits as E
from carepoints.operators import ratecard as RC
from carepoints.operators import report as R
from carepoints.operators import roster as RO
from carepoints.operators import statements as ST
from tests import fixtures as FX

JAN = ("2024-01-01", "2024-01-31")
NOW = dt.datetime(2024, 3, 1, 9, 0, 0)


def _report(spark, **kw):
    return R.point_report(
        FX.lines(spark), kw.pop("rates", FX.rates(spark)), FX.catalog(spark), FX.income(spark), FX.doctors(spark), *JAN, **kw
    )


def _total(df):
    row = R.report_total(df).first()
    return row.line_count, row.total_point


def test_january_report_counts_inactive_rates_and_doctors(spark):
    assert _total(_report(spark)) == (5, Decimal("15.000"))


def test_unknown_doctor_filter_keeps_line_with_null_doctor(spark):
    rows = _report(spark, doctor_code="D9").collect()
    assert len(rows) == 1
    assert (rows[0].item_name, rows[0].income_name, rows[0].doctor_code) == ("Z", "99", None)


def test_position_filter(spark):
    assert _total(_report(spark, position_ids=[1])) == (3, Decimal("5.000"))


def test_empty_position_list_is_no_filter(spark):
    assert _total(_report(spark, position_ids=X.lenient_int_list("x,y"))) == (5, Decimal("15.000"))


def test_lenient_position_list():
    assert X.lenient_int_list("1,x,3abc") == [1, 3]
    assert X.lenient_int_list("") == []


def test_report_needs_both_dates(spark):
    import pytest

    with pytest.raises(ValueError):
        R.point_report(FX.lines(spark), FX.rates(spark), FX.catalog(spark), FX.income(spark), FX.doctors(spark), None, "2024-01-31")


def test_doctor_summary_keeps_null_points_and_drops_zero(spark):
    summary = R.doctor_point_summary(_report(spark))
    groups = {r.doctor_key: (r.doctor_name, r.line_count, r.total_point) for r in summary.where(~F.col("is_total")).collect()}
    assert groups == {
        "D1": ("เกษม", 2, Decimal("5.000")),
        "D2": ("ขวัญ", 1, Decimal("10.000")),
        "_unknown": ("ไม่ระบุแพทย์", 1, Decimal("0.000")),
    }
    total = summary.where(F.col("is_total")).first()
    assert (total.line_count, total.doctor_count, total.total_point) == (4, 3, Decimal("15.000"))


def test_summary_of_empty_report_has_no_rows(spark):
    empty = _report(spark).limit(0)
    assert R.doctor_point_summary(empty).count() == 0
    assert _total(empty) == (0, Decimal("0.000"))


def test_duplicate_rate_multiplies_lines(spark):
    assert _total(_report(spark, rates=FX.rates(spark, duplicate_a=True))) == (7, Decimal("20.000"))


def test_income_coverage_counts(spark):
    cov = {r.income: (r.item_count, r.imported_count, r.status) for r in K.income_coverage(FX.income(spark), FX.catalog(spark), FX.rates(spark)).collect()}
    assert cov == {"01": (2, 2, "complete"), "02": (1, 0, "pending"), "04": (0, 0, "empty")}
    imported = [r.income for r in K.imported_incomes(FX.income(spark), FX.catalog(spark), FX.rates(spark)).collect()]
    assert imported == ["01"]
    counts = {r.income: r.rate_count for r in K.rate_counts(FX.rates(spark), FX.income(spark)).collect()}
    assert counts == {"01": 2, "02": 1, "99": 1}


def _import(spark, rates, sheet, log, income="02"):
    return RC.import_income(FX.catalog(spark), FX.income(spark), rates, sheet, log, income, NOW)


def test_import_then_import_again(spark):
    sheet = FX.empty(spark, S.WORKSHEET)
    log = FX.empty(spark, S.AUDIT_LOG)
    first = _import(spark, FX.rates(spark), sheet, log)
    rate = first.new_rates.first()
    assert (rate.p4p_items_point_id, rate.icode, rate.point, rate.istatus, rate.income) == (5, "D", Decimal("0.000"), "Y", "02")
    row = first.new_worksheet.first()
    assert (row.income_name, row.icode, row.meaning, row.price, row.point_old, row.point_new) == ("Surgery", "D", "Cast", Decimal("0.00"), None, None)
    audit = first.new_audit.first()
    assert (audit.icode, audit.point_old, audit.point_new, audit.officer_name) == ("D", None, Decimal("0.000"), "system")
    again = _import(spark, first.next_rates, first.next_worksheet, first.next_audit)
    s = again.summary.first()
    assert (s.offered, s.rates_inserted, s.rates_skipped, s.worksheet_inserted, s.updated) == (1, 0, 1, 0, 0)
    assert again.new_audit.count() == 0


def test_import_refuses_missing_income(spark):
    import pytest

    with pytest.raises(ValueError):
        _import(spark, FX.rates(spark), FX.empty(spark, S.WORKSHEET), FX.empty(spark, S.AUDIT_LOG), income="")
    with pytest.raises(ValueError):
        _import(spark, FX.rates(spark), FX.empty(spark, S.WORKSHEET), FX.empty(spark, S.AUDIT_LOG), income="77")


def _edits(spark, rows):
    return spark.createDataFrame(rows, S.RATE_EDITS)


def test_edit_point_then_status_only(spark):
    start = _import(spark, FX.rates(spark), FX.empty(spark, S.WORKSHEET), FX.empty(spark, S.AUDIT_LOG))
    t1, t2 = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3)
    edits = _edits(
        spark,
        [(10, t1, "D", Decimal("4"), True, None, False, 7, "Nok"), (11, t2, "D", None, False, "N", True, None, None)],
    )
    result = E.apply_rate_edits(edits, start.next_rates, start.next_worksheet, start.next_audit)
    rate = result.next_rates.where("icode = 'D'").first()
    assert (rate.point, rate.istatus, rate.update_datetime) == (Decimal("4.000"), "N", t2)
    audit = [(r.point_old, r.point_new, r.officer_name) for r in result.audit_rows.orderBy("seq").collect()]
    assert audit == [(Decimal("0.000"), Decimal("4.000"), "Nok"), (Decimal("4.000"), Decimal("4.000"), "system")]
    ids = [r.p4p_point_log_id for r in result.audit_rows.orderBy("seq").collect()]
    assert ids == [2, 3]
    sheet = result.next_worksheet.where("icode = 'D'").first()
    assert (sheet.point_old, sheet.point_new) == (Decimal("4.000"), Decimal("4.000"))
    one = E.apply_rate_edits(edits.where("seq = 10"), start.next_rates, start.next_worksheet, start.next_audit)
    first_sheet = one.next_worksheet.where("icode = 'D'").first()
    assert (first_sheet.point_old, first_sheet.point_new) == (None, Decimal("4.000"))


def test_edit_rejections_and_explicit_null(spark):
    t = dt.datetime(2024, 3, 2)
    edits = _edits(
        spark,
        [
            (1, t, "NOPE", Decimal("1"), True, None, False, None, None),
            (2, t, "A", None, False, " N", True, None, None),
            (3, t, "A", None, True, None, False, None, None),
            (4, t, "A", Decimal("3"), False, "y", True, None, None),
        ],
    )
    result = E.apply_rate_edits(edits, FX.rates(spark), FX.empty(spark, S.WORKSHEET), FX.empty(spark, S.AUDIT_LOG))
    assert {(r.seq, r.reason) for r in result.rejected.collect()} == {(1, "unknown_item"), (2, "invalid_status")}
    rows = {r.seq: (r.point_old, r.point_new) for r in result.audit_rows.collect()}
    assert rows == {3: (Decimal("2.500"), None), 4: (None, None)}
    rate = result.next_rates.where("icode = 'A'").first()
    assert (rate.point, rate.istatus) == (None, "y")


def test_worksheet_edit_leaves_rates_alone(spark):
    sheet = spark.createDataFrame([("Surgery", "D", "Cast", Decimal("0"), Decimal("4"), Decimal("4"), None)], S.WORKSHEET)
    edits = spark.createDataFrame([(1, dt.datetime(2024, 3, 4), "D", Decimal("9"), None, None), (2, dt.datetime(2024, 3, 4), "Q", Decimal("1"), None, None)], S.WORKSHEET_EDITS)
    result = E.apply_worksheet_edits(edits, sheet, FX.empty(spark, S.AUDIT_LOG), FX.empty(spark, S.WORKSHEET_LOG))
    row = result.next_worksheet.first()
    assert (row.point_old, row.point_new) == (Decimal("4.000"), Decimal("9.000"))
    assert result.worksheet_log_rows.count() == 1 and result.audit_rows.count() == 1
    assert result.worksheet_log_rows.first().changed_by == "admin"
    assert [r.reason for r in result.rejected.collect()] == ["unknown_item"]


def test_department_matching_three_ways(spark):
    pos = FX.positions(spark)
    assert [r.id for r in RO.positions_in_department(pos, "2").collect()] == [3]
    loose = pos.where(X.has_tag_substring("hos_guid", "2"))
    assert sorted(r.id for r in loose.collect()) == [1, 2, 3]


def test_assign_department_and_sync(spark):
    pos = FX.positions(spark)
    nxt = {r.id: r.hos_guid for r in RO.assign_department(pos, "2", [4]).collect()}
    assert nxt == {1: "1", 2: "12,4", 3: "8,x,5,5", 4: "2"}
    again = {r.id: r.hos_guid for r in RO.assign_department(RO.assign_department(pos, "2", [4]), "2", [4]).collect()}
    assert again == nxt
    affected = sorted(r.position_id for r in RO.affected_positions(pos, "2", [4]).collect())
    assert affected == [3, 4]
    doctors = spark.createDataFrame([("X3", "a", 3, "Y", "old"), ("X4", "b", 4, "Y", None), ("X1", "c", 1, "Y", "keep")], S.DOCTOR)
    synced = {r.code: (r.hos_guid, r.synced) for r in RO.sync_doctor_departments(doctors, RO.assign_department(pos, "2", [4]), RO.affected_positions(pos, "2", [4])).collect()}
    assert synced == {"X3": ("5,5,8", True), "X4": ("2", True), "X1": ("keep", False)}


def test_sheet_names(spark):
    groups = spark.createDataFrame([("k1", "A/B"), ("k2", "AB"), ("k3", "???")], "doctor_key string, doctor_name string")
    names = {r.doctor_key: r.sheet_name for r in ST.statement_names(groups).collect()}
    assert names == {"k1": "AB", "k2": "AB (2)", "k3": "Sheet"}


def test_thai_date_keeps_leap_day(spark):
    row = spark.range(1).select(X.thai_date(F.lit(dt.date(2024, 2, 29))).alias("t")).first()
    assert row.t == "29/02/2567"


def test_officer_attribution(spark):
    officers = spark.createDataFrame([(7, "nok", "Nok", "Y"), (8, "old", "Old", "N")], S.OFFICER)
    changes = spark.createDataFrame([(1, 7, None), (2, 8, "Caller"), (3, None, None), (4, 99, None)], "seq long, officer_id int, officer_name string")
    got = {r.seq: (r.officer_id, r.officer_name) for r in E.attribute_to_officers(changes, officers, "admin").collect()}
    assert got == {1: (7, "Nok"), 2: (None, "Caller"), 3: (None, "admin"), 4: (None, "admin")}


def test_worksheet_total_over_first_rows(spark):
    rows = [("L", f"I{i:02d}", "m", Decimal(1), None, Decimal(i), None) for i in range(10)]
    sheet = spark.createDataFrame(rows, S.WORKSHEET)
    whole = RC.worksheet_total(sheet).first()
    first3 = RC.worksheet_total(sheet, limit=3).first()
    assert (whole.row_count, whole.total_point_new) == (10, Decimal("45.000"))
    assert (first3.row_count, first3.total_point_new) == (3, Decimal("24.000"))


def test_create_groups_first_repeated_member_wins(spark):
    groups = spark.createDataFrame([(5, "G", None, NOW)], S.WORK_GROUP)
    members = spark.createDataFrame([(40, 5, "D1", "x")], S.WORK_GROUP_MEMBER)
    batch = spark.createDataFrame(
        [(1, "New", "", [("D2", "first"), ("D3", "c"), ("D2", "second")]), (2, "Empty", "note", [])],
        "batch_no long, name string, note string, doctors array<struct<code:string,name:string>>",
    )
    created, _, next_members = RO.create_work_groups(groups, members, batch, NOW)
    got = {r.id: (r.name, r.note, r.member_count) for r in created.collect()}
    assert got == {6: ("New", None, 2), 7: ("Empty", "note", 0)}
    new = {(r.id, r.group_id, r.doctor_code, r.doctor_name) for r in next_members.where("id > 40").collect()}
    assert new == {(41, 6, "D2", "first"), (42, 6, "D3", "c")}


def test_update_groups_rename_clears_note_and_lists_replace(spark):
    groups = spark.createDataFrame([(1, "A", "keep", NOW), (2, "B", "old", NOW)], S.WORK_GROUP)
    members = spark.createDataFrame([(10, 1, "D1", "x"), (11, 2, "D2", "y")], S.WORK_GROUP_MEMBER)
    changes = spark.createDataFrame(
        [(1, 1, None, None, []), (2, 2, "B2", None, None), (3, 9, "Z", None, [("D9", "z")])],
        "seq long, id int, name string, note string, doctors array<struct<code:string,name:string>>",
    )
    result, _, next_members = RO.update_work_groups(groups, members, changes)
    got = {r.id: (r.name, r.note, r.member_count) for r in result.collect()}
    assert got == {1: ("A", "keep", 0), 2: ("B2", None, 1)}
    assert {r.doctor_code for r in next_members.collect()} == {"D2"}
