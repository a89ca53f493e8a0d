"""Laws of the jobs: batching, partitioning, naming, approximation bounds and maintenance rules."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from carepoints import schemas as S
from carepoints.functions import constants as C
from carepoints.operators import edits as E
from carepoints.operators import ordering as O
from carepoints.operators import patients as PT
from carepoints.operators import report as R
from carepoints.operators import roster as RO
from carepoints.operators import statements as ST
from carepoints.plans import reports as P
from carepoints.sources.tables import Tables, read_table
from tests import fixtures as FX
from tests.oracle import duck_connect, norm_rows


def test_numbering_and_carry_split_hot_key(spark):
    rows = [("hot" if i % 3 == 0 else (f"k{i % 40}" if i % 7 else None), i, i if i % 4 == 0 else None) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = O.number_within(df, ["k"], [F.col("seq").asc()], "rn", partitions=16)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("seq")))
    assert norm_rows(got.collect()) == norm_rows(want.collect())
    got = O.carry_last(df, ["k"], "seq", values={"a": F.col("v")}, before={"b": F.col("v")}, partitions=16)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.withColumn("a", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "b", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    assert norm_rows(got.select("k", "seq", "v", "a", "b").collect()) == norm_rows(want.collect())


def test_batched_edits_equal_one_by_one(spark):
    rng = random.Random(7)
    rates = FX.rates(spark, duplicate_a=True)
    edits = []
    for seq in range(1, 13):
        icode = rng.choice(["A", "A", "A", "B", "C", "Z", "NOPE"])
        has_point = rng.random() < 0.7
        point = None if rng.random() < 0.2 else Decimal(rng.randint(0, 40)) / 4
        has_status = rng.random() < 0.5
        status = rng.choice(["Y", "N", "y", " N", None])
        edits.append((seq * 10, dt.datetime(2024, 4, 1) + dt.timedelta(hours=seq), icode, point, has_point, status, has_status, None, None))
    batch = spark.createDataFrame(edits, S.RATE_EDITS)
    sheet = spark.createDataFrame([("L", "A", "CBC", Decimal(1), None, Decimal("9"), None)], S.WORKSHEET)
    log = FX.empty(spark, S.AUDIT_LOG)
    whole = E.apply_rate_edits(batch, rates, sheet, log)
    cur_rates, cur_sheet, cur_log = rates, sheet, log
    for row in edits:
        step = E.apply_rate_edits(spark.createDataFrame([row], S.RATE_EDITS), cur_rates, cur_sheet, cur_log)
        cur_rates = spark.createDataFrame(step.next_rates.collect(), S.RATE_CARD)
        cur_sheet = spark.createDataFrame(step.next_worksheet.collect(), S.WORKSHEET)
        cur_log = spark.createDataFrame(step.next_audit.collect(), S.AUDIT_LOG)
    assert norm_rows(whole.next_rates.collect()) == norm_rows(cur_rates.collect())
    assert norm_rows(whole.next_worksheet.collect()) == norm_rows(cur_sheet.collect())
    assert norm_rows(whole.next_audit.collect()) == norm_rows(cur_log.collect())


def test_report_does_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    a = R.doctor_point_summary(R.point_report(t.opitemrece.repartition(3), t.p4p_doctor_point, t.nondrugitems, t.income, t.doctor, P.HISTORY_FROM, P.HISTORY_TO))
    b = R.doctor_point_summary(R.point_report(t.opitemrece.repartition(17, "hn"), t.p4p_doctor_point.repartition(5), t.nondrugitems, t.income, t.doctor, P.HISTORY_FROM, P.HISTORY_TO))
    assert norm_rows(a.collect()) == norm_rows(b.collect())


def test_subtotals_sum_to_grand_total_and_zero_drop_keeps_points(spark, sf001):
    summary = P.doctor_point_summary(spark, sf001)
    groups = summary.where(~F.col("is_total")).agg(F.sum("line_count"), F.sum("total_point")).first()
    total = summary.where("is_total").first()
    assert (groups[0], groups[1]) == (total.line_count, total.total_point)
    assert total.doctor_count == summary.where(~F.col("is_total")).count()
    assert P.report_total(spark, sf001).first().total_point == total.total_point
    monthly = P.monthly_doctor_points(spark, sf001).agg(F.sum("total_point")).first()[0]
    assert monthly == total.total_point


def _sheet_names(spark, names):
    groups = spark.createDataFrame([(f"k{i:03d}", n) for i, n in enumerate(names)], "doctor_key string, doctor_name string")
    return [r.sheet_name for r in ST.statement_names(groups).orderBy("doctor_key").collect()]


def test_sheet_names_of_namesakes_count_up(spark):
    assert _sheet_names(spark, ["Ann", "Ann", "An/n"]) == ["Ann", "Ann (2)", "Ann (3)"]
    # A name that already ends in a number keeps it, and the namesake takes the next free one.
    assert _sheet_names(spark, ["Ann", "Ann", "Ann (2)"]) == ["Ann", "Ann (2)", "Ann (2) (2)"]


def test_long_sheet_names_that_end_in_a_number_stay_apart(spark):
    long = "x" * 27 + " (2)"
    assert _sheet_names(spark, [long, long]) == [long, "x" * 27 + " (3)"]


def test_sheet_names_are_unique_and_safe(spark):
    rng = random.Random(3)
    stems = ["Dr A", "Dr A (2)", "Dr/A", "x" * 40, "x" * 27 + " (2)", "x" * 29 + "??", "สมชาย ใจดี", "[]:", "  ", "Dr A (2) (2)"]
    got = _sheet_names(spark, [rng.choice(stems) + rng.choice(["", "", "*", " "]) for _ in range(600)])
    assert len(set(got)) == 600
    assert all(1 <= len(v) <= 31 and not any(c in v for c in C.SHEET_NAME_FORBIDDEN) for v in got)


def test_approx_distinct_patients_bounds(spark, sf01):
    got = {(r.month, r.doctor): (r.line_count, r.patients_estimate) for r in P.approx_distinct_patients(spark, sf01).collect()}
    con = duck_connect(sf01)
    exact = con.sql(
        "SELECT date_trunc('month', vstdate)::DATE, doctor, count(*), count(DISTINCT hn) FROM opitemrece GROUP BY ALL"
    ).fetchall()
    assert len(exact) == len(got)
    close = 0
    for month, doctor, n, distinct in exact:
        lines, est = got[(month, doctor)]
        assert lines == n and 1 <= est <= n
        assert abs(est - distinct) <= 0.15 * distinct
        close += abs(est - distinct) <= 0.05 * distinct
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_rank_bounds(spark, sf01):
    con = duck_connect(sf01)
    values = con.sql(
        "SELECT r.income, r.point FROM opitemrece l JOIN p4p_doctor_point r ON r.icode = l.icode "
        "WHERE l.vstdate BETWEEN DATE '2023-10-01' AND DATE '2025-09-30' AND r.point IS NOT NULL"
    ).fetchall()
    by_income: dict = {}
    for income, point in values:
        by_income.setdefault(income, []).append(point)
    for row in P.approx_point_quantiles(spark, sf01).collect():
        pts = sorted(by_income[row.income])
        n = len(pts)
        assert row.line_count == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in pts
            lo = sum(1 for p in pts if p < v)
            hi = sum(1 for p in pts if p <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_thresholds(spark, sf01):
    con = duck_connect(sf01)
    counts = dict(con.sql("SELECT icode, count(*) FROM opitemrece GROUP BY icode").fetchall())
    n = sum(counts.values())
    got = {r.icode: r.count_estimate for r in P.heavy_hitter_items(spark, sf01).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_registration_rejects_stored_clashes_first(spark):
    store = spark.createDataFrame([("H1", "C1", "", "a", "b", None, "M", None, None)], S.PATIENT)
    batch = spark.createDataFrame(
        [
            (1, "H1", "C9", None, "x", "y", None, "F", None, None),
            (2, "H2", "C1", None, "x", "y", None, None, None, None),
            (3, "H3", "C3", None, "", "y", None, None, None, None),
            (4, "H4", "C4", None, "x", "y", None, "", None, None),
            (5, "H4", "C5", None, "x", "y", None, "M", None, None),
            (6, "H6", "C4", None, "x", "y", None, "M", None, None),
        ],
        "seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.PATIENT.fields),
    )
    accepted, rejected, nxt = PT.register_patients(store, batch, dt.datetime(2025, 1, 1))
    assert {(r.seq, r.reason) for r in rejected.collect()} == {
        (1, "duplicate_hn"), (2, "duplicate_cid"), (3, "missing_field"), (5, "duplicate_hn"), (6, "duplicate_cid")
    }
    row = accepted.first()
    assert (row.hn, row.pname, row.sex) == ("H4", "", "U")
    assert nxt.count() == 2


def test_patch_keeps_null_fields_and_later_wins(spark):
    store = spark.createDataFrame([("H1", "C1", "Mr", "Ann", "Lee", None, "F", None, None)], S.PATIENT)
    schema = "seq long, hn string, pname string, fname string, lname string, birthdate date, sex string"
    patches = spark.createDataFrame(
        [(1, "H1", None, "", None, None, "M"), (2, "H1", None, None, "Kim", None, None), (3, "H1", "", None, None, None, "U"), (4, "ZZ", "x", None, None, None, None)],
        schema,
    )
    patched, rejected, nxt = PT.patch_patients(store, patches, dt.datetime(2025, 1, 1))
    row = patched.first()
    assert (row.pname, row.fname, row.lname, row.sex, row.updated_at) == ("", "", "Kim", "U", dt.datetime(2025, 1, 1))
    assert [r.hn for r in rejected.collect()] == ["ZZ"]


def test_merge_twice_changes_nothing(spark, sf001):
    patient = read_table(spark, sf001, "patient")
    feed = patient.withColumn("fname", F.upper("fname")).withColumn("updated_at", F.lit(dt.datetime(2025, 10, 1))).withColumn("feed_seq", F.lit(1))
    once = PT.merge_patient_snapshot(patient.limit(100), feed)
    twice = PT.merge_patient_snapshot(once, feed)
    assert norm_rows(once.collect()) == norm_rows(twice.collect())


def test_no_member_outlives_its_group(spark, sf001):
    t = Tables(spark, sf001)
    _, groups, members = RO.delete_work_groups(t.p4p_work_group, t.p4p_work_group_doctor, [2, 5, 99])
    assert members.join(groups, members["group_id"] == groups["id"], "left_anti").count() == 0


def test_name_search_ignores_case(spark, sf001):
    doctor = read_table(spark, sf001, "doctor")
    a = {r.code for r in RO.doctor_name_search(doctor, "Ri").collect()}
    b = {r.code for r in RO.doctor_name_search(doctor, "rI").collect()}
    assert a == b
    assert RO.doctor_name_search(doctor, "").count() == RO.active_doctors(doctor).count()


def test_rate_card_as_of_rules(spark):
    rates = spark.createDataFrame(
        [(1, "A", None, Decimal(5), "Y", "01", None, None, None), (2, "B", None, Decimal(7), "Y", "01", None, None, None),
         (3, "N", None, Decimal(0), "Y", "01", None, None, None), (4, "Q", None, Decimal(1), "Y", "01", None, None, None)],
        S.RATE_CARD,
    )
    t0, t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2024, 9, 1)
    log = spark.createDataFrame(
        [(1, "A", None, Decimal(1), t0, None, "system"), (2, "A", Decimal(1), Decimal(5), t2, None, "x"),
         (3, "B", Decimal(6), Decimal(7), t2, None, "x"), (4, "N", None, Decimal(0), t2, None, "system")],
        S.AUDIT_LOG,
    )
    got = {r.icode: (r.point, r.as_of_source) for r in E.rate_card_as_of(rates, log, t1).collect()}
    assert got == {"A": (Decimal("1.000"), "log_before"), "B": (Decimal("6.000"), "log_after"), "Q": (Decimal("1.000"), "current")}


def test_as_of_rescore_matches_brute_force(spark, sf001):
    from carepoints.plans import edits as PE

    got = {r.doctor_code: (r.points_before, r.points_after, r.delta) for r in PE.as_of_rescore(spark, sf001).collect()}
    t = Tables(spark, sf001)
    then = {}
    for r in E.rate_card_as_of(t.p4p_doctor_point, t.p4p_point_log, PE.AS_OF).collect():
        then.setdefault(r.icode, []).append(r.point or Decimal(0))
    now = {}
    for r in t.p4p_doctor_point.collect():
        if r.icode is not None:
            now.setdefault(r.icode, []).append(r.point or Decimal(0))
    codes = {r.code for r in t.doctor.collect()}
    want: dict = {}
    for r in t.opitemrece.where("vstdate between date'2024-10-01' and date'2024-12-31'").collect():
        if r.icode not in now:
            continue
        doc = r.doctor if r.doctor in codes else None
        before, after = want.get(doc, (Decimal(0), Decimal(0)))
        want[doc] = (before + sum(then.get(r.icode, [])), after + sum(now[r.icode]))
    assert got == {k: (b, a, a - b) for k, (b, a) in want.items()}
