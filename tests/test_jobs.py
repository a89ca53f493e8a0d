"""Jobs that write: versioned publishing, exports and JDBC round trips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import functions as F

from carepoints import schemas as S
from carepoints.plans import jobs as J
from carepoints.sources import export as EX
from carepoints.sources.jdbc import read_jdbc, write_jdbc
from carepoints.sources.publish import committed_versions, publish
from carepoints.sources.tables import read_table, table_path
from tests import fixtures as FX
from tests.oracle import norm_rows

NOW = dt.datetime(2025, 10, 1)


def _hospital(spark, folder: str) -> str:
    """Write the hand-built tables as a table folder."""
    tables = {
        "income": FX.income(spark),
        "nondrugitems": FX.catalog(spark),
        "p4p_doctor_point": FX.rates(spark),
        "doctor": FX.doctors(spark),
        "doctor_position": FX.positions(spark),
        "opitemrece": FX.lines(spark),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))
    return folder


def test_import_publishes_three_tables_together(spark, scratch):
    root = _hospital(spark, f"{scratch}/root")
    target = f"{scratch}/out"
    first = J.run_catalog_import(spark, root, target, "0001", "02", NOW).first()
    assert (first.rates_inserted, first.worksheet_inserted) == (1, 1)
    assert committed_versions(spark, target) == ["0001"]
    t = J.published_tables(spark, root, target)
    assert t.p4p_doctor_point.count() == 5 and t.tmp_p4p_point.count() == 1 and t.p4p_point_log.count() == 1
    second = J.run_catalog_import(spark, root, target, "0002", "02", NOW).first()
    assert (second.rates_inserted, second.rates_skipped, second.worksheet_inserted) == (0, 1, 0)
    rerun = J.run_catalog_import(spark, root, target, "0002", "02", NOW).first()
    assert rerun == second


def test_unfinished_version_is_not_visible(spark, scratch):
    target = f"{scratch}/out"
    df = FX.rates(spark)
    publish({"p4p_doctor_point": df}, target, "0001")
    df.write.parquet(table_path(f"{target}/versions/0002", "p4p_doctor_point"))
    assert committed_versions(spark, target) == ["0001"]


def test_rate_edits_job_and_history(spark, scratch):
    root = _hospital(spark, f"{scratch}/root")
    target = f"{scratch}/out"
    J.run_catalog_import(spark, root, target, "0001", "02", NOW)
    edits = spark.createDataFrame(
        [(1, dt.datetime(2025, 10, 2), "D", Decimal("4"), True, None, False, None, None)], S.RATE_EDITS
    )
    audit = J.run_rate_edits(spark, root, target, "0002", edits).collect()
    assert [(r.point_old, r.point_new, r.p4p_point_log_id) for r in audit] == [(Decimal("0.000"), Decimal("4.000"), 2)]
    t = J.published_tables(spark, root, target)
    assert t.p4p_doctor_point.where("icode = 'D'").first().point == Decimal("4.000")
    assert J.clear_worksheet(spark, root, target, "0003") == 1
    assert J.published_tables(spark, root, target).tmp_p4p_point.count() == 0


def test_department_job_counts_synced_doctors(spark, scratch):
    root = _hospital(spark, f"{scratch}/root")
    synced = J.run_department_assignment(spark, root, f"{scratch}/out", "0001", "2", [2])
    assert synced == 1
    t = J.published_tables(spark, root, f"{scratch}/out")
    assert {r.code: r.hos_guid for r in t.doctor.collect()} == {"D1": "1, 2", "D2": "2,4"}


def test_rate_card_export_is_one_csv_that_reads_back(spark, scratch):
    root = f"{scratch}/root"
    # Made-up item names with a comma, a quote, a line break and padding.
    catalog = spark.createDataFrame(
        [("A", 'CBC, "fast"', "01", "Y", None), ("B", "line\nbreak", "01", "Y", None), ("C", "  padded  ", "01", "Y", None)],
        S.CATALOG,
    )
    catalog.write.parquet(table_path(root, "nondrugitems"))
    FX.rates(spark).write.parquet(table_path(root, "p4p_doctor_point"))
    FX.income(spark).write.parquet(table_path(root, "income"))
    path = f"{scratch}/export"
    back = J.export_rate_card(spark, root, path)
    files = sorted(Path(path).glob("*.csv"))
    assert len(files) == 1
    raw = files[0].read_bytes()
    assert not raw.startswith(b"\xef\xbb\xbf")
    assert raw.splitlines()[0].decode() == "row_no,icode,item_name,income,income_name,point,istatus,update_datetime"
    from carepoints.plans import catalog as K

    assert norm_rows(back.collect()) == norm_rows(K.rate_card_export(spark, root).collect())
    names = {r.icode: r.item_name for r in back.collect()}
    assert names["A"] == 'CBC, "fast"' and names["B"] == "line\nbreak" and names["C"] == "  padded  "


def test_statement_files_hold_exactly_their_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(EX, "RECORDS_PER_BLOCK", 3)
    root = _hospital(spark, f"{scratch}/root")
    # A made-up doctor whose name needs quotes, with two lines.
    lines = [("V9", "H,1", "A", 1, None, FX.d("2024-01-05"), None, None, "D3", None)] * 2
    FX.lines(spark).unionByName(spark.createDataFrame(lines, S.SERVICE_LINES)).write.parquet(f"{root}/more/opitemrece.parquet")
    for name in ("doctor", "nondrugitems", "income", "p4p_doctor_point"):
        spark.read.parquet(table_path(root, name)).write.parquet(table_path(f"{root}/more", name))
    spark.createDataFrame([("D3", 'Ann "A", MD', 1, "Y", None)], S.DOCTOR).write.mode("append").parquet(table_path(f"{root}/more", "doctor"))
    path = f"{scratch}/statements"
    records = J.export_statements(spark, f"{root}/more", path, "2024-01-01", "2024-02-29").collect()
    folders = [p for p in Path(path).iterdir() if p.is_dir()]
    assert len(folders) == 4
    for folder in folders:
        (file,) = folder.glob("part-*")
        own = sorted((r.record_no, r.record) for r in records if r.sheet_name == unquote(folder.name).partition("=")[2])
        assert [n for n, _ in own] == list(range(1, len(own) + 1))
        assert file.read_bytes() == "".join(f"{text}\n" for _, text in own).encode()
    assert (next(p for p in folders if "Ann" in p.name).glob("part-*").__next__()).read_text() == (
        '"รายงาน P4P - Ann ""A"", MD"\nวันที่ 01/01/2567 ถึง 29/02/2567\n\nลำดับ,วันที่,HN,ชื่อรายการ,Income,Point\n'
        '1,05/01/2567,"H,1",CBC,Lab,2.500\n2,05/01/2567,"H,1",CBC,Lab,2.500\n,,,,"รวม Point (Ann ""A"", MD):",5.000\n'
    )
    assert J.export_statements(spark, root, f"{scratch}/none", "2030-01-01", "2030-01-31").count() == 0
    assert not Path(f"{scratch}/none").exists()


def test_jdbc_round_trip(spark):
    url = "jdbc:derby:memory:carepoints_test;create=true"
    rates = FX.rates(spark).select("p4p_items_point_id", "icode", "point", "istatus", "income")
    write_jdbc(rates, url, "RATES", mode="overwrite", properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    back = read_jdbc(
        spark,
        url,
        "RATES",
        properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
        partition_column="p4p_items_point_id",
        lower_bound=1,
        upper_bound=4,
        num_partitions=2,
        schema=S.RATE_CARD.__class__([f for f in S.RATE_CARD.fields if f.name in rates.columns]),
    )
    assert back.rdd.getNumPartitions() == 2
    assert norm_rows(back.select(*rates.columns).collect()) == norm_rows(rates.collect())


def test_patient_and_group_jobs_publish_next_tables(spark, scratch):
    root = f"{scratch}/root"
    # Made-up patients for the test.
    store = spark.createDataFrame(
        [("H1", "C1", "", "Ann", "Lee", None, "F", NOW, NOW), ("H2", "C2", "", "Bo", "Kim", None, "M", NOW, NOW)], S.PATIENT
    )
    store.write.parquet(table_path(root, "patient"))
    FX.doctors(spark).write.parquet(table_path(root, "doctor"))
    spark.createDataFrame([(1, "G", None, NOW)], S.WORK_GROUP).write.parquet(table_path(root, "p4p_work_group"))
    spark.createDataFrame([(9, 1, "D1", "x")], S.WORK_GROUP_MEMBER).write.parquet(table_path(root, "p4p_work_group_doctor"))
    target = f"{scratch}/out"
    batch = spark.createDataFrame(
        [(1, "H3", "C3", None, "Cy", "Park", None, None, None, None), (2, "H1", "C9", None, "X", "Y", None, None, None, None)],
        "seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.PATIENT.fields),
    )
    accepted = J.run_patient_registration(spark, root, target, "0001", batch, NOW)
    assert [r.hn for r in accepted.collect()] == ["H3"]
    t = J.published_tables(spark, root, target)
    assert sorted(r.hn for r in t.patient.collect()) == ["H1", "H2", "H3"]
    keys = spark.createDataFrame([("H2",), ("NOPE",)], "hn string")
    report = {r.hn: r.deleted for r in J.run_patient_delete(spark, root, target, "0002", keys).collect()}
    assert report == {"H2": True, "NOPE": False}
    assert sorted(r.hn for r in J.published_tables(spark, root, target).patient.collect()) == ["H1", "H3"]
    J.run_work_group_delete(spark, root, target, "0003", [1])
    t = J.published_tables(spark, root, target)
    assert t.p4p_work_group.count() == 0 and t.p4p_work_group_doctor.count() == 0
    assert sorted(r.hn for r in t.patient.collect()) == ["H1", "H3"]


def test_report_reads_the_same_from_a_database(spark):
    from carepoints.operators import report as R
    from carepoints.plans import reports
    from carepoints.sources.jdbc import JdbcTables

    url = "jdbc:derby:memory:carepoints_hospital;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    tables = {
        "opitemrece": FX.lines(spark),
        "p4p_doctor_point": FX.rates(spark),
        "nondrugitems": FX.catalog(spark),
        "income": FX.income(spark),
        "doctor": FX.doctors(spark),
    }
    for name, df in tables.items():
        write_jdbc(df, url, name.upper(), mode="overwrite", properties=props)
    db = JdbcTables(spark, url, props, partitioning={"p4p_doctor_point": ("p4p_items_point_id", 1, 4, 2)}, upper_case=True)
    assert db.p4p_doctor_point.rdd.getNumPartitions() == 2
    from_db = R.point_report(db.opitemrece, db.p4p_doctor_point, db.nondrugitems, db.income, db.doctor, "2024-01-01", "2024-01-31")
    direct = R.point_report(*tables.values(), "2024-01-01", "2024-01-31")
    assert norm_rows(from_db.collect()) == norm_rows(direct.collect())
    total = reports.report_total(spark, db, "2024-01-01", "2024-01-31").collect()
    assert norm_rows(total) == norm_rows(R.report_total(direct).collect())
