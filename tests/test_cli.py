"""The command line runs a job by name and writes its result to a new folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepoints.__main__ import main
from carepoints.plans import people, reports
from carepoints.plans.jobs import published_tables
from carepoints.sources.tables import read_table
from tests.oracle import norm_rows


def test_cli_writes_a_job_result(spark, sf001, scratch):
    out = f"{scratch}/summary"
    assert main(["doctor_point_summary", sf001, "--out", out, "--param", "date_from=2024-01-01", "--param", "date_to=2024-06-30"]) == 0
    written = spark.read.parquet(out)
    expected = reports.doctor_point_summary(spark, sf001, date_from="2024-01-01", date_to="2024-06-30")
    assert norm_rows(written.collect()) == norm_rows(expected.collect())


def test_parameters_take_the_type_of_their_default(spark, sf001, scratch):
    assert main(["patient_page", sf001, "--out", f"{scratch}/page", "--param", "limit=5"]) == 0
    assert spark.read.parquet(f"{scratch}/page").count() == 5
    assert main(["affected_positions", sf001, "--out", f"{scratch}/moved", "--param", "selected=4,9"]) == 0
    written, expected = spark.read.parquet(f"{scratch}/moved"), people.affected_positions(spark, sf001, selected=[4, 9])
    assert norm_rows(written.collect()) == norm_rows(expected.collect())


@pytest.mark.parametrize("given", ["limit=many", "size=5", "limit"])
def test_wrong_parameters_are_named(sf001, given):
    with pytest.raises(SystemExit, match=given.partition("=")[0]):
        main(["patient_page", sf001, "--param", given])


def test_change_jobs_publish_and_look_up_officers(spark, sf001, scratch):
    edits = read_table(spark, sf001, "p4p_point_edit").where("icode IS NOT NULL").limit(20)
    edits.withColumn("officer_id", F.lit(7)).write.parquet(f"{scratch}/edits")
    # An officer made up for this test.
    spark.createDataFrame([(7, "Clerk Seven", "Y")], "officer_id int, officer_name string, officer_active string").write.parquet(
        f"{scratch}/officers"
    )
    given = {"target": f"{scratch}/changes", "version": "1", "edits": f"{scratch}/edits", "officers": f"{scratch}/officers"}
    params = [part for name, value in given.items() for part in ("--param", f"{name}={value}")]
    assert main(["run_rate_edits", sf001, *params, "--out", f"{scratch}/audit"]) == 0
    audit = spark.read.parquet(f"{scratch}/audit")
    assert {(r.officer_id, r.officer_name) for r in audit.collect()} == {(7, "Clerk Seven")}
    assert published_tables(spark, sf001, f"{scratch}/changes").p4p_point_log.where("officer_name = 'Clerk Seven'").count() == audit.count()


def test_change_jobs_name_missing_parameters(sf001):
    with pytest.raises(SystemExit, match="target, version"):
        main(["clear_worksheet", sf001])
