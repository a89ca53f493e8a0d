"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from carepoints.plans import edits as E
from carepoints.plans import people as PP
from carepoints.plans import reports as P


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_is_one_map_stage_with_pushed_filters(spark, sf001):
    plan = plan_text(P.doctor_point_report(spark, sf001))
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") == 4
    assert "GreaterThanOrEqual(vstdate,2023-10-01)" in plan and "LessThanOrEqual(vstdate,2025-09-30)" in plan
    scan = re.search(r"opitemrece\.parquet.*?ReadSchema: struct<([^>]*)>", plan, re.S)
    assert scan is not None
    assert set(re.findall(r"(\w+):", scan.group(1))) == {"hn", "icode", "vstdate", "doctor"}


def test_no_python_on_the_fact_path(spark, sf001):
    for df in [P.doctor_point_report(spark, sf001), P.doctor_point_summary(spark, sf001), E.rate_edit_batch(spark, sf001)]:
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_summaries_use_hash_aggregation(spark, sf001):
    for df in [P.doctor_month_rank(spark, sf001), P.income_monthly_points(spark, sf001)]:
        plan = plan_text(df)
        assert "SortAggregate" not in plan and "HashAggregate" in plan
    summary = plan_text(P.doctor_point_summary(spark, sf001))
    assert re.search(r"HashAggregate\(keys=\[doctor_key#\d+, group_name#\d+\], functions=\[partial_count", summary)
    # Only the second level, over one row per (doctor, name), may sort.
    for line in summary.split("\n"):
        if "SortAggregate" in line:
            assert "keys=[doctor_key" in line.replace("key=[", "keys=[") and "max_by(group_name" in line


def test_statements_never_window_over_one_doctor(spark, sf001):
    plan = plan_text(P.doctor_statements(spark, sf001))
    windows = re.findall(r"Window \[row_number\(\) windowspecdefinition\(([^,]*),", plan)
    assert windows and all("_range_part" in w for w in windows)
    assert not re.search(r"SortMergeJoin \[doctor_key", plan)


def test_rankings_limit_before_the_shuffle(spark, sf001):
    plan = plan_text(P.doctor_month_rank(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_edit_chain_is_split_by_range(spark, sf001):
    plan = plan_text(E.worksheet_after_rate_edits(spark, sf001))
    assert "_range_part" in plan
    assert not re.search(r"windowspecdefinition\(icode#\d+, seq", plan)


def test_latest_visits_reads_recent_dates_only(spark, sf001):
    plan = plan_text(PP.latest_visits(spark, sf001))
    assert re.search(r"GreaterThanOrEqual\(vstdate,\d{4}-\d{2}-\d{2}\)", plan)
