"""Doctor, department, group, patient, visit and data-quality queries equal their DuckDB statements."""

from __future__ import annotations

import pytest

from carepoints.plans import people as P
from tests.oracle import assert_matches_sql, sql_text

QUERIES = {
    name: getattr(P, name)
    for name in [
        "active_doctors",
        "doctor_name_search",
        "position_list",
        "positions_in_department",
        "affected_positions",
        "department_assignment",
        "doctor_department_sync",
        "top_department_tags",
        "doctors_with_activity",
        "doctor_roster",
        "group_members",
        "group_sizes",
        "work_group_delete",
        "patient_page",
        "patient_page_index",
        "patient_name_search",
        "patient_stats",
        "duplicate_cid_patients",
        "latest_visits",
        "doctor_visit_counts",
        "unrated_service_lines",
        "duplicate_rate_fanout",
        "orphan_service_lines",
        "late_service_lines",
        "repeated_service_lines",
        "latest_operations",
        "active_departments",
    ]
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, sf001, name):
    assert_matches_sql(QUERIES[name](spark, sf001), sf001, sql_text(name))


@pytest.mark.parametrize(
    "name",
    [
        "department_assignment",
        "doctor_department_sync",
        "orphan_service_lines",
        "latest_visits",
        "latest_operations",
        "duplicate_cid_patients",
    ],
)
def test_query_on_odd_rows(spark, odd, name):
    assert_matches_sql(QUERIES[name](spark, odd), odd, sql_text(name))
