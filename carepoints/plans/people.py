"""Doctor, department, work-group, patient, visit and data-quality jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carepoints.operators import patients as PT
from carepoints.operators import quality as Q
from carepoints.operators import roster as RO
from carepoints.operators import visits as V
from carepoints.plans.reports import HISTORY_FROM, HISTORY_TO
from carepoints.session import stored
from carepoints.sources.tables import Tables, open_tables

# Department and positions of the standard department assignment run.
ASSIGN_DEPARTMENT = "2"
ASSIGN_POSITIONS = (4, 9, 17, 99)

# Work group and positions of the standard roster and deletion runs.
ROSTER_GROUP = 3
ROSTER_POSITIONS = (1, 2, 3)
DELETE_GROUPS = (2, 5, 99)

# Parts of names of the standard search: Thai and Latin, one to seven characters, with signs that patterns treat specially.
SEARCH_TEXTS = ("ทองแก้ว", "ณี", "KARI", "ka r", "%", "สม ")


def active_doctors(spark: SparkSession, root: str | Tables) -> DataFrame:
    return RO.active_doctors(open_tables(spark, root).doctor)


def doctor_name_search(spark: SparkSession, root: str | Tables, text: str = "Ri") -> DataFrame:
    return RO.doctor_name_search(open_tables(spark, root).doctor, text)


def position_list(spark: SparkSession, root: str | Tables) -> DataFrame:
    return RO.position_list(open_tables(spark, root).doctor_position)


def positions_in_department(spark: SparkSession, root: str | Tables, dept: str = ASSIGN_DEPARTMENT) -> DataFrame:
    return RO.positions_in_department(open_tables(spark, root).doctor_position, dept)


def affected_positions(
    spark: SparkSession, root: str | Tables, dept: str = ASSIGN_DEPARTMENT, selected=ASSIGN_POSITIONS
) -> DataFrame:
    return RO.affected_positions(open_tables(spark, root).doctor_position, dept, selected)


def department_assignment(
    spark: SparkSession, root: str | Tables, dept: str = ASSIGN_DEPARTMENT, selected=ASSIGN_POSITIONS
) -> DataFrame:
    """The next position table after moving ``dept`` onto the selected positions."""
    return RO.assign_department(open_tables(spark, root).doctor_position, dept, selected)


def doctor_department_sync(
    spark: SparkSession, root: str | Tables, dept: str = ASSIGN_DEPARTMENT, selected=ASSIGN_POSITIONS
) -> DataFrame:
    """Doctors after syncing canonical tags from the positions a department assignment touched."""
    t = open_tables(spark, root)
    affected = RO.affected_positions(t.doctor_position, dept, selected)
    next_positions = RO.assign_department(t.doctor_position, dept, selected)
    return RO.sync_doctor_departments(t.doctor, next_positions, affected)


def active_departments(spark: SparkSession, root: str | Tables) -> DataFrame:
    return RO.active_departments(open_tables(spark, root).doctor)


def top_department_tags(spark: SparkSession, root: str | Tables, k: int = 20) -> DataFrame:
    return RO.top_department_tags(open_tables(spark, root).doctor, k)


def doctors_with_activity(
    spark: SparkSession, root: str | Tables, date_from=HISTORY_FROM, date_to=HISTORY_TO, dept: str = ASSIGN_DEPARTMENT
) -> DataFrame:
    t = open_tables(spark, root)
    return RO.doctors_with_activity(t.opitemrece, t.p4p_doctor_point, t.doctor, t.doctor_position, date_from, date_to, dept)


def doctor_roster(spark: SparkSession, root: str | Tables, group_id: int = ROSTER_GROUP, positions=ROSTER_POSITIONS) -> DataFrame:
    t = open_tables(spark, root)
    return RO.doctor_roster(t.doctor, t.p4p_work_group_doctor, group_id, positions)


def group_members(spark: SparkSession, root: str | Tables, group_id: int = ROSTER_GROUP) -> DataFrame:
    return RO.group_members(open_tables(spark, root).p4p_work_group_doctor, group_id)


def group_sizes(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return RO.group_sizes(t.p4p_work_group, t.p4p_work_group_doctor)


def work_group_delete(spark: SparkSession, root: str | Tables, ids=DELETE_GROUPS) -> DataFrame:
    t = open_tables(spark, root)
    remaining, _, _ = RO.delete_work_groups(t.p4p_work_group, t.p4p_work_group_doctor, ids)
    return remaining


def patient_page(spark: SparkSession, root: str | Tables, limit: int = 100, offset: int = 0) -> DataFrame:
    return PT.patient_page(open_tables(spark, root).patient, limit, offset)


def patient_page_index(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Borders of every page of 100 patients, so that any page opens without reading those before it."""
    return PT.patient_page_index(open_tables(spark, root).patient)


def patient_name_search(spark: SparkSession, root: str | Tables, texts: Sequence[str] = SEARCH_TEXTS) -> DataFrame:
    """Patients whose full name contains any of the texts, found through an index of letter triples."""
    index = PT.patient_name_index(open_tables(spark, root).patient)
    return PT.search_patient_names(stored(index.repartitionByRange("gram").sortWithinPartitions("gram"), "patient-names"), texts)


def patient_stats(spark: SparkSession, root: str | Tables) -> DataFrame:
    return PT.patient_stats(open_tables(spark, root).patient)


def duplicate_cid_patients(spark: SparkSession, root: str | Tables) -> DataFrame:
    return PT.duplicate_cid_patients(open_tables(spark, root).patient)


def latest_visits(spark: SparkSession, root: str | Tables, limit: int = 100) -> DataFrame:
    return V.latest_visits(open_tables(spark, root).opitemrece, None, limit)


def latest_operations(spark: SparkSession, root: str | Tables, start_date=None, limit: int = 100) -> DataFrame:
    return V.latest_operations(open_tables(spark, root).opitemrece, start_date, limit)


def doctor_visit_counts(spark: SparkSession, root: str | Tables) -> DataFrame:
    return V.doctor_visit_counts(open_tables(spark, root).opitemrece)


def unrated_service_lines(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return Q.unrated_service_lines(t.opitemrece, t.p4p_doctor_point, t.nondrugitems)


def duplicate_rate_fanout(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return Q.duplicate_rate_fanout(t.opitemrece, t.p4p_doctor_point, HISTORY_FROM, HISTORY_TO)


def orphan_service_lines(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return Q.orphan_service_lines(t.opitemrece, t.doctor, t.nondrugitems, t.p4p_doctor_point, t.patient)


def late_service_lines(spark: SparkSession, root: str | Tables) -> DataFrame:
    t = open_tables(spark, root)
    return Q.late_service_lines(t.opitemrece, t.p4p_doctor_point)


def repeated_service_lines(spark: SparkSession, root: str | Tables) -> DataFrame:
    return Q.repeated_service_lines(open_tables(spark, root).opitemrece)
