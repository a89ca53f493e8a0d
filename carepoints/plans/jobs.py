"""Change jobs that write their results: each publishes all its next tables as one version.

A job reads the current tables from ``root`` and writes the next ones under
``target`` with :func:`carepoints.sources.publish.publish`; a later job can
read them through :func:`published_tables`, which layers a published version
over the folder it started from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepoints.operators import edits as E
from carepoints.operators import patients as PT
from carepoints.operators import ratecard as RC
from carepoints.operators import report as R
from carepoints.operators import roster as RO
from carepoints.operators import statements as ST
from carepoints.schemas import TABLES
from carepoints.session import stored
from carepoints.sources import export as EX
from carepoints.sources.publish import publish, version_tables
from carepoints.sources.tables import Tables


def published_tables(spark: SparkSession, root: str, target: str, before: str | None = None) -> Tables:
    """Tables under ``root``, each replaced by its copy in the newest committed version under ``target``
    that holds it.

    With ``before``, only versions older than it count: a job writing version
    V reads the state V replaces, so rerunning V gives the same result.
    """
    base = Tables(spark, root)
    versions = {v: entry for v, entry in version_tables(spark, target).items() if before is None or v < before}
    newest: dict[str, str] = {}
    for version in sorted(versions):
        for name in versions[version][1]:
            if name in TABLES:
                newest[name] = versions[version][0]
    frames = {name: Tables(spark, folder).get(name) for name, folder in newest.items()}
    return base.override(**frames) if frames else base


def run_catalog_import(
    spark: SparkSession, root: str, target: str, version: str, income: str, now: dt.datetime,
    officer_id: int | None = None, officer_name: str | None = None,
) -> DataFrame:
    """Import one income and publish the next rate card, worksheet and audit log together."""
    t = published_tables(spark, root, target, before=version)
    result = RC.import_income(
        t.nondrugitems, t.income, t.p4p_doctor_point, t.tmp_p4p_point, t.p4p_point_log, income, now, officer_id, officer_name
    )
    summary = result.summary.checkpoint(eager=True)
    publish(
        {"p4p_doctor_point": result.next_rates, "tmp_p4p_point": result.next_worksheet, "p4p_point_log": result.next_audit},
        target,
        version,
    )
    return summary


def run_rate_edits(
    spark: SparkSession, root: str, target: str, version: str, edits: DataFrame | None = None, officers: DataFrame | None = None
) -> DataFrame:
    """Apply a batch of rate edits; publish rate card, worksheet, audit log and rejects together.

    With ``officers``, the audit log names the active officer that each edit's id belongs to.
    """
    t = published_tables(spark, root, target, before=version)
    batch = edits if edits is not None else t.p4p_point_edit
    if officers is not None:
        batch = E.attribute_to_officers(batch, officers)
    result = E.apply_rate_edits(batch, t.p4p_doctor_point, t.tmp_p4p_point, t.p4p_point_log)
    publish(
        {
            "p4p_doctor_point": result.next_rates,
            "tmp_p4p_point": result.next_worksheet,
            "p4p_point_log": result.next_audit,
            "rejected_edits": result.rejected,
        },
        target,
        version,
    )
    return result.audit_rows


def run_worksheet_edits(
    spark: SparkSession, root: str, target: str, version: str, edits: DataFrame, officers: DataFrame | None = None
) -> DataFrame:
    """Apply worksheet edits and publish the worksheet, both logs and rejects together; ``officers`` as for rate edits."""
    t = published_tables(spark, root, target, before=version)
    if officers is not None:
        edits = E.attribute_to_officers(edits, officers)
    result = E.apply_worksheet_edits(edits, t.tmp_p4p_point, t.p4p_point_log, t.tmp_p4p_point_log)
    log = t.tmp_p4p_point_log.unionByName(result.worksheet_log_rows.drop("seq"))
    publish(
        {
            "tmp_p4p_point": result.next_worksheet,
            "p4p_point_log": result.next_audit,
            "tmp_p4p_point_log": log,
            "rejected_worksheet_edits": result.rejected,
        },
        target,
        version,
    )
    return result.worksheet_log_rows


def clear_worksheet(spark: SparkSession, root: str, target: str, version: str) -> int:
    """Publish an empty worksheet with the same columns; returns the number of rows removed."""
    t = published_tables(spark, root, target, before=version)
    count, empty = RC.cleared_worksheet(t.tmp_p4p_point)
    removed = count.first()["deleted_count"]
    publish({"tmp_p4p_point": empty}, target, version)
    return removed


def run_department_assignment(
    spark: SparkSession, root: str, target: str, version: str, dept: str, selected: Iterable[int]
) -> int:
    """Move ``dept`` onto the selected positions, sync affected doctors, publish both; returns doctors synced."""
    t = published_tables(spark, root, target, before=version)
    affected = RO.affected_positions(t.doctor_position, dept, selected).checkpoint(eager=True)
    next_positions = RO.assign_department(t.doctor_position, dept, selected)
    sync = RO.sync_doctor_departments(t.doctor, next_positions, affected).checkpoint(eager=True)
    publish({"doctor_position": next_positions, "doctor": RO.synced_doctor_table(t.doctor, sync)}, target, version)
    return sync.where(F.col("synced")).count()


def run_department_assignments(spark: SparkSession, root: str, target: str, version: str, assignments: DataFrame) -> DataFrame:
    """Apply many department assignments in order and publish positions and doctors together; returns every doctor's tags."""
    t = published_tables(spark, root, target, before=version)
    positions, synced = RO.apply_department_assignments(t.doctor_position, t.doctor, assignments)
    synced = stored(synced, "synced-doctors")
    publish({"doctor_position": positions, "doctor": RO.synced_doctor_table(t.doctor, synced)}, target, version)
    return synced


def run_patient_registration(spark: SparkSession, root: str, target: str, version: str, batch: DataFrame, now: dt.datetime) -> DataFrame:
    t = published_tables(spark, root, target, before=version)
    accepted, rejected, next_store = PT.register_patients(t.patient, batch, now)
    publish({"patient": next_store, "rejected_patients": rejected}, target, version)
    return accepted


def run_patient_intake(spark: SparkSession, root: str, target: str, version: str, offers: DataFrame, now: dt.datetime) -> DataFrame:
    """Register offers in order of ``seq``; publish the patients and the rejected offers. Returns every offer with its status."""
    t = published_tables(spark, root, target, before=version)
    decided = stored(PT.patient_intake(t.patient, offers), "decided-offers")
    patients = t.patient.unionByName(PT.new_patients(decided.where("status = 'accepted'"), now))
    rejected = decided.where("status <> 'accepted'").select("seq", "hn", F.col("status").alias("reason"))
    publish({"patient": patients, "rejected_offers": rejected}, target, version)
    return decided


def run_patient_patch(spark: SparkSession, root: str, target: str, version: str, patches: DataFrame, now: dt.datetime) -> DataFrame:
    t = published_tables(spark, root, target, before=version)
    patched, rejected, next_store = PT.patch_patients(t.patient, patches, now)
    publish({"patient": next_store, "rejected_patches": rejected}, target, version)
    return patched


def run_patient_delete(spark: SparkSession, root: str, target: str, version: str, keys: DataFrame) -> DataFrame:
    t = published_tables(spark, root, target, before=version)
    report, next_store = PT.delete_patients(t.patient, keys)
    report = report.checkpoint(eager=True)
    publish({"patient": next_store}, target, version)
    return report


def run_patient_merge(spark: SparkSession, root: str, target: str, version: str, feed: DataFrame) -> DataFrame:
    t = published_tables(spark, root, target, before=version)
    merged = PT.merge_patient_snapshot(t.patient, feed)
    publish({"patient": merged}, target, version)
    return merged


def run_work_group_create(spark: SparkSession, root: str, target: str, version: str, batch: DataFrame, now: dt.datetime) -> DataFrame:
    t = published_tables(spark, root, target, before=version)
    created, groups, members = RO.create_work_groups(t.p4p_work_group, t.p4p_work_group_doctor, batch, now)
    created = created.checkpoint(eager=True)
    publish({"p4p_work_group": groups, "p4p_work_group_doctor": members}, target, version)
    return created


def run_work_group_update(spark: SparkSession, root: str, target: str, version: str, changes: DataFrame) -> DataFrame:
    t = published_tables(spark, root, target, before=version)
    result, groups, members = RO.update_work_groups(t.p4p_work_group, t.p4p_work_group_doctor, changes)
    publish({"p4p_work_group": groups, "p4p_work_group_doctor": members}, target, version)
    return result


def run_work_group_delete(spark: SparkSession, root: str, target: str, version: str, ids: Iterable[int]) -> DataFrame:
    t = published_tables(spark, root, target, before=version)
    result, groups, members = RO.delete_work_groups(t.p4p_work_group, t.p4p_work_group_doctor, ids)
    publish({"p4p_work_group": groups, "p4p_work_group_doctor": members}, target, version)
    return result


def export_rate_card(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the whole rate card with names as one CSV file; returns the rows read back."""
    t = Tables(spark, root)
    return EX.export_rate_card(RC.rate_card_export_rows(t.p4p_doctor_point, t.nondrugitems, t.income), path)


def export_statements(spark: SparkSession, root: str, path: str, date_from, date_to) -> DataFrame:
    """Write each doctor's statement for the period to a file in its own folder; nothing when no lines remain.

    Returns the records as written: sheet_name, record_no and record.
    """
    t = Tables(spark, root)
    report = R.point_report(t.opitemrece, t.p4p_doctor_point, t.nondrugitems, t.income, t.doctor, date_from, date_to)
    groups = stored(R.doctor_groups(report), "statement-totals")
    names = stored(ST.statement_names(groups).join(groups.select("doctor_key", "line_count"), "doctor_key"), "statement-names")
    records = stored(EX.statement_records(ST.statement_rows(report, groups), names, date_from, date_to), "statement-records")
    EX.export_statements(records, path)
    return records
