"""Audited point edits applied as one batch, and the histories they leave.

A batch of edits must equal applying them one by one in ``seq`` order: each
edit starts from the value left by the previous accepted edit of the same
item, or from the stored rate. The chain is a "last value so far" scan per
item, computed with :func:`carepoints.operators.ordering.carry_last`, which
splits a heavily edited item over many tasks. Values are carried inside
structs, so an explicit NULL ("set the point to NULL") survives the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepoints.functions import constants as C
from carepoints.functions import expr as X
from carepoints.operators.ordering import carry_last, number_within
from carepoints.operators.ratecard import next_id_base
from carepoints.schemas import AUDIT_LOG, LOG_POINT, POINT, POINT_SUM, RATE_EDITS, TS, WORKSHEET_LOG
from carepoints.session import stored


def edit_attribution(edits: DataFrame, default_name: str = C.SYSTEM_OFFICER) -> DataFrame:
    """The officer each change row's audit entry will carry: id as given, name or the default."""
    return edits.select("seq", "officer_id", F.coalesce(F.col("officer_name"), F.lit(default_name)).alias("officer_name"))


def attribute_to_officers(edits: DataFrame, officers: DataFrame, default_name: str = C.SYSTEM_OFFICER) -> DataFrame:
    """Stamp changes with an active officer's id and name; unknown or inactive officers give NULL and the
    caller's name or ``default_name``."""
    active = officers.where(F.col("officer_active") == "Y").select(
            F.col("officer_id").alias("_oid"), F.col("officer_name").alias("_oname")
        )
    joined = edits.join(active, edits["officer_id"] == active["_oid"], "left")
    return joined.withColumn("officer_id", F.col("_oid")).withColumn(
        "officer_name", F.coalesce(F.col("_oname"), F.col("officer_name"), F.lit(default_name))
    ).drop("_oid", "_oname")


def base_rates(rates: DataFrame) -> DataFrame:
    """Per item code: the point and status of its rate row with the lowest id (NULL ids last)."""
    order = F.struct(F.col("p4p_items_point_id").isNull().alias("no_id"), F.col("p4p_items_point_id").alias("id"))
    return (
        rates.where(F.col("icode").isNotNull())
        .groupBy("icode")
        .agg(F.min_by(F.struct("point", "istatus"), order).alias("base"))
    )


class RateEditResult:
    """Outputs of one rate edit batch. Audit rows (which need ids numbered over
    the whole batch) are built only when asked for."""

    def __init__(self, chained: DataFrame, rejected: DataFrame, next_rates: DataFrame, next_worksheet: DataFrame, log: DataFrame):
        self.chained = chained
        self.rejected = rejected
        self.next_rates = next_rates
        self.next_worksheet = next_worksheet
        self._log = log
        self._audit: DataFrame | None = None

    @property
    def audit_rows(self) -> DataFrame:
        if self._audit is None:
            entries = self.chained.select("seq", "icode", "point_old", "point_new", "ts", "officer_id", "officer_name")
            numbered = number_within(entries, [], [F.col("seq").asc()], name="_n")
            base_id = next_id_base(self._log, "p4p_point_log_id")
            self._audit = numbered.select(
                (base_id + F.col("_n")).cast("bigint").alias("p4p_point_log_id"),
                "seq",
                "icode",
                "point_old",
                "point_new",
                F.col("ts").cast(TS).alias("update_datetime"),
                "officer_id",
                F.coalesce(F.col("officer_name"), F.lit(C.SYSTEM_OFFICER)).alias("officer_name"),
            )
        return self._audit

    @property
    def next_audit(self) -> DataFrame:
        return self._log.select(*AUDIT_LOG.fieldNames()).unionByName(self.audit_rows.drop("seq"))


def chain_rate_edits(edits: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted edits with point_old/point_new/istatus_new, rejected edits with a reason).

    ``known`` has each known item's icode and the ``base`` that its first edit starts from, as :func:`base_rates` returns them.
    """
    checked = edits.join(known, "icode", "left")
    reason = F.when(F.col("base").isNull(), F.lit("unknown_item")).when(
        F.col("has_istatus") & (F.length(F.rtrim(F.col("istatus"))) > 1), F.lit("invalid_status")
    )
    checked = checked.withColumn("reason", reason)
    rejected = checked.where(F.col("reason").isNotNull()).select("seq", "icode", "reason")
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    point_set = F.when(F.col("has_point"), F.struct(F.col("point").alias("v")))
    status_set = F.when(F.col("has_istatus"), F.struct(F.col("istatus").alias("v")))
    chained = carry_last(
        accepted,
        ["icode"],
        "seq",
        values={"_p_now": point_set, "_s_now": status_set},
        before={"_p_before": point_set},
    )
    chained = chained.select(
        *RATE_EDITS.fieldNames(),
        F.when(F.col("_p_before").isNotNull(), F.col("_p_before.v"))
        .otherwise(F.col("base.point"))
        .cast(POINT)
        .alias("point_old"),
        F.when(F.col("_p_now").isNotNull(), F.col("_p_now.v")).otherwise(F.col("base.point")).cast(POINT).alias("point_new"),
        F.when(F.col("_s_now").isNotNull(), F.col("_s_now.v")).otherwise(F.col("base.istatus")).alias("istatus_new"),
    )
    return chained, rejected


def apply_rate_edits(
    edits: DataFrame, rates: DataFrame, worksheet: DataFrame, log: DataFrame, store: bool = False
) -> RateEditResult:
    """Apply a batch of point/status edits: audit rows, next rate card, next worksheet, rejects.

    With ``store`` the accepted edits are written once and read by every output, for callers that use several of them.
    """
    chained, rejected = chain_rate_edits(edits, base_rates(rates))
    if store:
        chained = stored(chained, "accepted-edits")
    next_rates, next_worksheet = edited_tables(chained, rates, worksheet)
    return RateEditResult(chained, rejected, next_rates, next_worksheet, log)


def edited_tables(chained: DataFrame, rates: DataFrame, worksheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rate card and the worksheet after the accepted edits."""
    finals = chained.groupBy("icode").agg(
        F.max_by(F.struct("point_new", "istatus_new", "ts", "point_old"), F.col("seq")).alias("last"),
        F.count(F.lit(1)).alias("edits"),
    )
    edited = rates.join(finals, "icode", "left")
    has = F.col("last").isNotNull()
    next_rates = edited.select(
        "p4p_items_point_id",
        "icode",
        "p4p_items_type_id",
        F.when(has, F.col("last.point_new")).otherwise(F.col("point")).cast(POINT).alias("point"),
        F.when(has, F.col("last.istatus_new")).otherwise(F.col("istatus")).alias("istatus"),
        "income",
        "begin_date",
        "finish_date",
        F.when(has, F.col("last.ts")).otherwise(F.col("update_datetime")).cast(TS).alias("update_datetime"),
    )
    sheet = worksheet.join(finals, "icode", "left")
    next_worksheet = sheet.select(
        "income_name",
        "icode",
        "meaning",
        "price",
        F.when(~has, F.col("point_old"))
        .when(F.col("edits") > 1, F.col("last.point_old"))
        .otherwise(F.col("point_new"))
        .cast(POINT)
        .alias("point_old"),
        F.when(has, F.col("last.point_new")).otherwise(F.col("point_new")).cast(POINT).alias("point_new"),
        "icd9cm",
    )
    return next_rates, next_worksheet


@dataclass
class WorksheetEditResult:
    worksheet_log_rows: DataFrame
    audit_rows: DataFrame
    rejected: DataFrame
    next_worksheet: DataFrame
    next_audit: DataFrame


def apply_worksheet_edits(
    edits: DataFrame, worksheet: DataFrame, log: DataFrame, worksheet_log: DataFrame
) -> WorksheetEditResult:
    """Apply worksheet point edits: shift new to old, set new, write both logs; the rate card is untouched.

    ``edits`` has seq, ts, icode, point_new, officer_id, officer_name. An item
    missing from the worksheet is rejected. Each edit's old point is the
    previous edit's new point, or the worksheet's stored point for the first. Of an
    item's repeated worksheet rows, the highest by name, income and point counts (NULL is lowest).
    """
    stored = worksheet.where(F.col("icode").isNotNull()).groupBy("icode").agg(
        F.max(F.struct("meaning", "income_name", "point_new")).alias("row")
    )
    checked = edits.join(stored, "icode", "left")
    rejected = checked.where(F.col("row").isNull()).select("seq", "icode", F.lit("unknown_item").alias("reason"))
    accepted = checked.where(F.col("row").isNotNull())
    chained = carry_last(accepted, ["icode"], "seq", before={"_prev": F.struct(F.col("point_new").alias("v"))})
    chained = chained.withColumn(
        "old", F.when(F.col("_prev").isNotNull(), F.col("_prev.v")).otherwise(F.col("row.point_new")).cast(POINT)
    )
    numbered = number_within(chained, [], [F.col("seq").asc()], name="_n")
    sheet_log = numbered.select(
        (next_id_base(worksheet_log, "id") + F.col("_n")).cast("bigint").alias("id"),
        "seq",
        "icode",
        F.col("row.meaning").alias("meaning"),
        F.col("row.income_name").alias("income_name"),
        F.round(F.col("old"), 2).cast(LOG_POINT).alias("old_point"),
        F.round(F.col("point_new"), 2).cast(LOG_POINT).alias("new_point"),
        F.coalesce(F.nullif("officer_name", F.lit(C.SYSTEM_OFFICER)), F.lit(C.WORKSHEET_DEFAULT_OFFICER)).alias("changed_by"),
        F.col("ts").cast(TS).alias("changed_at"),
    )
    audit_rows = numbered.select(
        (next_id_base(log, "p4p_point_log_id") + F.col("_n")).cast("bigint").alias("p4p_point_log_id"),
        "icode",
        F.col("old").alias("point_old"),
        F.col("point_new").cast(POINT).alias("point_new"),
        F.col("ts").cast(TS).alias("update_datetime"),
        "officer_id",
        F.coalesce(F.col("officer_name"), F.lit(C.WORKSHEET_DEFAULT_OFFICER)).alias("officer_name"),
    )
    finals = chained.groupBy("icode").agg(F.max_by(F.struct("old", F.col("point_new").cast(POINT).alias("new")), "seq").alias("last"))
    sheet = worksheet.join(finals, "icode", "left")
    has = F.col("last").isNotNull()
    next_worksheet = sheet.select(
        "income_name",
        "icode",
        "meaning",
        "price",
        F.when(has, F.col("last.old")).otherwise(F.col("point_old")).cast(POINT).alias("point_old"),
        F.when(has, F.col("last.new")).otherwise(F.col("point_new")).cast(POINT).alias("point_new"),
        "icd9cm",
    )
    next_audit = log.select(*AUDIT_LOG.fieldNames()).unionByName(audit_rows)
    return WorksheetEditResult(sheet_log, audit_rows, rejected, next_worksheet, next_audit)


def worksheet_history(worksheet_log: DataFrame) -> DataFrame:
    """Worksheet log rows ranked per item, newest first (changed_at, then id, descending)."""
    ranked = number_within(
        worksheet_log,
        ["icode"],
        [F.col("changed_at").desc_nulls_first(), F.col("id").desc_nulls_first()],
        name="rank_in_item",
    )
    return ranked.select(*WORKSHEET_LOG.fieldNames(), "rank_in_item")


def point_history(log: DataFrame) -> DataFrame:
    """Audit rows ranked per item newest first (time, then id, descending with NULL first); rank 1 flagged."""
    ranked = number_within(
        log,
        ["icode"],
        [F.col("update_datetime").desc_nulls_first(), F.col("p4p_point_log_id").desc_nulls_first()],
        name="rank_in_item",
    )
    return ranked.select(*AUDIT_LOG.fieldNames(), "rank_in_item", (F.col("rank_in_item") == 1).alias("is_latest"))


def _newest_first_key() -> "F.Column":
    return F.struct(
        F.col("update_datetime").isNull().alias("t_null"),
        F.col("update_datetime").alias("t"),
        F.col("p4p_point_log_id").isNull().alias("i_null"),
        F.col("p4p_point_log_id").alias("i"),
    )


def latest_audit_entries(log: DataFrame) -> DataFrame:
    """Per icode (NULL one group): its rank-1 audit row and the number of its rows.

    A grouped ``max_by`` aggregates partially in every task, so a heavily
    edited item costs one row per task before the shuffle.
    """
    return log.groupBy("icode").agg(
        F.max_by(F.struct(*AUDIT_LOG.fieldNames()), _newest_first_key()).alias("latest"),
        F.count(F.lit(1)).alias("changes"),
    )


def audit_consistency_check(rates: DataFrame, log: DataFrame) -> DataFrame:
    """Rate rows whose point differs from the item's latest audit entry, or that have no audit entry."""
    latest = latest_audit_entries(log.where(F.col("icode").isNotNull())).select(
        "icode", F.col("latest.point_new").alias("log_point"), F.col("latest.update_datetime").alias("log_time"),
        F.lit(True).alias("has_log"),
    )
    joined = rates.where(F.col("icode").isNotNull()).join(latest, "icode", "left")
    status = F.when(F.col("has_log").isNull(), F.lit("no_log")).when(
        ~F.col("point").eqNullSafe(F.col("log_point")), F.lit("mismatch")
    )
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "p4p_items_point_id",
        "icode",
        F.col("point").alias("rate_point"),
        "log_point",
        "log_time",
        "status",
    )


def rate_card_as_of(rates: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The rate card as it stood at ``as_of``, rebuilt from the audit log.

    Per item: the new point of its last audit entry at or before ``as_of``;
    else, when it only changed later, the old point of its first later entry;
    else its current point. Items whose first audit entry is a later
    creation (old point NULL) did not exist yet and are left out. The log
    also holds worksheet edits, so this is the best reconstruction the log
    allows, not an exact replay. ``as_of_source`` says which rule applied.
    """
    cutoff = F.lit(as_of).cast(TS)
    entries = log.where(F.col("icode").isNotNull() & F.col("update_datetime").isNotNull())
    key = F.struct(F.col("update_datetime"), F.col("p4p_point_log_id"))
    per_item = entries.groupBy("icode").agg(
        F.max_by(F.struct("point_new"), F.when(F.col("update_datetime") <= cutoff, key)).alias("before"),
        F.min_by(F.struct("point_old"), F.when(F.col("update_datetime") > cutoff, key)).alias("after"),
        F.min(F.when(F.col("update_datetime") <= cutoff, F.lit(1))).alias("seen_before"),
    )
    joined = rates.join(per_item, "icode", "left")
    created_later = F.col("seen_before").isNull() & F.col("after").isNotNull() & F.col("after.point_old").isNull()
    source = (
        F.when(F.col("before").isNotNull(), F.lit("log_before"))
        .when(F.col("after").isNotNull(), F.lit("log_after"))
        .otherwise(F.lit("current"))
    )
    point = (
        F.when(F.col("before").isNotNull(), F.col("before.point_new"))
        .when(F.col("after").isNotNull(), F.col("after.point_old"))
        .otherwise(F.col("point"))
    )
    return joined.where(~created_later).select(
        "p4p_items_point_id",
        "icode",
        "p4p_items_type_id",
        point.cast(POINT).alias("point"),
        "istatus",
        "income",
        "begin_date",
        "finish_date",
        "update_datetime",
        source.alias("as_of_source"),
    )


def rescore_impact(
    lines: DataFrame, doctor: DataFrame, rates_before: DataFrame, rates_after: DataFrame, date_from, date_to
) -> DataFrame:
    """Per doctor_code with lines on items rated on either card: points before and after, and the delta.

    Lines are counted once per (doctor, item); each side's points are the
    counts times the item's summed rate points (0 where that card has no
    rate for the item), so the fact table is scanned and shuffled once for
    both rate cards.
    """
    rated = rates_before.select("icode").unionByName(rates_after.select("icode")).where(F.col("icode").isNotNull()).distinct()
    period = lines.where(F.col("vstdate").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")))
    per_item_lines = (
        period.select("icode", "doctor").join(rated, "icode", "left_semi").groupBy("doctor", "icode").agg(
            F.count(F.lit(1)).alias("n")
        )
    )

    def sums(rates: DataFrame, name: str) -> DataFrame:
        return rates.where(F.col("icode").isNotNull()).groupBy("icode").agg(
            F.coalesce(F.sum("point"), F.lit(0)).cast(POINT_SUM).alias(name)
        )

    doctors = doctor.select(F.col("code").alias("doctor"), F.col("code").alias("doctor_code"))
    joined = (
        per_item_lines.join(sums(rates_before, "before"), "icode", "left")
        .join(sums(rates_after, "after"), "icode", "left")
        .join(doctors, "doctor", "left")
        .withColumn("before", F.coalesce("before", F.lit(0)))
        .withColumn("after", F.coalesce("after", F.lit(0)))
    )
    per_doctor = joined.groupBy("doctor_code").agg(
        X.sum_or_zero(F.col("n") * F.col("before")).alias("points_before"),
        X.sum_or_zero(F.col("n") * F.col("after")).alias("points_after"),
    )
    return per_doctor.select(
        "doctor_code",
        "points_before",
        "points_after",
        (F.col("points_after") - F.col("points_before")).cast("decimal(26,3)").alias("delta"),
    )
