"""Where the entries of the audit log come from.

The log holds imports, rate edits and worksheet edits alike, but only the first
two change scores. Worksheet edits also stand in a log of their own, which tells them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepoints.operators.ordering import number_within
from carepoints.schemas import AUDIT_LOG

_FIT = ("icode", "at", "old", "new")


def mark_worksheet_edits(log: DataFrame, worksheet_log: DataFrame) -> DataFrame:
    """The audit rows with ``from_worksheet``: as many rows as worksheet edits fit, those with the highest ids first.

    An edit fits an audit row with the same item, time and points, rounded to the two places of the worksheet's log;
    NULL equals NULL. Each edit marks one row at most.
    """
    edits = worksheet_log.select(
        "icode", F.col("changed_at").alias("at"), F.col("old_point").cast("decimal(15,2)").alias("old"), F.col("new_point").cast("decimal(15,2)").alias("new")
    )
    edits = edits.groupBy(*_FIT).agg(F.count(F.lit(1)).alias("edits")).select(*[F.col(c).alias(f"_{c}") for c in _FIT], "edits")
    rows = log.select(
        *AUDIT_LOG.fieldNames(),
        F.col("update_datetime").alias("at"),
        F.round("point_old", 2).cast("decimal(15,2)").alias("old"),
        F.round("point_new", 2).cast("decimal(15,2)").alias("new"),
    )
    same = F.lit(True)
    for c in _FIT:
        same = same & rows[c].eqNullSafe(edits[f"_{c}"])
    joined = rows.join(edits, same, "left")
    newest = [F.col(c).desc_nulls_last() for c in ("p4p_point_log_id", "point_old", "point_new")]
    ranked = number_within(joined.where("edits IS NOT NULL"), _FIT, newest, name="rank")
    columns = AUDIT_LOG.fieldNames()
    return ranked.select(*columns, (F.col("rank") <= F.col("edits")).alias("from_worksheet")).unionByName(
        joined.where("edits IS NULL").select(*columns, F.lit(False).alias("from_worksheet"))
    )


def scoring_entries(log: DataFrame, worksheet_log: DataFrame) -> DataFrame:
    """The audit rows that changed scores: all but worksheet edits."""
    return mark_worksheet_edits(log, worksheet_log).where("NOT from_worksheet").drop("from_worksheet")


def audit_origin(log: DataFrame, worksheet_log: DataFrame) -> DataFrame:
    """Each audit row with its ``origin``: worksheet, import or rate_edit.

    An item's first entry that isn't a worksheet edit is its import, if it sets a new item to 0 points.
    """
    marked = mark_worksheet_edits(log, worksheet_log)
    order = [F.col(c).asc_nulls_last() for c in ("update_datetime", "p4p_point_log_id", "point_old", "point_new")]
    ranked = number_within(marked.where("NOT from_worksheet"), ["icode"], order, name="rank")
    created = (F.col("rank") == 1) & F.col("point_old").isNull() & F.coalesce(F.col("point_new") == 0, F.lit(False))
    columns = ["p4p_point_log_id", "icode", "point_old", "point_new", "update_datetime"]
    return ranked.select(*columns, F.when(created, F.lit("import")).otherwise(F.lit("rate_edit")).alias("origin")).unionByName(
        marked.where("from_worksheet").select(*columns, F.lit("worksheet").alias("origin"))
    )
