"""Apply rate-card edits continuously as they arrive.

Each micro-batch is applied with the batch rules of
:func:`carepoints.operators.edits.apply_rate_edits` to the state left by the
previous batch, so edits of one item split across micro-batches chain
correctly. A micro-batch publishes the next rate card and worksheet (both
bounded by the catalog), only its own new audit rows, and the largest audit
id so far; so a batch reads state of a fixed size however long the stream
has run. The full audit log is the stored log plus the audit rows of every
committed batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepoints.operators.edits import apply_rate_edits
from carepoints.operators.ratecard import next_id_base
from carepoints.schemas import AUDIT_LOG, RATE_CARD, RATE_EDITS, WORKSHEET
from carepoints.sources.publish import publish, version_roots
from carepoints.sources.tables import Tables, table_path
from carepoints.streaming.common import unpublished_version

_REJECT_SCHEMA = "seq bigint, icode string, reason string"
_LOG_STATE_SCHEMA = "p4p_point_log_id bigint"


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def current_state(spark: SparkSession, base: Tables, target: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rate card, worksheet, audit log) after every committed batch under ``target``."""
    roots = version_roots(spark, target)
    if not roots:
        return base.p4p_doctor_point, base.tmp_p4p_point, base.p4p_point_log
    last = roots[max(roots)]
    rates = _read(spark, last, "p4p_doctor_point", RATE_CARD)
    sheet = _read(spark, last, "tmp_p4p_point", WORKSHEET)
    deltas = [_read(spark, roots[v], "audit_rows", AUDIT_LOG) for v in sorted(roots)]
    log = reduce(DataFrame.unionByName, deltas, base.p4p_point_log.select(*AUDIT_LOG.fieldNames()))
    return rates, sheet, log


def _working_state(spark: SparkSession, base: Tables, target: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rate card, worksheet, largest audit id as a one-row log) left by the last committed batch."""
    roots = version_roots(spark, target)
    if not roots:
        top = base.p4p_point_log.agg(F.max("p4p_point_log_id").alias("p4p_point_log_id"))
        return base.p4p_doctor_point, base.tmp_p4p_point, top
    last = roots[max(roots)]
    return (
        _read(spark, last, "p4p_doctor_point", RATE_CARD),
        _read(spark, last, "tmp_p4p_point", WORKSHEET),
        _read(spark, last, "log_state", _LOG_STATE_SCHEMA),
    )


def edit_sink(base: Tables, target: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = unpublished_version(batch, batch_id, target)
        if version is None:
            return
        rates, sheet, top = _working_state(spark, base, target)
        result = apply_rate_edits(batch, rates, sheet, top, store=True)
        added = result.chained.agg(F.count(F.lit(1)).alias("n"))
        new_top = added.select((next_id_base(top, "p4p_point_log_id") + F.col("n")).alias("p4p_point_log_id"))
        publish(
            {
                "p4p_doctor_point": result.next_rates,
                "tmp_p4p_point": result.next_worksheet,
                "audit_rows": result.audit_rows.drop("seq"),
                "log_state": new_top,
                "rejected": result.rejected,
            },
            target,
            version,
        )

    return sink


def start_rate_edit_stream(
    spark: SparkSession, source: str, base: Tables, target: str, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Apply the edit files that have arrived under ``source`` since the last run, together and in seq order.

    The files of one export often carry the same time, and Spark then takes them in any order. Set
    ``files_per_trigger`` only where files arrive one after another in seq order: it cuts them into
    micro-batches by their time, and an edit is applied after all edits of earlier micro-batches.
    """
    reader = spark.readStream.schema(RATE_EDITS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(edit_sink(base, target))
        .trigger(availableNow=True)
        .start()
    )


def streamed_rate_card(spark: SparkSession, base: Tables, target: str) -> DataFrame:
    rates, _, _ = _working_state(spark, base, target)
    return rates


def streamed_rejections(spark: SparkSession, target: str) -> DataFrame:
    roots = version_roots(spark, target)
    frames = [_read(spark, roots[v], "rejected", _REJECT_SCHEMA) for v in sorted(roots)]
    if not frames:
        return spark.createDataFrame([], _REJECT_SCHEMA)
    return reduce(DataFrame.unionByName, frames).select("seq", "icode", F.col("reason"))
