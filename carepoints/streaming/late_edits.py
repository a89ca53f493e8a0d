"""Keep the audit log right when rate edits arrive late.

An edit's place is given by its sequence number, not by its arrival. Each
micro-batch links its edits to the entries stored so far: per item, the stored
entry before the batch's first edit is where the chain goes on, and only entries
after it are computed anew. Of those, only new and corrected ones are published, so what a
batch writes doesn't depend on the size of the log or of the rate card. The newest version of an entry counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carepoints.functions import constants as C
from carepoints.operators.edits import base_rates, chain_rate_edits, edited_tables
from carepoints.operators.ordering import least_after
from carepoints.schemas import POINT, RATE_EDITS
from carepoints.session import stored
from carepoints.sources.publish import publish, version_roots
from carepoints.sources.tables import table_path
from carepoints.streaming.common import unpublished_version

ENTRY = T.StructType(
    [*RATE_EDITS.fields, T.StructField("point_old", POINT), T.StructField("point_new", POINT), T.StructField("istatus_new", T.StringType())]
)


def read_entries(spark: SparkSession, target: str) -> DataFrame:
    """Every accepted edit so far with the values it found and left."""
    paths = [table_path(root, "edit_entries") for _, root in sorted(version_roots(spark, target).items())]
    if not paths:
        return spark.createDataFrame([], ENTRY)
    version = F.regexp_extract("_metadata.file_path", r"/versions/([^/]+)/attempt-", 1)
    rows = spark.read.schema(ENTRY).parquet(*paths).withColumn("version", version)
    newest = rows.groupBy("seq").agg(F.max("version").alias("version"))
    return rows.join(newest, ["seq", "version"], "left_semi").select(*ENTRY.fieldNames())


def place_edits(batch: DataFrame, entries: DataFrame, rates: DataFrame) -> DataFrame:
    """The entries that are new or differ after the edits of ``batch`` took their places. An edit that came before changes nothing."""
    firsts = batch.groupBy("icode").agg(F.min("seq").alias("first_seq"))
    near = entries.join(firsts, "icode")
    before = near.where("seq < first_seq").groupBy("icode").agg(
        F.max_by(F.struct(F.col("point_new").alias("point"), F.col("istatus_new").alias("istatus")), "seq").alias("left_by")
    )
    known = base_rates(rates).join(before, "icode", "left").select("icode", F.coalesce("left_by", "base").alias("base"))
    after = near.where("seq >= first_seq").select(*ENTRY.fieldNames())
    edits = after.select(*RATE_EDITS.fieldNames()).join(batch.select("seq"), "seq", "left_anti")
    chained, _ = chain_rate_edits(edits.unionByName(batch.select(*RATE_EDITS.fieldNames()).dropDuplicates(["seq"])), known)
    return chained.select(*[F.col(f.name).cast(f.dataType) for f in ENTRY]).exceptAll(after)


def late_edit_sink(rates: DataFrame, target: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        version = unpublished_version(batch, batch_id, target)
        if version is not None:
            batch = stored(batch, "arrived-edits")
            publish({"edit_entries": place_edits(batch, read_entries(batch.sparkSession, target), rates)}, target, version)

    return sink


def start_late_edit_stream(spark: SparkSession, source: str, rates: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Take the edit files that have arrived under ``source`` since the last run. ``rates`` is the rate card before all edits."""
    return (
        spark.readStream.schema(RATE_EDITS)
        .parquet(source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(late_edit_sink(rates, target))
        .trigger(availableNow=True)
        .start()
    )


def repaired_log(spark: SparkSession, target: str) -> DataFrame:
    """One audit row per accepted edit. ``overtaken`` marks those that an edit with a higher number was made before."""
    entries = least_after(read_entries(spark, target), ["icode"], "seq", "ts", "earliest_later")
    return entries.select(
        "seq",
        "icode",
        "point_old",
        "point_new",
        F.col("ts").alias("update_datetime"),
        "officer_id",
        F.coalesce("officer_name", F.lit(C.SYSTEM_OFFICER)).alias("officer_name"),
        F.coalesce(F.col("earliest_later") < F.col("ts"), F.lit(False)).alias("overtaken"),
    )


def repaired_tables(spark: SparkSession, target: str, rates: DataFrame, worksheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rate card and the worksheet after all edits so far, from the tables before them."""
    return edited_tables(read_entries(spark, target), rates, worksheet)
