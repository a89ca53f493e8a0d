"""Helpers shared by the streaming jobs: source paths, keyed upserts and reading the latest version."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepoints.sources.publish import latest_version, next_version, publish, version_root
from carepoints.sources.tables import table_path


def stream_source(root: str, name: str) -> str:
    """Path pattern a file stream can read for table ``name`` under ``root`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_latest(spark: SparkSession, target: str, name: str, schema: T.StructType) -> DataFrame | None:
    version = latest_version(spark, target)
    if version is None:
        return None
    try:
        return spark.read.schema(schema).parquet(table_path(version_root(spark, target, version), name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def keyed_upsert(current: DataFrame | None, changed: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with the rows of ``changed`` replacing those with equal keys (NULL equals NULL)."""
    if current is None:
        return changed
    renamed = changed.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else (cond & c)
    return current.join(renamed, cond, "left_anti").unionByName(changed.select(*current.columns))


def unpublished_version(batch: DataFrame, batch_id: int, target: str) -> str | None:
    """The version to publish this micro-batch as, or None if that was done before the stream stopped.

    A version carries the id of the stream, which its checkpoint keeps, so a
    stream with a new checkpoint adds to an existing target. A batch that is
    already published is still read: Spark records a stream's state only for batches that are.
    """
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    version = next_version(batch.sparkSession, target, f"{stream}-{batch_id}")
    if version is None:
        batch.write.format("noop").mode("overwrite").save()
    return version


def upsert_sink(target: str, name: str, keys: list[str], schema: T.StructType):
    """A ``foreachBatch`` function that upserts each micro-batch into a versioned keyed table."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = unpublished_version(batch, batch_id, target)
        if version is None:
            return
        current = read_latest(spark, target, name, schema)
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        publish({name: keyed_upsert(current, rows, keys)}, target, version)

    return sink
