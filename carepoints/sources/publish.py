"""Publish a job's output tables together, as one new version, without deleting anything.

Parquet folders cannot be updated in place, and a job that changes the rate
card, the worksheet and the audit log must expose all three or none. Each
publish writes its tables into a fresh attempt folder
``<target>/versions/<version>/attempt-<id>/`` and then a one-row manifest
under ``<target>/manifests/<version>/``; readers only trust versions that
have a manifest and read the attempt it names.

Publishing a version that is already committed writes nothing, so a rerun
after a stop cannot change a published result. An attempt interrupted before
its manifest is simply never read. Nothing is ever overwritten or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carepoints.sources.tables import table_path

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)


def _manifests(spark: SparkSession, target: str, version: str = "*") -> list:
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{target.rstrip('/')}/manifests/{version}/*").collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise
    return [r for r in rows if r["version"] is not None and r["root"] is not None]


def _chosen(rows) -> dict[str, object]:
    """Per version, its first committed attempt (earliest publish time, then attempt id)."""
    best: dict[str, object] = {}
    for r in rows:
        cur = best.get(r["version"])
        if cur is None or (r["published_at"], r["attempt"]) < (cur["published_at"], cur["attempt"]):
            best[r["version"]] = r
    return best


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Versions with a written manifest, oldest first (versions sort as strings)."""
    return sorted(_chosen(_manifests(spark, target)))


def latest_version(spark: SparkSession, target: str) -> str | None:
    versions = committed_versions(spark, target)
    return versions[-1] if versions else None


def version_root(spark: SparkSession, target: str, version: str) -> str:
    """Folder holding the tables of a committed version."""
    chosen = _chosen(_manifests(spark, target, version))
    if version not in chosen:
        raise KeyError(f"version {version!r} is not published under {target}")
    return chosen[version]["root"]


def version_roots(spark: SparkSession, target: str) -> dict[str, str]:
    """Every committed version and its folder."""
    return {v: r["root"] for v, r in _chosen(_manifests(spark, target)).items()}


def version_tables(spark: SparkSession, target: str) -> dict[str, tuple[str, list[str]]]:
    """Every committed version with its folder and the tables it holds, from one read of the manifests."""
    return {v: (r["root"], sorted(r["tables"] or [])) for v, r in _chosen(_manifests(spark, target)).items()}


def manifest_tables(spark: SparkSession, target: str, version: str) -> list[str]:
    chosen = _chosen(_manifests(spark, target, version))
    return sorted(chosen[version]["tables"] or []) if version in chosen else []


def publish(
    outputs: dict[str, DataFrame], target: str, version: str, partition_by: dict[str, list[str]] | None = None
) -> str:
    """Write every output table of one run, then its manifest; returns the version's folder.

    A version that is already committed is left as it is and its folder returned.
    """
    if not outputs:
        raise ValueError("nothing to publish")
    spark = next(iter(outputs.values())).sparkSession
    chosen = _chosen(_manifests(spark, target, version))
    if version in chosen:
        return chosen[version]["root"]
    attempt = uuid.uuid4().hex
    base = f"{target.rstrip('/')}/versions/{version}/attempt-{attempt}"
    for name, df in outputs.items():
        writer = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(table_path(base, name))
    manifest = spark.createDataFrame([(version, attempt, base, sorted(outputs), dt.datetime.now())], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{target.rstrip('/')}/manifests/{version}/{attempt}")
    return base


def next_version(spark: SparkSession, target: str, run: str) -> str | None:
    """A name for the version that ``run`` is about to publish, after all earlier ones; None if it has published already."""
    done = committed_versions(spark, target)
    if any(version.partition("-")[2] == run for version in done):
        return None
    number = int(done[-1].partition("-")[0]) + 1 if done else 0
    return f"{number:012d}-{run}"
