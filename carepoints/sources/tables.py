"""Read tables by name with their declared schemas.

A table lives at ``<root>/<name>.parquet``, either one file or a folder of
part files (optionally partitioned, e.g. service lines by ``vstdate``).
Schemas are never inferred: each read applies the declared ``StructType``,
so a drifted export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from copy import copy

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carepoints.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> T.StructType:
    return TABLES[name]


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one table with its declared schema (column pruning and filter pushdown stay with Catalyst)."""
    return spark.read.schema(schema or schema_of(name)).parquet(table_path(root, name))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_or_empty(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a table that may not exist yet; a missing table reads as empty with the same schema.

    The rate card and the audit log are created lazily by the first import,
    so every report must work before they exist. Downstream plans are the
    same in both cases.
    """
    schema = schema or schema_of(name)
    try:
        return read_table(spark, root, name, schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_table(spark, schema)
        raise


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    try:
        spark.read.parquet(table_path(root, name)).schema
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


class Tables:
    """Lazy bundle of the tables under one folder, read with declared schemas.

    Attribute access reads a table: ``Tables(spark, root).opitemrece``.
    The rate card, worksheet and both logs may be missing and then read as
    empty tables.
    """

    OPTIONAL = {"p4p_doctor_point", "tmp_p4p_point", "p4p_point_log", "tmp_p4p_point_log"}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in self.OPTIONAL:
                self._cache[name] = read_or_empty(self.spark, self.root, name)
            else:
                self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.get(name)

    def override(self, **frames: DataFrame) -> "Tables":
        """A copy of this bundle with some tables replaced (e.g. a next rate card)."""
        other = copy(self)
        other._cache = self._cache | frames
        return other


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """The tables of a folder, or ``source`` itself if it is a bundle already (of a database, or with some replaced)."""
    return Tables(spark, source) if isinstance(source, str) else source
