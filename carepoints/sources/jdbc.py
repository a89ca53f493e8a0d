"""Relational database tables through Spark's JDBC source and sink.

Reads are split into parallel range scans on a numeric or date column when
bounds are given, so a large host table is not pulled through one
connection. Writes insert in batches from every partition; they are not one
transaction, so jobs publish through :mod:`carepoints.sources.publish`
when they need all-or-nothing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepoints.schemas import TABLES
from carepoints.sources.tables import Tables


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Scan a database table; with a partition column and bounds, in ``num_partitions`` parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


class JdbcTables(Tables):
    """The same lazy table bundle as :class:`carepoints.sources.tables.Tables`, read from a database.

    ``partitioning`` maps a table name to ``(column, lower, upper, partitions)``
    for a parallel range scan (for example service lines on a numeric id or
    date key). Columns are cast to the declared schema; table names are
    upper-cased when ``upper_case`` is set, as some databases store them.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        partitioning: dict[str, tuple[str, object, object, int]] | None = None,
        upper_case: bool = False,
    ):
        self.spark = spark
        self.url = url
        self.properties = properties or {}
        self.partitioning = partitioning or {}
        self.upper_case = upper_case
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            schema = TABLES[name]
            column, lower, upper, parts = self.partitioning.get(name, (None, None, None, None))
            df = read_jdbc(
                self.spark,
                self.url,
                name.upper() if self.upper_case else name,
                self.properties,
                partition_column=column,
                lower_bound=lower,
                upper_bound=upper,
                num_partitions=parts,
            )
            by_lower = {c.lower(): c for c in df.columns}
            self._cache[name] = df.select(
                *[
                    (df[by_lower[f.name]].cast(f.dataType) if f.name in by_lower else F.lit(None).cast(f.dataType)).alias(f.name)
                    for f in schema.fields
                ]
            )
        return self._cache[name]
