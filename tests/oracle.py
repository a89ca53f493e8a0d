"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_DIR = Path(__file__).resolve().parent.parent / "carepoints" / "operators"


def sql_text(name: str, folder: Path = SQL_DIR) -> str:
    return (folder / f"{name}.sql").read_text()


def duck_connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (int, Decimal)):
        d = Decimal(value)
        return int(d) if d == d.to_integral_value() else str(d.normalize())
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def duck_rows(root: str, sql: str):
    con = duck_connect(root)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches_sql(df: DataFrame, root: str, sql: str) -> None:
    cols, expected = duck_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = norm_rows(df.collect())
    want = norm_rows(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
