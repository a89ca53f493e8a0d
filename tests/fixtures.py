"""Small hand-built tables with every tricky case the scoring rules name.

All names, codes and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from carepoints import schemas as S


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def income(spark: SparkSession) -> DataFrame:
    rows = [("01", "Lab", "LAB"), ("02", "Surgery", "PROC"), ("03", None, "X"), ("04", "", "Y")]
    return spark.createDataFrame(rows, S.INCOME)


def catalog(spark: SparkSession) -> DataFrame:
    rows = [
        ("A", "CBC", "01", "Y", dec(100)),
        ("B", "X-ray", "01", "Y", dec(200)),
        ("C", "Suture", "02", "N", dec(300)),
        ("D", "Cast", "02", "Y", None),
    ]
    return spark.createDataFrame(rows, S.CATALOG)


def rates(spark: SparkSession, duplicate_a: bool = False) -> DataFrame:
    rows = [
        (1, "A", None, dec(2.5), "Y", "01", None, None, None),
        (2, "B", None, dec(0), "Y", "01", None, None, None),
        (3, "C", None, dec(10), "N", "02", None, None, None),
        (4, "Z", None, None, "Y", "99", None, None, None),
    ]
    if duplicate_a:
        rows.append((5, "A", None, dec(2.5), "Y", "01", None, None, None))
    return spark.createDataFrame(rows, S.RATE_CARD)


def doctors(spark: SparkSession) -> DataFrame:
    rows = [("D1", "เกษม", 1, "Y", "1, 2"), ("D2", "ขวัญ", 2, "N", "12,4")]
    return spark.createDataFrame(rows, S.DOCTOR)


def lines(spark: SparkSession) -> DataFrame:
    def line(day, hn, icode, doctor):
        return ("V" + day + hn, hn, icode, 1, None, d("2024-" + day), "08:00:00", None, doctor, None)

    rows = [
        line("01-01", "H1", "A", "D1"),
        line("01-01", "H1", "A", "D1"),
        line("01-10", "H3", "D", "D1"),
        line("01-15", "H2", "B", "D1"),
        line("01-20", "H3", "Z", "D9"),
        line("01-31", "H2", "C", "D2"),
        line("02-01", "H1", "A", "D1"),
    ]
    return spark.createDataFrame(rows, S.SERVICE_LINES)


def positions(spark: SparkSession) -> DataFrame:
    rows = [(1, "P1", "1, 2"), (2, "P2", "12,4"), (3, "P3", "2,8,x,5,5"), (4, "P4", None)]
    return spark.createDataFrame(rows, S.POSITION)


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)
