"""Per-doctor statements: numbered lines, subtotals and safe output names.

Lines are numbered inside each doctor group with the hot-group-safe
numbering of :mod:`carepoints.operators.ordering`, so the doctor holding the
largest share of lines is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepoints.functions import constants as C
from carepoints.functions import expr as X
from carepoints.operators.ordering import number_within
from carepoints.operators.report import doctor_groups, nonzero_lines, with_doctor_group
from carepoints.schemas import POINT_SUM
from carepoints.session import stored

_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("doctor_key", T.StringType()),
        T.StructField("doctor_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
    ]
)


def _free_forms(cleaned: str, numbered_only: bool) -> Iterator[str]:
    """The names that a group may take, best first: the cleaned name itself, then with (2), (3) and so on."""
    if not numbered_only:
        yield cleaned
    for suffix in map(" ({})".format, count(2)):
        yield cleaned[: C.SHEET_NAME_MAX - len(suffix)] + suffix


def _settle(repeats: pd.DataFrame) -> pd.DataFrame:
    """Name the groups that can't simply keep their cleaned name, in visit order.

    A name once held is never freed, so each cleaned name reads through its
    forms once, however many groups share it.
    """
    repeats = repeats.sort_values("visit_no")
    forms = {name: _free_forms(name, not marked) for name, marked in zip(repeats["cleaned"], repeats["marked"], strict=True)}
    held: set[str] = set()
    for name in repeats["cleaned"]:
        held.add(free := next(form for form in forms[name] if form not in held))
        repeats.loc[repeats.index[len(held) - 1], "sheet_name"] = free
    return repeats[["doctor_key", "doctor_name", "sheet_name"]]


def statement_names(groups: DataFrame) -> DataFrame:
    """A safe, unique output name of at most 31 characters for each statement group.

    ``groups`` has ``doctor_key`` and ``doctor_name``. A name is cleaned of
    ``\\ / ? * [ ] :``, trimmed, defaulted to 'Sheet' and cut to 31 characters;
    groups are visited in Thai order of the name, then by key, and a repeat
    takes the smallest free `` (n)`` suffix, cutting the stem to fit.

    Two kinds of names exist. One that doesn't end in a number in brackets can
    only be claimed by groups that clean to it, so its first group keeps it and
    needs no further look. What is left - namesakes, and names that end like a
    suffix - is few, and only names with the same first letter can meet.
    """
    cleaned = groups.select("doctor_key", "doctor_name", X.clean_sheet_name("doctor_name").alias("cleaned")).withColumn(
        "marked", F.col("cleaned").rlike(r" \(\d+\)$")
    )
    order = [F.collate("doctor_name", "th").asc_nulls_first(), F.col("doctor_key")]
    turns = cleaned.withColumn("turn", F.row_number().over(Window.partitionBy("cleaned").orderBy(*order)))
    keeps = (F.col("turn") == 1) & ~F.col("marked")
    first_letter = F.substring("cleaned", 1, 1)
    repeats = turns.where(~keeps).withColumn("letter", first_letter)
    visits = repeats.withColumn("visit_no", F.row_number().over(Window.partitionBy("letter").orderBy(*order)))
    settled = visits.withColumn("sheet_name", F.lit("")).groupBy("letter").applyInPandas(_settle, _NAMES_SCHEMA)
    return turns.where(keeps).select("doctor_key", "doctor_name", F.col("cleaned").alias("sheet_name")).unionByName(settled)


def statement_rows(report: DataFrame, groups: DataFrame) -> DataFrame:
    """Numbered statement lines of every doctor group plus one subtotal row per group.

    ``groups`` holds the totals of :func:`carepoints.operators.report.doctor_groups`.
    Lines are the non-zero report lines; they are numbered from 1 by
    (vstdate, hn, icode, point NULL first, income_name). Missing text shows
    as '-', a NULL point as 0, and dates in the Thai Buddhist era.
    """
    # Only the columns a statement shows: the numbering materializes its input.
    lines = with_doctor_group(nonzero_lines(report)).select(
        "doctor_key", "vstdate", "hn", "icode", "item_name", "point", "income", "income_name"
    )
    numbered = number_within(
        lines,
        ["doctor_key"],
        [
            F.col("vstdate").asc(),
            F.col("hn").asc(),
            F.col("icode").asc(),
            F.col("point").asc_nulls_first(),
            F.col("income_name").asc(),
        ],
        name="line_no",
    )
    line_rows = numbered.select(
        "doctor_key",
        "line_no",
        X.thai_date("vstdate").alias("date_th"),
        X.default_if_blank("hn", "-").alias("hn"),
        F.coalesce(X.blank_to_null("item_name"), X.blank_to_null("icode"), F.lit("-")).alias("item"),
        F.coalesce(X.blank_to_null("income_name"), X.blank_to_null("income"), F.lit("-")).alias("income"),
        F.coalesce(F.col("point"), F.lit(0)).cast(POINT_SUM).alias("point"),
        F.lit(False).alias("is_subtotal"),
    )
    subtotals = groups.select(
        "doctor_key",
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("date_th"),
        F.lit(None).cast("string").alias("hn"),
        F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("string").alias("income"),
        F.col("total_point").alias("point"),
        F.lit(True).alias("is_subtotal"),
    )
    return line_rows.unionByName(subtotals)


def doctor_statements(report: DataFrame) -> DataFrame:
    """Statement rows of every group, each carrying its group's sheet name.

    The report is aggregated once, for names and subtotals, and numbered once.
    Totals and names have one row per group and are written, so Spark knows
    their size when it joins them; a doctor with very many lines is split by
    adaptive execution if the join has to shuffle.
    """
    groups = stored(doctor_groups(report), "statement-totals")
    names = stored(statement_names(groups).select("doctor_key", "sheet_name"), "statement-names")
    return statement_rows(report, groups).join(names, "doctor_key").select(
        "sheet_name", "doctor_key", "line_no", "date_th", "hn", "item", "income", "point", "is_subtotal"
    )
