"""Column expressions: null handling, point sums, tags, names and dates.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepoints.functions import constants as C
from carepoints.schemas import POINT_SUM


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL or ''; other values (including spaces) unchanged."""
    c = col(c)
    return F.when(c != F.lit(""), c)


def default_if_blank(c: str | Column, default: str) -> Column:
    """The value, or ``default`` when it is NULL or ''."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def sum_or_zero(c: str | Column, dtype=POINT_SUM) -> Column:
    """Exact decimal sum with NULL counted as 0; an empty or all-NULL group gives 0."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(dtype)


def is_not_zero(c: str | Column) -> Column:
    """True unless the value is exactly 0: NULL and negative points are kept."""
    return ~col(c).eqNullSafe(F.lit(0))


def doctor_group_key(code: str | Column, name: str | Column) -> Column:
    """Statement group of a line: the doctor code, else the name, else the unknown bucket."""
    return F.coalesce(blank_to_null(code), blank_to_null(name), F.lit(C.UNKNOWN_DOCTOR_KEY))


def doctor_display_name(name: str | Column) -> Column:
    return default_if_blank(name, C.UNKNOWN_DOCTOR_NAME)


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def thai_date(d: str | Column) -> Column:
    """``dd/MM/`` and the Buddhist-era year (Gregorian + 543); 29 February stays the 29th."""
    d = col(d)
    return F.concat(F.date_format(d, "dd/MM/"), (F.year(d) + F.lit(C.BUDDHIST_ERA_OFFSET)).cast("string"))


def trim_spaces(c: str | Column) -> Column:
    """Remove white space at both ends only; inner spaces stay, NULL stays NULL."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def tag_tokens(tags: str | Column) -> Column:
    """Department tags as an array: trim the whole value (NULL as ''), split on commas,
    trim each token and drop empty ones. Junk and repeated tokens stay."""
    whole = F.coalesce(trim_spaces(tags), F.lit(""))
    parts = F.transform(F.split(whole, ",", -1), lambda t: trim_spaces(t))
    return F.filter(parts, lambda t: t != F.lit(""))


def canonical_department_tokens(tags: str | Column) -> Column:
    """Only the tokens that are one digit 1 to 8, sorted by value, repeats kept."""
    return F.array_sort(F.filter(tag_tokens(tags), lambda t: t.rlike(C.DEPARTMENT_TOKEN_PATTERN)))


def join_tokens_or_null(tokens: Column) -> Column:
    """Tokens joined with ','; an empty list gives NULL."""
    return F.when(F.size(tokens) > 0, F.array_join(tokens, ","))


def has_exact_tag(tags: str | Column, dept: str) -> Column:
    """The whole-string-trimmed tags hold ``dept`` as an exact comma token.

    Only the whole value is trimmed, so ``'1, 2'`` does not hold ``2`` while
    ``' 3,2 '`` does. NULL tags never match.
    """
    t = trim_spaces(tags)
    d = F.lit(dept)
    return (
        (t == d)
        | t.startswith(F.concat(d, F.lit(",")))
        | t.endswith(F.concat(F.lit(","), d))
        | t.contains(F.concat(F.lit(","), d, F.lit(",")))
    )


def has_tag_substring(tags: str | Column, dept: str) -> Column:
    """Loose department test: the trimmed tags contain ``dept`` anywhere, so ``'12,4'`` holds ``2``."""
    return trim_spaces(tags).contains(F.lit(dept))


def contains_ignore_case(c: str | Column, text: str) -> Column:
    """Literal, case-insensitive substring test; NULL never matches."""
    return F.lower(col(c)).contains(F.lit(text.lower()))


def clean_sheet_name(name: str | Column) -> Column:
    """Remove characters a sheet name may not hold, trim, default to 'Sheet', cut to 31 characters."""
    pattern = "[" + re.escape(C.SHEET_NAME_FORBIDDEN) + "]"
    cleaned = trim_spaces(F.regexp_replace(F.coalesce(col(name), F.lit("")), pattern, ""))
    return F.substring(default_if_blank(cleaned, C.SHEET_NAME_DEFAULT), 1, C.SHEET_NAME_MAX)


def lenient_int_list(text: str | None) -> list[int]:
    """Parse a request's comma-separated id list the lenient way: each piece is read as its
    leading integer and pieces without one are dropped, so ``'1,x,3abc'`` gives ``[1, 3]``."""
    if not text:
        return []
    out: list[int] = []
    for piece in str(text).split(","):
        m = re.match(r"\s*([+-]?\d+)", piece)
        if m:
            out.append(int(m.group(1)))
    return out
