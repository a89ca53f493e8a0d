"""Drop lines that many of one site's pages repeat: menus, notices, footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepoints.llm import near_dedup
from carepoints.session import stored

# Texts with this similarity, in percent, are copies of one page.
NEAR_PERCENT = 80
MAX_RATIO = 0.01
MIN_PAGES = 3


_BLANKS = " \t\r\n\f\v"


def _bare(line: Column) -> Column:
    """A line without the white space around it. Where lines end in CR LF, that takes off the CR."""
    return F.btrim(line, F.lit(_BLANKS))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def _pages(docs: DataFrame, host_col: str, text_col: str, id_col: str) -> DataFrame:
    """(host, page, lines) of every row with a host and a text. Copies and near copies have the same ``page``."""
    groups = near_dedup.near_groups(docs, id_col, text_col, NEAR_PERCENT).select(F.col(id_col).alias("id"), "component_id")
    groups = stored(groups.where("id IS NOT NULL").groupBy("id").agg(F.min("component_id").alias("group")), "page-groups")
    lines = F.filter(F.split("text", "\n"), lambda x: _bare(x) != "")
    rows = (
        docs.select(F.col(host_col).alias("host"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
        .where("host IS NOT NULL AND text IS NOT NULL")
        .select("host", "id", F.xxhash64("text").alias("same_text"), F.array_distinct(F.transform(lines, _line_key)).alias("lines"))
    )
    page = F.when(F.col("group").isNull() | (F.size("lines") == 0), F.col("same_text")).otherwise(F.xxhash64("group"))
    return rows.join(groups, "id", "left").select("host", page.alias("page"), "lines")


def boilerplate_lines(
    docs: DataFrame,
    host_col: str,
    text_col: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    id_col: str = "doc_id",
) -> DataFrame:
    """Per host, the keys of the lines found on more than ``max_ratio`` of its pages and on ``min_pages`` at least.

    A group of copies or near copies is one page, for its lines and for the
    host's total: what only copies of one text share is that text, not boilerplate.

    A host's list is short by arithmetic: at most its mean number of distinct
    lines per page divided by ``max_ratio``. Lines are counted per (host, line),
    after each page's are told apart, so neither a site with a third of all pages
    nor a line on every page gathers in one task.
    """
    pages = stored(_pages(docs, host_col, text_col, id_col), "pages")
    counts = (
        pages.select("host", "page", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count_distinct("page").alias("pages_with_line"))
        .where(F.col("pages_with_line") >= min_pages)
    )
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("host_pages"))
    return (
        counts.join(totals, "host")
        .where(F.col("pages_with_line") > max_ratio * F.col("host_pages"))
        .groupBy("host")
        .agg(F.collect_set("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    id_col: str = "doc_id",
) -> DataFrame:
    """``docs`` with the boilerplate lines of each host taken out of ``text_col``; every row and column stays.

    Lines are compared without the white space around them. Blank lines stay. A text
    made of boilerplate only becomes empty. Rows with a NULL host or text are
    unchanged. Copies and near copies count as one page, and so do rows that
    repeat an id. A host with fewer than ``min_pages`` texts that differ by more
    than that keeps all its lines.
    """
    found = stored(boilerplate_lines(docs, host_col, text_col, max_ratio, min_pages, id_col), "boilerplate")
    packed = docs.select(F.struct("*").alias("row"), F.col(host_col).alias("host"))
    own = F.split(F.col(f"row.`{text_col}`"), "\n")
    # The few lines that the text shares with its host's list, found by hashing and bound once for all lines.
    shared = F.array(F.array_intersect(F.transform(own, _line_key), F.col("lines")))
    cleaned = F.transform(shared, lambda gone: F.array_join(F.filter(own, lambda x: ~F.array_contains(gone, _line_key(x))), "\n"))[0]
    text = F.when(F.col("lines").isNull(), F.col(f"row.`{text_col}`")).otherwise(cleaned)
    return packed.join(found, "host", "left").select(
        *[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    )
