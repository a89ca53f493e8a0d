"""Ordered numbering and carried values within groups, safe for hot groups.

``row_number()`` or ``last()`` over ``Window.partitionBy(key)`` sends each
group to a single task; one doctor or one item holding a third of all rows
would then sort a third of the data in one task. These helpers instead
range-partition on (group, order), which splits a large group across many
tasks at sampled boundaries, work inside each range partition, and add the
contribution of earlier partitions from a small per-(partition, group)
summary (at most one row per group per partition).

Range boundaries are sampled each time an exchange runs, so the partitioned
rows are checkpointed once (to the shared checkpoint folder) and both the
per-partition work and the summary read that one copy. The checkpoint also
cuts the lineage, so a lost executor cannot make the two disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepoints.session import ensure_checkpoint_dir

_PART = "_range_part"
_GROUP = "_group_key"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, keys: Sequence[str], order: Sequence[Column], partitions: int | None) -> DataFrame:
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))
    spread = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ensure_checkpoint_dir(df.sparkSession)
    return (
        df.withColumn(_GROUP, group)
        .repartitionByRange(_partitions(df, partitions), *spread)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group of ``keys`` in ``order`` (``keys`` empty: one global numbering).

    Equal to ``row_number().over(Window.partitionBy(*keys).orderBy(*order))``;
    rows tied on every order column are numbered in an arbitrary order.
    """
    ranged = _ranged(df, keys, order, partitions)
    local = ranged.withColumn("_local_no", F.row_number().over(Window.partitionBy(_PART, _GROUP).orderBy(*order)))
    counts = ranged.groupBy(_PART, _GROUP).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(_GROUP).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, _GROUP, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, [_PART, _GROUP])
        .withColumn(name, (F.col("_local_no") + F.col("_offset")).cast("int"))
        .drop("_local_no", "_offset", _PART, _GROUP)
    )


def least_after(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the smallest value among the rows of the group that come later in ``order_col``; NULL if there is none."""
    ranged = _ranged(df, keys, [F.col(order_col).asc()], partitions)
    later = Window.partitionBy(_PART, _GROUP).orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_least", F.min(value_col).over(later))
    least = ranged.groupBy(_PART, _GROUP).agg(F.min(value_col).alias("_least"))
    later_parts = Window.partitionBy(_GROUP).orderBy(F.col(_PART).desc()).rowsBetween(Window.unboundedPreceding, -1)
    rest = least.select(_PART, _GROUP, F.min("_least").over(later_parts).alias("_rest_least"))
    return (
        local.join(rest, [_PART, _GROUP])
        .withColumn(name, F.least("_local_least", "_rest_least"))
        .drop("_local_least", "_rest_least", _PART, _GROUP)
    )


def carry_last(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: dict[str, Column] | None = None,
    before: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """For each row, the last non-NULL value of each expression among the rows of its group so far.

    ``values`` are carried including the current row; ``before`` only over
    the rows before it. Each maps an output name to an expression that is
    NULL where the row contributes nothing; wrap a value in a struct when
    NULL itself is a value to carry. Rows are ordered by ``order_col``, which
    must be unique within a group.
    """
    values = dict(values or {})
    before = dict(before or {})
    order = [F.col(order_col).asc()]
    ranged = _ranged(df, keys, order, partitions)
    frames = {
        True: Window.partitionBy(_PART, _GROUP).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow),
        False: Window.partitionBy(_PART, _GROUP).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1),
    }
    specs = [(out, expr, True) for out, expr in values.items()] + [(out, expr, False) for out, expr in before.items()]
    staged = ranged
    for out, expr, _ in specs:
        staged = staged.withColumn(f"_v_{out}", expr)
    local = staged
    for out, _, inclusive in specs:
        local = local.withColumn(f"_l_{out}", F.last(f"_v_{out}", ignorenulls=True).over(frames[inclusive]))
    summary = staged.groupBy(_PART, _GROUP).agg(
        *[
            F.max_by(f"_v_{out}", F.when(F.col(f"_v_{out}").isNotNull(), F.col(order_col))).alias(f"_p_{out}")
            for out, _, _ in specs
        ]
    )
    earlier = Window.partitionBy(_GROUP).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        _PART, _GROUP, *[F.last(f"_p_{out}", ignorenulls=True).over(earlier).alias(f"_c_{out}") for out, _, _ in specs]
    )
    out_df = local.join(carried, [_PART, _GROUP])
    for out, _, _ in specs:
        out_df = out_df.withColumn(out, F.coalesce(F.col(f"_l_{out}"), F.col(f"_c_{out}")))
    drop = [_PART, _GROUP] + [f"_{p}_{o}" for o, _, _ in specs for p in ("v", "l", "c")]
    return out_df.drop(*drop)
