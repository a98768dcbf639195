"""Distributed running totals and ranks within arbitrarily large groups.

A window partitioned by group would sort each group in a single task. Instead, rows are range-partitioned
by the grouping and sort keys, which spreads a large group evenly across partitions. Adding the totals of
preceding partitions to a running total within each partition gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from lapsewatch.operators.frames import aggregate
from lapsewatch.sources.storage import materialize


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    spanning: str = "true",
) -> DataFrame:
    """Add ``w_before``, ``w_through`` and ``w_total`` for each weight column ``w``.

    These are the exclusive running total, the inclusive running total and the total of the row's
    group. ``order_by`` must uniquely identify each row within a group.

    ``spanning`` is a SQL predicate that selects rows whose range from ``w_before`` to ``w_through``
    contains a target position. Partitions with no matching row are pruned before sorting.
    """
    # Range boundaries are sampled, so materialize to ensure both consumers see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    partition_totals = aggregate(
        partitioned, [*by, "_slice"], **{w: f"sum({w})" for w in weights}
    )
    # A struct join key makes the join null-safe for the grouping columns.
    join_key = f"struct({', '.join(['_slice', *by])}) AS _part"
    offsets = (
        _with_window_totals(partition_totals, by, ["_slice"], weights)
        .filter(spanning)
        .selectExpr(join_key, "struct(*) AS _offsets")
    )
    local_totals = _with_window_totals(
        partitioned.selectExpr("*", join_key).join(offsets, "_part"),
        ["_slice", *by],
        order_by,
        weights,
    )

    def build_total_exprs(w: str) -> list[str]:
        running_totals = (
            f"_offsets.{w}_before + {name} AS {name}"
            for name in (f"{w}_before", f"{w}_through")
        )
        return [*running_totals, f"_offsets.{w}_total"]

    return local_totals.selectExpr(
        *df.columns, *(expr for w in weights for expr in build_total_exprs(w))
    ).filter(spanning)


def with_positions(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group."""
    running_counts = with_running_totals(
        df.withColumn("_row", lit(1)), by, order_by, ["_row"]
    )
    return running_counts.selectExpr(*df.columns, "_row_before AS position")


def _with_window_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for w in weights:
        running_total = F.sum(w).over(running_window)
        totals |= {
            f"{w}_before": running_total - col(w),
            f"{w}_through": running_total,
            f"{w}_total": F.sum(w).over(full_window),
        }
    return df.withColumns(totals)
