"""Exact and approximate quantiles of a ``value`` column, per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapsewatch.operators.frames import aggregate
from lapsewatch.operators.ordering import with_running_totals

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000


def value_counts(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value per group, as column ``n``."""
    return aggregate(values.filter("value IS NOT NULL"), [*by, "value"], n="count(*)")


def exact_quantiles(
    values: DataFrame, by: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Return each group's non-null count ``n`` and a ``quantiles`` array with one entry per level.

    Groups with only null values are omitted.
    """
    return quantiles_from_counts(value_counts(values, by), by, levels)


def quantiles_from_counts(
    counts: DataFrame, by: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Compute exact quantiles from :func:`value_counts`. Level q is linearly interpolated at position q * (n - 1).

    Spark's ``percentile`` would hold a group's distinct values in one task's memory, so this uses
    running counts to find the values on either side of each position instead.
    """

    def build_rank_predicate(rank: str) -> str:
        return f"{rank} BETWEEN n_before AND n_through - 1"

    def build_interpolation_sql(position: str) -> str:
        lower, upper = (
            f"max(value) FILTER (WHERE {build_rank_predicate(f'{round_fn}({position})')})"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    positions = [f"{float(level)}D * (n_total - 1)" for level in levels]
    rank_filter = " OR ".join(
        build_rank_predicate(f"{round_fn}({position})")
        for position in positions
        for round_fn in ("floor", "ceil")
    )
    bounds = with_running_totals(
        counts.select(*by, "value", "n"), by, ["value"], ["n"], spanning=rank_filter
    )
    quantiles = aggregate(
        bounds,
        [*by, "n_total"],
        quantiles=f"array({', '.join(map(build_interpolation_sql, positions))})",
    )
    return quantiles.withColumnRenamed("n_total", "n")


def approximate_quantiles(
    values: DataFrame,
    by: Sequence[str],
    levels: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in a single pass using mergeable sketches.

    Each estimate is an input value with a rank error of at most n / accuracy. Levels 0 and 1 are exact.
    """
    sketch = f"percentile_approx(value, {levels_sql(levels)}, {accuracy})"
    extremes = {0: "min(value)", 1: "max(value)"}
    estimates = (
        extremes.get(level, f"{sketch}[{index}]") for index, level in enumerate(levels)
    )
    return aggregate(
        values.filter("value IS NOT NULL"),
        by,
        n="count(*)",
        quantiles=f"array({', '.join(estimates)})",
    )


def levels_sql(levels: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(level)}D' for level in levels)})"
