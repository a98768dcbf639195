"""Summary statistics, histograms, outlier fences and correlations.

Most operators take ``counts``, a materialized frequency table with the count ``n`` of each ``value``
of each ``measure``. It is far smaller than the source data, and each scan covers all measures.
Statistics are joined back to it with a broadcast join, one row per measure.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr

from lapsewatch.functions.numbers import finite
from lapsewatch.operators.frames import (
    aggregate,
    reindex_by_names,
    unpivot_numeric,
    small_table,
    union_by_name,
)
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    quantiles_from_counts,
    value_counts,
)
from lapsewatch.operators.sales import orders_per_customer, repeat_customer_span
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import Shop

AMOUNT_COLUMNS = ("payment_value", "price", "freight_value")


def amount_values(shop: Shop) -> DataFrame:
    """Return all payment, price and freight values as rows of ``measure`` and ``value``."""
    return _unpivot_measures(shop.payments, "payment_value").union(
        _unpivot_measures(shop.items, "price", "freight_value")
    )


def span_values(order_rows: DataFrame) -> DataFrame:
    """Return the ``days_between`` measure, with one value per repeat customer."""
    return _unpivot_measures(repeat_customer_span(order_rows), "days_between")


def order_count_values(order_rows: DataFrame) -> DataFrame:
    """Return the ``orders_per_customer`` measure, with one value per customer."""
    name = "orders_per_customer"
    return _unpivot_measures(
        orders_per_customer(order_rows).withColumnRenamed("n_orders", name), name
    )


def measure_counts(*value_dfs: DataFrame) -> DataFrame:
    """Build and materialize the ``counts`` frequency table of the finite values."""
    return materialize(value_counts(union_by_name(value_dfs), ["measure"]))


def ordered_price_counts(shop: Shop) -> DataFrame:
    """Build the ``counts`` frequency table of prices over the join of order rows and item rows."""
    order_row_counts = aggregate(shop.orders, ["order_id"], copies="count(*)")
    prices = unpivot_numeric(
        shop.items, ["price"], ["order_id"], name="measure"
    ).dropna()
    return materialize(
        aggregate(
            skew_aware_join(prices, order_row_counts, ["order_id"]),
            ["measure", "value"],
            n="sum(copies)",
        )
    )


def describe(counts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each listed measure."""
    quantile_names = ("minimum", "p25", "p50", "p75", "maximum")
    quantiles = _compute_named_quantiles(
        counts, dict(zip(quantile_names, (0, *QUARTILES, 1)))
    ).drop("total")
    # Center the moments on the median, which is within one standard deviation of the mean. This avoids
    # catastrophic cancellation in the sum of squares without an extra pass to compute the mean.
    stats = aggregate(
        counts.join(broadcast(quantiles), "measure").withColumn(
            "gap", expr("value - p50")
        ),
        quantiles.columns,
        n="sum(n)",
        mean="p50 + sum(n * gap) / sum(n)",
        std="sqrt(try_divide(sum(n * gap * gap) - pow(sum(n * gap), 2) / sum(n), sum(n) - 1))",
    )
    return reindex_by_names(
        "measure",
        measures,
        stats.select("measure", "n", "mean", "std", *quantile_names),
    ).fillna(0, "n")


def outlier_profile(
    counts: DataFrame, measures: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box-plot fences ``iqr_multiplier`` IQRs beyond the quartiles and count the values outside them."""
    margin = iqr_multiplier * expr("q3 - q1")
    fences = _compute_named_quantiles(counts, {"q1": 0.25, "q3": 0.75}).select(
        "measure",
        "q1",
        "q3",
        F.round(col("q1") - margin, 6).alias("lower_fence"),
        F.round(col("q3") + margin, 6).alias("upper_fence"),
    )
    count_exprs = {
        "n": "sum(n)",
        "n_below": "sum(n) FILTER (WHERE value < lower_fence)",
        "n_above": "sum(n) FILTER (WHERE value > upper_fence)",
    }
    profile = aggregate(
        counts.join(broadcast(fences), "measure"), fences.columns, **count_exprs
    )
    columns = [
        "measure",
        "n",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "n_below",
        "n_above",
    ]
    return reindex_by_names("measure", measures, profile.select(columns)).fillna(
        0, list(count_exprs)
    )


def approx_quartiles(values: DataFrame) -> DataFrame:
    """Estimate quartiles in a single pass, returning one row per measure and ``percent``."""
    quartiles = approximate_quantiles(values, ["measure"], QUARTILES)
    return quartiles.selectExpr(
        "measure", "n", "posexplode(quantiles) AS (place, estimate)"
    ).selectExpr("measure", "25 * (place + 1) AS percent", "n", "estimate")


def histograms(counts: DataFrame, bins: int = 50) -> DataFrame:
    """Compute equal-width histograms from each measure's minimum to its maximum, including empty bins."""
    ranges = _widen_ranges(
        aggregate(
            counts, ["measure"], low="min(value)", high="max(value)", n_bins=str(bins)
        )
    )
    all_bins = ranges.selectExpr(
        "*", "explode(sequence(0, n_bins - 1)) AS bin", "0 AS n"
    )
    bin_counts = _aggregate_bins(
        union_by_name([_assign_bins(counts, ranges), all_bins])
    )
    return bin_counts.selectExpr(
        "measure", "int(bin) AS bin", "lower_edge", "upper_edge", "n"
    )


def auto_histograms(counts: DataFrame) -> DataFrame:
    """Compute histograms using the larger of the Sturges and Freedman-Diaconis bin counts, omitting empty bins."""
    # Compute Sturges' ceil(log2(n)) + 1 from the bit length, which is exact at powers of two.
    sturges = "length(bin(total - 1)) + 1"
    freedman_diaconis = "ceil(try_divide((high - low) * cbrt(total), 2 * (q3 - q1)))"
    ranges = _compute_named_quantiles(
        counts, {"low": 0, "q1": 0.25, "q3": 0.75, "high": 1}
    ).selectExpr(
        "measure",
        "low",
        "high",
        f"if(low = high, 1, greatest({sturges}, {freedman_diaconis})) AS n_bins",
    )
    return _aggregate_bins(_assign_bins(counts, _widen_ranges(ranges)))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns, using rows where both are finite.

    The result is null if either column is constant, a case in which Spark's ``corr`` raises an error.
    Each unordered pair is computed once and mirrored, so the matrix is exactly symmetric.
    """
    indices = range(len(columns))
    pairs = ", ".join(
        f"struct({a} AS a, {b} AS b)"
        for a, b in combinations_with_replacement(indices, 2)
    )
    complete_pairs = (
        df.select(array(*map(finite, columns)).alias("numbers"))
        .selectExpr("numbers", f"inline(array({pairs}))")
        .selectExpr("a", "b", "numbers[a] AS x", "numbers[b] AS y")
        .dropna()
    )
    pearson = "try_divide(covar_pop(x, y), sqrt(covar_pop(x, x) * covar_pop(y, y)))"
    both_vary = "min(x) < max(x) AND min(y) < max(y)"
    correlations = aggregate(
        complete_pairs,
        ["a", "b"],
        n="count(*)",
        correlation=f"if({both_vary}, {pearson}, NULL)",
    )
    cells = [
        (columns[i], columns[j], min(i, j), max(i, j))
        for i, j in product(indices, indices)
    ]
    grid = small_table(
        df.sparkSession, cells, "feature_a string, feature_b string, a int, b int"
    )
    return (
        grid.join(broadcast(correlations), ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, "n")
    )


def _unpivot_measures(df: DataFrame, *columns: str) -> DataFrame:
    return unpivot_numeric(df, columns, name="measure")


def _compute_named_quantiles(counts: DataFrame, levels: dict[str, float]) -> DataFrame:
    """Return each measure's value count as ``total``, plus one column per named quantile."""
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(levels)
    )
    return quantiles_from_counts(counts, ["measure"], list(levels.values())).selectExpr(
        "measure", "n AS total", *quantile_exprs
    )


def _widen_ranges(ranges: DataFrame) -> DataFrame:
    margin = expr("if(low = high, 0.5D, 0D)")
    return ranges.withColumns(
        {"low": col("low") - margin, "high": col("high") + margin}
    )


def _assign_bins(counts: DataFrame, ranges: DataFrame) -> DataFrame:
    bin_index = expr(
        "least(floor(try_divide((value - low) * n_bins, high - low)), n_bins - 1)"
    )
    return counts.join(broadcast(ranges), "measure").withColumn("bin", bin_index)


def _aggregate_bins(binned: DataFrame) -> DataFrame:
    return aggregate(
        binned, ["measure", "low", "high", "n_bins", "bin"], n="sum(n)"
    ).selectExpr(
        "measure",
        "bin",
        "n_bins",
        "low + bin * (high - low) / n_bins AS lower_edge",
        "low + (bin + 1) * (high - low) / n_bins AS upper_edge",
        "n",
    )
