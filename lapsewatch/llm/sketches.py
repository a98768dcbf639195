"""Mergeable quantile sketches stored as DataFrames, based on Masson, Rim and Lee, "DDSketch" (2019).

A sketch is a histogram of non-negative values with exponentially growing buckets. Quantile estimates
are within ``RELATIVE_ERROR`` of the true value. Sketches are merged by summing bucket counts, so the
result is independent of partitioning and stored sketches can be updated incrementally.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

from lapsewatch.operators.frames import aggregate

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the non-null ``value`` rows per group and ``bucket`` as ``n``. Zeros go into a null bucket."""
    bucket = when(
        col("value") > 0, ceil(log("value") / math.log(_BUCKET_GROWTH_FACTOR))
    )
    return aggregate(
        df.filter("value IS NOT NULL").withColumn("bucket", bucket),
        [*group_cols, "bucket"],
        n="count(*)",
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one sketch per group."""
    return aggregate(sketches, [*group_cols, "bucket"], n="sum(n)")


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value count ``n`` and the named quantiles per group. A group has at most a few thousand buckets."""
    window = Window.partitionBy(*group_cols)
    count_cols = {
        "through": F.sum("n").over(window.orderBy("bucket")),
        "total": F.sum("n").over(window),
    }
    cumulative_df = sketches.withColumns(count_cols)
    estimate = f"coalesce(2 * pow({_BUCKET_GROWTH_FACTOR}D, bucket) / {_BUCKET_GROWTH_FACTOR + 1}D, 0)"
    quantile_exprs = {
        name: f"min({estimate}) FILTER (WHERE through > {p}D * (total - 1))"
        for name, p in probabilities.items()
    }
    return aggregate(cumulative_df, group_cols, n="sum(n)", **quantile_exprs)
