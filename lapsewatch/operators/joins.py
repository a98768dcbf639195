"""Equi-joins that stay parallel when join keys are skewed.

Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits
skewed partitions across tasks. Splitting requires two conditions, which this helper is designed
to meet: both inputs come directly from a shuffle whose partitioning no other operator reuses, and
the skewed side is not the null-supplying side of an outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_KEY_HASH = "_key_hash"


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``left.join(right, keys, how)``, planned so that AQE can split skewed partitions.

    Use this when an input was aggregated or joined on the same keys, or the result will be. Spark
    would otherwise reuse the partitioning across those steps and process each key in a single task.
    Adding a hash of the keys to the join condition forces a separate shuffle without changing the result.
    """
    key_hash = expr(f"xxhash64({', '.join(f'string({key})' for key in keys)})")
    joined = left.withColumn(_KEY_HASH, key_hash).join(
        right.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)
