"""Test running totals and quantiles, which must be independent of partitioning."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
from pyspark.sql.functions import desc

from lapsewatch.operators.frames import small_table
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.operators.quantiles import exact_quantiles
from tests.compare import assert_same_rows


def test_running_totals_span_partitions_and_preserve_null_groups(any_spark):
    rng = random.Random(1)
    group_sizes = {"hot": 300, None: 40, "single": 1, "pair": 2}
    weights = {
        group: [rng.randrange(4) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    expected = [
        (group, -i, weight, running_total - weight, running_total, sum(values))
        for group, values in weights.items()
        for i, (weight, running_total) in enumerate(zip(values, accumulate(values)))
    ]
    rows = rng.sample([row[:3] for row in expected], len(expected))
    df = small_table(any_spark, rows, "team string, score int, w long")
    assert_same_rows(
        with_running_totals(df, ["team"], [desc("score")], ["w"]), expected
    )


def test_quantiles_match_numpy_interpolation(any_spark):
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 100) for _ in range(501)],
        "crowded": [0.5 + rng.random() * 1e-6 for _ in range(300)] + [1e9],
        "tied": [1.0] * 200 + [2.0, 3.0],
        "single": [7.0],
        None: [1.0, 2.0, 3.0, 10.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("blank", None)]
    probabilities = [0, 0.1, 0.25, 0.5, 0.99, 0.999, 1]
    actual_df = exact_quantiles(
        small_table(any_spark, rows, "kind string, value double"),
        ["kind"],
        probabilities,
    )
    expected = [
        (name, len(values), np.quantile(values, probabilities).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(actual_df, expected)


def test_quantiles_are_independent_of_size_thresholds(spark, large_spark):
    def compute_quantiles(session) -> list:
        df = session.range(1_000).selectExpr("'all' AS kind", "sqrt(id) AS value")
        return exact_quantiles(df, ["kind"], [i / 7 for i in range(8)]).collect()

    assert compute_quantiles(spark) == compute_quantiles(large_spark)
