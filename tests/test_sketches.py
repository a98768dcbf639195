"""Tests that the approximate jobs stay within their documented error bounds."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from lapsewatch.functions.risk import predicted_class
from lapsewatch.operators import evaluation, profiling
from lapsewatch.operators.frames import small_table
from lapsewatch.operators.quantiles import approximate_quantiles
from lapsewatch.plans import evaluation as evaluation_jobs
from lapsewatch.plans import exploration
from lapsewatch.plans.sql import load_statement
from tests import by_hand
from tests.compare import run_sql


def is_within_rank_error(estimate: float, values: np.ndarray, level: float) -> bool:
    tolerance = 0.001 * len(values) + 1
    return (
        (values < estimate).sum() - tolerance
        <= level * len(values)
        <= (values <= estimate).sum() + tolerance
    )


def test_merged_quantile_sketches_stay_within_rank_error(spark):
    n_rows, levels = 300_000, [0, 0.1, 0.5, 0.75, 1]
    values_df = spark.range(0, n_rows, 1, 6).selectExpr(
        f"pow(id * 7919 % {n_rows}, 2) AS value"
    )
    result = approximate_quantiles(values_df, [], levels).first()
    assert (result.n, result.quantiles[0], result.quantiles[-1]) == (
        n_rows,
        0,
        (n_rows - 1) ** 2,
    )
    assert all(
        is_within_rank_error(estimate, np.arange(n_rows) ** 2, level)
        for estimate, level in zip(result.quantiles, levels)
    )


def test_amount_quartiles_are_input_values_within_rank_error(spark, messy_dir):
    _, measure_values = run_sql(messy_dir, load_statement("measure_values"))
    rows = exploration.approx_amount_quantiles(spark, messy_dir).collect()
    assert len(rows) == 9
    for row in rows:
        values = np.array(
            [value for measure, value in measure_values if measure == row.measure]
        )
        assert (
            row.n == len(values)
            and row.estimate in values
            and is_within_rank_error(row.estimate, values, row.percent / 100)
        )


def test_approx_distinct_counts_are_within_tolerance_and_include_empty_strings(
    spark, messy_tables, messy_dir
):
    for row in exploration.approx_cardinality(spark, messy_dir).collect():
        values = [
            r[row.column_name]
            for r in messy_tables[row.table_name]
            if r.get(row.column_name) is not None
        ]
        assert (row.n_filled, row.approx_distinct) == (
            len(values),
            pytest.approx(len(set(values)), rel=0.03),
        )
    large_tables = {
        "many": spark.range(400_000).selectExpr("md5(string(id % 250000)) AS text")
    }
    assert profiling.approximate_cardinality(
        large_tables
    ).first().approx_distinct == pytest.approx(250_000, rel=0.03)


def test_approx_roc_auc_is_within_tolerance_across_score_distributions(spark):
    rng = random.Random(5)
    distributions = {
        "spread": lambda label: rng.random() ** (2 - label),
        "crowded": lambda label: 0.5 + (rng.random() + label / 3) * 1e-12,
        "tied": lambda label: rng.choice([0.2, 0.5, 0.5, 0.5 + label / 4]),
    }
    rows = [
        (name, n % 5 // 4, sample_score(n % 5 // 4))
        for name, sample_score in distributions.items()
        for n in range(40_000)
    ]
    rows += [
        ("tiny", 1, 0.9),
        ("tiny", 1, 0.3),
        ("tiny", 1, 0.1),
        ("tiny", 0, 0.3),
        ("one-sided", 1, 0.5),
    ]
    scores_df = small_table(
        spark, rows, "kind string, is_churn int, churn_probability double"
    )
    exact_df = evaluation.classification_metrics(
        scores_df.withColumn("predicted_churn", predicted_class()), ["kind"]
    )
    approx_df = evaluation.approximate_roc_auc(scores_df, ["kind"])
    aucs = [
        dict(df.select("kind", "roc_auc").collect()) for df in (approx_df, exact_df)
    ]
    assert aucs[0] == pytest.approx(aucs[1], abs=0.0022)


def test_monthly_approx_roc_auc_matches_prediction_outcomes(spark, messy_dir):
    _, outcomes = run_sql(messy_dir, load_statement("prediction_outcomes"))
    outcomes_by_version_month: dict[tuple, list] = {}
    for _, _, logged_at, version, probability, _, label in outcomes:
        outcomes_by_version_month.setdefault(
            (version, logged_at.date().replace(day=1)), []
        ).append((label, probability))
    rows = evaluation_jobs.approx_roc_auc(spark, messy_dir).collect()
    assert len(rows) == len(outcomes_by_version_month)
    for row in rows:
        month_outcomes = outcomes_by_version_month[row.model_version, row.month]
        assert (row.n_churned, row.n_churned + row.n_retained) == (
            sum(label for label, _ in month_outcomes),
            len(month_outcomes),
        )
        assert row.roc_auc == pytest.approx(
            by_hand.pairwise_roc_auc(month_outcomes), abs=0.0022
        )
