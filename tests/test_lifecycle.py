"""Test model lifecycle jobs: hyperparameter search, backtesting, release, logging, explanation and monitoring."""

from __future__ import annotations

import math
from datetime import timedelta
from statistics import fmean, stdev

import pytest

from lapsewatch.config import (
    CUSTOMER,
    FEATURES,
    PROBABILITY,
    SCORING_DATE,
    AlertThresholds,
    SearchSpace,
)
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.plans import explanation, monitoring, scoring, training
from lapsewatch.plans.sql import load_statement
from tests import by_hand
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.made_up import SMALL_BOOSTING_PARAMS, STUMP_BOOSTING_PARAMS


@pytest.fixture(scope="module")
def registry(spark, messy_dir, tmp_path_factory) -> ModelRegistry:
    path = str(tmp_path_factory.mktemp("registry"))
    training.retrain_now(spark, messy_dir, path, settings=SMALL_BOOSTING_PARAMS)
    return ModelRegistry(spark, path)


@pytest.fixture(scope="module")
def released_scores(spark, messy_dir, registry) -> dict[str, float]:
    scores_df = scoring.score_customers(spark, messy_dir, registry.model_dir(1))
    return dict(scores_df.select(CUSTOMER, PROBABILITY).collect())


def test_batch_logging_and_summaries_are_idempotent(
    spark, messy_dir, registry, released_scores, tmp_path
):
    for batch in (
        (1, SCORING_DATE - timedelta(days=7)),
        (2, SCORING_DATE),
        (2, SCORING_DATE),
    ):
        log_df = scoring.score_and_log_customers(
            spark, messy_dir, registry.path, str(tmp_path), *batch
        )
    assert_same_rows(
        log_df.filter("batch_id = 2").select(CUSTOMER, PROBABILITY),
        released_scores.items(),
    )
    summaries_df = spark.read.json(f"{tmp_path}/prediction_summaries").select(
        "batch_id", "total_predictions"
    )
    assert summaries_df.count() == 2
    assert_same_rows(summaries_df, log_df.groupBy("batch_id").count())
    logged_rows = spark.read.parquet(f"{tmp_path}/serving_log.parquet").collect()
    assert all(
        row.inference_time_ms > 0 and row.model_version == "1.0.0"
        for row in logged_rows
    )
    with pytest.raises(FileNotFoundError, match="no model is in service"):
        scoring.score_and_log_customers(
            spark, messy_dir, f"{tmp_path}/absent", str(tmp_path), 3
        )


def test_retraining_changes_scores_and_rollback_restores_them(
    spark, messy_dir, registry, released_scores
):
    rows = training.retrain_and_roll_back(
        spark, messy_dir, registry.path, settings=STUMP_BOOSTING_PARAMS
    ).collect()
    n_labels = len(run_sql(messy_dir, load_statement("churn_labels"))[1])
    expected = [
        ("release", 1, n_labels * 4 // 5),
        ("manual_retrain", 2, n_labels),
        ("rollback", 1, n_labels * 4 // 5),
    ]
    assert {(row.action, row.version, row.n_fitted) for row in rows} == set(expected)
    original, retrained, restored = (
        {r[CUSTOMER]: r[PROBABILITY] for r in rows if r.action == e[0]}
        for e in expected
    )
    assert original == restored == released_scores != retrained


def test_ranked_contributions_and_base_value_sum_to_log_odds(
    spark, messy_dir, registry, released_scores
):
    rows = explanation.explain_current_customers(
        spark, messy_dir, registry.model_dir(1)
    ).collect()
    assert {row[CUSTOMER]: row[PROBABILITY] for row in rows} == released_scores
    for customer, probability in released_scores.items():
        customer_rows = [row for row in rows if row[CUSTOMER] == customer]
        customer_rows.sort(
            key=lambda row: (-round(abs(row.contribution), 9), row.feature)
        )
        assert [row.rank for row in customer_rows] == list(
            range(1, len(FEATURES.names) + 1)
        )
        log_odds = customer_rows[0].base_value + sum(
            row.contribution for row in customer_rows
        )
        assert log_odds == pytest.approx(
            math.log(probability / (1 - probability)), abs=1e-6
        )


def test_backtest_scores_only_snapshots_after_training_labels_are_available(
    spark, shop_dir, empty_dir, tmp_path
):
    rows = training.backtest_churn_model(
        spark, shop_dir, str(tmp_path), STUMP_BOOSTING_PARAMS
    ).collect()
    _, snapshot_rows = run_sql(shop_dir, load_statement("monthly_snapshot_backfill"))
    first_snapshot = min(row[0] for row in snapshot_rows)
    assert rows
    expected = [
        (*row[:2], first_snapshot, row[-1])
        for row in snapshot_rows
        if (row[0] - first_snapshot).days >= 90
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    metrics = {
        row[0]: row[1:] for row in spark.read.parquet(f"{tmp_path}/metrics").collect()
    }
    for month in {row.snapshot_date for row in rows}:
        scores = [
            (row.is_churn, row[PROBABILITY])
            for row in rows
            if row.snapshot_date == month
        ]
        assert metrics[month] == pytest.approx(tuple(by_hand.metrics(scores).values()))
    assert training.backtest_churn_model(spark, empty_dir).collect() == []


def test_random_search_evaluates_only_best_candidate_on_test_set(spark, messy_dir):
    search_space = SearchSpace(
        trees=(2,),
        rate=(0.1,),
        depth=(2,),
        min_leaf_rows=(5, 1000),
        feature_share=(0.8,),
    )
    rows = training.random_search(
        spark, messy_dir, ranges=search_space, draws=2, folds=2
    ).collect()
    best, underfit = sorted(rows, key=lambda row: row.min_leaf_rows)
    assert (underfit.fold_roc_auc, underfit.is_best, underfit.test_roc_auc) == (
        [0.5, 0.5],
        False,
        None,
    )
    assert (best.max_leaves, best.is_best, best.mean_roc_auc) == (
        4,
        True,
        pytest.approx(fmean(best.fold_roc_auc)),
    )
    assert best.test_roc_auc > 0.7


def test_monitoring_report_lists_alerts_with_breached_thresholds(
    spark, messy_dir, tmp_path
):
    thresholds = AlertThresholds(psi=0.5, max_deviations=0.1)
    alerts_df = monitoring.monitoring_report(
        spark, messy_dir, str(tmp_path), thresholds
    )
    reports = {path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    for name in ("weekly_quality_alerts", "performance_alerts", "serving_rollup"):
        assert_matches_sql(reports[name], messy_dir, load_statement(name))

    columns, training_rows = run_sql(messy_dir, load_statement("training_table"))
    expected = []
    for name, alert in (
        ("weekly_feature_watch", "numerical_drift"),
        ("weekly_category_drift", "category_drift"),
    ):
        expected += [
            (row.week, alert, row.feature, row.psi, 0.5)
            for row in reports[name].collect()
            if row.psi >= 0.5
        ]
    for row in reports["weekly_feature_watch"].collect():
        values = [customer[columns.index(row.feature)] for customer in training_rows]
        mean = fmean(values)
        tolerance = 0.1 * stdev(values)
        if abs(shift := row.mean - mean) > tolerance:
            expected.append(
                (
                    row.week,
                    "mean_shift",
                    row.feature,
                    row.mean,
                    mean + math.copysign(tolerance, shift),
                )
            )
    for row in reports["weekly_quality_alerts"].collect():
        quality_checks = {
            "low_precision": (row.precision, 0.75),
            "low_recall": (row.recall, 0.7),
            "rate_alert": (row.rate_change, math.copysign(0.1, row.rate_change or 0)),
        }
        expected += [
            (row.week, flag, "predictions", *check)
            for flag, check in quality_checks.items()
            if row[flag]
        ]
    assert len({alert[1] for alert in expected}) == 6
    assert_same_rows(alerts_df, expected)
