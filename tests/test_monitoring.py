"""Test drift, metrics, alerts and histograms against manually calculated values."""

from __future__ import annotations

import math

import pytest

from lapsewatch.config import FeatureSet
from lapsewatch.functions.risk import (
    MONITORING_RISK,
    OUTREACH_RISK,
    predicted_class,
    risk_level,
    prediction_summary_aggs,
)
from lapsewatch.operators import distributions, drift, evaluation
from lapsewatch.operators.frames import small_table
from lapsewatch.operators.monitoring import performance_alerts
from lapsewatch.plans.sql import load_statement
from tests.compare import assert_same_rows


def make_scored_df(spark, rows):
    scores_df = small_table(spark, rows, "is_churn int, churn_probability double")
    return scores_df.withColumn("predicted_churn", predicted_class())


def test_numeric_psi_includes_last_bin_edge_and_counts_out_of_range_values_in_denominator(
    spark,
):
    schema = "inside double, half_out double, all_out double, constant double"
    reference_df = small_table(spark, [(x, x, x, 0) for x in range(1, 11)], schema)
    current_df = small_table(
        spark, [(1, 0, 0, 1), (2, 1, 0, 1), (3, 10, 11, 2), (10, 11, None, 2)], schema
    )
    actual = dict(
        drift.numeric_drift(reference_df, current_df, reference_df.columns, bins=2)
        .select("feature", "psi")
        .collect()
    )
    expected = {
        "inside": 0.274653,
        "half_out": 0.346574,
        "all_out": 8.515490,
        "constant": None,
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_drift_report_uses_custom_features_and_threshold_and_skips_missing_columns(
    spark, caplog
):
    reference_df = small_table(
        spark,
        [(1, "a", 1), (2, "a", 1), (3, "b", 1), (4, "b", 1)],
        "x int, kind string, old int",
    )
    current_df = small_table(
        spark, [(1, "a"), (1, "a"), (2, "c"), (4, "c")], "x int, kind string"
    )
    report_df = drift.drift_report(
        reference_df, current_df, FeatureSet(("x", "old"), ("kind",)), threshold=3.0
    )
    doubled_bin_psi = 0.25 * math.log(2)
    empty_bin_psi = (0.25 - 0.0001) * math.log(0.25 / 0.0001)
    assert_same_rows(
        report_df.select(
            "feature",
            "psi",
            "status",
            "new_categories",
            "missing_categories",
            "retrain_advised",
        ),
        [
            ("x", doubled_bin_psi + empty_bin_psi, "moderate", None, None, True),
            (
                "kind",
                2 * (0.5 - 0.0001) * math.log(0.5 / 0.0001),
                "drift",
                ["c"],
                ["b"],
                True,
            ),
        ],
    )
    assert "Skipping feature old" in caplog.text


def test_identical_distributions_have_no_drift(spark):
    df = spark.range(500).selectExpr("sqrt(id) AS x", "string(id % 9) AS kind")
    report_df = drift.drift_report(df, df, FeatureSet(("x",), ("kind",)))
    assert_same_rows(
        report_df.select("psi", "status", "retrain_advised"),
        [(0.0, "stable", False)] * 2,
    )


def test_auc_counts_ties_as_half_and_alert_severity_reflects_metric_drop(any_spark):
    metrics_df = evaluation.classification_metrics(
        make_scored_df(any_spark, [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.2)])
    )
    assert_same_rows(metrics_df, [(4, 0.75, 1.0, 0.5, 2 / 3, 0.875)])
    alerts_df = performance_alerts(
        metrics_df,
        baseline={"accuracy": 0.78, "precision": 0.9, "recall": 0.7},
        threshold=0.02,
    )
    assert dict(alerts_df.select("metric", "severity").dropna().collect()) == {
        "accuracy": "medium",
        "recall": "high",
    }


def test_single_class_gives_null_auc_and_no_alert(spark):
    metrics_df = evaluation.classification_metrics(
        make_scored_df(spark, [(1, 0.9), (1, 0.8)])
    )
    alert = (
        performance_alerts(metrics_df, baseline={"roc_auc": 0.9})
        .filter("metric = 'roc_auc'")
        .first()
    )
    assert (alert.current, alert.severity, alert.performance_ok) == (None, None, True)


def test_roc_curve_drops_intermediate_points_between_equal_steps(any_spark):
    rows = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (1, 0.6), (0, 0.2), (0, 0.1)]
    curve_df = evaluation.roc_curve(
        evaluation.cumulative_score_counts(make_scored_df(any_spark, rows))
    )
    expected = [(0, 0, None), (0, 1, 0.9), (0, 3, 0.7), (1, 4, 0.6), (3, 4, 0.1)]
    assert_same_rows(
        curve_df.select("false_positives", "true_positives", "threshold"), expected
    )


def test_probability_at_threshold_gets_lower_risk_tier(spark):
    scores_df = make_scored_df(spark, [(1, p) for p in (0.4, 0.5, 0.7, 0.8)])
    tiers = scores_df.select(
        "predicted_churn", risk_level(OUTREACH_RISK), risk_level(MONITORING_RISK)
    ).collect()
    assert tiers == [
        (0, "Low", "Low"),
        (0, "Medium", "Low"),
        (1, "Medium", "Medium"),
        (1, "High", "Medium"),
    ]


def test_batch_summary_counts_customers_per_risk_tier(spark):
    summary_df = make_scored_df(spark, [(1, 0.85), (0, 0.23), (1, 0.67)]).agg(
        *prediction_summary_aggs()
    )
    assert_same_rows(summary_df, [(3, 2, 2 / 3, 1.75 / 3, 1, 1, 1)])


def test_histograms_expand_range_for_constant_values(spark):
    counts_df = small_table(
        spark, [("flat", 3.0, 4)], "measure string, value double, n long"
    )
    assert_same_rows(
        distributions.histograms(counts_df, bins=2),
        [("flat", 0, 2.5, 3.0, 0), ("flat", 1, 3.0, 3.5, 4)],
    )
    assert_same_rows(
        distributions.auto_histograms(counts_df), [("flat", 0, 1, 2.5, 3.5, 4)]
    )


def test_stddev_is_numerically_stable_with_large_offset(spark):
    counts_df = small_table(
        spark,
        [("far", 1e12 + step, 1) for step in (1, 2, 3)],
        "measure string, value double, n long",
    )
    assert distributions.describe(counts_df, ["far"]).first().std == 1.0
