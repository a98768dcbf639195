"""Model performance alerts, feature drift monitoring and weekly retraining decisions.

The unpartitioned windows in this module only process one row per calendar week.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    date_add,
    expr,
    lit,
    sign,
    try_divide,
    unix_date,
    when,
)

from lapsewatch.config import (
    ALERT_DROP,
    BASELINE_METRICS,
    LOGGED_FEATURES,
    PREDICTED,
    RFM_FEATURES,
    SEVERE_DROP,
    TIME_WINDOWS,
    AlertThresholds,
)
from lapsewatch.functions.numbers import coalesce_false
from lapsewatch.functions.times import days, truncate_to_week
from lapsewatch.operators.drift import (
    compare_categories,
    compare_numeric,
    is_drifted,
    numeric_baseline,
)
from lapsewatch.operators.encoding import category_counts
from lapsewatch.operators.evaluation import METRICS, classification_aggregates
from lapsewatch.operators.frames import (
    aggregate,
    unpivot_numeric,
    small_table,
    union_by_name,
)
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.operators.serving import deduplicate_log_entries
from lapsewatch.sources.storage import materialize


def performance_alerts(
    metrics: DataFrame,
    by: Sequence[str] = (),
    baseline: Mapping[str, float] = BASELINE_METRICS,
    threshold: float = ALERT_DROP,
) -> DataFrame:
    """Return one row per group and metric, with its drop from the baseline and the alert severity, if any.

    Metrics with no baseline or no current value do not trigger an alert.
    """
    baseline_df = small_table(
        metrics.sparkSession, baseline.items(), "metric string, baseline double"
    )
    drop = col("baseline") - col("current")
    severity = when(
        drop > threshold, when(drop > SEVERE_DROP, "high").otherwise("medium")
    )
    return (
        metrics.unpivot(list(by), list(METRICS), "metric", "current")
        .join(baseline_df, "metric", "left")
        .select(
            *by,
            "metric",
            "baseline",
            "current",
            drop.alias("drop"),
            severity.alias("severity"),
        )
        .withColumn(
            "performance_ok", count("severity").over(Window.partitionBy(*by)) == 0
        )
    )


def weekly_quality_alerts(
    outcomes: DataFrame,
    min_precision: float = 0.75,
    min_recall: float = 0.70,
    max_rate_change: float = 0.1,
) -> DataFrame:
    """Compute weekly precision, recall and predicted churn rate, and flag each threshold breach."""
    churn_rate = avg(PREDICTED).alias("churn_rate")
    weekly = outcomes.groupBy(truncate_to_week("logged_at").alias("week")).agg(
        *classification_aggregates(), churn_rate
    )
    previous_week = Window.orderBy(unix_date("week")).rangeBetween(-7, -7)
    rate_change = F.round(
        try_divide("churn_rate", F.max("churn_rate").over(previous_week)) - 1, 9
    )
    return weekly.select(
        "week",
        "n",
        "precision",
        "recall",
        "churn_rate",
        rate_change.alias("rate_change"),
    ).withColumns(
        {
            "low_precision": col("precision") < min_precision,
            "low_recall": col("recall") < min_recall,
            "rate_alert": coalesce_false(F.abs("rate_change") > max_rate_change),
        }
    )


def weekly_feature_drift(
    log: DataFrame,
    training: DataFrame,
    features: Sequence[str] = RFM_FEATURES.numerical,
) -> DataFrame:
    """Compute drift from the training data for each week and logged numerical feature that has values."""
    return _compute_weekly_drift(
        _extract_logged_features(log, features), training, features
    )


def weekly_feature_watch(
    log: DataFrame,
    training: DataFrame,
    features: Sequence[str] = RFM_FEATURES.numerical,
    max_deviations: float = 2.0,
) -> DataFrame:
    """Compute :func:`weekly_feature_drift` with exact medians and a mean shift alert."""
    entries = materialize(_extract_logged_features(log, features))
    keys = ["week", "feature"]
    medians = exact_quantiles(
        unpivot_numeric(entries, features, ["week"]), keys, [0.5]
    ).drop("n")
    has_mean_shift = F.abs(col("mean") - col("reference_mean")) > max_deviations * col(
        "reference_std"
    )
    return (
        _compute_weekly_drift(entries, training, features)
        .join(medians, keys)
        .withColumns(
            {
                "median": col("quantiles")[0],
                "mean_alert": coalesce_false(has_mean_shift),
            }
        )
        .select(
            *keys, "n", "mean", "median", "std", "psi", "drift_detected", "mean_alert"
        )
    )


def weekly_category_drift(
    log: DataFrame,
    training: DataFrame,
    features: Sequence[str] = LOGGED_FEATURES.categorical,
) -> DataFrame:
    """Compute drift from the training data for each week and logged categorical feature that has values."""
    counts = category_counts(
        _extract_logged_features(log, features), features, ["week"]
    )
    drift = compare_categories(category_counts(training, features), counts, ["week"])
    return drift.select(
        "week",
        "feature",
        "n",
        "psi",
        is_drifted(),
        "n_new_categories",
        "n_missing_categories",
    )


def weekly_alerts(
    feature_alerts: DataFrame,
    category_drift: DataFrame,
    quality: DataFrame,
    training: DataFrame,
    thresholds: AlertThresholds,
) -> DataFrame:
    """Return one row per triggered alert in the three weekly tables, with its ``value`` and breached ``threshold``."""

    def select_alerts(
        weekly: DataFrame,
        flag_col: str,
        alert: str,
        value_col: str,
        threshold: Column | float,
    ) -> DataFrame:
        fields = {
            "alert": lit(alert),
            "subject": col("feature"),
            "value": col(value_col),
        }
        fields["threshold"] = lit(threshold).cast("double")
        return weekly.filter(flag_col).select(
            "week", *(column.alias(name) for name, column in fields.items())
        )

    values = unpivot_numeric(training, RFM_FEATURES.numerical)
    training_stats = broadcast(
        aggregate(values, ["feature"], centre="avg(value)", spread="stddev_samp(value)")
    )
    mean_threshold = col("centre") + sign(
        col("mean") - col("centre")
    ) * thresholds.max_deviations * col("spread")
    quality = quality.withColumn("feature", lit("predictions"))
    return union_by_name(
        [
            select_alerts(
                feature_alerts,
                "drift_detected",
                "numerical_drift",
                "psi",
                thresholds.psi,
            ),
            select_alerts(
                feature_alerts.join(training_stats, "feature"),
                "mean_alert",
                "mean_shift",
                "mean",
                mean_threshold,
            ),
            select_alerts(
                category_drift,
                "drift_detected",
                "category_drift",
                "psi",
                thresholds.psi,
            ),
            select_alerts(
                quality,
                "low_precision",
                "low_precision",
                "precision",
                thresholds.min_precision,
            ),
            select_alerts(
                quality, "low_recall", "low_recall", "recall", thresholds.min_recall
            ),
            select_alerts(
                quality,
                "rate_alert",
                "rate_alert",
                "rate_change",
                sign("rate_change") * thresholds.max_rate_change,
            ),
        ]
    )


def retrain_decision(
    log: DataFrame,
    weekly_drift: DataFrame,
    outcomes: DataFrame,
    baseline_f1: float = BASELINE_METRICS["f1"],
    max_drop: float = ALERT_DROP,
    horizon_days: int = TIME_WINDOWS.prediction_days,
) -> DataFrame:
    """Flag each logged week for retraining on drift, an F1 drop or a model release over a month old.

    To avoid look-ahead bias, each week uses only data available by its end: F1 covers the outcomes
    whose prediction horizon ended that week.
    """
    first_seen = log.groupBy(
        "model_version", truncate_to_week("logged_at").alias("week")
    ).agg(F.min("logged_at").alias("first"))
    releases = (
        first_seen.withColumn(
            "released_at", F.min("first").over(Window.partitionBy("model_version"))
        )
        .groupBy("week")
        .agg(F.max("released_at").alias("released_at"))
        .withColumn("released_at", F.max("released_at").over(Window.orderBy("week")))
    )
    drift = weekly_drift.groupBy("week").agg(bool_or("drift_detected").alias("drift"))
    metrics = outcomes.groupBy(
        truncate_to_week(col("logged_at") + days(horizon_days)).alias("week")
    ).agg(*classification_aggregates())

    week_end = date_add("week", 7).cast("timestamp_ntz")
    return (
        releases.join(drift, "week", "left")
        .join(metrics, "week", "left")
        .select(
            "week",
            coalesce_false("drift").alias("drift"),
            "f1",
            coalesce_false(baseline_f1 - col("f1") > max_drop).alias("f1_dropped"),
            "released_at",
            (col("released_at") + expr("INTERVAL 1 MONTH") < week_end).alias(
                "month_elapsed"
            ),
        )
        .withColumn("retrain", col("drift") | col("f1_dropped") | col("month_elapsed"))
    )


def _extract_logged_features(log: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_cols = (col("features")[name].alias(name) for name in features)
    return deduplicate_log_entries(
        log, truncate_to_week("logged_at").alias("week"), *feature_cols
    ).drop("log_id")


def _compute_weekly_drift(
    entries: DataFrame, training: DataFrame, features: Sequence[str]
) -> DataFrame:
    values = unpivot_numeric(entries, features, ["week"])
    drift = compare_numeric(numeric_baseline(training, features), values, ["week"])
    return drift.filter(col("n") > 0).select("*", is_drifted())
