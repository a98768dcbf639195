"""Monitoring jobs for a deployed model: feature drift, realized performance, traffic and retraining triggers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline

from lapsewatch.config import (
    ALERT_DROP,
    ALERT_THRESHOLDS,
    BASELINE_METRICS,
    FEATURES,
    LOGGED_FEATURES,
    PSI_DRIFT,
    RFM_FEATURES,
    SCORING_DATE,
    AlertThresholds,
    FeatureSet,
)
from lapsewatch.models.training import read_split
from lapsewatch.operators import drift, evaluation, monitoring, serving
from lapsewatch.operators.features import NULLABLE_FEATURES
from lapsewatch.operators.imputation import impute_medians
from lapsewatch.operators.snapshots import training_and_scoring_features
from lapsewatch.plans.evaluation import (
    RELEASE_KEY,
    classification_metrics,
    prediction_outcomes,
)
from lapsewatch.plans.features import features_as_of
from lapsewatch.plans.inputs import load_labelled_customers, load_shop_and_snapshot
from lapsewatch.sources.json_files import append_new_records
from lapsewatch.sources.storage import (
    frees_scratch,
    materialize,
    new_scratch_path,
    store_table,
    store_tables,
)
from lapsewatch.sources.tables import read_table


@frees_scratch
def drift_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SCORING_DATE,
    features: FeatureSet = FEATURES,
    threshold: float = PSI_DRIFT,
    run_dir: str | None = None,
) -> DataFrame:
    """Report each feature's drift severity between training and current data, with a retraining recommendation.

    Training data is read from the run in ``run_dir`` if given, and otherwise built from the shop tables.
    """
    if run_dir is None:
        training_df, current_df = _load_drift_inputs(spark, data_dir, as_of)
    else:
        training_df = read_split(spark, run_dir)
        current_df = features_as_of(spark, data_dir, as_of)
    return drift.drift_report(training_df, current_df, features, threshold)


@frees_scratch
def numeric_psi_bins(
    spark: SparkSession, data_dir: str, as_of: datetime = SCORING_DATE
) -> DataFrame:
    """Break down each numerical feature's population stability index (PSI) by decile bin to locate drift."""
    drift_df = drift.numeric_drift(
        *_load_drift_inputs(spark, data_dir, as_of), FEATURES.numerical
    )
    return drift_df.select("feature", inline("bins"))


@frees_scratch
def approx_numeric_psi(
    spark: SparkSession, data_dir: str, as_of: datetime = SCORING_DATE
) -> DataFrame:
    """Compute PSI for numerical features using approximate deciles, to avoid sorting the training data."""
    return drift.numeric_drift(
        *_load_drift_inputs(spark, data_dir, as_of), FEATURES.numerical, exact=False
    ).select(
        "feature",
        col("reference_n").alias("n_reference"),
        col("n").alias("n_new"),
        coalesce("edges", array()).alias("edges"),
        "psi",
        drift.is_drifted(),
    )


@frees_scratch
def categorical_psi_terms(
    spark: SparkSession, data_dir: str, as_of: datetime = SCORING_DATE
) -> DataFrame:
    """Return each category's training share, current share and PSI term, flagging new and missing categories."""
    return drift.category_psi_terms(
        *training_and_scoring_features(*load_shop_and_snapshot(spark, data_dir), as_of),
        FEATURES.categorical,
    )


def performance_alerts(
    spark: SparkSession,
    data_dir: str,
    baseline: Mapping[str, float] = BASELINE_METRICS,
    threshold: float = ALERT_DROP,
) -> DataFrame:
    """Compare each release's realized metrics with the baseline and assign alert severities."""
    return monitoring.performance_alerts(
        classification_metrics(spark, data_dir), RELEASE_KEY, baseline, threshold
    )


def weekly_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly precision, recall and predicted churn rate, flagging threshold breaches."""
    return monitoring.weekly_quality_alerts(prediction_outcomes(spark, data_dir))


@frees_scratch
def weekly_feature_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's logged RFM features with the training data."""
    training_df = load_labelled_customers(spark, data_dir, *RFM_FEATURES.names)
    return monitoring.weekly_feature_watch(
        read_table(spark, data_dir, "serving_log"), training_df
    )


@frees_scratch
def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine for each week whether drift, a drop in F1 or the release's age triggers retraining."""
    log = read_table(spark, data_dir, "serving_log")
    weekly_drift = monitoring.weekly_feature_drift(
        log, load_labelled_customers(spark, data_dir, *RFM_FEATURES.names)
    )
    return monitoring.retrain_decision(
        log, weekly_drift, prediction_outcomes(spark, data_dir)
    )


def serving_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scoring service's daily volume, mean probability, latency percentiles and error rate."""
    return serving.daily_rollup(read_table(spark, data_dir, "serving_log"))


def prediction_summary_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one JSON line per newly scored batch to ``prediction_summaries``, and return the whole log."""
    log_dir = (
        f"{out_dir or new_scratch_path(spark, 'summary-log')}/prediction_summaries"
    )
    return append_new_records(
        serving.batch_summaries(read_table(spark, data_dir, "serving_log")),
        log_dir,
        "batch_id",
    )


@frees_scratch
def monitoring_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: AlertThresholds = ALERT_THRESHOLDS,
    baseline: Mapping[str, float] = BASELINE_METRICS,
    max_drop: float = ALERT_DROP,
) -> DataFrame:
    """Overwrite the dashboard tables and ``alerts``, and return each alert with its threshold."""
    out_dir = out_dir or new_scratch_path(spark, "monitoring")
    log = read_table(spark, data_dir, "serving_log")
    training_df = load_labelled_customers(
        spark, data_dir, *RFM_FEATURES.names, *LOGGED_FEATURES.categorical
    )
    outcomes = materialize(prediction_outcomes(spark, data_dir))
    metrics = evaluation.classification_metrics(outcomes, RELEASE_KEY)
    feature_alerts = monitoring.weekly_feature_watch(
        log, training_df, max_deviations=limits.max_deviations
    )
    drift_columns = {"drift_detected": drift.is_drifted(limits.psi)}
    weekly_tables = {
        "weekly_feature_watch": feature_alerts.withColumns(drift_columns),
        "weekly_category_drift": monitoring.weekly_category_drift(
            log, training_df
        ).withColumns(drift_columns),
        "weekly_quality_alerts": monitoring.weekly_quality_alerts(
            outcomes, limits.min_precision, limits.min_recall, limits.max_rate_change
        ),
    }
    other_tables = {
        "performance_alerts": monitoring.performance_alerts(
            metrics, RELEASE_KEY, baseline, max_drop
        ),
        "serving_rollup": serving.daily_rollup(log),
    }
    stored_tables = store_tables(out_dir, weekly_tables | other_tables)
    alerts = monitoring.weekly_alerts(
        *(stored_tables[name] for name in weekly_tables), training_df, limits
    )
    return store_table(alerts, f"{out_dir}/alerts")


def _load_drift_inputs(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the unimputed training features and the median-imputed current features."""
    training_df, current_df = training_and_scoring_features(
        *load_shop_and_snapshot(spark, data_dir), as_of
    )
    return training_df, impute_medians(current_df, NULLABLE_FEATURES)
