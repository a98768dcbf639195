"""Jobs that evaluate the model releases in the serving log against actual customer outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.config import CAMPAIGN, RFM_FEATURES, CampaignConfig
from lapsewatch.functions.times import truncate_to_month
from lapsewatch.operators import evaluation, serving
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import read_shop, read_table

RELEASE_KEY = ("model_version",)
_RELEASE_MONTH_KEY = (*RELEASE_KEY, "month")


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged prediction whose 90-day horizon has elapsed, with its ground-truth label."""
    return serving.prediction_outcomes(
        read_table(spark, data_dir, "serving_log"), read_shop(spark, data_dir)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's accuracy, precision, recall, F1 and exact ROC AUC."""
    return evaluation.classification_metrics(
        prediction_outcomes(spark, data_dir), RELEASE_KEY
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each release's predictions by true and predicted class."""
    return evaluation.confusion_matrix(
        prediction_outcomes(spark, data_dir), RELEASE_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's exact ROC curve over all of its score thresholds."""
    return evaluation.roc_curve(_score_counts_by_release(spark, data_dir), RELEASE_KEY)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's precision and recall at every score threshold, for threshold tuning."""
    return evaluation.precision_recall_curve(
        _score_counts_by_release(spark, data_dir), RELEASE_KEY
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each release's monthly ROC AUC without ranking the scores."""
    return evaluation.approximate_roc_auc(
        _monthly_outcomes(spark, data_dir), _RELEASE_MONTH_KEY
    )


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates by state and the mean feature values of correct and incorrect predictions."""
    feature_columns = [
        f"features.{name}" for name in ("customer_state", *RFM_FEATURES.names)
    ]
    log = read_table(spark, data_dir, "serving_log")
    outcomes = serving.prediction_outcomes(
        log, read_shop(spark, data_dir), feature_columns
    )
    errors = evaluation.error_analysis(outcomes, "customer_state", RFM_FEATURES.names)
    return errors.withColumnRenamed("error_rate", "state_error_rate")


def campaign_profit(
    spark: SparkSession, data_dir: str, campaign: CampaignConfig = CAMPAIGN
) -> DataFrame:
    """Compute the monthly profit of contacting every predicted churner, per release."""
    return evaluation.campaign_profit(
        _monthly_outcomes(spark, data_dir), _RELEASE_MONTH_KEY, campaign
    )


def best_campaign_cutoff(
    spark: SparkSession, data_dir: str, campaign: CampaignConfig = CAMPAIGN
) -> DataFrame:
    """Find the score threshold that would have maximized campaign profit for each release."""
    return evaluation.find_best_threshold(
        _score_counts_by_release(spark, data_dir), RELEASE_KEY, campaign
    )


def release_ab_test(
    spark: SparkSession, data_dir: str, campaign: CampaignConfig = CAMPAIGN
) -> DataFrame:
    """Compare concurrently served releases on quality and profit, and test for a significant accuracy difference."""
    return evaluation.compare_releases(
        materialize(prediction_outcomes(spark, data_dir)), campaign
    )


def _score_counts_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cumulative_score_counts(
        prediction_outcomes(spark, data_dir), RELEASE_KEY
    )


def _monthly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_outcomes(spark, data_dir).withColumn(
        "month", truncate_to_month("logged_at")
    )
