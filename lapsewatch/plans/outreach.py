"""Lists and dashboards for retention teams, built from each customer's latest logged score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.config import LOGGED_FEATURES, PROBABILITY
from lapsewatch.operators import outreach
from lapsewatch.operators.serving import latest_scores
from lapsewatch.sources.tables import read_table


def retention_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored customer's risk level, status and recommended retention actions."""
    return outreach.retention_actions(_load_latest_scores(spark, data_dir))


def probability_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of customers across five equal-width churn probability bands."""
    return outreach.probability_bands(_load_latest_scores(spark, data_dir))


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current churn risk by state and by preferred payment type."""
    dimensions = LOGGED_FEATURES.categorical
    return outreach.segment_risk(
        _load_latest_scores(spark, data_dir, *dimensions), dimensions
    )


def riskiest_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by churn probability in each state."""
    return outreach.riskiest_customers(
        _load_latest_scores(spark, data_dir, "customer_state"), "customer_state", k
    )


def _load_latest_scores(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    log = read_table(spark, data_dir, "serving_log")
    return latest_scores(log, PROBABILITY, *(f"features.{name}" for name in features))
