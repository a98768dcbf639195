"""Jobs that stream from a landing directory or load incrementally. Rerun with the same ``out_dir`` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.config import LOGGED_FEATURES
from lapsewatch.functions.times import truncate_to_day
from lapsewatch.plans.inputs import load_labelled_customers
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.sources.tables import read_shop
from lapsewatch.streaming import rollups, scoring
from lapsewatch.streaming.rfm import RfmTable
from lapsewatch.streaming.runner import DEFAULT_STREAM_CONFIG, StreamConfig, read_stream


def score_request_stream(
    spark: SparkSession,
    landing_dir: str,
    model_dir: str,
    out_dir: str,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Score requests as they arrive, responding to each exactly once, even across restarts."""
    requests = read_stream(spark, landing_dir, "scoring_requests", feed)
    return scoring.score_request_stream(requests, model_dir, out_dir, feed)


def summary_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Maintain a daily summary of prediction volume, churn rate and risk tiers as log entries arrive."""
    summaries = rollups.maintain_summaries(
        read_stream(spark, landing_dir, "serving_log", feed), out_dir, feed
    )
    return summaries.withColumn(
        "period_start", truncate_to_day("period_start")
    ).withColumnRenamed("period_start", "day")


def category_drift_stream(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Monitor the weekly state and payment type distributions for drift from the training data."""
    training_df = load_labelled_customers(spark, data_dir, *LOGGED_FEATURES.categorical)
    log = read_stream(spark, landing_dir, "serving_log", feed)
    return rollups.maintain_category_drift(log, training_df, out_dir, feed)


def latency_percentile_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Maintain approximate daily latency percentiles per release as log entries arrive."""
    return rollups.maintain_latency_percentiles(
        read_stream(spark, landing_dir, "serving_log", feed), out_dir, feed
    )


def latest_scores_upsert(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Maintain a table of each customer's latest churn score as log entries arrive."""
    return rollups.maintain_latest_scores(
        read_stream(spark, landing_dir, "serving_log", feed), out_dir, feed
    )


def incremental_rfm_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Merge orders exported since the last run into the lifetime RFM table, in ``loads`` incremental batches."""
    table = RfmTable(spark, out_dir or new_scratch_path(spark, "rfm"))
    table.catch_up(read_shop(spark, data_dir), loads)
    return table.read()
