"""Streaming aggregations of the serving log.

Each job aggregates deduplicated entries in Spark's state store and upserts the rows changed by each
micro-batch, so results are independent of batching, arrival order and restarts. Each job returns
its output table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from lapsewatch.config import CUSTOMER, LABEL, LOGGED_FEATURES, PROBABILITY
from lapsewatch.functions.risk import (
    has_valid_probability,
    predicted_class,
    prediction_summary_aggs,
)
from lapsewatch.functions.times import truncate_to_day, truncate_to_week
from lapsewatch.operators.drift import compare_categories, is_drifted
from lapsewatch.operators.encoding import category_counts
from lapsewatch.operators.frames import aggregate
from lapsewatch.operators.serving import LATENCY_PERCENTS, latest_scores
from lapsewatch.sources.batch_tables import KeyedTable
from lapsewatch.sources.storage import materialize
from lapsewatch.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    StreamConfig,
    deduplicate_stream,
    run_stream,
)

# Each latency bucket's upper bound is 1% above its lower bound, so under 4,400 buckets cover all 64-bit values.
_BUCKET_GROWTH = 1.01


def maintain_summaries(
    log: DataFrame,
    out_dir: str,
    config: StreamConfig = DEFAULT_STREAM_CONFIG,
    period: str = "1 day",
) -> DataFrame:
    """Maintain prediction volume, churn rate and risk tiers per tumbling window, keyed by ``period_start``."""
    entries = deduplicate_stream(
        log.filter(has_valid_probability()).select("log_id", "logged_at", PROBABILITY),
        config,
    )
    summaries = entries.groupBy(
        F.window("logged_at", period)["start"].alias("period_start")
    ).agg(*prediction_summary_aggs())
    return _run_upsert_stream(summaries, ["period_start"], out_dir, config)


def maintain_latest_scores(
    log: DataFrame, out_dir: str, config: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Maintain the latest valid score per customer. Late-arriving older entries never overwrite it."""
    latest_df = latest_scores(log, "log_id", "logged_at", "model_version", PROBABILITY)
    return _run_upsert_stream(
        latest_df.withColumn(LABEL, predicted_class()), [CUSTOMER], out_dir, config
    )


def maintain_category_drift(
    log: DataFrame,
    training_df: DataFrame,
    out_dir: str,
    config: StreamConfig = DEFAULT_STREAM_CONFIG,
    features: Sequence[str] = LOGGED_FEATURES.categorical,
) -> DataFrame:
    """Maintain weekly drift metrics for each logged categorical feature, relative to the training data."""
    reference_counts = materialize(category_counts(training_df, features))
    feature_columns = (col("features")[name].alias(name) for name in features)
    entries = deduplicate_stream(
        log.select("log_id", "logged_at", *feature_columns), config
    )
    counts = category_counts(
        entries.withColumn("week", truncate_to_week("logged_at")), features, ["week"]
    )

    def compute_weekly_drift(weekly_counts: DataFrame) -> DataFrame:
        drift_df = compare_categories(reference_counts, weekly_counts, ["week"])
        return drift_df.select(
            "week",
            "feature",
            "n",
            "psi",
            is_drifted(),
            "n_new_categories",
            "n_missing_categories",
        )

    return _upsert_summaries_from_counts(
        counts, ["week", "feature"], compute_weekly_drift, out_dir, config
    )


def maintain_latency_percentiles(
    log: DataFrame, out_dir: str, config: StreamConfig = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Maintain approximate latency percentiles per day and model version, at most 1% above the exact values.

    Latencies are counted in a log-scale histogram. Bucket counts merge exactly in any order, and the
    relative error is bounded, which a rank-based sketch cannot guarantee for a long-tailed distribution.
    """
    latency = col("inference_time_ms")
    valid_df = log.filter(latency >= 0).select(
        "log_id", "logged_at", "model_version", latency
    )
    bucket = when(
        latency > 0, floor(F.log(latency) / math.log(_BUCKET_GROWTH))
    ).otherwise(-1)
    counts = (
        deduplicate_stream(valid_df, config)
        .groupBy(
            truncate_to_day("logged_at").alias("day"),
            "model_version",
            bucket.alias("bucket"),
        )
        .agg(count("*").alias("n"), F.max(latency).alias("slowest"))
    )
    return _upsert_summaries_from_counts(
        counts,
        ["day", "model_version"],
        _bucket_percentiles,
        out_dir,
        config,
        cell="bucket",
    )


def _bucket_percentiles(counts: DataFrame) -> DataFrame:
    window = Window.partitionBy("day", "model_version")
    cumulative = counts.withColumns(
        {
            "through": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )
    percentiles = {
        f"p{percent}_ms": f"double(min(slowest) FILTER (WHERE through * 100 >= total * {percent}))"
        for percent in LATENCY_PERCENTS
    }
    return aggregate(cumulative, ["day", "model_version"], n="sum(n)", **percentiles)


def _run_upsert_stream(
    stream_df: DataFrame, keys: Sequence[str], out_dir: str, config: StreamConfig
) -> DataFrame:
    table = KeyedTable(
        stream_df.sparkSession, f"{out_dir}/table", stream_df.schema, keys
    )
    run_stream(stream_df, table.write, f"{out_dir}/checkpoint", config)
    return table.read()


def _upsert_summaries_from_counts(
    counts: DataFrame,
    group_keys: list[str],
    summarize: Callable[[DataFrame], DataFrame],
    out_dir: str,
    config: StreamConfig,
    cell: str = "category",
) -> DataFrame:
    """Upsert counts per group and ``cell``, and recompute summaries only for the groups a batch changed."""
    spark = counts.sparkSession
    counts_table = KeyedTable(
        spark, f"{out_dir}/counts", counts.schema, [*group_keys, cell]
    )
    summary_table = KeyedTable(
        spark, f"{out_dir}/table", summarize(counts_table.read()).schema, group_keys
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.write(batch_df, batch_id)
        affected_counts = counts_table.read_matching(
            counts_table.read_batches([batch_id]).select(*group_keys)
        )
        summary_table.write(summarize(affected_counts), batch_id)

    run_stream(counts, write_batch, f"{out_dir}/checkpoint", config)
    return summary_table.read()
