"""Views of the serving log: deduplicated entries, each customer's latest score and ground-truth outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lapsewatch.config import (
    CUSTOMER,
    LABEL,
    LOGGED_FEATURES,
    PREDICTED,
    PROBABILITY,
    PURCHASED_AT,
    TIME_WINDOWS,
)
from lapsewatch.functions.risk import (
    has_valid_probability,
    predicted_class,
    prediction_summary_aggs,
)
from lapsewatch.functions.times import at, truncate_to_day, days, whole_days
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.operators.quantiles import quantiles_from_counts
from lapsewatch.operators.transactions import (
    customer_order_rows,
    get_purchase_time_range,
)
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import Shop

LATENCY_PERCENTS = (50, 95, 99)


def build_log_entries(
    scored: DataFrame, batch_id: int, model_version: str, logged_at: datetime
) -> DataFrame:
    """Convert scored customers to serving log rows. Latency is null because batch scoring has no per-row timing."""
    numerical_features = (
        col(name).cast("double").alias(name) for name in LOGGED_FEATURES.numerical
    )
    return scored.select(
        xxhash64(lit(batch_id), CUSTOMER).alias("log_id"),
        lit(batch_id).cast("long").alias("batch_id"),
        at(logged_at).alias("logged_at"),
        at(logged_at).alias("collected_at"),
        CUSTOMER,
        PROBABILITY,
        struct(*numerical_features, *LOGGED_FEATURES.categorical).alias("features"),
        lit(model_version).alias("model_version"),
        lit(None).cast("long").alias("inference_time_ms"),
        lit(None).cast("string").alias("error_message"),
    )


def deduplicate_log_entries(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``log_id`` and the given columns, dropping duplicate deliveries of the same entry."""
    return log.select("log_id", *columns).distinct()


def latest_scores(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns of each customer's latest valid entry, breaking ties by highest ``log_id``.

    Using an aggregate allows partial aggregation before the shuffle and also supports streaming DataFrames.
    """
    latest = max_by(struct(*columns), struct("logged_at", "log_id"))
    valid_entries = log.filter(has_valid_probability() & isnotnull(CUSTOMER))
    return (
        valid_entries.groupBy(CUSTOMER)
        .agg(latest.alias("latest"))
        .select(CUSTOMER, "latest.*")
    )


def batch_summaries(log: DataFrame) -> DataFrame:
    """Summarize the volume, churn rate and risk tiers of each scored batch, timestamped by its earliest entry."""
    entries = deduplicate_log_entries(
        log.filter(has_valid_probability()), "batch_id", "logged_at", PROBABILITY
    )
    return entries.groupBy("batch_id").agg(
        F.min("logged_at").alias("logged_at"), *prediction_summary_aggs()
    )


def daily_rollup(log: DataFrame) -> DataFrame:
    """Compute the entry count, error rate, mean probability and exact latency percentiles per day."""
    entries = deduplicate_log_entries(
        log,
        truncate_to_day("logged_at").alias("day"),
        col("inference_time_ms").cast("double").alias("value"),
        isnotnull("error_message").alias("failed"),
        when(has_valid_probability(), col(PROBABILITY)).alias(PROBABILITY),
    )
    latency_counts = materialize(
        entries.groupBy("day", "value").agg(
            count("*").alias("n"),
            count_if("failed").alias("errors"),
            count(PROBABILITY).alias("predictions"),
            F.sum(PROBABILITY).alias("probability_sum"),
        )
    )
    daily_stats = latency_counts.groupBy("day").agg(
        F.sum("n").alias("n_entries"),
        F.sum("errors").alias("n_errors"),
        (F.sum("errors") / F.sum("n")).alias("error_rate"),
        F.sum("predictions").alias("n_predictions"),
        try_divide(F.sum("probability_sum"), F.sum("predictions")).alias(
            "avg_churn_probability"
        ),
    )
    latency = quantiles_from_counts(
        latency_counts.dropna(subset="value"),
        ["day"],
        [p / 100 for p in LATENCY_PERCENTS],
    )
    percentiles = (
        col("quantiles")[i].alias(f"p{percent}_ms")
        for i, percent in enumerate(LATENCY_PERCENTS)
    )
    return daily_stats.join(latency.select("day", *percentiles), "day", "left")


def prediction_outcomes(
    log: DataFrame,
    shop: Shop,
    extra_columns: Sequence[Column | str] = (),
    horizon_days: int = TIME_WINDOWS.prediction_days,
) -> DataFrame:
    """Label each prediction whose horizon has elapsed with ``is_churn`` (no order within the horizon).

    A range join would pair all of a customer's entries with all of their orders. Instead, time is
    split into buckets as long as the horizon, so an entry's horizon covers the rest of its own bucket
    and the start of the next. The last order in its own bucket and the first in the next determine
    the label, so each entry joins to at most one row.
    """
    _, max_purchased_at = get_purchase_time_range(shop.orders)
    logged_at = col("logged_at")
    horizon = days(horizon_days)
    min_logged_at = log.agg(F.min(logged_at)).first()[0]

    def to_time_bucket(timestamp: Column) -> Column:
        return floor(whole_days(at(datetime.min), timestamp) / horizon_days)

    purchased_at = col(PURCHASED_AT)
    bucket_offset = col("blocks_ahead")
    buckets = (
        customer_order_rows(shop.with_orders(purchased_at >= at(min_logged_at)))
        .withColumn("blocks_ahead", explode(lit([0, 1])))
        .groupBy(
            CUSTOMER, (to_time_bucket(purchased_at) - bucket_offset).alias("block")
        )
        .agg(
            F.max(when(bucket_offset == 0, purchased_at)).alias("last_in_block"),
            F.min(when(bucket_offset == 1, purchased_at)).alias("first_in_next"),
        )
    )
    eligible_entries = log.filter(
        has_valid_probability()
        & isnotnull(CUSTOMER)
        & (logged_at <= at(max_purchased_at) - horizon)
    )
    entries = deduplicate_log_entries(
        eligible_entries,
        CUSTOMER,
        "logged_at",
        "model_version",
        PROBABILITY,
        *extra_columns,
    )
    is_retained = (col("last_in_block") >= logged_at) | (
        col("first_in_next") <= logged_at + horizon
    )
    return skew_aware_join(
        entries.withColumn("block", to_time_bucket(logged_at)),
        buckets,
        [CUSTOMER, "block"],
        "left",
    ).select(
        *entries.columns,
        predicted_class().alias(PREDICTED),
        when(is_retained, 0).otherwise(1).alias(LABEL),
    )
