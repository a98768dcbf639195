"""Jobs that build transactions, customer features and churn labels from the shop tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.config import (
    AS_OF,
    CUSTOMER,
    FEATURES,
    LABEL,
    SCORING_DATE,
    SEED,
    TIME_WINDOWS,
    TimeWindows,
)
from lapsewatch.functions.risk import MONITORING_RISK, has_valid_probability, risk_level
from lapsewatch.functions.times import truncate_to_day
from lapsewatch.operators import histories, labels, lifetime, snapshots, transactions
from lapsewatch.plans.inputs import load_shop_and_snapshot
from lapsewatch.sources.csv_files import write_csv
from lapsewatch.sources.storage import (
    frees_scratch,
    materialize,
    new_scratch_path,
    store_table,
)
from lapsewatch.sources.tables import read_shop, read_table


def transaction_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five shop tables into the transaction rows used for training and scoring."""
    return transactions.transaction_view(read_shop(spark, data_dir))


def observed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in the observation window, for tracing a training feature to its source."""
    shop, snapshot = load_shop_and_snapshot(spark, data_dir)
    return transactions.transaction_view(
        replace(shop, orders=labels.observation_window(shop.orders, snapshot))
    )


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in the prediction window, which determine the churn label."""
    shop, snapshot = load_shop_and_snapshot(spark, data_dir)
    return transactions.transaction_view(
        replace(shop, orders=labels.prediction_window(shop.orders, snapshot))
    )


@frees_scratch
def training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    windows: TimeWindows = TIME_WINDOWS,
) -> DataFrame:
    """Build the 13 features and churn label per recently active customer and export them to ``features.csv``."""
    training_df = materialize(
        snapshots.training_table(
            *load_shop_and_snapshot(spark, data_dir, windows), windows
        )
    )
    write_csv(
        training_df,
        f"{out_dir or new_scratch_path(spark, 'training-table')}/features.csv",
    )
    return training_df


@frees_scratch
def features_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = SCORING_DATE
) -> DataFrame:
    """Build the 13 features for each customer active before ``as_of``, imputing nulls with medians."""
    return snapshots.features_as_of(read_shop(spark, data_dir), as_of)


def order_grain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled features at order grain, avoiding the fan-out from joining items to payments."""
    return snapshots.order_grain_features(*load_shop_and_snapshot(spark, data_dir))


@frees_scratch
def monthly_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Backfill labelled features for each past month start into ``snapshots``, partitioned by date.

    If ``months`` is given, only those partitions are overwritten.
    """
    monthly_df = snapshots.monthly_snapshots(read_shop(spark, data_dir), months)
    output_df = monthly_df.select(
        truncate_to_day(AS_OF).alias("snapshot_date"), CUSTOMER, *FEATURES.names, LABEL
    )
    path = f"{out_dir or new_scratch_path(spark, 'backfill')}/snapshots"
    writer = output_df.hint("rebalance", "snapshot_date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="snapshot_date")
    return spark.read.schema(output_df.schema).parquet(path).select(*output_df.columns)


def baseline_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's basic pre-snapshot activity, later order count and resulting churn label."""
    return labels.baseline_activity(*load_shop_and_snapshot(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn labels for recently active customers, using only orders and accounts."""
    return labels.churn_labels(*load_shop_and_snapshot(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recently active customers by churn label."""
    return labels.class_balance(churn_labels(spark, data_dir))


def lifetime_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value over each customer's full history up to the snapshot."""
    shop, snapshot = load_shop_and_snapshot(spark, data_dir)
    return lifetime.lifetime_rfm(lifetime.order_history(shop, snapshot), shop, snapshot)


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's average time between consecutive purchases."""
    return lifetime.purchase_gaps(
        lifetime.order_history(*load_shop_and_snapshot(spark, data_dir))
    )


def purchase_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order counts for the last 7, 30 and 90 days and their lifetime purchase rate."""
    shop, snapshot = load_shop_and_snapshot(spark, data_dir)
    return lifetime.purchase_velocity(lifetime.order_history(shop, snapshot), snapshot)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's category diversity, average price and mix of high- and low-priced items."""
    shop, snapshot = load_shop_and_snapshot(spark, data_dir)
    return lifetime.product_mix(
        materialize(
            lifetime.order_history(shop, snapshot).select("order_id", CUSTOMER)
        ),
        shop,
    )


def geo_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cities and states each customer has ordered from."""
    shop, snapshot = load_shop_and_snapshot(spark, data_dir)
    return lifetime.geo_diversity(
        labels.history_until(transactions.customer_order_rows(shop), snapshot)
    )


def payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment types each customer has used and their average number of instalments."""
    shop, snapshot = load_shop_and_snapshot(spark, data_dir)
    return lifetime.payment_profile(lifetime.order_history(shop, snapshot), shop)


@frees_scratch
def engineered_feature_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """All lifetime features and their interactions, stored as the table ``engineered_features``."""
    features = lifetime.engineered_features(*load_shop_and_snapshot(spark, data_dir))
    return store_table(
        features,
        f"{out_dir or new_scratch_path(spark, 'feature-set')}/engineered_features",
    )


def customer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full transaction history of every customer ever scored as high risk."""
    is_high_risk = has_valid_probability() & (risk_level(MONITORING_RISK) == "High")
    high_risk_df = read_table(spark, data_dir, "serving_log").filter(is_high_risk)
    return histories.get_histories_for_customers(
        read_shop(spark, data_dir), high_risk_df
    )


def sample_customer_histories(
    spark: SparkSession, data_dir: str, draws: int = 5, seed: int = SEED
) -> DataFrame:
    """Return the histories of a reproducible, transaction-weighted sample of customers for spot checks."""
    shop = read_shop(spark, data_dir)
    return histories.get_histories_by_ids(
        shop, histories.sample_customers(shop, draws, seed)
    )


def most_dormant_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of the customer with the oldest last purchase."""
    return histories.get_most_dormant_history(read_shop(spark, data_dir))
