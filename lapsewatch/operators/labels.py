"""Snapshot selection, observation and prediction windows, and churn labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lapsewatch.config import CUSTOMER, LABEL, PURCHASED_AT, TIME_WINDOWS, TimeWindows
from lapsewatch.functions.numbers import to_cents, sum_cents_as_amount
from lapsewatch.functions.times import (
    at,
    days,
    in_observation_window,
    in_prediction_window,
)
from lapsewatch.operators.frames import with_share
from lapsewatch.operators.transactions import (
    customer_order_rows,
    deduplicate_orders,
    item_rows,
    get_purchase_time_range,
)
from lapsewatch.sources.tables import Shop


def get_training_snapshot(
    orders: DataFrame, windows: TimeWindows = TIME_WINDOWS
) -> datetime | None:
    """Return the latest purchase time minus the snapshot offset.

    Returns ``None`` if there are no purchase times, which makes every window empty.
    """
    _, latest = get_purchase_time_range(orders)
    return latest and latest - timedelta(days=windows.snapshot_offset_days)


def observation_window(
    purchases: DataFrame, snapshot: datetime | None, windows: TimeWindows = TIME_WINDOWS
) -> DataFrame:
    """Filter to the purchases used for features. Purchases exactly at the snapshot are excluded."""
    return purchases.filter(
        in_observation_window(col(PURCHASED_AT), at(snapshot), windows.observation_days)
    )


def prediction_window(
    purchases: DataFrame, snapshot: datetime | None, windows: TimeWindows = TIME_WINDOWS
) -> DataFrame:
    """Filter to the purchases used for the label. Both window bounds are inclusive."""
    return purchases.filter(
        in_prediction_window(col(PURCHASED_AT), at(snapshot), windows.prediction_days)
    )


def history_until(purchases: DataFrame, snapshot: datetime | None) -> DataFrame:
    """Filter to purchases at or before the snapshot."""
    return purchases.filter(col(PURCHASED_AT) <= at(snapshot))


def filter_to_snapshot_windows(
    shop: Shop, first: datetime | None, last: datetime | None, windows: TimeWindows
) -> Shop:
    """Filter the shop's orders to those needed for features or labels of snapshots in [first, last]."""
    start = at(first) - days(windows.observation_days)
    end = at(last) + days(windows.prediction_days)
    return shop.with_orders(col(PURCHASED_AT).between(start, end))


def with_label(
    features: DataFrame, future_purchases: DataFrame, keys: Sequence[str] = (CUSTOMER,)
) -> DataFrame:
    """Add ``is_churn``: 0 for keys present in ``future_purchases``, otherwise 1."""
    retained = future_purchases.select(*keys).distinct().withColumn(LABEL, lit(0))
    return features.join(retained, list(keys), "left").fillna({LABEL: 1})


def churn_labels(
    shop: Shop, snapshot: datetime | None, windows: TimeWindows = TIME_WINDOWS
) -> DataFrame:
    """Label every customer active in the observation window, using only orders and accounts."""
    return (
        customer_order_rows(
            filter_to_snapshot_windows(shop, snapshot, snapshot, windows)
        )
        .groupBy(CUSTOMER)
        .agg(F.min(PURCHASED_AT).alias("first"), F.max(PURCHASED_AT).alias("last"))
        .filter(col("first") < at(snapshot))
        .select(CUSTOMER, (col("last") < at(snapshot)).cast("int").alias(LABEL))
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """Return the count and share of customers per label."""
    return with_share(
        labelled.groupBy(LABEL).agg(count("*").alias("n_customers")), "n_customers"
    )


def baseline_activity(
    shop: Shop, snapshot: datetime | None, windows: TimeWindows = TIME_WINDOWS
) -> DataFrame:
    """Return each customer's last purchase, order count and total item price in the observation window.

    Also includes the order count in the prediction window and the churn label.
    """
    order_rows = customer_order_rows(
        filter_to_snapshot_windows(shop, snapshot, snapshot, windows)
    )
    orders = deduplicate_orders(order_rows.select("order_id", CUSTOMER, PURCHASED_AT))
    order_totals = (
        item_rows(shop).groupBy("order_id").agg(F.sum(to_cents("price")).alias("cents"))
    )
    before_snapshot = col(PURCHASED_AT) < at(snapshot)
    return (
        orders.join(order_totals, "order_id", "left")
        .groupBy(CUSTOMER)
        .agg(
            F.max(when(before_snapshot, col(PURCHASED_AT))).alias("last_purchase"),
            count_if(before_snapshot).alias("total_orders"),
            sum_cents_as_amount(
                when(before_snapshot, col("cents") * col("copies"))
            ).alias("monetary"),
            count_if(~before_snapshot).alias("future_orders"),
        )
        .filter(col("total_orders") > 0)
        .withColumn(LABEL, (col("future_orders") == 0).cast("int"))
    )
