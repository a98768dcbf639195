"""Point-in-time feature tables for training, scoring and historical monthly snapshots.

Multiple snapshots share the same scans and joins of the shop's tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    when,
)

from lapsewatch.config import (
    AS_OF,
    CUSTOMER,
    FEATURES,
    LABEL,
    PURCHASED_AT,
    TIME_WINDOWS,
    TimeWindows,
)
from lapsewatch.functions.numbers import to_cents
from lapsewatch.functions.times import at, days, in_prediction_window, month_starts
from lapsewatch.operators.features import NULLABLE_FEATURES, build_customer_features
from lapsewatch.operators.frames import union_by_name
from lapsewatch.operators.imputation import impute_medians
from lapsewatch.operators.labels import (
    filter_to_snapshot_windows,
    observation_window,
    prediction_window,
    with_label,
)
from lapsewatch.operators.transactions import (
    PART,
    parts_to_transactions,
    orders_with_copy_counts,
    union_order_parts,
    get_purchase_time_range,
    weighted_transactions,
)
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import Shop

# Target number of transaction rows that a task aggregates in memory, across all of their snapshots.
_ROWS_PER_TASK = 50_000
_MOST_ORDERS_IN_ONE_TASK = 5_000


def training_table(
    shop: Shop, snapshot: datetime | None, windows: TimeWindows = TIME_WINDOWS
) -> DataFrame:
    """Build the features and churn label for every customer active before the snapshot, without imputation."""
    return _build_labelled_features(
        shop, snapshot, snapshot, at(snapshot), windows
    ).select(
        CUSTOMER,
        *FEATURES.names,
        "last_purchase",
        "first_purchase",
        col("frequency").alias("total_orders"),
        col("monetary").alias("total_monetary"),
        LABEL,
    )


def scoring_features(
    shop: Shop, as_of: datetime, windows: TimeWindows = TIME_WINDOWS
) -> DataFrame:
    """Build the features for every customer active before ``as_of``, leaving nulls for the model to impute."""
    orders = _materialize_orders(
        replace(shop, orders=observation_window(shop.orders, as_of, windows))
    )
    transactions = weighted_transactions(shop, orders).withColumn(AS_OF, at(as_of))
    return build_customer_features(transactions, windows=windows).select(
        CUSTOMER, *FEATURES.names
    )


def features_as_of(
    shop: Shop, as_of: datetime, windows: TimeWindows = TIME_WINDOWS
) -> DataFrame:
    """Return :func:`scoring_features` with nulls imputed from the medians of the same customers."""
    return impute_medians(
        materialize(scoring_features(shop, as_of, windows)), NULLABLE_FEATURES
    )


def monthly_snapshots(
    shop: Shop, months: Sequence[date] = (), windows: TimeWindows = TIME_WINDOWS
) -> DataFrame:
    """Build labelled features as of the start of every month, or only of ``months`` if given.

    A month is skipped unless both its observation and prediction windows lie within the order history.
    """
    earliest, latest = get_purchase_time_range(shop.orders)
    first = earliest and earliest + timedelta(days=windows.observation_days)
    last = latest and latest - timedelta(days=windows.prediction_days)
    requested_dates = sorted(datetime(month.year, month.month, 1) for month in months)
    if requested_dates and earliest:
        first = max(first, requested_dates[0])
        last = min(last, requested_dates[-1])

    purchased_at = col(PURCHASED_AT)
    candidate_dates = month_starts(
        greatest(purchased_at - days(windows.prediction_days), at(first)),
        least(purchased_at + days(windows.observation_days), at(last)),
    )
    snapshot_dates = (
        array_intersect(candidate_dates, array(*map(at, requested_dates)))
        if requested_dates
        else candidate_dates
    )
    return _build_labelled_features(
        shop, first, last, explode(snapshot_dates), windows, overlapping=True
    )


def training_and_scoring_features(
    shop: Shop,
    snapshot: datetime | None,
    as_of: datetime,
    windows: TimeWindows = TIME_WINDOWS,
) -> tuple[DataFrame, DataFrame]:
    """Return labelled features at ``snapshot`` and unlabelled features at ``as_of``, both without imputation."""
    columns = [CUSTOMER, *FEATURES.names]
    dates = sorted({snapshot or as_of, as_of})
    snapshot_col = explode(array(*map(at, dates)))
    features = materialize(
        _build_labelled_features(
            shop, dates[0], dates[-1], snapshot_col, windows
        ).select(AS_OF, *columns, LABEL)
    )
    return (
        features.filter(col(AS_OF) == at(snapshot)).select(*columns, LABEL),
        features.filter(col(AS_OF) == at(as_of)).select(*columns),
    )


def order_grain_features(
    shop: Shop, snapshot: datetime | None, windows: TimeWindows = TIME_WINDOWS
) -> DataFrame:
    """Build labelled features with every order, item and payment counted once.

    Join fan-out in the transaction view repeats each payment per item and each item per payment, which
    inflates amounts and counts. These features avoid that, and ``avg_order_value`` is a mean over paid orders.
    """
    orders = _materialize_orders(
        filter_to_snapshot_windows(shop, snapshot, snapshot, windows)
    )
    parts = union_order_parts(
        shop, observation_window(orders, snapshot, windows)
    ).distinct()
    total_paid = (
        F.sum(to_cents("payment_value")).over(Window.partitionBy("order_id")) / 100
    )
    # Keep the amount on order rows only; payment rows are used only to find the most frequent payment type.
    parts = parts.withColumns(
        {AS_OF: at(snapshot), "payment_value": when(col(PART) == "order", total_paid)}
    )
    transactions = parts_to_transactions(parts, shop.products)
    features = build_customer_features(transactions, windows=windows)
    return with_label(features, prediction_window(orders, snapshot, windows)).select(
        CUSTOMER, *FEATURES.names, LABEL
    )


def _build_labelled_features(
    shop: Shop,
    first: datetime | None,
    last: datetime | None,
    snapshot: Column,
    windows: TimeWindows,
    overlapping: bool = False,
) -> DataFrame:
    """Build the features and churn label for each customer and snapshot.

    ``snapshot`` is a scalar or generator expression for the snapshots in [first, last] that a purchase
    may affect. Set ``overlapping`` if most purchases affect many snapshots.
    """
    orders = _materialize_orders(filter_to_snapshot_windows(shop, first, last, windows))
    purchased_at = col(PURCHASED_AT)
    observed_orders = orders.filter(purchased_at < at(last))
    transactions = weighted_transactions(shop, observed_orders)
    subsets = (
        _split_skewed_customers(transactions, observed_orders)
        if overlapping
        else [transactions]
    )
    features = union_by_name(
        build_customer_features(df.withColumn(AS_OF, snapshot), windows=windows)
        for df in subsets
    )
    label_orders = orders.withColumn(AS_OF, snapshot).filter(
        in_prediction_window(purchased_at, col(AS_OF), windows.prediction_days)
    )
    return with_label(features, label_orders, [CUSTOMER, AS_OF])


def _split_skewed_customers(
    transactions: DataFrame, orders: DataFrame
) -> list[DataFrame]:
    """Split transactions into those of non-skewed customers and those of the few with very high order counts.

    Non-skewed rows are repartitioned by customer here, so they are shuffled once rather than once per snapshot.
    Skewed rows are left for :func:`build_customer_features` to distribute across all tasks.
    """
    df = materialize(transactions.drop(PART, "copies", "price", "payment_sequential"))
    order_counts = orders.groupBy(CUSTOMER).count()
    skewed_keys = broadcast(
        materialize(
            order_counts.filter(col("count") > _MOST_ORDERS_IN_ONE_TASK).select(
                CUSTOMER
            )
        )
    )
    num_partitions = max(
        df.count() // _ROWS_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return [
        df.join(skewed_keys, CUSTOMER, "anti").repartition(num_partitions, CUSTOMER),
        df.join(skewed_keys, CUSTOMER, "semi"),
    ]


def _materialize_orders(shop: Shop) -> DataFrame:
    return materialize(
        orders_with_copy_counts(shop).filter(isnotnull(CUSTOMER)).drop("customer_id")
    )
