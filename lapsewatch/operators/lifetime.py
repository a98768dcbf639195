"""Lifetime features computed over a customer's full order history up to a snapshot.

The feature functions take ``history``, the output of :func:`order_history`, and return one row per customer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
)

from lapsewatch.config import CATEGORY, CUSTOMER, PURCHASED_AT, RFM_FEATURES
from lapsewatch.functions.numbers import to_cents, sum_cents_as_amount, coalesce_zero
from lapsewatch.functions.times import at, days, elapsed_days, whole_days
from lapsewatch.operators.frames import union_by_name
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.operators.labels import history_until
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.operators.transactions import (
    billed_cents,
    customer_order_rows,
    deduplicate_orders,
    item_rows,
    with_categories,
)
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import Shop

TRAILING_DAYS = (7, 30, 90)
# Payment types with a dedicated indicator column.
PAYMENT_TYPES = ("credit_card", "boleto", "debit_card", "voucher")


def order_history(shop: Shop, snapshot: datetime | None) -> DataFrame:
    """Return the deduplicated orders of known customers at or before the snapshot."""
    order_rows = history_until(customer_order_rows(shop), snapshot)
    return deduplicate_orders(
        order_rows.select(
            "order_id", CUSTOMER, PURCHASED_AT, "customer_city", "customer_state"
        )
    )


def lifetime_rfm(
    history: DataFrame, shop: Shop, snapshot: datetime | None
) -> DataFrame:
    """Compute recency (days since the last order), frequency (order count) and monetary value.

    Monetary value sums price and freight over all source rows, including duplicates.
    """
    order_totals = shop.items.groupBy("order_id").agg(
        F.sum(billed_cents()).alias("cents")
    )
    return (
        history.join(order_totals, "order_id", "left")
        .groupBy(CUSTOMER)
        .agg(
            whole_days(F.max(PURCHASED_AT), at(snapshot)).alias("recency"),
            count("*").alias("frequency"),
            sum_cents_as_amount(col("cents") * col("copies")).alias("monetary"),
        )
    )


def purchase_gaps(history: DataFrame) -> DataFrame:
    """Compute the mean days between consecutive orders. The gaps sum to the total span, so no sort is needed."""
    span_days = elapsed_days(F.min(PURCHASED_AT), F.max(PURCHASED_AT))
    return history.groupBy(CUSTOMER).agg(
        count("*").alias("n_orders"),
        try_divide(span_days, count("*") - 1).alias("avg_gap_days"),
    )


def purchase_velocity(
    history: DataFrame,
    snapshot: datetime | None,
    lookback_days: Sequence[int] = TRAILING_DAYS,
) -> DataFrame:
    """Compute order counts per lookback window, tenure (days since the first order) and orders per day of tenure."""
    tenure = whole_days(F.min(PURCHASED_AT), at(snapshot))
    return history.groupBy(CUSTOMER).agg(
        *(
            count_if(col(PURCHASED_AT) >= at(snapshot) - days(n)).alias(f"orders_{n}d")
            for n in lookback_days
        ),
        tenure.alias("days_since_first_purchase"),
        try_divide(count("*"), tenure).alias("orders_per_day"),
    )


def product_mix(history: DataFrame, shop: Shop) -> DataFrame:
    """Compute distinct category count, mean price, and item counts above and at or below the global median price."""
    items = item_rows(shop).drop("freight_value").distinct()
    purchases = with_categories(
        skew_aware_join(items, history.select("order_id", CUSTOMER), ["order_id"]),
        shop.products,
    )
    # Add a placeholder row per customer so that customers without items stay in the result.
    purchases = materialize(
        union_by_name(
            [
                purchases.select(CUSTOMER, CATEGORY, "price"),
                history.select(CUSTOMER).distinct(),
            ]
        )
    )
    median_row = exact_quantiles(
        purchases.select(col("price").alias("value")), [], [0.5]
    ).first()
    median = lit(median_row.quantiles[0] if median_row else None)
    n_expensive = count_if(col("price") > median)
    n_cheap = count_if(col("price") <= median)
    return purchases.groupBy(CUSTOMER).agg(
        count_distinct(CATEGORY).alias("n_categories"),
        (avg(to_cents("price")) / 100).alias("avg_price"),
        n_expensive.alias("expensive_items"),
        n_cheap.alias("cheap_items"),
        try_divide(n_expensive, n_cheap).alias("expensive_ratio"),
    )


def geo_diversity(history: DataFrame) -> DataFrame:
    """Count the distinct cities and states each customer ordered from. Duplicate order rows have no effect."""
    return history.groupBy(CUSTOMER).agg(
        count_distinct("customer_city").alias("n_cities"),
        count_distinct("customer_state").alias("n_states"),
    )


def payment_profile(
    history: DataFrame, shop: Shop, types: Sequence[str] = PAYMENT_TYPES
) -> DataFrame:
    """Compute a usage indicator per listed payment type, one for all other types, and the mean installment count."""
    payment_type = col("payment_type")
    indicators = {f"uses_{name}": payment_type == name for name in types} | {
        "uses_other": ~payment_type.isin(*types)
    }
    per_order = (
        shop.payments.select(
            "order_id", "payment_sequential", "payment_type", "payment_installments"
        )
        .distinct()
        .groupBy("order_id")
        .agg(
            *(bool_or(condition).alias(name) for name, condition in indicators.items()),
            F.sum("payment_installments").alias("installments"),
            count("payment_installments").alias("payments"),
        )
    )
    return (
        history.join(per_order, "order_id", "left")
        .groupBy(CUSTOMER)
        .agg(
            *(
                coalesce_zero(bool_or(name).cast("int")).alias(name)
                for name in indicators
            ),
            try_divide(F.sum("installments"), F.sum("payments")).alias(
                "avg_installments"
            ),
        )
    )


def with_interactions(
    features: DataFrame, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Add the product of each column pair as an interaction feature named ``a_x_b``."""
    return features.withColumns({f"{a}_x_{b}": col(a) * col(b) for a, b in pairs})


def engineered_features(shop: Shop, snapshot: datetime | None) -> DataFrame:
    """Join all lifetime features and add pairwise interactions of recency, frequency and monetary value."""
    history = materialize(order_history(shop, snapshot))
    feature_groups = [
        lifetime_rfm(history, shop, snapshot),
        purchase_gaps(history).drop("n_orders"),
        purchase_velocity(history, snapshot),
        product_mix(history, shop).drop("expensive_items", "cheap_items"),
        geo_diversity(history),
        payment_profile(history, shop),
    ]
    joined = reduce(lambda left, right: left.join(right, CUSTOMER), feature_groups)
    return with_interactions(joined, combinations(RFM_FEATURES.numerical, 2))
