"""The 13 customer features. Training, batch scoring, uploads and requests all share this code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from lapsewatch.config import (
    AS_OF,
    CATEGORY,
    CUSTOMER,
    PURCHASED_AT,
    UNKNOWN,
    TIME_WINDOWS,
    TimeWindows,
)
from lapsewatch.functions.numbers import to_cents_sql, finite_sql
from lapsewatch.functions.times import in_observation_window
from lapsewatch.operators.frames import aggregate
from lapsewatch.operators.transactions import WEIGHT

# Features that are null when their denominator is zero.
NULLABLE_FEATURES = ("avg_order_value", "avg_freight_value", "order_velocity_per_month")

# Columns used for distinct counts and modes, keyed by the short aliases used in the shuffle.
_FACETS = {
    "order": "order_id",
    "state": "customer_state",
    "product": "product_id",
    "category": CATEGORY,
    "payment": "payment_type",
}


def build_customer_features(
    transactions: DataFrame, by: Sequence[str] = (), windows: TimeWindows = TIME_WINDOWS
) -> DataFrame:
    """Build one feature row per customer with a transaction in the observation window before ``as_of``.

    ``by`` lists additional grouping keys, such as a request id. Rows are weighted by the ``weight``
    column if it exists. Days are whole 24-hour periods. Nothing is imputed, and
    ``avg_review_score`` is 0 because the source tables contain no reviews.

    Distinct counts and modes use a two-stage aggregation, first per value and then per customer.
    No sets or lists are collected, so even the largest customer's rows are distributed across tasks.
    """
    keys = [*by, CUSTOMER, AS_OF]
    in_window = in_observation_window(
        col(PURCHASED_AT), col(AS_OF), windows.observation_days
    )
    return _aggregate_by_customer(
        _aggregate_by_facet_value(
            transactions.filter(isnotnull(CUSTOMER) & in_window), keys
        ),
        keys,
    ).selectExpr(
        *keys,
        f"bigint(extract(DAY FROM {AS_OF} - last_purchase)) AS recency",
        "frequency",
        "coalesce(paid_cents, 0) / 100 AS monetary",
        "try_divide(paid_cents, 100D * paid_rows) AS avg_order_value",
        "coalesce(item_rows, 0) AS total_items_purchased",
        "num_unique_products",
        "try_divide(freight_cents, 100D * freight_rows) AS avg_freight_value",
        f"bigint(extract(DAY FROM {AS_OF} - first_purchase)) AS time_since_first_purchase_days",
        "try_divide(frequency, time_since_first_purchase_days / 30) AS order_velocity_per_month",
        "0D AS avg_review_score",
        "customer_state",
        "most_frequent_product_category",
        "payment_type_mode",
        "last_purchase",
        "first_purchase",
    )


def _aggregate_by_facet_value(transactions: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate each customer's rows by facet and value.

    Item measures are later read from the product facet and payment measures from the payment
    facet, so those two facets keep null values that have a non-null measure.
    """
    weight = WEIGHT if WEIGHT in transactions.columns else "1"
    measures = {
        "n_rows": weight,
        "item_rows": f"if(order_item_id IS NULL, NULL, {weight})",
        "freight_rows": f"if({finite_sql('freight_value')} IS NULL, NULL, {weight})",
        "freight_cents": f"{to_cents_sql('freight_value')} * {weight}",
        "paid_rows": f"if({finite_sql('payment_value')} IS NULL, NULL, {weight})",
        "paid_cents": f"{to_cents_sql('payment_value')} * {weight}",
    }
    column_exprs = measures | {
        facet: f"string({column})" for facet, column in _FACETS.items()
    }
    # Unlike unpivot, stack preserves partitioning, so input already partitioned by customer needs no shuffle.
    stack_args = ", ".join(f"'{facet}', `{facet}`" for facet in _FACETS)
    facet_values = (
        transactions.selectExpr(
            *keys,
            PURCHASED_AT,
            *(f"{sql} AS `{name}`" for name, sql in column_exprs.items()),
        )
        .selectExpr(
            *keys,
            PURCHASED_AT,
            *measures,
            f"stack({len(_FACETS)}, {stack_args}) AS (facet, value)",
        )
        .filter(
            "value IS NOT NULL"
            " OR facet = 'product' AND coalesce(item_rows, freight_rows) IS NOT NULL"
            " OR facet = 'payment' AND paid_rows IS NOT NULL"
        )
    )
    return aggregate(
        facet_values,
        [*keys, "facet", "value"],
        first_purchase=f"min({PURCHASED_AT})",
        last_purchase=f"max({PURCHASED_AT})",
        **{name: f"sum({name})" for name in measures},
    )


def _aggregate_by_customer(facet_stats: DataFrame, keys: list[str]) -> DataFrame:
    def mode_sql(facet: str) -> str:
        """Return SQL for the facet's most frequent value, breaking ties by the smallest value."""
        most_frequent = f"min(struct(-n_rows, value)) FILTER (WHERE facet = '{facet}' AND value IS NOT NULL)"
        return f"coalesce(({most_frequent}).value, '{UNKNOWN}')"

    return aggregate(
        facet_stats,
        keys,
        first_purchase="min(first_purchase)",
        last_purchase="max(last_purchase)",
        frequency="count(value) FILTER (WHERE facet = 'order')",
        num_unique_products="count(value) FILTER (WHERE facet = 'product')",
        item_rows="sum(item_rows) FILTER (WHERE facet = 'product')",
        freight_rows="sum(freight_rows) FILTER (WHERE facet = 'product')",
        freight_cents="sum(freight_cents) FILTER (WHERE facet = 'product')",
        paid_rows="sum(paid_rows) FILTER (WHERE facet = 'payment')",
        paid_cents="sum(paid_cents) FILTER (WHERE facet = 'payment')",
        customer_state=mode_sql("state"),
        most_frequent_product_category=mode_sql("category"),
        payment_type_mode=mode_sql("payment"),
    )
