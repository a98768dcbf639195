"""Sales metrics by customer, time, state and product category. Duplicate rows are counted.

``order_rows`` holds the shop's order rows with each account's customer ID and state, or null if unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, isnotnull, try_divide

from lapsewatch.config import CATEGORY, CUSTOMER, PURCHASED_AT
from lapsewatch.functions.times import truncate_to_month, whole_days
from lapsewatch.operators.frames import (
    aggregate,
    with_rank,
    union_by_name,
    top_k,
    with_share,
)
from lapsewatch.operators.transactions import with_categories
from lapsewatch.sources.tables import Shop


def count_values(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count the rows for each non-null value of a column."""
    return df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias(count_col))


def value_shares(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Return :func:`count_values` with each value's share of the non-null rows."""
    return with_share(count_values(df, column, count_col), count_col)


def time_range(orders: DataFrame) -> DataFrame:
    """Return a single row with the order row count, first and last purchase times, and whole days between them."""
    return orders.agg(*_order_span_aggregates("span_days"))


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Count order rows per calendar month. Months without orders are omitted."""
    return count_values(
        orders.select(truncate_to_month(PURCHASED_AT).alias("month")),
        "month",
        "n_orders",
    )


def orders_per_customer(order_rows: DataFrame) -> DataFrame:
    return count_values(order_rows, CUSTOMER, "n_orders")


def order_count_distribution(order_rows: DataFrame) -> DataFrame:
    """Count customers per order count, ranked by ascending order count. N orders yield at most sqrt(2N) rows."""
    return with_rank(
        value_shares(orders_per_customer(order_rows), "n_orders", "n_customers"),
        "n_orders",
    )


def repeat_share(order_rows: DataFrame) -> DataFrame:
    """Return a single row with total customers and the counts and percentages of one-time and repeat customers."""
    return aggregate(
        orders_per_customer(order_rows),
        [],
        n_customers="count(*)",
        one_order_customers="count_if(n_orders = 1)",
        repeat_customers="count_if(n_orders > 1)",
        one_order_pct="try_divide(100 * count_if(n_orders = 1), count(*))",
        repeat_pct="try_divide(100 * count_if(n_orders > 1), count(*))",
    )


def repeat_customer_span(order_rows: DataFrame) -> DataFrame:
    """Return each repeat customer's first and last order times and the whole days between them.

    Order rows without a purchase time are ignored.
    """
    valid_orders = order_rows.filter(isnotnull(CUSTOMER) & isnotnull(PURCHASED_AT))
    return (
        valid_orders.groupBy(CUSTOMER)
        .agg(*_order_span_aggregates("days_between"))
        .filter("n_orders > 1")
    )


def top_states(order_rows: DataFrame, k: int = 10) -> DataFrame:
    return top_k(
        count_values(order_rows, "customer_state", "n_orders"),
        k,
        desc("n_orders"),
        "customer_state",
    )


def items_by_category(shop: Shop) -> DataFrame:
    """Count item rows per category, including null. Pre-aggregating by product avoids join skew from best-sellers."""
    product_counts = aggregate(shop.items, ["product_id"], n_items="count(*)")
    return aggregate(
        with_categories(product_counts, shop.products),
        [CATEGORY],
        n_items="sum(n_items)",
    )


def top_categories(shop: Shop, k: int = 15) -> DataFrame:
    return top_k(
        items_by_category(shop).filter(isnotnull(CATEGORY)),
        k,
        desc("n_items"),
        CATEGORY,
    )


def category_coverage(shop: Shop) -> DataFrame:
    """Return a single row with item and distinct category counts, and the count and percentage of uncategorized items."""
    return aggregate(
        items_by_category(shop),
        [],
        n_items="coalesce(sum(n_items), 0)",
        n_categories=f"count({CATEGORY})",
        items_without_category=f"coalesce(sum(n_items) FILTER (WHERE {CATEGORY} IS NULL), 0)",
    ).withColumn(
        "without_category_pct",
        expr("try_divide(100 * items_without_category, n_items)"),
    )


def headline_figures(order_rows: DataFrame, shop: Shop) -> DataFrame:
    """Return a single row of summary metrics for orders, customers and items."""
    state_count = aggregate(order_rows, [], n_states="count(DISTINCT customer_state)")
    metrics = union_by_name(
        [
            time_range(shop.orders),
            repeat_share(order_rows),
            state_count,
            category_coverage(shop),
        ]
    )
    return aggregate(
        metrics, [], **{name: f"max({name})" for name in metrics.columns}
    ).select(
        "n_orders",
        "first_order",
        "last_order",
        "span_days",
        "n_customers",
        "n_states",
        try_divide("n_orders", "n_customers").alias("orders_per_customer"),
        "one_order_customers",
        "repeat_customers",
        "one_order_pct",
        "repeat_pct",
        "n_items",
        "n_categories",
        "items_without_category",
        "without_category_pct",
    )


def _order_span_aggregates(days_col: str) -> list[Column]:
    first_order = F.min(PURCHASED_AT)
    last_order = F.max(PURCHASED_AT)
    return [
        count("*").alias("n_orders"),
        first_order.alias("first_order"),
        last_order.alias("last_order"),
        whole_days(first_order, last_order).alias(days_col),
    ]
