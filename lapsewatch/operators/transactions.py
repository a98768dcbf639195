"""The shop's denormalized transaction view, and a compact weighted equivalent used for aggregations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, isnull, lit, when

from lapsewatch.config import CATEGORY, CUSTOMER, PURCHASED_AT
from lapsewatch.functions.numbers import to_cents, finite_sql
from lapsewatch.operators.frames import aggregate, union_by_name
from lapsewatch.sources.schemas import TRANSACTION_SCHEMA
from lapsewatch.sources.tables import Shop

WEIGHT = "weight"
PART = "part"

# Transaction columns, grouped by the order part they describe.
PART_COLUMNS = {
    "order": ("order_id", PURCHASED_AT, "customer_id", CUSTOMER, "customer_state"),
    "item": ("product_id", CATEGORY, "order_item_id", "price", "freight_value"),
    "payment": ("payment_type", "payment_value"),
}
_ACCOUNT_COLUMNS = ("customer_id", CUSTOMER, "customer_state", "customer_city")


def get_purchase_time_range(
    orders: DataFrame,
) -> tuple[datetime | None, datetime | None]:
    """Return the earliest and latest purchase timestamps, which can be used as literals to prune later scans."""
    earliest, latest = orders.agg(F.min(PURCHASED_AT), F.max(PURCHASED_AT)).first()
    return earliest, latest


def with_customers(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the unique customer ID, state and city of each row's account, or nulls if there is no match."""
    return orders.join(accounts.select(*_ACCOUNT_COLUMNS), "customer_id", "left")


def with_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the category of each row's product, or null if there is no match."""
    return items.join(products.select("product_id", CATEGORY), "product_id", "left")


def customer_order_rows(shop: Shop) -> DataFrame:
    """Return the order rows that belong to a known customer, including duplicates."""
    return with_customers(shop.orders, shop.accounts).filter(isnotnull(CUSTOMER))


def deduplicate_orders(order_rows: DataFrame) -> DataFrame:
    """Return one row per order, with its number of occurrences in the export as ``copies``."""
    return aggregate(order_rows, order_rows.columns, copies="count(*)")


def item_rows(shop: Shop) -> DataFrame:
    """Select the items' transaction columns, replacing NaN and infinite amounts with null."""
    amounts = (f"{finite_sql(name)} AS {name}" for name in ("price", "freight_value"))
    return shop.items.selectExpr("order_id", "order_item_id", "product_id", *amounts)


def payment_rows(shop: Shop) -> DataFrame:
    """Select the payments' transaction columns, replacing NaN and infinite amounts with null."""
    amount = f"{finite_sql('payment_value')} AS payment_value"
    return shop.payments.selectExpr(
        "order_id", "payment_sequential", "payment_type", amount
    )


def billed_cents() -> Column:
    """Return an item's price plus freight in cents, or null if either is missing."""
    return to_cents("price") + to_cents("freight_value")


def transaction_view(shop: Shop) -> DataFrame:
    """Join orders, items and payments, producing one row per combination within each order.

    Orders without items or payments are kept, with nulls in those columns. Each order has few lines, so both
    joins share the ``order_id`` partitioning. Adaptive query execution handles skewed account and product keys.
    """
    items = with_categories(item_rows(shop), shop.products)
    order_payments = with_customers(shop.orders, shop.accounts).join(
        payment_rows(shop), "order_id", "left"
    )
    return order_payments.join(items, "order_id", "left").select(
        *TRANSACTION_SCHEMA.names
    )


def orders_with_copy_counts(shop: Shop) -> DataFrame:
    """Return one row per order, with its transaction columns and its ``copies`` count."""
    orders = deduplicate_orders(
        shop.orders.select("order_id", PURCHASED_AT, "customer_id")
    )
    return with_customers(orders, shop.accounts).select(
        *PART_COLUMNS["order"], "copies"
    )


def union_order_parts(shop: Shop, orders: DataFrame) -> DataFrame:
    """Union the given :func:`orders_with_copy_counts` rows with their item and payment rows.

    Each row is tagged with its ``part`` and includes the order's columns. Items and payments are scanned
    and joined once. ``orders`` is read twice and should be materialized.
    """
    parts = {
        "order": orders.select("order_id"),
        "item": item_rows(shop),
        "payment": payment_rows(shop),
    }
    return union_by_name(
        df.withColumn(PART, lit(part)) for part, df in parts.items()
    ).join(orders, "order_id")


def weighted_transactions(shop: Shop, orders: DataFrame) -> DataFrame:
    """Build a weighted transaction view of the given :func:`orders_with_copy_counts` rows, avoiding join fan-out.

    With c copies, i item rows and p payment rows, an order appears c * i * p times in the full view, each item
    row c * p times and each payment row c * i times; i or p is 1 if the order has no items or no payments.
    Here each appears once with that ``weight``, so the size is items plus payments, not their product.
    """

    def get_fanout_factor(part: str) -> Column:
        row_count = count_if(col(PART) == part).over(Window.partitionBy("order_id"))
        return when(col(PART) == part, 1).otherwise(greatest(row_count, lit(1)))

    weight = col("copies") * get_fanout_factor("item") * get_fanout_factor("payment")
    return parts_to_transactions(
        union_order_parts(shop, orders).withColumn(WEIGHT, weight), shop.products
    )


def parts_to_transactions(parts: DataFrame, products: DataFrame) -> DataFrame:
    """Add categories to :func:`union_order_parts` rows, keeping the order ID and customer state on order rows only."""
    # Salt the join key so that rows with a null product_id do not all land in one partition.
    salt = when(isnull("product_id"), F.hash("order_id")).otherwise(0)
    categories = products.select(
        "product_id", CATEGORY, when(isnotnull("product_id"), 0).alias("_scatter")
    )
    joined = (
        parts.withColumn("_scatter", salt)
        .join(categories, ["_scatter", "product_id"], "left")
        .drop("_scatter")
    )
    is_order_row = col(PART) == "order"
    return joined.withColumns(
        {name: when(is_order_row, col(name)) for name in ("order_id", "customer_state")}
    )
