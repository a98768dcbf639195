"""Readers for the Parquet input tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from lapsewatch.sources.schemas import TABLE_SCHEMAS

SHOP_TABLES = (
    "shop_orders",
    "shop_customers",
    "order_items",
    "products",
    "order_payments",
)


@dataclass(frozen=True)
class Shop:
    """The five shop tables. ``accounts`` maps each checkout account to a unique customer."""

    orders: DataFrame
    accounts: DataFrame
    items: DataFrame
    products: DataFrame
    payments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by their stored table names."""
        return dict(
            zip(
                SHOP_TABLES,
                (self.orders, self.accounts, self.items, self.products, self.payments),
            )
        )

    def with_orders(self, condition: Column) -> Shop:
        """Return a copy with ``orders`` filtered by the condition."""
        return replace(self, orders=self.orders.filter(condition))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    return Shop(*(read_table(spark, data_dir, name) for name in SHOP_TABLES))
