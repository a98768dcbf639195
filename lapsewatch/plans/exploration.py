"""Jobs that profile the raw shop tables for exploratory data analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.config import CUSTOMER, FEATURES, PURCHASED_AT
from lapsewatch.operators import distributions, profiling, sales, snapshots
from lapsewatch.operators.distributions import (
    AMOUNT_COLUMNS,
    amount_values,
    measure_counts,
    order_count_values,
    span_values,
)
from lapsewatch.operators.transactions import with_customers
from lapsewatch.plans.inputs import load_shop_and_snapshot
from lapsewatch.sources.storage import (
    frees_scratch,
    materialize,
    new_scratch_path,
    store_tables,
)
from lapsewatch.sources.tables import Shop, read_shop, read_table

_SUMMARY_COLUMNS = (*AMOUNT_COLUMNS, "days_between")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the five shop tables."""
    return profiling.table_shapes(read_shop(spark, data_dir).by_name())


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the five shop tables that have missing values, least complete first."""
    return profiling.missing_profile(read_shop(spark, data_dir).by_name())


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, completeness and exact cardinality of every column of the joined transactions."""
    return profiling.transaction_overview(read_shop(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every string column, for tables too large to count exactly."""
    return profiling.approximate_cardinality(read_shop(spark, data_dir).by_name())


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range covered by the orders."""
    return sales.time_range(read_table(spark, data_dir, "shop_orders"))


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per calendar month."""
    return sales.monthly_orders(read_table(spark, data_dir, "shop_orders"))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's order rows across all of their accounts."""
    return sales.orders_per_customer(_order_rows(read_shop(spark, data_dir)))


def order_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of orders placed."""
    return sales.order_count_distribution(_order_rows(read_shop(spark, data_dir)))


def repeat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one-time and repeat customers."""
    return sales.repeat_share(_order_rows(read_shop(spark, data_dir)))


def repeat_customer_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between each repeat customer's first and last order."""
    return sales.repeat_customer_span(_order_rows(read_shop(spark, data_dir)))


def top_states(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` states by order count."""
    return sales.top_states(_order_rows(read_shop(spark, data_dir)), k)


def top_categories(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` product categories by items sold."""
    return sales.top_categories(read_shop(spark, data_dir), k)


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories with sales and the sold items without a category."""
    return sales.category_coverage(read_shop(spark, data_dir))


def payment_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment type's share of payments."""
    return sales.value_shares(
        read_table(spark, data_dir, "order_payments"), "payment_type", "n_payments"
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of payments, prices, freight and repeat customers' purchase spans."""
    shop = read_shop(spark, data_dir)
    return distributions.describe(
        measure_counts(amount_values(shop), span_values(_order_rows(shop))),
        _SUMMARY_COLUMNS,
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of payments, prices and freight in a single pass."""
    return distributions.approx_quartiles(amount_values(read_shop(spark, data_dir)))


def measure_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Build histograms of payments, prices, freight, orders per customer and repeat customers' purchase spans."""
    shop = read_shop(spark, data_dir)
    order_rows = _order_rows(shop)
    counts = measure_counts(
        amount_values(shop), span_values(order_rows), order_count_values(order_rows)
    )
    return distributions.histograms(counts, bins)


def auto_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of order item prices, choosing the bin count automatically from the data."""
    histogram = distributions.auto_histograms(
        distributions.ordered_price_counts(read_shop(spark, data_dir))
    )
    return histogram.drop("measure").withColumnRenamed("n", "n_prices")


def outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IQR fences of payments, prices and freight, and profile the outliers beyond them."""
    return distributions.outlier_profile(
        measure_counts(amount_values(read_shop(spark, data_dir))), AMOUNT_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations of the ten numerical customer features."""
    labelled_features = snapshots.training_table(
        *load_shop_and_snapshot(spark, data_dir)
    )
    return distributions.correlation_matrix(labelled_features, FEATURES.numerical)


@frees_scratch
def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the source table for every chart in the analysis, and return the summary metrics.

    The orders-to-accounts join and the value counts of all measures are computed once and reused across tables.
    """
    shop = read_shop(spark, data_dir)
    order_rows = materialize(_order_rows(shop))
    counts = measure_counts(
        amount_values(shop), span_values(order_rows), order_count_values(order_rows)
    )
    tables = {
        "headline_figures": sales.headline_figures(order_rows, shop),
        "describe_measures": distributions.describe(counts, _SUMMARY_COLUMNS),
        "measure_histograms": distributions.histograms(counts),
        "table_shapes": profiling.table_shapes(shop.by_name()),
        "missing_profile": profiling.missing_profile(shop.by_name()),
        "monthly_orders": sales.monthly_orders(shop.orders),
        "order_count_distribution": sales.order_count_distribution(order_rows),
        "top_states": sales.top_states(order_rows),
        "top_categories": sales.top_categories(shop),
        "payment_type_shares": payment_type_shares(spark, data_dir),
    }
    return store_tables(out_dir or new_scratch_path(spark, "exploration"), tables)[
        "headline_figures"
    ]


def _order_rows(shop: Shop) -> DataFrame:
    return with_customers(shop.orders, shop.accounts).select(
        CUSTOMER, "customer_state", PURCHASED_AT
    )
