"""Select customers and retrieve their complete transaction histories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from lapsewatch.config import CUSTOMER, PURCHASED_AT, SEED
from lapsewatch.functions.times import at
from lapsewatch.operators.frames import aggregate
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.operators.transactions import (
    orders_with_copy_counts,
    customer_order_rows,
    transaction_view,
)
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import Shop


def get_histories_for_customers(shop: Shop, customers: DataFrame) -> DataFrame:
    """Return the transactions of any number of customers. Duplicates in ``customers`` are ignored."""
    accounts = skew_aware_join(
        shop.accounts, customers.select(CUSTOMER).distinct(), [CUSTOMER], "left_semi"
    )
    return transaction_view(_restrict_to_accounts(shop, accounts))


def get_histories_by_ids(shop: Shop, customer_ids: Sequence[str]) -> DataFrame:
    """Return the transactions for a short list of customer IDs.

    Items and payments are first filtered to these customers' orders. As long as Spark considers
    those orders small enough to broadcast, neither large table is shuffled.
    """
    filtered_shop = _restrict_to_accounts(
        shop, shop.accounts.filter(col(CUSTOMER).isin(list(customer_ids)))
    )
    items, payments = (
        skew_aware_join(df, filtered_shop.orders, ["order_id"], "left_semi")
        for df in (shop.items, shop.payments)
    )
    return transaction_view(replace(filtered_shop, items=items, payments=payments))


def sample_customers(shop: Shop, sample_size: int = 5, seed: int = SEED) -> list[str]:
    """Return the distinct customers of ``sample_size`` random transaction rows, which favours heavy buyers."""
    orders = orders_with_copy_counts(shop)
    for name, df in (("items", shop.items), ("payments", shop.payments)):
        orders = orders.join(
            aggregate(df, ["order_id"], **{name: "count(*)"}), "order_id", "left"
        )
    row_counts = aggregate(
        orders,
        [CUSTOMER],
        n_rows="sum(copies * greatest(items, 1) * greatest(payments, 1))",
    )
    return sorted(
        {
            row[CUSTOMER]
            for row in sample_without_replacement(
                row_counts, sample_size, seed
            ).collect()
        }
        - {None}
    )


def sample_without_replacement(
    row_counts: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample rows uniformly without replacement from per-customer ``n_rows`` and return each row's customer.

    If each row has an exponential arrival time, the first ``sample_size`` arrivals are a uniform sample.
    After k of a customer's w rows have arrived, the next inter-arrival time is exponential with rate
    w - k, so only the row counts are needed. These times are derived from hashes of the customer and
    the seed, which makes the sample independent of the input's order and partitioning.
    """

    def add_interarrival_time(elapsed: Column, arrival_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), CUSTOMER, arrival_index), 11) + 1
        ) / 2.0**53
        return elapsed - log(uniform) / (col("n_rows") - arrival_index)

    arrivals = row_counts.withColumn(
        "ring", explode(sequence(lit(0), least("n_rows", lit(sample_size)) - 1))
    )
    arrival_time = F.aggregate(
        sequence(lit(0), "ring"), lit(0.0), add_interarrival_time
    )
    return (
        arrivals.select(CUSTOMER, arrival_time.alias("time"))
        .orderBy("time", CUSTOMER)
        .limit(sample_size)
        .select(CUSTOMER)
    )


def get_most_dormant_history(shop: Shop) -> DataFrame:
    """Return the transactions, with ``last_purchase``, of the customer whose last purchase is oldest."""
    most_dormant = (
        customer_order_rows(shop.with_orders(isnotnull(PURCHASED_AT)))
        .groupBy(CUSTOMER)
        .agg(F.max(PURCHASED_AT).alias("last_purchase"))
        .orderBy("last_purchase", CUSTOMER)
        .first()
    )
    history = get_histories_by_ids(
        shop, [most_dormant[CUSTOMER]] if most_dormant else []
    )
    return history.withColumn(
        "last_purchase", at(most_dormant and most_dormant.last_purchase)
    )


def _restrict_to_accounts(shop: Shop, accounts: DataFrame) -> Shop:
    accounts = materialize(accounts)
    orders = shop.orders.select("order_id", "customer_id", PURCHASED_AT).join(
        accounts, "customer_id", "left_semi"
    )
    return replace(shop, accounts=accounts, orders=materialize(orders))
