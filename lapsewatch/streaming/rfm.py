"""Lifetime recency, frequency and monetary (RFM) values, updated by incremental loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from lapsewatch.config import CUSTOMER, PURCHASED_AT
from lapsewatch.functions.numbers import coalesce_zero
from lapsewatch.functions.times import at, whole_days
from lapsewatch.operators.frames import aggregate
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.operators.transactions import (
    billed_cents,
    get_purchase_time_range,
    with_customers,
)
from lapsewatch.sources.batch_tables import AppendTable, KeyedTable
from lapsewatch.sources.storage import exists, read_json, write_document
from lapsewatch.sources.tables import Shop

_LEDGER_SCHEMA = f"order_id string, {CUSTOMER} string, {PURCHASED_AT} timestamp_ntz"
_TOTALS_SCHEMA = f"{CUSTOMER} string, first_purchase timestamp_ntz, last_purchase timestamp_ntz, frequency long, cents double"


class RfmTable:
    """A persistent table of per-customer totals, with a ledger of processed orders for deduplication.

    Orders without a customer are aggregated under a null key, because one of them may be the latest
    purchase, which is the reference time for recency.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._mark = f"{path}/loaded_through.json"
        self._ledger = AppendTable(
            spark, f"{path}/counted_orders", StructType.fromDDL(_LEDGER_SCHEMA)
        )
        self._totals = KeyedTable(
            spark, f"{path}/totals", StructType.fromDDL(_TOTALS_SCHEMA), [CUSTOMER]
        )

    def apply(self, shop: Shop, load_id: int) -> None:
        """Merge ``shop.orders`` into the totals under ``load_id``. Load IDs must be strictly increasing.

        Completed loads are skipped, and orders from earlier loads are not counted again. If the
        previous load was interrupted after committing its orders to the ledger, it is completed first.
        """
        if load_id < self._next_load():
            return
        prior_load_ids = [
            batch_id for batch_id in self._ledger.batches() if batch_id < load_id
        ]
        if prior_load_ids and prior_load_ids[-1] >= self._next_load():
            self._merge(shop, prior_load_ids[-1])
        self._ledger.write(
            self._uncounted(shop, prior_load_ids).sortWithinPartitions(PURCHASED_AT),
            load_id,
        )
        self._merge(shop, load_id)

    def catch_up(self, shop: Shop, num_loads: int = 1) -> None:
        """Apply the orders exported since the last completed load, split into equal ``loaded_at`` intervals.

        A high-water mark is saved after each load. The next run resumes from it inclusively, because more
        orders may have arrived with the same timestamp. The ledger filters out those already processed.
        """
        loaded_at, high_water_mark = col("loaded_at"), datetime.min
        if exists(self._spark, self._mark):
            high_water_mark = datetime.fromisoformat(read_json(self._spark, self._mark))
        pending = shop.with_orders(loaded_at >= at(high_water_mark))
        first, last = (
            ts or high_water_mark
            for ts in pending.orders.agg(F.min(loaded_at), F.max(loaded_at)).first()
        )
        boundaries = [
            first + (last - first) * index // num_loads
            for index in range(num_loads + 1)
        ]
        for start, end in dict.fromkeys(zip(boundaries, boundaries[1:])):
            self.apply(
                shop.with_orders(loaded_at.between(at(start), at(end))),
                max(self._ledger.batches(), default=0) + 1,
            )
            write_document(self._spark, self._mark, end)

    def read(self) -> DataFrame:
        """Return one row per customer. Recency is computed on read, so a load rewrites only affected customers."""
        totals = self._totals.read()
        latest_purchase = totals.agg(F.max("last_purchase")).scalar()
        return totals.filter(isnotnull(CUSTOMER)).select(
            CUSTOMER,
            "first_purchase",
            "last_purchase",
            whole_days(col("last_purchase"), latest_purchase).alias("recency"),
            "frequency",
            (coalesce_zero("cents") / 100).alias("monetary"),
        )

    def _next_load(self) -> int:
        return max(self._totals.batches(), default=-1) + 1

    def _merge(self, shop: Shop, load_id: int) -> None:
        """Merge the ledger's orders for ``load_id`` into the customer totals."""
        orders = self._ledger.read_batches([load_id])
        order_amounts = (
            skew_aware_join(shop.items, orders, ["order_id"], "left_semi")
            .select("order_id", "order_item_id", billed_cents().alias("cents"))
            .distinct()
            .groupBy("order_id")
            .agg(F.sum("cents").alias("cents"))
        )
        increments = orders.join(order_amounts, "order_id", "left").select(
            CUSTOMER,
            col(PURCHASED_AT).alias("first_purchase"),
            col(PURCHASED_AT).alias("last_purchase"),
            lit(1).cast("long").alias("frequency"),
            "cents",
        )
        updated_totals = aggregate(
            increments.unionByName(self._totals.read_matching(orders.select(CUSTOMER))),
            [CUSTOMER],
            first_purchase="min(first_purchase)",
            last_purchase="max(last_purchase)",
            frequency="sum(frequency)",
            cents="sum(cents)",
        )
        self._totals.write(updated_totals, load_id)

    def _uncounted(self, shop: Shop, prior_load_ids: list[int]) -> DataFrame:
        orders = (
            shop.orders.filter(isnotnull(PURCHASED_AT))
            .select("order_id", "customer_id", PURCHASED_AT)
            .distinct()
        )
        if prior_load_ids:
            # Duplicate orders share a purchase timestamp, so scan the ledger only within this load's time range.
            earliest, latest = get_purchase_time_range(shop.orders)
            processed = self._ledger.read_batches(prior_load_ids).filter(
                col(PURCHASED_AT).between(at(earliest), at(latest))
            )
            orders = orders.join(processed, "order_id", "left_anti")
        return with_customers(orders, shop.accounts).select(
            "order_id", CUSTOMER, PURCHASED_AT
        )
