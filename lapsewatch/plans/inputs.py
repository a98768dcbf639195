"""Loaders for shared job inputs: the training snapshot and the labelled customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.config import CUSTOMER, FEATURES, LABEL, TIME_WINDOWS, TimeWindows
from lapsewatch.operators.labels import get_training_snapshot
from lapsewatch.operators.snapshots import training_table
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import Shop, read_shop


def load_shop_and_snapshot(
    spark: SparkSession, data_dir: str, windows: TimeWindows = TIME_WINDOWS
) -> tuple[Shop, datetime | None]:
    shop = read_shop(spark, data_dir)
    return shop, get_training_snapshot(shop.orders, windows)


def load_labelled_customers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given training table columns for reuse (default: customer ID, features and label)."""
    training_df = training_table(*load_shop_and_snapshot(spark, data_dir))
    return materialize(
        training_df.select(*(columns or (CUSTOMER, *FEATURES.names, LABEL)))
    )
