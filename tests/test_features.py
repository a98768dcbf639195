"""Test features and labels against manually calculated values."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from lapsewatch.config import (
    CUSTOMER,
    FEATURES,
    PURCHASED_AT,
    SCORING_DATE,
    TimeWindows,
)
from lapsewatch.functions.times import at
from lapsewatch.operators.features import build_customer_features
from lapsewatch.operators.snapshots import scoring_features
from lapsewatch.operators.transactions import transaction_view
from lapsewatch.plans import features
from lapsewatch.sources.csv_files import read_csv
from lapsewatch.sources.tables import Shop, read_shop
from tests import made_up
from tests.compare import assert_same_rows

SNAPSHOT = datetime(2020, 7, 1, 12)
WINDOW_START = SNAPSHOT - timedelta(days=180)


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory) -> str:
    purchases = [
        ("basket", datetime(2020, 6, 1, 12)),
        ("basket", SNAPSHOT + timedelta(days=90)),
        ("at_start", WINDOW_START),
        ("last_night", datetime(2020, 6, 30, 23)),
        ("last_night", SNAPSHOT),
        ("too_early", WINDOW_START - timedelta(seconds=1)),
        ("too_late", SNAPSHOT),
        (None, datetime(2020, 5, 1)),
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("edges"),
        shop_customers=[
            {"customer_id": f"a{i}", CUSTOMER: customer, "customer_state": "AA"}
            for i, (customer, _) in enumerate(purchases)
        ],
        shop_orders=[
            {"order_id": f"o{i}", "customer_id": f"a{i}", PURCHASED_AT: ts}
            for i, (_, ts) in enumerate(purchases)
        ],
        order_items=[
            {
                "order_id": "o0",
                "order_item_id": 1,
                "product_id": "toys",
                "price": 9.0,
                "freight_value": 1.0,
            },
            {
                "order_id": "o0",
                "order_item_id": 2,
                "product_id": "books",
                "price": 21.0,
                "freight_value": 3.0,
            },
        ],
        products=[
            {"product_id": name, "product_category_name": name}
            for name in ("toys", "books")
        ],
        order_payments=[
            {
                "order_id": "o0",
                "payment_sequential": 1,
                "payment_type": "voucher",
                "payment_value": 10.0,
            },
            {
                "order_id": "o0",
                "payment_sequential": 2,
                "payment_type": "card",
                "payment_value": 24.0,
            },
        ],
    )


def test_training_table_respects_window_boundaries_and_exports_csv(
    spark, edge_dir, tmp_path
):
    training_df = features.training_table(spark, edge_dir, str(tmp_path))
    assert_same_rows(
        training_df.select(CUSTOMER, *FEATURES.names, "is_churn"),
        [
            (
                "basket",
                30,
                1,
                68.0,
                17.0,
                4,
                2,
                2.0,
                30,
                1.0,
                0.0,
                "AA",
                "books",
                "card",
                0,
            ),
            (
                "at_start",
                180,
                1,
                0.0,
                None,
                0,
                0,
                None,
                180,
                1 / 6,
                0.0,
                "AA",
                "unknown",
                "unknown",
                1,
            ),
            (
                "last_night",
                0,
                1,
                0.0,
                None,
                0,
                0,
                None,
                0,
                None,
                0.0,
                "AA",
                "unknown",
                "unknown",
                0,
            ),
        ],
    )
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/features.csv", training_df.schema), training_df
    )


def test_time_windows_are_configurable_and_validated(spark, edge_dir):
    windows = TimeWindows(
        snapshot_offset_days=91, observation_days=40, prediction_days=30
    )
    training_df = features.training_table(spark, edge_dir, windows=windows)
    assert_same_rows(
        training_df.select(CUSTOMER, "recency", "is_churn"), [("basket", 29, 1)]
    )
    with pytest.raises(ValueError, match="windows"):
        TimeWindows(observation_days=0)


def test_order_grain_does_not_double_count_payments_or_items(spark, edge_dir):
    row = (
        features.order_grain_features(spark, edge_dir)
        .filter(col(CUSTOMER) == "basket")
        .first()
    )
    assert (row.monetary, row.avg_order_value, row.total_items_purchased) == (
        34.0,
        34.0,
        2,
    )


def test_lifetime_rfm_includes_purchase_at_snapshot_time(spark, edge_dir):
    assert_same_rows(
        features.lifetime_rfm(spark, edge_dir),
        [
            ("basket", 30, 1, 34.0),
            ("at_start", 180, 1, 0.0),
            ("last_night", 0, 2, 0.0),
            ("too_early", 180, 1, 0.0),
            ("too_late", 0, 1, 0.0),
        ],
    )


def test_features_are_independent_of_code_path_partitioning_and_future_orders(
    spark, large_spark, messy_dir
):
    shop = read_shop(spark, messy_dir)
    expected = sorted(scoring_features(shop, SCORING_DATE).collect())

    view_features_df = build_customer_features(
        transaction_view(shop).withColumn("as_of", at(SCORING_DATE))
    )
    assert (
        sorted(view_features_df.select(CUSTOMER, *FEATURES.names).collect()) == expected
    )

    repartitioned_shop = Shop(
        *(
            df.repartition(5)
            for df in read_shop(large_spark, messy_dir).by_name().values()
        )
    )
    historical_shop = repartitioned_shop.with_orders(
        col(PURCHASED_AT) < at(SCORING_DATE)
    )
    assert sorted(scoring_features(historical_shop, SCORING_DATE).collect()) == expected


def test_features_avoid_item_payment_join_fanout_for_large_order(spark, edge_dir):
    n_rows = 100_000
    shop = read_shop(spark, edge_dir)
    lines_df = spark.range(n_rows).selectExpr("'o0' AS order_id", "int(id) AS place")
    items_df = lines_df.selectExpr(
        "order_id",
        "place AS order_item_id",
        "string(place) AS product_id",
        "1D AS price",
        "2D AS freight_value",
    )
    payments_df = lines_df.selectExpr(
        "order_id",
        "place AS payment_sequential",
        "'card' payment_type",
        "0.1D payment_value",
    )
    features_df = scoring_features(
        replace(shop, items=items_df, payments=payments_df), SNAPSHOT
    )
    row = features_df.filter(col(CUSTOMER) == "basket").first()
    assert (row.total_items_purchased, row.num_unique_products) == (
        n_rows * n_rows,
        n_rows,
    )
    assert (row.monetary, row.avg_order_value) == (n_rows * n_rows / 10, 0.1)


def test_backfill_overwrites_only_requested_snapshot_partition(
    spark, messy_dir, tmp_path
):
    original_rows = features.monthly_snapshot_backfill(
        spark, messy_dir, str(tmp_path)
    ).collect()
    files = set(tmp_path.glob("snapshots/*/*.parquet"))
    rebuilt_df = features.monthly_snapshot_backfill(
        spark, messy_dir, str(tmp_path), [date(2025, 4, 1)]
    )
    assert_same_rows(rebuilt_df, original_rows)
    assert len({file.parent for file in files}) > 1
    assert {file.parent.name for file in files if not file.exists()} == {
        "snapshot_date=2025-04-01"
    }
