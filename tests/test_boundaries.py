"""Boundary tests that check jobs against hand-computed results on a tiny synthetic dataset."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from lapsewatch.config import CUSTOMER
from lapsewatch.operators.evaluation import find_best_threshold, cumulative_score_counts
from lapsewatch.operators.frames import small_table
from lapsewatch.operators.monitoring import weekly_quality_alerts
from lapsewatch.plans import evaluation, exploration, features, monitoring
from lapsewatch.plans.sql import load_statement
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import SNAPSHOT

DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
MONDAY = datetime(2025, 3, 3)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


# At the snapshot, customers a, b and c have recency 100, 60 and 20 and monetary 10, 30 and 50. Only b orders again.
SHOP_ROWS = {
    "shop_customers": make_records(
        f"customer_id {CUSTOMER} customer_state",
        *zip("abcd", "abcd", ["AA", "AA", "BB", "ZZ"]),
    ),
    "shop_orders": make_records(
        "order_id customer_id order_purchase_timestamp",
        *zip(
            "123456",
            "abbcde",
            (SNAPSHOT + days * DAY for days in (-100, -60, 0, -20, 30, 90)),
        ),
    ),
    "products": make_records(
        "product_id product_category_name", ("p1", "toys"), ("p2", "Toys")
    ),
    "order_items": make_records(
        "order_id order_item_id product_id price freight_value",
        *(
            ("1", 1, "p1", 10.0, 1.0),
            ("2", 1, "p1", 20.0, 2.0),
            ("2", 2, "p2", 30.0, 2.0),
            ("2", 3, None, math.nan),
        ),
        *[("3", 1, "unlisted", 40.0, 2.0)] * 2,
    ),
    "order_payments": make_records(
        "order_id payment_sequential payment_type payment_installments payment_value",
        *(
            ("1", 1, "voucher", 0, 10.0),
            ("2", 1, "BOLETO", 3, 10.0),
            ("4", 1, None, None, 50.0),
        ),
        *[("3", 1, "credit_card", 0, 42.0)] * 2,
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("tiny"), **SHOP_ROWS)


def write_shop_with_log(data_dir, columns: str, *rows: tuple) -> str:
    """Write the shop tables and a serving log in which every entry is duplicated."""
    log = [
        {"log_id": log_id, "model_version": "r1"} | entry
        for log_id, entry in enumerate(make_records(columns, *rows))
    ]
    return made_up.write_tables(data_dir, **SHOP_ROWS, serving_log=log * 2)


def test_outcome_window_bounds_are_inclusive(spark, tmp_path):
    purchased_at = SNAPSHOT - 100 * DAY
    matured = [
        ("a", purchased_at - 90 * DAY - TICK, 0.5),
        ("a", purchased_at - 90 * DAY, 0.51),
        ("a", purchased_at + TICK, 0.0),
    ]
    matured += [("b", SNAPSHOT, 1.0), ("B", SNAPSHOT, 1.0)]
    excluded = [
        ("b", SNAPSHOT + TICK, 0.9),
        (None, purchased_at, 0.9),
        ("a", purchased_at, -1.0),
        ("a", purchased_at, math.nan),
    ]
    data_dir = write_shop_with_log(
        tmp_path, f"{CUSTOMER} logged_at churn_probability", *matured, *excluded
    )
    outcomes = evaluation.prediction_outcomes(spark, data_dir).select(
        "log_id", "predicted_churn", "is_churn"
    )
    assert_same_rows(outcomes, [(0, 0, 1), (1, 1, 0), (2, 0, 1), (3, 1, 0), (4, 1, 1)])


def test_quality_metric_at_threshold_does_not_alert(spark):
    counts_by_week = {
        0: (21, 7, 9, 3),
        1: (57, 20, 23, 0),
        2: (2, 0, 1, 1),
        4: (1, 0, 0, 0),
    }
    rows = [
        (MONDAY + 7 * (week + 1) * DAY - TICK, *outcome)
        for week, counts in counts_by_week.items()
        for outcome, n in zip([(1, 1), (0, 1), (1, 0), (0, 0)], counts)
        for _ in range(n)
    ]
    assert_same_rows(
        weekly_quality_alerts(
            small_table(
                spark,
                rows,
                "logged_at timestamp_ntz, is_churn int, predicted_churn int",
            )
        ),
        [
            (date(2025, 3, 3), 40, 0.75, 0.7, 0.7, None, False, False, False),
            (date(2025, 3, 10), 100, 57 / 77, 57 / 80, 0.77, 0.1, True, False, False),
            (date(2025, 3, 17), 4, 1.0, 2 / 3, 0.5, -0.350649351, False, True, True),
            (date(2025, 3, 31), 1, 1.0, 1.0, 1.0, None, False, False, False),
        ],
    )


def test_mean_shift_alert_requires_more_than_two_stddevs(spark, tmp_path):
    values = [
        (MONDAY - TICK, 140.0),
        (MONDAY, 140.0),
        (MONDAY, 142.0),
        (MONDAY, math.inf),
    ]
    data_dir = write_shop_with_log(
        tmp_path,
        "logged_at features",
        *((logged_at, {"recency": value}) for logged_at, value in values),
    )
    # Three bins each hold a third of the training rows, and all logged values fall outside those bins.
    psi = 3 * (0.0001 - 1 / 3) * math.log(0.0003)
    assert_same_rows(
        monitoring.weekly_feature_watch(spark, data_dir),
        [
            (date(2025, 2, 24), "recency", 1, 140.0, 140.0, None, psi, True, False),
            (
                date(2025, 3, 3),
                "recency",
                2,
                141.0,
                141.0,
                math.sqrt(2),
                psi,
                True,
                True,
            ),
        ],
    )


def test_retraining_triggers_fire_independently(spark, tmp_path):
    r1_start = datetime(2025, 1, 31)
    r2_start = datetime(2025, 3, 7)
    r3_start = datetime(2025, 5, 2)
    data_dir = write_shop_with_log(
        tmp_path,
        f"logged_at model_version features {CUSTOMER} churn_probability",
        *(
            (r1_start, "r1", None, "stranger", 0.1),
            (datetime(2025, 2, 23), "r1"),
            (datetime(2025, 2, 24), "r1"),
        ),
        *(
            (r2_start, "r2", {"recency": 500.0}),
            (datetime(2025, 4, 6), "r1"),
            (r3_start, "r3"),
        ),
    )
    assert_same_rows(
        monitoring.retrain_decision(spark, data_dir),
        [
            (date(2025, 1, 27), False, None, False, r1_start, False, False),
            (date(2025, 2, 17), False, None, False, r1_start, False, False),
            (date(2025, 2, 24), False, None, False, r1_start, True, True),
            (date(2025, 3, 3), True, None, False, r2_start, False, True),
            (date(2025, 3, 31), False, None, False, r2_start, False, False),
            (date(2025, 4, 28), False, 0.0, True, r3_start, False, True),
        ],
    )


def test_daily_rollup_latency_includes_failed_calls(spark, tmp_path):
    calls = [
        (MONDAY, 0.2, 10),
        (MONDAY, 1.0, 20),
        (MONDAY, -1.0, 120, ""),
        (MONDAY + DAY - TICK,),
        (MONDAY + DAY,),
    ]
    data_dir = write_shop_with_log(
        tmp_path, "logged_at churn_probability inference_time_ms error_message", *calls
    )
    assert_same_rows(
        monitoring.serving_rollup(spark, data_dir),
        [
            (date(2025, 3, 3), 4, 1, 0.25, 2, 0.6, 20.0, 110.0, 118.0),
            (date(2025, 3, 4), 1, 0, 0.0, 0, *[None] * 4),
        ],
    )


def test_product_mix_and_payments_count_order_at_snapshot_once(spark, tiny_dir):
    expected_mix = [
        ("a", 1, 10.0, 0, 1, 0.0),
        ("b", 2, 30.0, 2, 1, 2.0),
        ("c", 0, None, 0, 0, None),
    ]
    assert_same_rows(features.product_mix(spark, tiny_dir), expected_mix)
    expected_payments = [
        ("a", 0, 0, 0, 1, 0, 0.0),
        ("b", 1, 0, 0, 0, 1, 1.5),
        ("c", 0, 0, 0, 0, 0, None),
    ]
    assert_same_rows(features.payment_profile(spark, tiny_dir), expected_payments)


def test_value_at_iqr_fence_is_not_an_outlier(spark, tmp_path):
    items = [{"price": float(price)} for price in (-2, -1, 2, 3, 3, 3, 4, 7, 8, "inf")]
    empty_stats = (0, None, None, None, None, 0, 0)
    assert_same_rows(
        exploration.outlier_profile(
            spark, made_up.write_tables(tmp_path, order_items=items)
        ),
        [
            ("price", 9, 2.0, 4.0, -1.0, 7.0, 1, 1),
            ("freight_value", *empty_stats),
            ("payment_value", *empty_stats),
        ],
    )


def test_correlations_use_complete_pairs_and_skip_constants(spark, tiny_dir):
    matrix = {
        row[:2]: row[2:]
        for row in exploration.correlation_matrix(spark, tiny_dir).collect()
    }
    assert (
        matrix["recency", "monetary"]
        == matrix["monetary", "recency"]
        == (3, pytest.approx(-1))
    )
    assert matrix["recency", "total_items_purchased"] == (
        3,
        pytest.approx(40 / math.sqrt(3200 * 14 / 3)),
    )
    assert matrix["monetary", "avg_freight_value"] == (2, pytest.approx(1))
    assert matrix["frequency", "frequency"] == (3, None)


def test_best_threshold_is_null_when_all_are_unprofitable(spark):
    rows = [
        ("useless", 0, 0.9),
        ("useless", 0, 0.2),
        ("good", 1, 0.9),
        ("good", 0, 0.2),
    ]
    scored = small_table(
        spark, rows, "release string, is_churn int, churn_probability double"
    )
    cumulative_counts = cumulative_score_counts(
        scored.selectExpr("*", "int(churn_probability > 0.5) AS predicted_churn"),
        ["release"],
    )
    assert_same_rows(
        find_best_threshold(cumulative_counts, ["release"]),
        [("useless", None, *[0] * 5), ("good", 0.9, 1, 0, 10, 60, 50)],
    )


def test_exploration_report_writes_one_table_per_chart(spark, messy_dir, tmp_path):
    exploration.exploration_report(spark, messy_dir, str(tmp_path))
    charts = {path.name for path in tmp_path.iterdir()} - {"headline_figures"}
    assert len(charts) == 9
    for chart in charts:
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{chart}"), messy_dir, load_statement(chart)
        )


def test_engineered_features_overwrite_existing_table(spark, tiny_dir, tmp_path):
    spark.range(9).write.parquet(f"{tmp_path}/engineered_features")
    features.engineered_feature_set(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/engineered_features").select(CUSTOMER),
        ["a", "b", "c"],
    )
