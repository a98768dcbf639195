"""Query plan tests for large inputs: skew handling, scan pruning and JVM-only execution."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.config import SCORING_DATE
from lapsewatch.operators import labels, serving, snapshots, transactions, uploads
from lapsewatch.plans import evaluation, explanation, intake, outreach, scoring
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import SHOP_TABLES, Shop, read_shop
from tests.compare import assert_same_rows

NUM_ROWS = 60_000
SKEWED_KEY_SQL = "if(id % 3 = 0, '0', string(id))"
TIMESTAMP_SQL = "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id % 200))"


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def skew_join_keys(df: DataFrame) -> list[str]:
    """Return the last join key of each join in which AQE split a skewed partition."""
    return re.findall(r"Join\(skew=true\) \[[^\]]*?(\w+)#\w+\]", executed_plan(df))


def generate_df(spark: SparkSession, **column_exprs: str) -> DataFrame:
    return spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        *(f"{sql} AS {name}" for name, sql in column_exprs.items())
    )


@pytest.fixture(scope="module")
def tight_spark(spark) -> SparkSession:
    """Return a session with broadcast joins disabled and AQE size thresholds scaled down to the test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    return session


@pytest.fixture(scope="module")
def hot_shop(tight_spark) -> Shop:
    """Return skewed shop tables: one account has a third of the orders, and one product a third of the items."""
    key_sql = "string(id)"
    amount_sql = "double(hash(id))"
    return Shop(
        orders=generate_df(
            tight_spark,
            order_id=key_sql,
            customer_id=SKEWED_KEY_SQL,
            order_purchase_timestamp=TIMESTAMP_SQL,
        ),
        accounts=generate_df(
            tight_spark,
            customer_id=key_sql,
            customer_unique_id=key_sql,
            customer_state=key_sql,
            customer_city=key_sql,
        ),
        items=generate_df(
            tight_spark,
            order_id=key_sql,
            order_item_id="id",
            product_id=SKEWED_KEY_SQL,
            price=amount_sql,
            freight_value=amount_sql,
        ),
        products=generate_df(
            tight_spark, product_id=key_sql, product_category_name=key_sql
        ),
        payments=generate_df(
            tight_spark,
            order_id=key_sql,
            payment_sequential="1",
            payment_type=key_sql,
            payment_value=amount_sql,
        ),
    )


def scanned_tables(df: DataFrame) -> list[str]:
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet", formatted_plan(df)))


def formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_transaction_view_uses_skew_joins_for_account_and_product(hot_shop):
    assert sorted(skew_join_keys(transactions.transaction_view(hot_shop))) == [
        "customer_id",
        "product_id",
    ]


def test_weighted_transactions_use_skew_joins_for_account_and_product(hot_shop):
    orders_df = transactions.orders_with_copy_counts(hot_shop)
    assert skew_join_keys(orders_df) == ["customer_id"]
    assert skew_join_keys(
        transactions.weighted_transactions(hot_shop, materialize(orders_df))
    ) == ["product_id"]


def test_each_table_is_scanned_once(large_spark, messy_dir):
    shop = read_shop(large_spark, messy_dir)
    view_df = transactions.transaction_view(shop)
    assert scanned_tables(view_df) == sorted(SHOP_TABLES)
    assert executed_plan(view_df).count("Exchange") == 7
    weighted_df = transactions.weighted_transactions(
        shop, materialize(transactions.orders_with_copy_counts(shop))
    )
    assert scanned_tables(weighted_df) == ["order_items", "order_payments", "products"]
    assert executed_plan(weighted_df).count("Exchange") == 4


def test_monthly_snapshots_shuffle_facet_counts_only_for_skewed_customers(
    large_spark, messy_dir, monkeypatch
):
    shop = read_shop(large_spark, messy_dir)
    facet_shuffle_pattern = r"Exchange hashpartitioning\([^)]*facet"
    baseline_df = snapshots.monthly_snapshots(shop)
    assert not re.search(facet_shuffle_pattern, executed_plan(baseline_df))

    monkeypatch.setattr(snapshots, "_MOST_ORDERS_IN_ONE_TASK", 2)
    skew_handled_df = snapshots.monthly_snapshots(shop)
    assert re.search(facet_shuffle_pattern, executed_plan(skew_handled_df))
    assert_same_rows(skew_handled_df, baseline_df)


def test_outcomes_push_down_log_start_filter_to_orders_scan(
    spark, messy_dir, messy_tables
):
    log_start = min(entry["logged_at"] for entry in messy_tables["serving_log"])
    plan = formatted_plan(evaluation.prediction_outcomes(spark, messy_dir))
    assert (
        f"GreaterThanOrEqual(order_purchase_timestamp,{log_start.isoformat()})" in plan
    )


def test_outcomes_use_skew_join_for_customer_skewed_in_both_log_and_orders(
    tight_spark, hot_shop
):
    log_df = generate_df(
        tight_spark,
        log_id="id",
        customer_unique_id=SKEWED_KEY_SQL,
        logged_at="TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id)",
        model_version="'r1'",
        churn_probability=f"id / {NUM_ROWS}",
    )
    assert "block" in skew_join_keys(serving.prediction_outcomes(log_df, hot_shop))


def test_large_upload_is_parsed_across_multiple_tasks(tight_spark):
    lines_df = generate_df(
        tight_spark,
        upload_id=SKEWED_KEY_SQL,
        line_no="id",
        uploaded_at=TIMESTAMP_SQL,
        line="md5(string(id))",
    )
    assert skew_join_keys(uploads.conform_uploads(lines_df)) == ["upload_id"]


def test_scans_push_down_observation_window_and_prune_columns(spark, messy_dir):
    shop = read_shop(spark, messy_dir)
    filtered_shop = replace(
        shop, orders=labels.observation_window(shop.orders, SCORING_DATE)
    )
    plan = formatted_plan(transactions.orders_with_copy_counts(filtered_shop))
    assert "LessThan(order_purchase_timestamp,2025-08-25T00:00)" in plan
    assert (
        "order_status" not in plan
        and "customer_city" not in plan
        and "SortAggregate" not in plan
    )


def test_top_n_jobs_apply_partial_limit_before_shuffle(large_spark, messy_dir):
    for job in (outreach.riskiest_customers, intake.upload_previews):
        assert re.search(
            r"WindowGroupLimit .* Partial", executed_plan(job(large_spark, messy_dir))
        )


def test_request_bodies_are_parsed_once_after_one_shuffle(large_spark, messy_dir):
    flattened_df = intake.flatten_requests(large_spark, messy_dir)
    assert (
        flattened_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_replace(")
        == 1
    )
    assert executed_plan(flattened_df).count("Exchange") == 1


def test_only_explanations_use_python_udf_and_evaluate_it_once(spark, messy_dir):
    assert "Python" not in executed_plan(scoring.score_exported_model(spark, messy_dir))
    plan = executed_plan(explanation.top_churn_reasons(spark, messy_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
