from __future__ import annotations

from collections import Counter

import pytest

from lapsewatch.config import CUSTOMER
from lapsewatch.operators.frames import small_table, union_by_name
from lapsewatch.operators.histories import sample_without_replacement, sample_customers
from lapsewatch.plans import features
from lapsewatch.plans.sql import load_statement
from lapsewatch.sources.tables import Shop, read_shop
from tests.compare import assert_same_rows, run_sql


def test_sample_contains_full_histories_and_is_independent_of_partitioning(
    spark, large_spark, messy_dir
):
    sample = features.sample_customer_histories(spark, messy_dir).collect()
    sampled_ids = sorted({row[CUSTOMER] for row in sample})
    columns, transactions = run_sql(messy_dir, load_statement("transaction_view"))
    assert 1 <= len(sampled_ids) <= 5
    assert_same_rows(
        sample,
        [row for row in transactions if row[columns.index(CUSTOMER)] in sampled_ids],
    )

    repartitioned_shop = Shop(
        *(
            df.repartition(5)
            for df in read_shop(large_spark, messy_dir).by_name().values()
        )
    )
    assert sample_customers(repartitioned_shop) == sampled_ids


def test_empty_input_returns_empty_sample(spark, empty_dir):
    assert features.sample_customer_histories(spark, empty_dir).collect() == []


def test_samples_rows_without_replacement(spark):
    counts_df = small_table(
        spark, [("a", 2), ("b", 1), (None, 1)], f"{CUSTOMER} string, n_rows long"
    )
    assert Counter(
        row[CUSTOMER]
        for row in sample_without_replacement(counts_df, 5, seed=1).collect()
    ) == {"a": 2, "b": 1, None: 1}


def test_samples_rows_uniformly(spark):
    single_row_keys_df = spark.range(20_000).selectExpr(
        f"string(id) AS {CUSTOMER}", "1L AS n_rows"
    )
    hot_keys_df = small_table(
        spark,
        [("heavy", 15_000), (None, 5_000)],
        single_row_keys_df.schema.toNullable(),
    )
    sample_counts = Counter(
        row[CUSTOMER]
        for row in sample_without_replacement(
            union_by_name([single_row_keys_df, hot_keys_df]), 2_000, seed=1
        ).collect()
    )
    assert sample_counts["heavy"] / 2_000 == pytest.approx(15 / 40, abs=0.04)
    assert sample_counts[None] / 2_000 == pytest.approx(5 / 40, abs=0.03)
