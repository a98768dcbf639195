"""Test imputation, scaling, encoding and dataset splits."""

from __future__ import annotations

import math

import pytest

from lapsewatch.config import CUSTOMER, FeatureSet
from lapsewatch.models.preparation import FEATURES_COL, FeaturePreparer
from lapsewatch.operators.frames import small_table
from lapsewatch.operators.imputation import find_columns_with_missing, impute_medians
from lapsewatch.operators.scaling import fit_standard, rescale
from lapsewatch.plans.sql import load_statement
from tests.compare import assert_same_rows


def labelled(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        f"string(id) AS {CUSTOMER}", "int(id % 7 > 1) AS is_churn"
    )


def test_imputes_null_nan_and_infinity_with_interpolated_median(any_spark):
    values = [1.0, 2.0, 3.0, 10.0, None, math.inf, math.nan]
    df = small_table(
        any_spark,
        [(value, None, 4) for value in values],
        "some double, none double, whole long",
    )
    expected = [(value, 0.0, 4) for value in (1.0, 2.0, 3.0, 10.0, 2.5, 2.5, 2.5)]
    assert_same_rows(
        impute_medians(df, find_columns_with_missing(df, df.columns)), expected
    )


def test_standard_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = small_table(
        spark, [(1, 0.1), (3, 0.1)] * 21, "varied long, constant double"
    ).repartition(5)
    scaled_df = rescale(df, fit_standard(df, df.columns))
    assert_same_rows(scaled_df, [(-1.0, 0.0), (1.0, 0.0)] * 21)


def test_preparer_imputes_missing_values_and_encodes_unseen_categories_as_zeros(spark):
    schema = "x double, kind string"
    preparer_model = FeaturePreparer(FeatureSet(("x",), ("kind",))).fit(
        small_table(spark, [(1.0, "b"), (3.0, "")], schema)
    )
    prepared_df = preparer_model.transform(
        small_table(
            spark, [(3.0, ""), (None, "b"), (math.inf, "z"), (0.0, None)], schema
        )
    )
    assert [list(row[FEATURES_COL].toArray()) for row in prepared_df.collect()] == [
        [1, 1, 0],
        [0, 0, 1],
        [0, 0, 0],
        [-2, 0, 0],
    ]
    assert preparer_model.slots() == [("x", None), ("kind", ""), ("kind", "b")]


def test_one_hot_encodes_high_cardinality_feature_as_sparse_vector(spark):
    categories = [f"kind{i:03d}" for i in range(600)]
    schema = "x double, kind string"
    preparer_model = FeaturePreparer(FeatureSet(("x",), ("kind",))).fit(
        small_table(spark, [(1.0, c) for c in categories], schema)
    )
    rows = preparer_model.transform(
        small_table(spark, [(1.0, c) for c in [*categories, "unseen"]], schema)
    ).collect()
    assert [row[FEATURES_COL].indices.tolist() for row in rows] == [
        [index] for index in range(1, 601)
    ] + [[]]
    assert preparer_model.slots()[1:] == [("kind", c) for c in categories]
