"""Test that models beat a recency baseline on the largest dataset. Using few trees keeps the tests fast and strict."""

from __future__ import annotations

import math
import os
from dataclasses import replace

import pytest

from lapsewatch.config import CUSTOMER, BoostingParams, FeatureSet
from lapsewatch.models import explanation, forest
from lapsewatch.models.training import fit_and_save

SMALL_BOOSTING_PARAMS = BoostingParams(trees=8, rate=0.2, depth=3)


@pytest.fixture(scope="module")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_saved_model_predicts_and_explains_rare_category_in_high_cardinality_feature(
    spark, tmp_path
):
    category_expr = "if(id < 2, 'rare', string(id % 599)) AS kind"
    training_df = spark.range(3_000).selectExpr(
        f"string(id) AS {CUSTOMER}",
        "id % 2 AS x",
        category_expr,
        "int(id < 2) AS is_churn",
    )
    params = BoostingParams(trees=2, depth=2, min_leaf_rows=1, feature_share=1.0)
    model = fit_and_save(
        training_df, str(tmp_path / "model"), FeatureSet(("x",), ("kind",)), params
    )
    ensemble = forest.load_forest(spark, model)
    input_cols = model.preparation.prepared_columns()
    for row in explanation.explain(
        model.score(training_df), ensemble, input_cols
    ).collect():
        assert row.predicted_churn == row.is_churn
        assert 1 / (
            1 + math.exp(-row.base_value - sum(row.contributions))
        ) == pytest.approx(row.churn_probability)
