"""Tests for model training, comparison, tuning and refitting."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import Classifier

from lapsewatch.config import (
    COMPACT_FEATURES,
    CUSTOMER,
    FEATURES,
    RFM_FEATURES,
    FeatureSet,
)
from lapsewatch.models import classifiers
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.models.classifiers import boosted_trees, checkpoint_training_input
from lapsewatch.models.preparation import FeaturePreparer
from lapsewatch.plans import explanation, scoring, training
from lapsewatch.plans.sql import load_statement
from lapsewatch.sources.csv_files import write_csv
from lapsewatch.sources.tables import read_shop
from tests import by_hand, made_up
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.made_up import SMALL_BOOSTING_PARAMS, STUMP_BOOSTING_PARAMS


def document(*path_parts) -> dict:
    return json.loads(Path(*path_parts).read_text())


def held_out(scores_df) -> list[tuple[int, float]]:
    return [
        (row.is_churn, row.churn_probability)
        for row in scores_df.collect()
        if row.split == "test"
    ]


def test_training_run_scores_all_customers_and_reports_test_metrics(
    spark, messy_dir, run_dir
):
    scores_df = spark.read.parquet(f"{run_dir}/scores")
    assert_matches_sql(
        scores_df.select(CUSTOMER, "is_churn"),
        messy_dir,
        load_statement("churn_labels"),
    )
    metrics = document(run_dir, "metrics.json")
    report = document(run_dir, "report.json")
    assert metrics == pytest.approx(by_hand.metrics(held_out(scores_df)))
    assert metrics["roc_auc"] > 0.8
    assert datetime.fromisoformat(report["snapshot"]) == made_up.SNAPSHOT
    assert report["split_sizes"] == Counter(row.split for row in scores_df.collect())
    assert report["label_shares"]["1"] == pytest.approx(
        fmean(row.is_churn for row in scores_df.collect())
    )


def test_saved_model_matches_refit_on_train_split_only(spark, large_spark, run_dir):
    split_df = large_spark.read.parquet(f"{run_dir}/split").repartition(5)
    refit_model = ChurnModel.fit(
        split_df.filter("split = 'train'"),
        FEATURES,
        boosted_trees(SMALL_BOOSTING_PARAMS),
    )
    saved_scores_df = spark.read.parquet(f"{run_dir}/scores")
    assert_same_rows(
        refit_model.score(split_df).select(*saved_scores_df.columns), saved_scores_df
    )


def test_training_from_csv_overwrites_parquet_run_with_same_result(
    spark, shop_dir, tmp_path
):
    for name, df in read_shop(spark, shop_dir).by_name().items():
        write_csv(df, f"{tmp_path}/{name}.csv")
    parquet_scores = training.train_churn_model(
        spark, shop_dir, f"{tmp_path}/run", settings=STUMP_BOOSTING_PARAMS
    ).collect()
    csv_scores_df = training.train_churn_model(
        spark,
        str(tmp_path),
        f"{tmp_path}/run",
        from_csv=True,
        settings=STUMP_BOOSTING_PARAMS,
    )
    assert_same_rows(csv_scores_df, parquet_scores)


def test_training_without_labelled_customers_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled customers"):
        training.train_baseline_model(spark, empty_dir)


def test_compact_model_outperforms_recency_with_five_features(
    spark, messy_dir, tmp_path
):
    scores_df = training.train_compact_model(
        spark, messy_dir, f"{tmp_path}/new", SMALL_BOOSTING_PARAMS
    )
    assert document(tmp_path, "new/model/manifest.json")["features"] == list(
        COMPACT_FEATURES.names
    )
    recency_df = (
        spark.read.parquet(f"{tmp_path}/new/split")
        .filter("split = 'test'")
        .select("is_churn", "recency")
    )
    assert by_hand.pairwise_roc_auc(held_out(scores_df)) > by_hand.pairwise_roc_auc(
        recency_df.collect()
    )


def test_baseline_model_trains_without_leaking_future_orders(
    spark, messy_dir, tmp_path
):
    scores_df = training.train_baseline_model(
        spark, messy_dir, str(tmp_path), STUMP_BOOSTING_PARAMS
    )
    assert document(tmp_path, "model/manifest.json")["features"] == [
        "last_purchase",
        "total_orders",
        "monetary",
    ]
    assert by_hand.pairwise_roc_auc(held_out(scores_df)) > 0.8
    with pytest.raises(ValueError, match="does not build: last_purchase, total_orders"):
        scoring.score_customers(spark, messy_dir, f"{tmp_path}/model")
    with pytest.raises(ValueError, match="does not build"):
        explanation.evaluate_and_explain_model(spark, str(tmp_path))


def test_full_refit_covers_all_customers_and_records_version(
    spark, messy_dir, tmp_path
):
    scores_df = training.refit_full_model(
        spark, messy_dir, str(tmp_path), "2.1.0", SMALL_BOOSTING_PARAMS
    )
    assert_matches_sql(
        scores_df.select(CUSTOMER, "is_churn"),
        messy_dir,
        load_statement("churn_labels"),
    )
    manifest = document(tmp_path, "model/manifest.json")
    assert (manifest["version"], manifest["features"]) == (
        "2.1.0",
        list(FEATURES.names),
    )


def test_logistic_coefficients_match_newtons_method(spark, messy_dir, empty_dir):
    columns, rows = run_sql(messy_dir, load_statement("training_table"))
    x = np.array(
        [[row[columns.index(name)] for name in RFM_FEATURES.names] for row in rows]
    )
    y = np.array([row[-1] for row in rows])
    design = np.c_[np.ones(len(x)), (x - x.mean(0)) / x.std(0)]
    penalty = np.diag([0, 1, 1, 1])
    coefs = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ coefs))
        coefs -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty,
            design.T @ (p - y) + penalty @ coefs,
        )

    terms = training.logistic_baseline(spark, messy_dir).collect()
    assert [term.term for term in terms] == ["intercept", *RFM_FEATURES.names]
    assert [term.coefficient for term in terms] == pytest.approx(coefs, rel=1e-4)
    assert np.array(
        [(term.mean, term.deviation) for term in terms[1:]]
    ) == pytest.approx(np.c_[x.mean(0), x.std(0)])
    assert training.logistic_baseline(spark, empty_dir).collect() == []


def test_model_comparison_metrics_match_saved_scores(spark, messy_dir, tmp_path):
    rows = training.compare_models(
        spark, messy_dir, str(tmp_path), SMALL_BOOSTING_PARAMS
    ).collect()
    scores = spark.read.parquet(f"{tmp_path}/test_scores").collect()
    assert {row.model for row in rows} == {
        "logistic_regression",
        "decision_tree",
        "random_forest",
        "boosted_trees",
    }
    for row in rows:
        expected = by_hand.metrics(
            [(s.is_churn, s.churn_probability) for s in scores if s.model == row.model]
        )
        assert row[2:] == pytest.approx(tuple(expected.values()))
        assert row.roc_auc > 0.7


def test_fit_is_deterministic_across_core_counts(spark, monkeypatch):
    columns = [
        f"string(id) AS {CUSTOMER}",
        *(f"double(hash(id, '{name}')) AS {name}" for name in RFM_FEATURES.names),
    ]
    train_df = spark.range(40_000).selectExpr(
        *columns, "int(recency + monetary > hash(id)) AS is_churn"
    )
    tree_dumps = []
    for n_cores in (2, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        model = ChurnModel.fit(
            train_df.repartition(n_cores),
            RFM_FEATURES,
            boosted_trees(replace(STUMP_BOOSTING_PARAMS, depth=3)),
        )
        tree_dumps.append(model.classifier.toDebugString.splitlines()[1:])
    assert tree_dumps[0] == tree_dumps[1]


def test_high_cardinality_feature_reduces_training_partition_size(spark):
    columns = [
        f"string(id) AS {CUSTOMER}",
        "id % 2 AS x",
        "string(id % 10000) AS kind",
        "int(id % 2) AS is_churn",
    ]
    train_df = spark.range(40_000).selectExpr(*columns)
    prepared_df = (
        FeaturePreparer(FeatureSet(("x",), ("kind",))).fit(train_df).transform(train_df)
    )
    counts_df = (
        checkpoint_training_input(prepared_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [n for _, n in counts_df.collect()]
    assert sum(partition_sizes) == 40_000
    # Tree training uses four bytes of memory per row per category.
    assert max(partition_sizes) * 10_000 * 4 <= 128 << 20


@pytest.fixture
def running_fits(monkeypatch) -> list[int]:
    """Record the number of concurrent classifier fits each time a fit starts, including the new one."""
    active_fits = []
    concurrency_counts = []
    original_fit = Classifier.fit

    def fit_with_tracking(classifier, train_df):
        active_fits.append(classifier)
        concurrency_counts.append(len(active_fits))
        model = original_fit(classifier, train_df)
        active_fits.remove(classifier)
        return model

    monkeypatch.setattr(Classifier, "fit", fit_with_tracking)
    return concurrency_counts
