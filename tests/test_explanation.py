"""Test Shapley values against a brute-force reference, and the reports derived from them."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from lapsewatch.config import CUSTOMER, FEATURES
from lapsewatch.models import forest, tree_shap
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.operators.frames import small_table
from lapsewatch.plans import explanation, scoring
from lapsewatch.plans.sql import load_statement
from lapsewatch.sources.schemas import TABLE_SCHEMAS
from lapsewatch.sources.tables import read_table
from tests import by_hand, made_up
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def trees(messy_tables) -> list[list[dict]]:
    return [row["nodes"] for row in messy_tables["model_trees"]]


@pytest.fixture(scope="module")
def explained(trees, messy_dir) -> list[tuple[dict, dict]]:
    """Return each current customer's features paired with brute-force Shapley values."""
    columns, rows = run_sql(messy_dir, load_statement("features_as_of"))
    customers = [dict(zip(columns, row)) for row in rows]
    return [
        (customer, by_hand.shapley_values(trees, customer)) for customer in customers
    ]


def group_explanations(explanations, key) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for customer, values in explanations:
        groups[key(customer)].append(values)
    return groups


def test_contributions_match_exact_shapley_values(spark, messy_dir, trees, explained):
    def to_numeric_text_pair(value) -> tuple:
        return (None, value) if isinstance(value, str) else (float(value), None)

    base_value = by_hand.expected_log_odds(trees, {})
    expected = [
        (
            customer[CUSTOMER],
            name,
            *to_numeric_text_pair(customer[name]),
            values[name],
            base_value,
        )
        for customer, values in explained
        for name in FEATURES.names
    ]
    assert_same_rows(explanation.shapley_values(spark, messy_dir), expected)


def test_shapley_values_are_independent_of_batch_size(spark, messy_dir):
    trees = forest.Forest.from_table(read_table(spark, messy_dir, "model_trees")).trees
    inputs = (
        np.random.default_rng(1).integers(0, 4, (13, 200)) ** np.arange(13)[::-1, None]
        % 181.0
    )
    assert (
        tree_shap.shapley_values(trees, inputs)[:, :1]
        == tree_shap.shapley_values(trees, inputs[:, :1])
    ).all()


def test_importance_ranks_mean_absolute_contributions(spark, messy_dir, explained):
    importance = {
        name: fmean(abs(values[name]) for _, values in explained)
        for name in FEATURES.names
    }
    ranking = enumerate(
        sorted(importance, key=lambda name: (-importance[name], name)), start=1
    )
    expected = [
        (name, importance[name], importance[name] / sum(importance.values()), rank)
        for rank, name in ranking
    ]
    assert_same_rows(explanation.shapley_importance(spark, messy_dir), expected)


def test_distribution_buckets_by_quartile(large_spark, messy_dir, explained):
    expected = []
    for name in FEATURES.numerical:
        quartiles = np.quantile(
            [customer[name] for customer, _ in explained], [0.25, 0.5, 0.75]
        ).round(6)
        for bucket, group in group_explanations(
            explained, lambda c: int((quartiles < round(c[name], 6)).sum())
        ).items():
            values = [row[name] for row in group]
            quantiles = np.quantile(values, [0.05, 0.5, 0.95]).tolist()
            expected.append((name, bucket, len(values), fmean(values), *quantiles))
    assert_same_rows(explanation.shapley_distribution(large_spark, messy_dir), expected)


def test_top_reasons_are_ranked_by_absolute_contribution(
    spark, messy_dir, trees, explained
):
    base_value = by_hand.expected_log_odds(trees, {})
    expected = []
    for customer, values in explained:
        probability = 1 / (1 + math.exp(-by_hand.expected_log_odds(trees, customer)))
        top_features = sorted(
            FEATURES.names, key=lambda name: (-round(abs(values[name]), 9), name)
        )[:3]
        for rank, name in enumerate(top_features, start=1):
            expected.append(
                (customer[CUSTOMER], rank, name, values[name], base_value, probability)
            )
    assert_same_rows(explanation.top_churn_reasons(spark, messy_dir), expected)


def test_dependence_groups_by_recency(spark, messy_dir, explained):
    expected = []
    for days, group in group_explanations(
        explained, lambda customer: customer["recency"]
    ).items():
        values = [row["recency"] for row in group]
        expected.append((days, len(values), fmean(values), min(values), max(values)))
    assert_same_rows(explanation.shapley_dependence(spark, messy_dir), expected)


def test_interactions_group_by_recency_and_frequency(spark, messy_dir, explained):
    expected = [
        (
            *buckets,
            len(group),
            *(fmean(row[name] for row in group) for name in ("recency", "frequency")),
        )
        for buckets, group in group_explanations(
            explained, lambda c: (c["recency"] // 30, min(c["frequency"], 3))
        ).items()
    ]
    assert_same_rows(explanation.shapley_interactions(spark, messy_dir), expected)


def test_trained_model_has_additive_contributions_and_consistent_reports(
    spark, messy_dir, run_dir, tmp_path
):
    rows = explanation.evaluate_and_explain_model(
        spark, run_dir, str(tmp_path)
    ).collect()
    test_scores = (
        spark.read.parquet(f"{run_dir}/scores").filter("split = 'test'").collect()
    )
    assert len(rows) == 13 * len(test_scores)
    for customer in test_scores:
        log_odds = rows[0].base_value + sum(
            row.contribution for row in rows if row[CUSTOMER] == customer[CUSTOMER]
        )
        assert log_odds == pytest.approx(
            math.log(customer.churn_probability / (1 - customer.churn_probability)),
            abs=1e-9,
        )
    assert {row.contribution for row in rows if row.feature == "avg_review_score"} == {
        0.0
    }

    def read_report(name: str) -> list:
        return spark.read.parquet(f"{tmp_path}/{name}").collect()

    expected_auc = by_hand.pairwise_roc_auc(
        (row.is_churn, row.churn_probability) for row in test_scores
    )
    assert read_report("roc_curve")[0].roc_auc == pytest.approx(expected_auc)
    assert sum(cell.n for cell in read_report("confusion_matrix")) == len(test_scores)
    assert sum(row.n_customers for row in read_report("recency_dependence")) == len(
        test_scores
    )
    assert max(row.n_flagged for row in read_report("precision_recall_curve")) == len(
        test_scores
    )
    for name, importance, _, _ in read_report("shapley_importance"):
        assert importance == pytest.approx(
            fmean(abs(row.contribution) for row in rows if row.feature == name)
        )


def test_split_counts_and_gains_match_spark_ml(spark, messy_dir, model_dir):
    model = ChurnModel.load(spark, model_dir)
    gains = dict.fromkeys(FEATURES.names, 0.0)
    for (name, _), gain in zip(
        model.preparation.slots(), model.classifier.featureImportances.toArray()
    ):
        gains[name] += gain
    rows = explanation.feature_importance(spark, model_dir).orderBy("rank").collect()
    assert (
        sum(row.n_splits for row in rows)
        == (model.classifier.totalNumNodes - made_up.SMALL_BOOSTING_PARAMS.trees) / 2
    )
    assert {row.feature: row.gain_share for row in rows} == pytest.approx(gains)
    assert rows == sorted(rows, key=lambda row: (-row.n_splits, row.feature))


def test_rejects_model_exceeding_max_nodes(spark, monkeypatch):
    monkeypatch.setattr(forest, "MAX_NODES", 2)
    stump_df = small_table(
        spark,
        [(0, made_up.random_tree(random.Random(1), 1))],
        TABLE_SCHEMAS["model_trees"],
    )
    with pytest.raises(ValueError, match="3 nodes"):
        forest.Forest.from_table(stump_df)


def test_explains_current_customers_with_saved_model(spark, messy_dir, model_dir):
    scores = dict(
        scoring.score_customers(spark, messy_dir, model_dir)
        .select(CUSTOMER, "churn_probability")
        .collect()
    )
    rows = explanation.shapley_values(spark, messy_dir, model_dir=model_dir).collect()
    top_reasons = explanation.top_churn_reasons(
        spark, messy_dir, k=1, model_dir=model_dir
    ).collect()
    assert {reason[CUSTOMER] for reason in top_reasons} == scores.keys()
    for reason in top_reasons:
        contributions = [
            row.contribution for row in rows if row[CUSTOMER] == reason[CUSTOMER]
        ]
        assert 1 / (
            1 + math.exp(-rows[0].base_value - sum(contributions))
        ) == pytest.approx(scores[reason[CUSTOMER]])
        assert abs(reason.contribution) == pytest.approx(max(map(abs, contributions)))
