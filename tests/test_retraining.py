"""Tests for retraining triggers and how the active model version propagates to scores and the prediction log."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import datetime, timedelta
from threading import Barrier

import pytest
from pyspark.ml.classification import GBTClassifier

from lapsewatch.config import CUSTOMER, RFM_FEATURES
from lapsewatch.models import classifiers
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.models.training import read_split
from lapsewatch.plans import monitoring, outreach, scoring, training
from lapsewatch.sources import storage
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import SMALL_BOOSTING_PARAMS, STUMP_BOOSTING_PARAMS

RELEASED_AT = datetime(2025, 8, 5)
MONDAY = datetime(2025, 8, 25)
LAST_WEEK = MONDAY - timedelta(days=3)


def make_log_entries(logged_at: datetime, n: int = 1, **fields) -> list[dict]:
    return [
        {
            "logged_at": logged_at,
            "model_version": "r2" if logged_at >= RELEASED_AT else "r1",
            **fields,
        }
    ] * n


def make_drifted_entries(logged_at: datetime, n: int) -> list[dict]:
    return make_log_entries(logged_at, n, features={"recency": 1.0})


def run_retraining(
    spark, tables: dict, base_dir, registry_dir: str, log_entries: list[dict]
) -> list[list[str]]:
    """Run the retraining job on the given serving log and return the triggers of each model version."""
    log_entries = [
        entry | {"log_id": log_id}
        for log_id, entry in enumerate(make_log_entries(RELEASED_AT) + log_entries)
    ]
    data_dir = made_up.write_tables(base_dir, **tables | {"serving_log": log_entries})
    return [
        row.triggers
        for row in training.retrain_on_trigger(
            spark, data_dir, registry_dir, STUMP_BOOSTING_PARAMS
        ).collect()
    ]


@pytest.fixture(scope="module")
def first_version(spark, messy_tables, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("first")
    assert run_retraining(
        spark, messy_tables, base_dir, f"{base_dir}/registry", []
    ) == [[]]
    return f"{base_dir}/registry"


@pytest.fixture
def registry(spark, first_version, tmp_path) -> ModelRegistry:
    return ModelRegistry(
        spark, str(shutil.copytree(first_version, tmp_path / "registry"))
    )


@pytest.fixture
def run(spark, messy_tables, registry, tmp_path_factory):
    def run(log_entries: list[dict], **overrides: list[dict]) -> list[list[str]]:
        return run_retraining(
            spark,
            messy_tables | overrides,
            tmp_path_factory.mktemp("shop"),
            registry.path,
            log_entries,
        )

    return run


def test_monthly_trigger_counts_from_last_training_and_requires_new_orders(
    run, messy_tables
):
    new_order = {
        "order_id": "new",
        "order_purchase_timestamp": datetime(2025, 9, 9),
        "loaded_at": datetime(2025, 9, 9),
    }
    expected = [[], ["month_elapsed"]]
    assert run(make_log_entries(datetime(2025, 9, 5))) == expected
    assert (
        run(
            make_log_entries(datetime(2025, 9, 12)),
            shop_orders=[*messy_tables["shop_orders"], new_order],
        )
        == expected
    )
    assert run(make_log_entries(datetime(2025, 10, 12))) == expected


def test_stale_initial_version_and_successor_train_concurrently_if_memory_allows(
    spark, messy_tables, run, registry, tmp_path, monkeypatch
):
    log_entries = make_log_entries(datetime(2025, 9, 5))
    original_fit = GBTClassifier.fit
    concurrent_registry, sequential_registry = (
        ModelRegistry(spark, f"{tmp_path}/{name}") for name in ("together", "in_turn")
    )
    assert run(log_entries) == [[], ["month_elapsed"]]

    def bootstrap_registry(empty_registry: ModelRegistry, before_fit) -> None:
        def fit_with_hook(classifier, train_df):
            before_fit()
            return original_fit(classifier, train_df)

        monkeypatch.setattr(GBTClassifier, "fit", fit_with_hook)
        run_retraining(spark, messy_tables, tmp_path, empty_registry.path, log_entries)

    def load_tree_dumps(model_registry: ModelRegistry) -> list[list[str]]:
        return [
            model_registry.load(version).classifier.toDebugString.splitlines()[1:]
            for version in (1, 2)
        ]

    bootstrap_registry(concurrent_registry, Barrier(2, timeout=60).wait)
    active_versions = []
    monkeypatch.setattr(classifiers, "cache_memory", lambda _: 1_000)
    bootstrap_registry(
        sequential_registry,
        lambda: active_versions.append(sequential_registry.in_service()),
    )
    assert active_versions == [None, 1]
    assert (
        concurrent_registry.events()
        == sequential_registry.events()
        == registry.events()
    )
    assert (
        load_tree_dumps(concurrent_registry)
        == load_tree_dumps(sequential_registry)
        == load_tree_dumps(registry)
    )


def test_drift_trigger_requires_complete_week_with_enough_rows(run):
    log_entries = make_drifted_entries(
        MONDAY - timedelta(days=10), 12
    ) + make_drifted_entries(MONDAY - timedelta(days=7), 100)
    assert run(log_entries) == [[]]
    assert (
        run(log_entries + make_log_entries(MONDAY))
        == run(log_entries + make_log_entries(MONDAY))
        == [[], ["drift"]]
    )


def test_f1_trigger_compares_against_active_version(spark, run, registry):
    training_rows = (
        read_split(spark, registry.run_dir(1)).select(*RFM_FEATURES.names).collect()
    )
    feature_maps = [
        {name: float(value) for name, value in row.asDict().items()}
        for row in training_rows
    ]
    no_drift_entries = [
        entry
        for features in feature_maps
        for entry in make_log_entries(LAST_WEEK, features=features)
    ]
    false_negatives = make_log_entries(
        LAST_WEEK - timedelta(days=90), 100, churn_probability=0.1, **{CUSTOMER: "gone"}
    )
    assert run(no_drift_entries + false_negatives + make_log_entries(MONDAY)) == [
        [],
        ["f1_dropped"],
    ]


def test_registry_stays_consistent_after_partial_write(registry, monkeypatch):
    original_write = storage._write_bytes

    def crash_mid_write(fs, path, data: bytes) -> None:
        original_write(fs, path, data[:10])
        raise OSError("simulated crash")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="simulated crash"
    ):
        patched.setattr(storage, "_write_bytes", crash_mid_write)
        registry.register(2, promoted=True)
    assert (registry.in_service(), registry.next_version()) == (1, 2)
    registry.register(2, promoted=True)
    assert registry.in_service() == 2


def test_rollback_changes_logged_scores(spark, messy_dir, registry, tmp_path):
    def run_scoring() -> list:
        logged_df = scoring.score_and_log(
            spark, messy_dir, registry.path, str(tmp_path)
        )
        return sorted(logged_df.select(CUSTOMER, "churn_probability").collect())

    training.retrain_now(
        spark, messy_dir, registry.path, settings=SMALL_BOOSTING_PARAMS
    )
    history_df = training.retrain_now(
        spark,
        messy_dir,
        registry.path,
        settings=replace(STUMP_BOOSTING_PARAMS, min_leaf_rows=1000),
    )
    assert history_df.select("triggers", "in_service").collect() == [
        ([], False),
        (["manual"], True),
        (["manual"], False),
    ]

    v2_scores = run_scoring()
    assert run_scoring() == v2_scores
    assert (
        training.roll_back_model(spark, registry.path)
        .filter("in_service")
        .first()
        .version
        == 1
    )
    v1_scores = run_scoring()
    assert v1_scores != v2_scores
    expected_df = scoring.score_customers(spark, messy_dir, registry.model_dir(1))
    assert_same_rows(v1_scores, expected_df.select(CUSTOMER, "churn_probability"))
    with pytest.raises(ValueError, match="no such version"):
        registry.roll_back()

    summaries = monitoring.prediction_summary_log(spark, str(tmp_path)).collect()
    assert [row.total_predictions for row in summaries] == [len(v2_scores)] * 2
    assert outreach.retention_actions(spark, str(tmp_path)).select(
        CUSTOMER
    ).distinct().count() == len(v2_scores)
