"""Automatic retraining: train a new version when triggered and validate it against the production model."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapsewatch.config import (
    ALERT_DROP,
    CUSTOMER,
    FEATURES,
    LABEL,
    TIME_WINDOWS,
    BoostingParams,
)
from lapsewatch.functions.times import at, days, truncate_to_week
from lapsewatch.models.classifiers import estimate_max_parallel_fits
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.models.training import (
    MODEL_FOLDER,
    SPLIT_FOLDER,
    fit_and_save,
    read_split,
    train_and_evaluate,
)
from lapsewatch.operators.encoding import category_counts
from lapsewatch.operators.evaluation import (
    classification_aggregates,
    classification_metrics,
)
from lapsewatch.operators.frames import small_table
from lapsewatch.operators.labels import get_training_snapshot
from lapsewatch.operators.monitoring import weekly_feature_drift
from lapsewatch.operators.serving import prediction_outcomes
from lapsewatch.operators.snapshots import training_table
from lapsewatch.operators.splits import SPLIT, TEST, TRAIN, rows_of
from lapsewatch.session import run_concurrently
from lapsewatch.sources.storage import materialize, store_table
from lapsewatch.sources.tables import Shop

# With fewer samples, a ten-bin drift check gives false positives and F1 noise exceeds the alert threshold.
MIN_SAMPLE_SIZE = 100

_WEEK = timedelta(days=7)
_HISTORY_SCHEMA = (
    "version int, week date, triggers array<string>, snapshot timestamp_ntz, n_test bigint, f1 double, "
    "roc_auc double, incumbent_roc_auc double, promoted boolean, in_service boolean, model_dir string"
)


@dataclass(frozen=True)
class _LabelledSnapshot:
    """A snapshot timestamp and its materialized labelled customers."""

    snapshot: datetime
    labelled: DataFrame


@dataclass(frozen=True)
class _CandidateModel:
    """A completed training run that has not been registered yet."""

    version: int
    snapshot: datetime
    metrics: dict[str, float | None]


def retrain_if_due(
    registry: ModelRegistry, shop: Shop, log_df: DataFrame, settings: BoostingParams
) -> int | None:
    """Retrain on drift, on an F1 drop or a month after the last training; return the new version, if any.

    The latest log entry is used as the current time. Each complete week since the last review or
    training is reviewed once. Triggers are deferred until newer purchases provide new training data.

    An empty registry is bootstrapped with a version trained on orders exported before the latest release,
    as a baseline for drift detection, model comparison and rollback. If that release is already a month
    old, a successor is certain to be needed, so the two are trained concurrently.
    """
    releases_df = log_df.groupBy("model_version").agg(
        F.min("logged_at").alias("first"), F.max("logged_at").alias("last")
    )
    released_at, now = releases_df.agg(F.max("first"), F.max("last")).first()
    if now is None:
        return None
    successor = None
    if registry.in_service() is None:
        baseline = _build_labelled_snapshot(
            shop.with_orders(col("loaded_at") < at(released_at))
        )
        if baseline is None:
            return train_version(registry, shop, now, [], settings)
        is_stale = (
            _has_month_elapsed(released_at, now)
            and get_training_snapshot(shop.orders) != baseline.snapshot
        )
        successor = _deploy_first_version(
            registry,
            baseline,
            released_at,
            _build_labelled_snapshot(shop) if is_stale else None,
            settings,
        )

    *_, latest = registry.versions().values()
    trained_at = datetime.fromisoformat(latest.get("trained_at", latest["week"]))
    first_week = max(_week_start(trained_at), registry.reviewed_through() + _WEEK)
    last_week = _week_start(now) - _WEEK
    triggers = (
        _detect_retraining_triggers(registry, shop, log_df, first_week, last_week)
        if first_week <= last_week
        else []
    )
    if _has_month_elapsed(trained_at, now):
        triggers.append("month_elapsed")
    if triggers and get_training_snapshot(shop.orders) == datetime.fromisoformat(
        latest["snapshot"]
    ):
        return None

    if successor is not None:
        version = _register_candidate(registry, successor, now, triggers)
    else:
        version = (
            train_version(registry, shop, now, triggers, settings) if triggers else None
        )
    if first_week <= last_week:
        registry.note_review(last_week)
    return version


def train_version(
    registry: ModelRegistry,
    shop: Shop,
    trained_at: datetime,
    triggers: Sequence[str],
    settings: BoostingParams,
    tolerance: float = ALERT_DROP,
) -> int | None:
    """Train and register the next version; return ``None`` if the shop has too few labelled customers.

    The version is promoted unless its ROC AUC is more than ``tolerance`` below the incumbent's on the
    same holdout set. An interrupted run registers nothing and is safe to retry.
    """
    examples = _build_labelled_snapshot(shop)
    if examples is None:
        return None
    candidate = _fit_candidate(registry, registry.next_version(), examples, settings)
    return _register_candidate(registry, candidate, trained_at, triggers, tolerance)


def refit_version(
    registry: ModelRegistry, shop: Shop, trained_at: datetime, settings: BoostingParams
) -> int:
    """Fit the next version on all labelled customers and promote it without validation.

    There is no holdout set, so it has no test metrics and only drift or model age can trigger retraining.
    """
    version = registry.next_version()
    snapshot = get_training_snapshot(shop.orders)
    run_dir = registry.run_dir(version)
    labelled_df = training_table(shop, snapshot).select(
        CUSTOMER, *FEATURES.names, LABEL, lit(TRAIN).alias(SPLIT)
    )
    stored_df = store_table(labelled_df, f"{run_dir}/{SPLIT_FOLDER}")
    fit_and_save(
        stored_df,
        f"{run_dir}/{MODEL_FOLDER}",
        FEATURES,
        settings,
        version=version,
        snapshot=snapshot,
    )
    registry.register(
        version,
        promoted=True,
        trained_at=trained_at,
        week=_week_start(trained_at),
        triggers=["manual"],
        snapshot=snapshot,
        metrics={"n": 0, "f1": None, "roc_auc": None},
        incumbent_roc_auc=None,
    )
    return version


def version_history(registry: ModelRegistry) -> DataFrame:
    """Return one row per version with its triggers, training snapshot, metrics and deployment status.

    ``model_dir`` is relative to the registry.
    """
    production_version = registry.in_service()
    rows = [
        (
            version,
            date.fromisoformat(record["week"]),
            record["triggers"],
            datetime.fromisoformat(record["snapshot"]),
            *(record["metrics"][name] for name in ("n", "f1", "roc_auc")),
            record["incumbent_roc_auc"],
            record["promoted"],
            version == production_version,
            registry.model_dir(version).removeprefix(f"{registry.path}/"),
        )
        for version, record in registry.versions().items()
    ]
    return small_table(registry.spark, rows, _HISTORY_SCHEMA)


def _build_labelled_snapshot(shop: Shop) -> _LabelledSnapshot | None:
    """Build the labelled snapshot, or return ``None`` if it has too few customers for a train/test split."""
    snapshot = get_training_snapshot(shop.orders)
    labelled_df = materialize(training_table(shop, snapshot))
    return (
        _LabelledSnapshot(snapshot, labelled_df) if labelled_df.count() >= 2 else None
    )


def _fit_candidate(
    registry: ModelRegistry,
    version: int,
    examples: _LabelledSnapshot,
    settings: BoostingParams,
) -> _CandidateModel:
    metadata = {"version": version, "snapshot": examples.snapshot}
    run = train_and_evaluate(
        examples.labelled, registry.run_dir(version), FEATURES, settings, **metadata
    )
    return _CandidateModel(version, examples.snapshot, run.metrics)


def _register_candidate(
    registry: ModelRegistry,
    candidate: _CandidateModel,
    trained_at: datetime,
    triggers: Sequence[str],
    tolerance: float = ALERT_DROP,
) -> int:
    incumbent_auc = None
    if registry.in_service() is not None:
        test_df = rows_of(
            read_split(registry.spark, registry.run_dir(candidate.version)), TEST
        )
        incumbent_auc = (
            classification_metrics(registry.load().score(test_df)).first().roc_auc
        )
    registry.register(
        candidate.version,
        promoted=incumbent_auc is None
        or candidate.metrics["roc_auc"] >= incumbent_auc - tolerance,
        trained_at=trained_at,
        week=_week_start(trained_at),
        triggers=list(triggers),
        snapshot=candidate.snapshot,
        metrics=candidate.metrics,
        incumbent_roc_auc=incumbent_auc,
    )
    return candidate.version


def _deploy_first_version(
    registry: ModelRegistry,
    examples: _LabelledSnapshot,
    trained_at: datetime,
    newer_examples: _LabelledSnapshot | None,
    settings: BoostingParams,
) -> _CandidateModel | None:
    """Train and promote the first version. Given ``newer_examples``, also fit and return its successor.

    A fit leaves cores idle between tree levels, so the two run concurrently if memory allows.
    """
    version = registry.next_version()

    def deploy_baseline() -> None:
        _register_candidate(
            registry,
            _fit_candidate(registry, version, examples, settings),
            trained_at,
            [],
        )

    def estimate_parallelism(labelled_df: DataFrame) -> int:
        n_indicators = category_counts(labelled_df, FEATURES.categorical).count()
        return estimate_max_parallel_fits(
            labelled_df, len(FEATURES.numerical) + n_indicators
        )

    if newer_examples is None:
        deploy_baseline()
        return None
    fit_jobs = [
        deploy_baseline,
        partial(_fit_candidate, registry, version + 1, newer_examples, settings),
    ]
    _, successor = run_concurrently(
        registry.spark,
        fit_jobs,
        min(
            estimate_parallelism(examples.labelled),
            estimate_parallelism(newer_examples.labelled),
        ),
    )
    return successor


def _detect_retraining_triggers(
    registry: ModelRegistry,
    shop: Shop,
    log_df: DataFrame,
    first_week: date,
    last_week: date,
) -> list[str]:
    """Return the triggers (``drift``, ``f1_dropped``) that fire for the production model in any of the weeks.

    Weekly F1 is computed over the predictions whose outcomes became final in that week.
    """
    production_version = registry.in_service()
    start, end = (
        at(datetime.combine(day, time())) for day in (first_week, last_week + _WEEK)
    )
    logged_at = col("logged_at")
    horizon = days(TIME_WINDOWS.prediction_days)
    has_min_samples = col("n") >= MIN_SAMPLE_SIZE

    reference_df = read_split(registry.spark, registry.run_dir(production_version))
    drift_df = weekly_feature_drift(
        log_df.filter((logged_at >= start) & (logged_at < end)), reference_df
    )
    outcomes_df = prediction_outcomes(
        log_df.filter((logged_at >= start - horizon) & (logged_at < end - horizon)),
        shop,
    )
    metrics_df = outcomes_df.groupBy(truncate_to_week(logged_at + horizon)).agg(
        *classification_aggregates()
    )
    baseline_f1 = registry.versions()[production_version]["metrics"]["f1"]
    breaches = {
        "drift": drift_df.filter(has_min_samples & col("drift_detected")),
        "f1_dropped": metrics_df.filter(
            has_min_samples & (baseline_f1 - col("f1") > ALERT_DROP)
        ),
    }
    return [
        trigger for trigger, breach_df in breaches.items() if not breach_df.isEmpty()
    ]


def _has_month_elapsed(since: datetime, now: datetime) -> bool:
    return now - since >= timedelta(days=monthrange(since.year, since.month)[1])


def _week_start(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(days=timestamp.weekday())
