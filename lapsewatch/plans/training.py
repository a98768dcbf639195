"""Jobs that train, compare, tune and retrain churn models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from lapsewatch.config import (
    AS_OF,
    BASELINE_BOOSTING,
    COMPACT_BOOSTING,
    COMPACT_FEATURES,
    CUSTOMER,
    FEATURES,
    FULL_BOOSTING,
    LABEL,
    PREDICTED,
    PROBABILITY,
    RFM_FEATURES,
    SCORING_DATE,
    SEARCH_SPACE,
    SEED,
    TIME_WINDOWS,
    BoostingParams,
    FeatureSet,
    SearchSpace,
    TimeWindows,
)
from lapsewatch.functions.times import at, truncate_to_day, elapsed_days
from lapsewatch.models import retraining, selection, training
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.models.training import MODEL_FOLDER
from lapsewatch.operators import labels, snapshots
from lapsewatch.operators.evaluation import METRICS, classification_metrics
from lapsewatch.operators.frames import small_table, union_by_name
from lapsewatch.operators.splits import TEST, TRAIN, rows_of, stratified_split
from lapsewatch.plans.inputs import load_labelled_customers, load_shop_and_snapshot
from lapsewatch.plans.preparation import impute_medians
from lapsewatch.plans.scoring import score_in_service
from lapsewatch.sources.csv_files import read_shop_csv, write_csv
from lapsewatch.sources.storage import (
    frees_scratch,
    materialize,
    new_scratch_path,
    store_table,
    write_document,
)
from lapsewatch.sources.tables import Shop, read_shop, read_table

_ACTIVITY_FEATURES = FeatureSet(("last_purchase", "total_orders", "monetary"))
_SEARCH_SCHEMA = (
    "candidate int, n_trees int, learning_rate double, max_leaves int, min_leaf_rows int, feature_share double, "
    "n_train bigint, n_test bigint, fold_roc_auc array<double>, mean_roc_auc double, is_best boolean, "
    "test_roc_auc double"
)


@frees_scratch
def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_csv: bool = False,
    settings: BoostingParams = FULL_BOOSTING,
    windows: TimeWindows = TIME_WINDOWS,
    single_line: bool = False,
) -> DataFrame:
    """Train and save a model end to end from the five shop tables, and return every customer's score.

    Writes ``features.csv``, ``split``, ``model``, ``scores``, ``metrics.json`` and ``report.json``,
    overwriting any previous output. CSV exports are parsed once; set ``single_line`` if no value
    contains a line break, so that Spark can split a large file across tasks.
    """
    out_dir = out_dir or new_scratch_path(spark, "training")
    if from_csv:
        shop = Shop(
            *map(
                materialize,
                read_shop_csv(spark, data_dir, multiline=not single_line)
                .by_name()
                .values(),
            )
        )
    else:
        shop = read_shop(spark, data_dir)
    snapshot = labels.get_training_snapshot(shop.orders, windows)
    labelled_df = materialize(snapshots.training_table(shop, snapshot, windows))
    write_csv(labelled_df, f"{out_dir}/features.csv")
    metadata = {"snapshot": snapshot, "windows": asdict(windows)}
    return training.train_and_evaluate(
        labelled_df, out_dir, FEATURES, settings, **metadata
    ).scores


@frees_scratch
def train_compact_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingParams = COMPACT_BOOSTING,
) -> DataFrame:
    """Train, save and evaluate the compact model, which uses four numerical features and the customer's state."""
    labelled_df = load_labelled_customers(
        spark, data_dir, CUSTOMER, *COMPACT_FEATURES.names, LABEL
    )
    out_dir = out_dir or new_scratch_path(spark, "compact-training")
    return training.train_and_evaluate(
        labelled_df, out_dir, COMPACT_FEATURES, settings
    ).scores


@frees_scratch
def train_baseline_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingParams = BASELINE_BOOSTING,
) -> DataFrame:
    """Train and evaluate a baseline on three basic activity features, as a benchmark for more complex models.

    The later order count determines the label, so it is excluded to avoid target leakage.
    """
    shop, snapshot = load_shop_and_snapshot(spark, data_dir)
    activity = labels.baseline_activity(shop, snapshot)
    activity = activity.withColumn(
        "last_purchase", elapsed_days(at(snapshot), col("last_purchase"))
    )
    out_dir = out_dir or new_scratch_path(spark, "baseline-training")
    return training.train_and_evaluate(
        activity, out_dir, _ACTIVITY_FEATURES, settings, snapshot=snapshot
    ).scores


@frees_scratch
def refit_full_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str = "1.0.0",
    settings: BoostingParams = FULL_BOOSTING,
) -> DataFrame:
    """Fit the model for deployment on all labelled customers, and save it with its features and version."""
    labelled_df = load_labelled_customers(spark, data_dir)
    model_dir = f"{out_dir or new_scratch_path(spark, 'refit')}/{MODEL_FOLDER}"
    model = training.fit_and_save(
        labelled_df, model_dir, FEATURES, settings, version=version
    )
    return model.score(labelled_df).drop(*FEATURES.names)


@frees_scratch
def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable logistic regression baseline on the RFM features and return its coefficients."""
    return training.logistic_coefficients(
        load_labelled_customers(spark, data_dir, CUSTOMER, *RFM_FEATURES.names, LABEL)
    )


@frees_scratch
def compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingParams = FULL_BOOSTING,
) -> DataFrame:
    """Compare logistic regression, decision tree, random forest and GBT on one test set; write ``test_scores``."""
    split_df = materialize(stratified_split(impute_medians(spark, data_dir)))
    train_df = rows_of(split_df, TRAIN)
    scores = selection.contender_scores(train_df, rows_of(split_df, TEST), settings)
    scores = store_table(
        scores, f"{out_dir or new_scratch_path(spark, 'comparison')}/test_scores"
    )
    count_columns = lit(train_df.count()).cast("long").alias("n_train"), col("n").alias(
        "n_test"
    )
    return classification_metrics(scores, ["model"]).select(
        "model", *count_columns, *METRICS
    )


@frees_scratch
def tune_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[BoostingParams] = selection.DEFAULT_CANDIDATES,
    folds: int = 5,
    random_draws: int = 0,
) -> DataFrame:
    """Cross-validate hyperparameters on the training set; save ``best_settings.json`` and the refitted ``model``.

    ``random_draws`` is the number of extra candidates to sample from a wide grid, for a random search.
    """
    candidates = [
        *candidates,
        *selection.random_settings(selection.SEARCH_SPACE, random_draws),
    ]
    out_dir = out_dir or new_scratch_path(spark, "tuning")
    train_df = materialize(
        rows_of(stratified_split(impute_medians(spark, data_dir)), TRAIN)
    )
    cv_results, best_params = selection.cross_validate(train_df, candidates, folds)
    write_document(spark, f"{out_dir}/best_settings.json", asdict(best_params))
    training.fit_and_save(train_df, f"{out_dir}/{MODEL_FOLDER}", FEATURES, best_params)
    return cv_results


@frees_scratch
def random_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ranges: SearchSpace = SEARCH_SPACE,
    draws: int = 4,
    seed: int = SEED,
    folds: int = 5,
) -> DataFrame:
    """Cross-validate hyperparameters sampled from ``ranges`` and evaluate the best candidate on the test set.

    Saves ``best_settings.json`` and the ``model`` refitted with those settings on the full training set.
    """
    candidates = selection.random_settings(
        selection.settings_grid(FULL_BOOSTING, **asdict(ranges)), draws, seed
    )
    out_dir = out_dir or new_scratch_path(spark, "search")
    split_df = materialize(stratified_split(impute_medians(spark, data_dir)))
    train_df = rows_of(split_df, TRAIN)
    test_df = rows_of(split_df, TEST)
    cv_results, best_params = selection.cross_validate(train_df, candidates, folds)
    write_document(spark, f"{out_dir}/best_settings.json", asdict(best_params))
    model = training.fit_and_save(
        train_df, f"{out_dir}/{MODEL_FOLDER}", FEATURES, best_params
    )
    test_metrics = classification_metrics(model.score(test_df)).first()
    n_train = train_df.count()
    trials = cv_results.collect()

    def summarize_candidate(candidate_id: int, params: BoostingParams) -> tuple:
        fold_rows = sorted(
            (trial for trial in trials if trial.candidate == candidate_id),
            key=lambda trial: trial.fold,
        )
        param_values = (
            params.trees,
            params.rate,
            2**params.depth,
            params.min_leaf_rows,
            params.feature_share,
        )
        result_values = (
            fold_rows[0].mean_roc_auc,
            fold_rows[0].is_best,
            test_metrics.roc_auc if fold_rows[0].is_best else None,
        )
        return (
            candidate_id,
            *param_values,
            n_train,
            test_metrics.n,
            [trial.roc_auc for trial in fold_rows],
            *result_values,
        )

    return small_table(
        spark,
        (
            summarize_candidate(*indexed_candidate)
            for indexed_candidate in enumerate(candidates, start=1)
        ),
        _SEARCH_SCHEMA,
    )


@frees_scratch
def backtest_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingParams = FULL_BOOSTING,
) -> DataFrame:
    """Fit on the oldest monthly snapshot and score every month from the date the training labels became available.

    Writes ``scores`` and per-month ``metrics``. The ``model`` is saved only if at least one month is scored.
    """
    out_dir = out_dir or new_scratch_path(spark, "backtest")
    monthly_df = snapshots.monthly_snapshots(read_shop(spark, data_dir))
    labelled_df = materialize(
        monthly_df.select(
            truncate_to_day(AS_OF).alias("snapshot_date"),
            CUSTOMER,
            *FEATURES.names,
            LABEL,
        )
    )
    snapshot_date = col("snapshot_date")
    trained_on = lit(labelled_df.agg(F.min("snapshot_date")).first()[0]).cast("date")
    test_df = labelled_df.filter(
        snapshot_date >= date_add(trained_on, TIME_WINDOWS.prediction_days)
    )
    if test_df.isEmpty():
        scored_df = test_df.selectExpr(
            "*", f"double(NULL) AS {PROBABILITY}", f"int(NULL) AS {PREDICTED}"
        )
    else:
        train_df = labelled_df.filter(snapshot_date == trained_on)
        scored_df = training.fit_and_save(
            train_df, f"{out_dir}/{MODEL_FOLDER}", FEATURES, settings
        ).score(test_df)
    columns = (
        snapshot_date,
        CUSTOMER,
        trained_on.alias("trained_on"),
        LABEL,
        PROBABILITY,
        PREDICTED,
    )
    scores = store_table(scored_df.select(*columns), f"{out_dir}/scores")
    store_table(classification_metrics(scores, ["snapshot_date"]), f"{out_dir}/metrics")
    return scores


@frees_scratch
def retrain_on_trigger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingParams = FULL_BOOSTING,
) -> DataFrame:
    """Train a new version on drift, a drop in F1 or a month after the last version; return the version history.

    ``out_dir`` is the model registry. The job can run on any schedule, as each complete week is evaluated once.
    """
    registry = ModelRegistry(spark, out_dir or new_scratch_path(spark, "registry"))
    log = read_table(spark, data_dir, "serving_log")
    retraining.retrain_if_due(registry, read_shop(spark, data_dir), log, settings)
    return retraining.version_history(registry)


@frees_scratch
def retrain_now(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str,
    as_of: datetime = SCORING_DATE,
    settings: BoostingParams = FULL_BOOSTING,
) -> DataFrame:
    """Train a new version dated ``as_of`` without waiting for a trigger; return the version history."""
    registry = ModelRegistry(spark, registry_dir)
    if (
        retraining.train_version(
            registry, read_shop(spark, data_dir), as_of, ["manual"], settings
        )
        is None
    ):
        raise ValueError("there are no labelled customers to fit a model on")
    return retraining.version_history(registry)


@frees_scratch
def refit_into_service(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str,
    as_of: datetime = SCORING_DATE,
    settings: BoostingParams = FULL_BOOSTING,
) -> DataFrame:
    """Fit a version on all labelled customers and deploy it, regardless of triggers; return the version history."""
    registry = ModelRegistry(spark, registry_dir)
    retraining.refit_version(registry, read_shop(spark, data_dir), as_of, settings)
    return retraining.version_history(registry)


def roll_back_model(
    spark: SparkSession, registry_dir: str, version: int | None = None
) -> DataFrame:
    """Roll back to an earlier model version (default: the previous one); return the version history."""
    registry = ModelRegistry(spark, registry_dir)
    registry.roll_back(version)
    return retraining.version_history(registry)


@frees_scratch
def retrain_and_roll_back(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str,
    as_of: datetime = SCORING_DATE,
    settings: BoostingParams = FULL_BOOSTING,
) -> DataFrame:
    """Test a rollback by scoring with the deployed version, a refitted version and then the original again."""

    def score_after(action: str) -> DataFrame:
        scored_df = score_in_service(spark, data_dir, registry_dir, as_of)
        return materialize(scored_df.select(lit(action).alias("action"), "*"))

    original_version = ModelRegistry(spark, registry_dir).in_service()
    release_scores = score_after("release")
    refit_into_service(spark, data_dir, registry_dir, as_of, settings)
    retrain_scores = score_after("manual_retrain")
    roll_back_model(spark, registry_dir, original_version)
    return union_by_name([release_scores, retrain_scores, score_after("rollback")])
