"""Training runs: split, fit, save, reload and evaluate."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.config import (
    CUSTOMER,
    LABEL,
    PREDICTED,
    PROBABILITY,
    RFM_FEATURES,
    BoostingParams,
    FeatureSet,
)
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.models.classifiers import boosted_trees, logistic_regression
from lapsewatch.operators.evaluation import classification_metrics
from lapsewatch.operators.frames import small_table
from lapsewatch.operators.splits import SPLIT, TEST, TRAIN, rows_of, stratified_split
from lapsewatch.sources.storage import store_table, write_document

logger = logging.getLogger(__name__)

# Subdirectories of a training run that downstream jobs read.
MODEL_FOLDER = "model"
SPLIT_FOLDER = "split"


@dataclass(frozen=True)
class TrainingRun:
    """The reloaded model, its scores for all labelled customers and its metrics on the test set."""

    model: ChurnModel
    scores: DataFrame
    metrics: dict[str, float | None]


def fit_and_save(
    labelled_df: DataFrame,
    model_dir: str,
    features: FeatureSet,
    settings: BoostingParams,
    **metadata: Any,
) -> ChurnModel:
    """Fit boosted trees on materialized data, save them with ``metadata`` and return the reloaded model."""
    spark = labelled_df.sparkSession
    model = ChurnModel.fit(labelled_df, features, boosted_trees(settings))
    model.save(spark, model_dir, settings=asdict(settings), **metadata)
    return ChurnModel.load(spark, model_dir, features)


def fit_with_holdout(
    labelled_df: DataFrame,
    out_dir: str,
    features: FeatureSet,
    settings: BoostingParams,
    **metadata: Any,
) -> tuple[ChurnModel, DataFrame]:
    """Save a stratified split and a model fitted on its training set; return both."""
    input_df = labelled_df.select(CUSTOMER, *features.names, LABEL)
    split_df = store_table(stratified_split(input_df), f"{out_dir}/{SPLIT_FOLDER}")
    return (
        fit_and_save(
            rows_of(split_df, TRAIN),
            f"{out_dir}/{MODEL_FOLDER}",
            features,
            settings,
            **metadata,
        ),
        split_df,
    )


def read_split(spark: SparkSession, run_dir: str) -> DataFrame:
    """Read a training run's labelled customers with their train/test assignments."""
    return spark.read.parquet(f"{run_dir}/{SPLIT_FOLDER}")


def train_and_evaluate(
    labelled_df: DataFrame,
    out_dir: str,
    features: FeatureSet,
    settings: BoostingParams,
    **metadata: Any,
) -> TrainingRun:
    """:func:`fit_with_holdout`, then write ``scores``, ``metrics.json`` and ``report.json``."""
    spark = labelled_df.sparkSession
    model, split_df = fit_with_holdout(
        labelled_df, out_dir, features, settings, **metadata
    )
    scores_df = store_table(
        model.score(split_df).select(CUSTOMER, LABEL, SPLIT, PROBABILITY, PREDICTED),
        f"{out_dir}/scores",
    )
    metrics = classification_metrics(rows_of(scores_df, TEST)).first().asDict()
    report = metadata | _build_split_report(scores_df)
    write_document(spark, f"{out_dir}/metrics.json", metrics)
    write_document(spark, f"{out_dir}/report.json", report)
    logger.info("Trained on %s; test metrics: %s", report, metrics)
    return TrainingRun(model, scores_df, metrics)


def logistic_coefficients(
    labelled_df: DataFrame, features: FeatureSet = RFM_FEATURES
) -> DataFrame:
    """Fit a logistic regression on standardized numeric features and return its intercept and coefficients.

    The result is empty unless both classes are present.
    """
    label_counts = dict(labelled_df.groupBy(LABEL).count().collect())
    terms = []
    if len(label_counts) == 2:
        model = ChurnModel.fit(
            labelled_df,
            FeatureSet(features.numerical),
            logistic_regression(sum(label_counts.values())),
        )
        scales = model.preparation.standard_scales()
        weights = model.classifier.coefficients.toArray().tolist()
        terms.append(("intercept", None, None, model.classifier.intercept))
        terms += [
            (name, *scales[name], weight) for name, weight in zip(scales, weights)
        ]
    return small_table(
        labelled_df.sparkSession,
        terms,
        "term string, mean double, deviation double, coefficient double",
    )


def _build_split_report(split_df: DataFrame) -> dict[str, dict]:
    counts = split_df.groupBy(SPLIT, LABEL).count().collect()
    total = sum(n for _, _, n in counts)
    return {
        "split_sizes": {
            name: sum(n for split, _, n in counts if split == name)
            for name in (TRAIN, TEST)
        },
        "label_shares": {
            value: sum(n for _, label, n in counts if label == value) / total
            for value in (0, 1)
        },
    }
