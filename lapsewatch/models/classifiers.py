"""Spark ML churn classifiers, with helpers for training and scoring."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.config import (
    CUSTOMER,
    LABEL,
    PREDICTED,
    PROBABILITY,
    SEED,
    BoostingParams,
)
from lapsewatch.functions.risk import predicted_class
from lapsewatch.models.preparation import FEATURES_COL
from lapsewatch.session import cache_memory
from lapsewatch.sources.storage import get_shared_dir

_COLUMN_PARAMS = {"featuresCol": FEATURES_COL, "labelCol": LABEL}

# Tree training runs one job per tree level, so avoid over-partitioning small inputs, while keeping
# partitions of large inputs small enough to fit in task memory. Partitioning affects the fitted
# model, so it is derived only from the input size and never from the cluster configuration.
_MIN_ROWS_PER_TASK = 2_000
_MAX_BYTES_PER_TASK = 128 << 20
_TASKS_FOR_SMALL_INPUTS = 8
_SMALL_INPUT_BYTES = 384 << 20
# Each tree level waits for its last task, so larger task counts use a multiple of common core counts.
_TASK_MULTIPLE = 24
# Tree training caches one bin per feature, even for sparse rows, plus each row's label and residuals.
_BYTES_PER_INPUT, _BYTES_PER_ROW = 4, 400
# Concurrent fits leave memory headroom for skew in the cached data across executors.
_MOST_FITS_AT_ONCE, _CACHE_SHARE = 8, 0.6


def boosted_trees(settings: BoostingParams) -> GBTClassifier:
    return GBTClassifier(
        **_COLUMN_PARAMS,
        maxIter=settings.trees,
        stepSize=settings.rate,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(float(settings.feature_share)),
        maxBins=settings.bins,
        seed=settings.seed,
    )


def decision_tree(
    depth: int = 5, min_leaf_rows: int = 20, seed: int = SEED
) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        **_COLUMN_PARAMS,
        maxDepth=depth,
        minInstancesPerNode=min_leaf_rows,
        maxBins=BoostingParams.bins,
        seed=seed,
    )


def random_forest(
    trees: int = 50, depth: int = 7, min_leaf_rows: int = 10, seed: int = SEED
) -> RandomForestClassifier:
    """Build a random forest that samples a third of the features at each split.

    Most features are one-hot indicators, so a smaller subset would often contain no numeric feature.
    """
    return RandomForestClassifier(
        **_COLUMN_PARAMS,
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=min_leaf_rows,
        featureSubsetStrategy="onethird",
        maxBins=BoostingParams.bins,
        seed=seed,
    )


def logistic_regression(n_rows: int) -> LogisticRegression:
    """Build a logistic regression that minimizes total log loss plus half the squared L2 norm of the weights.

    Spark averages the loss over rows, so the penalty is divided by the row count.
    """
    return LogisticRegression(
        **_COLUMN_PARAMS,
        regParam=1 / n_rows,
        standardization=False,
        tol=1e-10,
        maxIter=200,
    )


def fit_classifier(classifier: Estimator, prepared_df: DataFrame) -> Model:
    """Fit on prepared rows deterministically, regardless of cluster, input partitioning or row order."""
    return classifier.fit(checkpoint_training_input(prepared_df))


def checkpoint_training_input(prepared_df: DataFrame) -> DataFrame:
    """Checkpoint prepared rows with deterministic partitioning and order. The result is reusable across fits."""
    n_rows = prepared_df.count()
    if n_rows == 0:
        raise ValueError("there are no labelled customers to fit a model on")
    n_partitions = _task_count(
        n_rows, n_rows * _cached_row_bytes(_input_count(prepared_df))
    )
    partitioned_df = (
        prepared_df.repartition(n_partitions, CUSTOMER)
        .sortWithinPartitions(CUSTOMER)
        .select(FEATURES_COL, LABEL)
    )
    # Truncate the lineage first, as every training job would otherwise include it. Boosting uses
    # the same checkpoint directory to truncate its own growing lineage.
    get_shared_dir(prepared_df.sparkSession)
    return partitioned_df.checkpoint()


def max_parallel_fits(training_df: DataFrame) -> int:
    """Return how many tree fits can run concurrently on the output of :func:`checkpoint_training_input`.

    Each fit caches its own binned copy of the data. Copies that spill to disk are reread at every
    tree level, which is slower than queuing the fits. Concurrency does not affect the fitted models.
    """
    return estimate_max_parallel_fits(training_df, _input_count(training_df))


def estimate_max_parallel_fits(df: DataFrame, n_features: int) -> int:
    """Estimate :func:`max_parallel_fits` for data that will have ``n_features`` after preparation."""
    cached_bytes = df.count() * _cached_row_bytes(n_features)
    return max(
        1,
        min(
            _MOST_FITS_AT_ONCE,
            int(_CACHE_SHARE * cache_memory(df.sparkSession) / cached_bytes),
        ),
    )


def with_scores(classifier: Model, prepared_df: DataFrame) -> DataFrame:
    """Add ``churn_probability`` and ``predicted_churn`` to prepared rows."""
    probability = vector_to_array(col(classifier.getProbabilityCol()))[1].alias(
        PROBABILITY
    )
    scored_df = classifier.transform(prepared_df).select(
        *prepared_df.columns, probability
    )
    return scored_df.withColumn(PREDICTED, predicted_class())


def _input_count(prepared_df: DataFrame) -> int:
    return prepared_df.schema[FEATURES_COL].metadata["ml_attr"]["num_attrs"]


def _cached_row_bytes(n_features: int) -> int:
    return _BYTES_PER_ROW + _BYTES_PER_INPUT * n_features


def _task_count(n_rows: int, size: int) -> int:
    if size <= _SMALL_INPUT_BYTES:
        return min(_TASKS_FOR_SMALL_INPUTS, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
    return _TASK_MULTIPLE * math.ceil(size / (_TASK_MULTIPLE * _MAX_BYTES_PER_TASK))
