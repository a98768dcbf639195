"""A fitted churn model: a Spark ML pipeline of preprocessing and a classifier, with a manifest."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewatch.config import (
    CUSTOMER,
    FEATURES,
    LABEL,
    PREDICTED,
    PROBABILITY,
    RFM_FEATURES,
    FeatureSet,
    TimeWindows,
)
from lapsewatch.models.classifiers import fit_classifier, with_scores
from lapsewatch.models.preparation import FeaturePreparer, FeaturePreparerModel
from lapsewatch.sources.storage import exists, read_json, write_document

logger = logging.getLogger(__name__)

MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class ChurnModel:
    """A fitted churn pipeline. ``manifest`` and ``path`` are set when the model is loaded from storage."""

    stages: PipelineModel
    manifest: Mapping[str, Any] = field(default_factory=dict)
    path: str | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FeatureSet, classifier: Estimator
    ) -> ChurnModel:
        """Fit the preprocessor and classifier on materialized, labelled training data."""
        preprocessor = FeaturePreparer(features).fit(train_df)
        return cls(
            PipelineModel(
                [
                    preprocessor,
                    fit_classifier(classifier, preprocessor.transform(train_df)),
                ]
            )
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, available_features: FeatureSet = FEATURES
    ) -> ChurnModel:
        """Load a saved model. Raise ``ValueError`` if it requires features missing from ``available_features``."""
        if not exists(spark, f"{path}/{MANIFEST_FILE}"):
            raise FileNotFoundError(
                f"there is no saved churn model at {path}; train one first"
            )
        manifest = read_json(spark, f"{path}/{MANIFEST_FILE}")
        if missing := [
            name
            for name in manifest["features"]
            if name not in available_features.names
        ]:
            raise ValueError(
                f"the model at {path} needs features that this job does not build: {', '.join(missing)}"
            )
        return cls(PipelineModel.load(path), manifest, path)

    def save(self, spark: SparkSession, path: str, **metadata: Any) -> None:
        """Save the model, overwriting any existing one. The manifest is written last as a completion marker."""
        self.stages.write().overwrite().save(path)
        write_document(
            spark,
            f"{path}/{MANIFEST_FILE}",
            {"features": self.features.names, **metadata},
        )

    @property
    def preparation(self) -> FeaturePreparerModel:
        return self.stages.stages[0]

    @property
    def classifier(self) -> Model:
        return self.stages.stages[1]

    @property
    def features(self) -> FeatureSet:
        return self.preparation.feature_set()

    @property
    def windows(self) -> TimeWindows:
        """The time windows used to build the training features. Scoring features must use the same windows."""
        return TimeWindows(**self.manifest.get("windows", {}))

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``churn_probability`` and ``predicted_churn``. An absent feature counts as missing, with a warning."""
        dtypes = dict.fromkeys(self.features.numerical, "double") | dict.fromkeys(
            self.features.categorical, "string"
        )
        missing_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in dtypes.items()
            if name not in customers.columns
        }
        if missing_cols:
            logger.warning("Scoring without the features %s", ", ".join(missing_cols))
        scored = with_scores(
            self.classifier,
            self.preparation.transform(customers.withColumns(missing_cols)),
        )
        return scored.select(*customers.columns, PROBABILITY, PREDICTED)

    def predict(
        self, customers: DataFrame, key_cols: Sequence[str] = (CUSTOMER,)
    ) -> DataFrame:
        """Score customers and return the key columns, the three RFM features, churn probability and ``is_churn``."""
        return self.score(customers).select(
            *key_cols, *RFM_FEATURES.names, PROBABILITY, col(PREDICTED).alias(LABEL)
        )
