"""The Spark ML stage that converts customer features into a model's input vector.

Spark's built-in stages differ from what the models need: ``Imputer`` uses approximate medians and
``StandardScaler`` uses the sample standard deviation.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from lapsewatch.config import UNKNOWN, FeatureSet
from lapsewatch.operators.encoding import category_counts
from lapsewatch.operators.imputation import fill_numeric, impute_sql, fit_medians
from lapsewatch.operators.scaling import ScalerParams, fit_standard
from lapsewatch.session import run_concurrently

FEATURES_COL = "model_input"

# The category list is sent to every task. Fitting fails above this limit rather than dropping categories.
MAX_CATEGORIES = 1_000_000


class FeaturePreparerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Imputes, standardizes and one-hot encodes features using training set statistics.

    The statistics are saved with the model, so a score never depends on other rows in the scoring batch.
    """

    medians = Param(
        Params._dummy(), "medians", "the fill value of each numerical feature"
    )
    scales = Param(
        Params._dummy(), "scales", "the mean and deviation of each numerical feature"
    )
    categories = Param(
        Params._dummy(),
        "categories",
        "the values that get an indicator, per categorical feature",
    )

    def feature_set(self) -> FeatureSet:
        return FeatureSet(
            tuple(self.getOrDefault("scales")), tuple(self.getOrDefault("categories"))
        )

    def standard_scales(self) -> dict[str, ScalerParams]:
        return {
            name: ScalerParams(*scale)
            for name, scale in self.getOrDefault("scales").items()
        }

    def slots(self) -> list[tuple[str, str | None]]:
        """Return ``(feature, category)`` for each vector slot. The category is ``None`` for numeric features."""
        indicators = [
            (name, value)
            for name, values in self.getOrDefault("categories").items()
            for value in values
        ]
        return [(name, None) for name in self.getOrDefault("scales")] + indicators

    def prepared_columns(self) -> dict[str, Column]:
        """Return an expression per feature that imputes missing values and standardizes numeric features."""
        medians = self.getOrDefault("medians")
        scales = self.standard_scales()
        numeric_cols = {
            name: expr(scale.sql(impute_sql(name, medians[name])))
            for name, scale in scales.items()
        }
        return numeric_cols | {
            name: coalesce(name, lit(UNKNOWN))
            for name in self.getOrDefault("categories")
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add the sparse input vector. Encoding a category takes one hash lookup regardless of cardinality."""
        prepared_cols = {
            f"_{name}": column for name, column in self.prepared_columns().items()
        }
        df = dataset.withColumns(prepared_cols)
        input_cols = [f"_{name}" for name in self.getOrDefault("scales")]
        for name, values in self.getOrDefault("categories").items():
            index_col = f"_{name}_place"
            one_hot_col = f"_{name}_indicators"
            df = StringIndexerModel.from_labels(
                values, f"_{name}", index_col, handleInvalid="keep"
            ).transform(df)
            # The encoder needs only the category count, and would reject an empty string as a category name.
            df = df.withMetadata(
                index_col, {"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}}
            )
            # The last index is reserved for unseen values, so dropping it encodes them as all zeros.
            df = (
                OneHotEncoder(inputCol=index_col, outputCol=one_hot_col, dropLast=True)
                .fit(df)
                .transform(df)
            )
            input_cols.append(one_hot_col)
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES_COL
        ).transform(df)
        numeric_metadata = {"ml_attr": {"num_attrs": len(self.slots())}}
        return assembled_df.select(
            *dataset.columns,
            col(FEATURES_COL).alias(FEATURES_COL, metadata=numeric_metadata),
        )


class FeaturePreparer(Estimator):
    """Fits a :class:`FeaturePreparerModel` with a one-hot indicator for every category in the training set."""

    def __init__(self, features: FeatureSet) -> None:
        super().__init__()
        self.features = features

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        (medians, scales), categories = run_concurrently(
            dataset.sparkSession,
            [lambda: self._fit_numbers(dataset), lambda: self._fit_categories(dataset)],
        )
        return FeaturePreparerModel()._set(
            medians=medians, scales=scales, categories=categories
        )

    def _fit_numbers(
        self, dataset: DataFrame
    ) -> tuple[dict[str, float], dict[str, ScalerParams]]:
        medians = fit_medians(dataset, self.features.numerical)
        scales = fit_standard(fill_numeric(dataset, medians), self.features.numerical)
        return medians, {name: _round_scale(*scale) for name, scale in scales.items()}

    def _fit_categories(self, dataset: DataFrame) -> dict[str, list[str]]:
        names = list(self.features.categorical)
        if not names:
            return {}
        category_rows = (
            category_counts(dataset.fillna(UNKNOWN, names), names)
            .limit(MAX_CATEGORIES + 1)
            .collect()
        )
        if len(category_rows) > MAX_CATEGORIES:
            raise ValueError(
                f"{', '.join(names)} have over {MAX_CATEGORIES} values; encode them as numbers first"
            )
        return {
            name: sorted(row.category for row in category_rows if row.feature == name)
            or [UNKNOWN]
            for name in names
        }


def _round_scale(mean: float | None, stddev: float) -> ScalerParams:
    """Round scaler parameters to remove floating-point noise that depends on summation order."""
    if mean is None:
        return ScalerParams(mean, stddev)
    decimals = 11 - math.floor(math.log10(max(abs(mean), stddev)))
    return ScalerParams(round(mean, decimals), float(f"{stddev:.11e}"))
