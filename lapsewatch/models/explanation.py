"""SHAP explanations for every scored customer, and reports derived from them.

The reports take ``explained_df``, the output of :func:`explain`. No sampling is used.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    pandas_udf,
    struct,
    transform,
    try_divide,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lapsewatch.config import CUSTOMER, PROBABILITY
from lapsewatch.functions.risk import log_odds_to_probability
from lapsewatch.models import tree_shap
from lapsewatch.models.forest import Forest
from lapsewatch.operators.frames import unpivot_numeric, with_rank
from lapsewatch.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    quantiles_from_counts,
    value_counts,
)
from lapsewatch.sources.storage import materialize

CONTRIBUTIONS_COL = "contributions"

# Pickle the TreeSHAP module by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(tree_shap)


def explain(
    customers_df: DataFrame, forest: Forest, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add ``base_value`` and ``contributions``, a struct of SHAP values. Together they sum to the log-odds.

    Rows are processed in Arrow batches without a shuffle, and only the model inputs are sent to Python.
    """
    feature_names = list(forest.features.names)
    trees = forest.trees
    shap_fn = tree_shap.shapley_values

    @pandas_udf(StructType([StructField(name, DoubleType()) for name in feature_names]))
    def compute_contributions(batch: pd.DataFrame) -> pd.DataFrame:
        feature_matrix = np.ascontiguousarray(batch.to_numpy(dtype=float).T)
        return pd.DataFrame(shap_fn(trees, feature_matrix).T, columns=feature_names)

    inputs = struct(
        *(
            value.alias(name)
            for name, value in zip(feature_names, forest.inputs(columns))
        )
    )
    return customers_df.withColumns(
        {
            CONTRIBUTIONS_COL: compute_contributions(inputs),
            "base_value": lit(forest.base_value()),
        }
    )


def unpivot_contributions(
    explained_df: DataFrame, id_cols: Sequence[str] = (CUSTOMER,)
) -> DataFrame:
    """Unpivot to one row per customer and feature, with the feature value in a numeric or text column."""

    def build_struct_sql(name: str) -> str:
        numeric_sql, text_sql = (
            ("NULL", name)
            if isinstance(explained_df.schema[name].dataType, StringType)
            else (name, "NULL")
        )
        values_sql = (
            f"double({numeric_sql}) AS numeric_value, string({text_sql}) AS text_value"
        )
        return f"struct('{name}' AS feature, {values_sql}, {CONTRIBUTIONS_COL}.{name} AS contribution)"

    return explained_df.selectExpr(
        *id_cols,
        f"inline(array({', '.join(map(build_struct_sql, _get_feature_names(explained_df)))}))",
        "base_value",
    )


def compute_shap_importance(explained_df: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution and include each feature's share of the total."""
    importance_col = "mean_abs_contribution"
    means_df = (
        unpivot_contributions(explained_df, [])
        .groupBy("feature")
        .agg(avg(F.abs("contribution")).alias(importance_col))
    )
    global_window = Window.partitionBy()
    share = try_divide(importance_col, F.sum(importance_col).over(global_window))
    return with_rank(
        means_df.withColumn("share", share), desc(importance_col), "feature"
    )


def summarize_contributions_by_quartile(
    explained_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the mean and percentiles of each numeric feature's contributions per quartile of its values."""
    explained_df = materialize(explained_df.drop(CUSTOMER))
    quartiles_df = exact_quantiles(
        unpivot_numeric(explained_df, features), ["feature"], QUARTILES
    )
    edges_df = quartiles_df.select(
        "feature", transform("quantiles", lambda edge: F.round(edge, 6)).alias("edges")
    )
    bucket = reduce(
        operator.add,
        ((col("edges")[i] < col("rounded")).cast("int") for i in range(len(QUARTILES))),
    )
    group_cols = ["feature", "value_bucket"]
    bucketed_df = (
        unpivot_contributions(explained_df, [])
        .join(broadcast(edges_df), "feature")
        .withColumn("rounded", F.round("numeric_value", 6))
        .select(
            "feature", bucket.alias("value_bucket"), col("contribution").alias("value")
        )
    )
    counts_df = materialize(value_counts(bucketed_df, group_cols))
    means_df = counts_df.groupBy(*group_cols).agg(
        (F.sum(col("value") * col("n")) / F.sum("n")).alias("mean_contribution")
    )
    percentile_cols = (
        col("quantiles")[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))
    )
    return (
        quantiles_from_counts(counts_df, group_cols, (0.05, 0.5, 0.95))
        .join(means_df, group_cols)
        .select(
            *group_cols,
            col("n").alias("n_customers"),
            "mean_contribution",
            *percentile_cols,
        )
    )


def get_top_contributions(explained_df: DataFrame, k: int = 3) -> DataFrame:
    """Return each customer's top ``k`` contributions by absolute value, ranked within the row."""
    contribution_exprs = {
        name: f"{CONTRIBUTIONS_COL}.{name}" for name in _get_feature_names(explained_df)
    }
    struct_exprs = (
        f"struct(-round(abs({expr}), 9), '{name}' AS feature, {expr} AS contribution)"
        for name, expr in contribution_exprs.items()
    )
    top_k = F.expr(
        f"posexplode(slice(sort_array(array({', '.join(struct_exprs)})), 1, {k})) AS (place, reason)"
    )
    probability = log_odds_to_probability(
        F.expr(" + ".join(["base_value", *contribution_exprs.values()]))
    ).alias(PROBABILITY)
    return explained_df.select(CUSTOMER, "base_value", probability, top_k).selectExpr(
        CUSTOMER,
        "place + 1 AS rank",
        "reason.feature",
        "reason.contribution",
        "base_value",
        PROBABILITY,
    )


def rank_contributions(
    explained_df: DataFrame, id_cols: Sequence[str] = (CUSTOMER,)
) -> DataFrame:
    """Return :func:`unpivot_contributions` with a per-customer ``rank``, as in :func:`get_top_contributions`."""
    sort_keys = (
        f"struct(-round(abs({CONTRIBUTIONS_COL}.{name}), 9), '{name}' AS feature)"
        for name in _get_feature_names(explained_df)
    )
    ranked_df = explained_df.withColumn(
        "_ranking", F.expr(f"sort_array(array({', '.join(sort_keys)})).feature")
    )
    rank = array_position("_ranking", col("feature")).cast("int")
    return (
        unpivot_contributions(ranked_df, [*id_cols, "_ranking"])
        .withColumn("rank", rank)
        .drop("_ranking")
    )


def compute_shap_dependence(explained_df: DataFrame, feature: str) -> DataFrame:
    """Compute the mean, minimum and maximum contribution for each distinct value of a feature."""
    contribution = _contribution_col(feature)
    return explained_df.groupBy(feature).agg(
        count("*").alias("n_customers"),
        avg(contribution).alias("mean_contribution"),
        F.min(contribution).alias("min_contribution"),
        F.max(contribution).alias("max_contribution"),
    )


def summarize_interactions(
    explained_df: DataFrame, buckets: Mapping[str, Column]
) -> DataFrame:
    """Compute the mean contribution of each bucketed feature for each combination of buckets."""
    return explained_df.groupBy(
        *(
            bucket.cast("int").alias(f"{name}_bucket")
            for name, bucket in buckets.items()
        )
    ).agg(
        count("*").alias("n_customers"),
        *(
            avg(_contribution_col(name)).alias(f"mean_{name}_contribution")
            for name in buckets
        ),
    )


def _get_feature_names(explained_df: DataFrame) -> list[str]:
    return explained_df.schema[CONTRIBUTIONS_COL].dataType.names


def _contribution_col(feature: str) -> Column:
    return col(CONTRIBUTIONS_COL)[feature]
