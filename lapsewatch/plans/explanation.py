"""Jobs that explain churn scores from a saved model or the exported model.

Jobs on current customers use the saved model in ``model_dir`` if given, otherwise the exported ``model_trees``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, least, lit

from lapsewatch.config import CUSTOMER, FEATURES, LABEL, PROBABILITY, SCORING_DATE
from lapsewatch.models import explanation, forest
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.models.training import MODEL_FOLDER, read_split
from lapsewatch.operators import evaluation
from lapsewatch.operators.snapshots import scoring_features
from lapsewatch.operators.splits import TEST, rows_of
from lapsewatch.plans.features import features_as_of
from lapsewatch.sources.storage import (
    frees_scratch,
    materialize,
    new_scratch_path,
    store_table,
    store_tables,
)
from lapsewatch.sources.tables import read_shop, read_table


@frees_scratch
def evaluate_and_explain_model(
    spark: SparkSession, run_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return feature contributions for each test set customer, and write the model's evaluation tables.

    ``run_dir`` is the output directory of a training job.
    """
    model = ChurnModel.load(spark, f"{run_dir}/{MODEL_FOLDER}")
    split = read_split(spark, run_dir)
    scored = model.score(rows_of(split, TEST))
    trees = forest.load_forest(spark, model)
    explained = materialize(
        explanation.explain(scored, trees, model.preparation.prepared_columns())
    )
    score_counts = evaluation.cumulative_score_counts(explained)
    metrics = materialize(evaluation.metrics_from_score_counts(score_counts))
    store_tables(
        out_dir or new_scratch_path(spark, "evaluation"),
        {
            "metrics": metrics,
            "confusion_matrix": evaluation.confusion_matrix(explained),
            "roc_curve": evaluation.roc_curve(score_counts).withColumn(
                "roc_auc", metrics.select("roc_auc").scalar()
            ),
            "precision_recall_curve": evaluation.precision_recall_curve(score_counts),
            "split_importance": forest.feature_importance(spark, model),
            "shapley_importance": explanation.compute_shap_importance(explained),
            "recency_dependence": explanation.compute_shap_dependence(
                explained, "recency"
            ),
        },
    )
    contributions = explanation.unpivot_contributions(
        explained, [CUSTOMER, LABEL, PROBABILITY]
    )
    return contributions.select(
        CUSTOMER, "feature", LABEL, PROBABILITY, "base_value", "contribution"
    )


@frees_scratch
def explain_current_customers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    as_of: datetime = SCORING_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Score current customers with a saved model and write all ranked contributions to the ``reasons`` table."""
    model = ChurnModel.load(spark, model_dir)
    scored = model.score(
        scoring_features(read_shop(spark, data_dir), as_of, model.windows)
    )
    explained = explanation.explain(
        scored, forest.load_forest(spark, model), model.preparation.prepared_columns()
    )
    reasons = explanation.rank_contributions(explained, [CUSTOMER, PROBABILITY]).select(
        CUSTOMER,
        "feature",
        "numeric_value",
        "text_value",
        "contribution",
        "rank",
        "base_value",
        PROBABILITY,
    )
    return store_table(
        reasons, f"{out_dir or new_scratch_path(spark, 'explanations')}/reasons"
    )


def feature_importance(spark: SparkSession, model_dir: str) -> DataFrame:
    """Rank a saved model's features by split count, with each feature's share of the total gain."""
    return forest.feature_importance(spark, ChurnModel.load(spark, model_dir))


@frees_scratch
def shapley_values(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SCORING_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Decompose every current customer's score into exact additive contributions (SHAP values)."""
    return explanation.unpivot_contributions(
        _explain_predictions(spark, data_dir, as_of, model_dir)
    )


@frees_scratch
def shapley_importance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SCORING_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank features by SHAP importance, their average impact on customers' scores."""
    return explanation.compute_shap_importance(
        _explain_predictions(spark, data_dir, as_of, model_dir)
    )


@frees_scratch
def shapley_distribution(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SCORING_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Summarize the spread and direction of each numerical feature's contributions by feature value quartile."""
    return explanation.summarize_contributions_by_quartile(
        _explain_predictions(spark, data_dir, as_of, model_dir), FEATURES.numerical
    )


@frees_scratch
def top_churn_reasons(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SCORING_DATE,
    k: int = 3,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the ``k`` features with the largest impact on each customer's churn score."""
    return explanation.get_top_contributions(
        _explain_predictions(spark, data_dir, as_of, model_dir), k
    )


@frees_scratch
def shapley_dependence(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SCORING_DATE,
    feature: str = "recency",
    model_dir: str | None = None,
) -> DataFrame:
    """Compute SHAP dependence: how a feature's contribution to the churn score varies with its value."""
    return explanation.compute_shap_dependence(
        _explain_predictions(spark, data_dir, as_of, model_dir), feature
    )


@frees_scratch
def shapley_interactions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SCORING_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Summarize the effect of recency, in 30-day buckets, by order frequency (1, 2 and 3+ orders)."""
    buckets = {
        "recency": floor(col("recency") / 30),
        "frequency": least("frequency", lit(3)),
    }
    return explanation.summarize_interactions(
        _explain_predictions(spark, data_dir, as_of, model_dir), buckets
    )


def _explain_predictions(
    spark: SparkSession, data_dir: str, as_of: datetime, model_dir: str | None
) -> DataFrame:
    if model_dir is not None:
        model = ChurnModel.load(spark, model_dir)
        customers = scoring_features(read_shop(spark, data_dir), as_of, model.windows)
        return explanation.explain(
            customers,
            forest.load_forest(spark, model),
            model.preparation.prepared_columns(),
        )
    exported_forest = forest.Forest.from_table(
        read_table(spark, data_dir, "model_trees")
    )
    return explanation.explain(features_as_of(spark, data_dir, as_of), exported_forest)
