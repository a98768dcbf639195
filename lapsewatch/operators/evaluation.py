"""Classifier evaluation with churn as the positive class. Metrics are exact unless named as approximate.

The operators take ``scored_df`` rows with ``is_churn``, ``churn_probability`` and ``predicted_churn``,
and group them by the ``by`` columns. If ``by`` is empty, all rows form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from lapsewatch.config import (
    CAMPAIGN,
    CUSTOMER,
    LABEL,
    PREDICTED,
    PROBABILITY,
    UNKNOWN,
    CampaignConfig,
)
from lapsewatch.functions.numbers import finite_sql, coalesce_zero
from lapsewatch.functions.times import truncate_to_day
from lapsewatch.operators.frames import aggregate
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.operators.quantiles import SKETCH_ACCURACY, levels_sql

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def _count_confusion_cell(label: int, predicted: int) -> Column:
    return count_if((col(LABEL) == label) & (col(PREDICTED) == predicted))


def _classification_metric_columns(
    n: Column, positives: Column, predicted_positives: Column, true_positives: Column
) -> list[Column]:
    """Build metric columns from the counts of rows, actual positives, predicted positives and true positives."""
    return [
        coalesce_zero(n).alias("n"),
        try_divide(
            n - (positives - true_positives) - (predicted_positives - true_positives), n
        ).alias("accuracy"),
        coalesce_zero(try_divide(true_positives, predicted_positives)).alias(
            "precision"
        ),
        coalesce_zero(try_divide(true_positives, positives)).alias("recall"),
        coalesce_zero(
            try_divide(2 * true_positives, positives + predicted_positives)
        ).alias("f1"),
    ]


def _roc_auc_expr() -> Column:
    """Compute ROC AUC from per-score counts: the share of churned/retained pairs ranked correctly, ties counting half."""
    u_statistic = F.sum(col("retained") * (col("churned_before") + col("churned") / 2))
    return try_divide(
        u_statistic, F.sum("churned").cast("double") * F.sum("retained")
    ).alias("roc_auc")


def classification_aggregates() -> list[Column]:
    """Return aggregates for ``n``, accuracy, precision, recall and F1. The last three are 0 on a zero denominator."""
    return _classification_metric_columns(
        count("*"), F.sum(LABEL), F.sum(PREDICTED), _count_confusion_cell(1, 1)
    )


def cumulative_score_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``churned`` and ``retained`` rows per distinct score, with running totals in descending score order.

    The exact ROC AUC, the ROC and precision-recall curves and the best threshold all share this one sort.
    """
    counts = scored_df.groupBy(*by, col(PROBABILITY).alias("threshold")).agg(
        count_if(col(LABEL) == 1).alias("churned"),
        count_if(col(LABEL) == 0).alias("retained"),
        F.sum(PREDICTED).alias("flagged"),
        _count_confusion_cell(1, 1).alias("hits"),
    )
    return with_running_totals(counts, by, [desc("threshold")], ["churned", "retained"])


def metrics_from_score_counts(
    score_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`classification_metrics` from the output of :func:`cumulative_score_counts`."""
    n = F.sum("churned") + F.sum("retained")
    return score_counts.groupBy(*by).agg(
        *_classification_metric_columns(
            n, F.sum("churned"), F.sum("flagged"), F.sum("hits")
        ),
        _roc_auc_expr(),
    )


def classification_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`classification_aggregates` and the exact ROC AUC, which is null unless both classes occur."""
    return metrics_from_score_counts(cumulative_score_counts(scored_df, by), by)


def confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group, one per combination of true and predicted class, including zero counts."""
    cells = [
        struct(
            lit(label).alias(LABEL),
            lit(predicted).alias(PREDICTED),
            _count_confusion_cell(label, predicted).alias("n"),
        )
        for label in (0, 1)
        for predicted in (0, 1)
    ]
    return (
        scored_df.groupBy(*by)
        .agg(array(*cells).alias("cells"))
        .select(*by, inline("cells"))
    )


def roc_curve(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve from :func:`cumulative_score_counts`, starting at (0, 0).

    Points between two identical segments are redundant and are dropped, except for the highest score's point.
    """
    # Each score is a segment between two consecutive points. Grouping the segments by endpoint
    # pairs adjacent segments without another ordered window.
    endpoints = score_counts.selectExpr(
        "*", "explode(array(false, true)) AS arrives"
    ).selectExpr(
        "*",
        "if(arrives, retained_through, retained_before) AS false_positives",
        "if(arrives, churned_through, churned_before) AS true_positives",
    )
    points = aggregate(
        endpoints,
        [*by, "false_positives", "true_positives", "churned_total", "retained_total"],
        threshold="max(threshold) FILTER (WHERE arrives)",
        is_first="any(churned_before + retained_before = 0)",
        turns="sum(if(arrives, churned, -churned)) != 0 OR sum(if(arrives, retained, -retained)) != 0",
    )
    return points.filter("is_first OR turns").selectExpr(
        *by,
        "false_positives",
        "true_positives",
        "threshold",
        "try_divide(false_positives, retained_total) AS fpr",
        "try_divide(true_positives, churned_total) AS tpr",
    )


def precision_recall_curve(
    score_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall at every threshold in :func:`cumulative_score_counts`."""
    true_positives = col("churned_through")
    predicted_positives = true_positives + col("retained_through")
    return score_counts.select(
        *by,
        predicted_positives.alias("n_flagged"),
        "threshold",
        true_positives.alias("true_positives"),
        (true_positives / predicted_positives).alias("precision"),
        coalesce_zero(try_divide(true_positives, "churned_total")).alias("recall"),
    )


def approximate_roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), n_quantiles: int = 500
) -> DataFrame:
    """Estimate ROC AUC in one pass, to within 1 / n_quantiles + 2 / SKETCH_ACCURACY of the exact value.

    Each class's scores are summarized by ``n_quantiles`` evenly spaced quantiles from a mergeable sketch.
    The bound is based on rank error, so it holds even for clustered or tied scores.
    """
    levels = levels_sql([(index + 0.5) / n_quantiles for index in range(n_quantiles)])
    churned_quantiles, retained_quantiles = (
        f"percentile_approx({PROBABILITY}, {levels}, {SKETCH_ACCURACY}) FILTER (WHERE {LABEL} = {label})"
        for label in (1, 0)
    )
    # concat returns null if either class is absent, which makes the AUC null.
    quantiles = aggregate(
        scored_df,
        by,
        n_churned=f"count_if({LABEL} = 1)",
        n_retained=f"count_if({LABEL} = 0)",
        stand_ins=f"concat({churned_quantiles}, {retained_quantiles})",
    )
    keys = [*by, "n_churned", "n_retained"]
    score_counts = aggregate(
        quantiles.select(*keys, posexplode_outer("stand_ins").alias("place", "score")),
        [*keys, "score"],
        churned=f"count_if(place < {n_quantiles})",
        retained=f"count_if(place >= {n_quantiles})",
    )
    cumulative_churned = F.sum("churned").over(
        Window.partitionBy(*keys).orderBy(desc("score"))
    )
    return (
        score_counts.withColumn("churned_before", cumulative_churned - col("churned"))
        .groupBy(*keys)
        .agg(_roc_auc_expr())
    )


def error_analysis(
    scored_df: DataFrame, segment: str, features: Sequence[str]
) -> DataFrame:
    """Return the row count, share, segment error rate and feature means per segment and prediction outcome."""
    is_misclassified = f"{LABEL} != {PREDICTED}"
    outcome = expr(
        f"if({is_misclassified}, 'false_', 'true_') || if({PREDICTED} = 1, 'positive', 'negative')"
    )
    mean_exprs = {f"avg_{name}": f"avg({finite_sql(name)})" for name in features}
    with_outcome = scored_df.fillna(UNKNOWN, segment).withColumn("outcome", outcome)
    outcome_stats = aggregate(
        with_outcome,
        [segment, "outcome"],
        n="count(*)",
        errors=f"count_if({is_misclassified})",
        **mean_exprs,
    )
    segment_window = Window.partitionBy(segment)
    segment_size = F.sum("n").over(segment_window)
    share = col("n") / segment_size
    error_rate = F.sum("errors").over(segment_window) / segment_size
    return outcome_stats.select(
        segment,
        "outcome",
        "n",
        share.alias("share"),
        error_rate.alias("error_rate"),
        *mean_exprs,
    )


def campaign_profit(
    scored_df: DataFrame, by: Sequence[str] = (), campaign: CampaignConfig = CAMPAIGN
) -> DataFrame:
    """Compute the cost, value saved and profit of contacting every predicted churner, in whole currency units."""
    contacts = scored_df.groupBy(*by).agg(
        _count_confusion_cell(1, 1).alias("true_positives"),
        _count_confusion_cell(0, 1).alias("false_positives"),
    )
    return _with_profit(contacts, campaign)


def find_best_threshold(
    score_counts: DataFrame, by: Sequence[str] = (), campaign: CampaignConfig = CAMPAIGN
) -> DataFrame:
    """Find the inclusive contact threshold in :func:`cumulative_score_counts` that maximizes campaign profit.

    Ties go to the highest threshold. If none is profitable, the threshold is null (contact nobody) and all metrics are 0.
    """
    contacts = score_counts.withColumnsRenamed(
        {"churned_through": "true_positives", "retained_through": "false_positives"}
    )
    metric_names = (
        "true_positives",
        "false_positives",
        "cost",
        "value_saved",
        "profit",
    )
    most_profitable = max_by(
        struct("threshold", *metric_names),
        when(col("profit") > 0, struct("profit", "threshold")),
    )
    best_thresholds = (
        _with_profit(contacts, campaign).groupBy(*by).agg(most_profitable.alias("best"))
    )
    return best_thresholds.select(*by, "best.*").fillna(0, metric_names)


def compare_releases(
    outcomes: DataFrame, campaign: CampaignConfig = CAMPAIGN, min_z: float = 1.96
) -> DataFrame:
    """A/B test each pair of releases on the days both served predictions, using stored prediction outcomes.

    Each customer counts once per pair and is assigned to the release that made their earliest prediction on those days.
    """
    pair_keys = ["version_a", "version_b"]
    with_day = outcomes.withColumn("day", truncate_to_day("logged_at"))
    serving_days = with_day.select("day", "model_version").distinct()
    overlap_days = (
        serving_days.toDF("day", pair_keys[0])
        .join(serving_days.toDF("day", pair_keys[1]), "day")
        .filter("version_a < version_b")
    )
    variants = overlap_days.withColumn("model_version", explode(array(*pair_keys)))
    first_prediction = min_by(
        struct("model_version", LABEL, PREDICTED), struct("logged_at", "log_id")
    ).alias("first")
    assignments = (
        with_day.join(variants, ["day", "model_version"])
        .groupBy(*pair_keys, CUSTOMER)
        .agg(first_prediction)
        .select(*pair_keys, "first.*")
    )
    cells = _count_confusion_cell(1, 1).alias("true_positives"), _count_confusion_cell(
        0, 1
    ).alias("false_positives")
    n_correct = count_if(col(LABEL) == col(PREDICTED)).alias("correct")
    variant_metrics = _with_profit(
        assignments.groupBy(*pair_keys, "model_version").agg(
            *classification_aggregates(), *cells, n_correct
        ),
        campaign,
    )

    metric_exprs = {
        "n": "n",
        "accuracy": "accuracy",
        "f1": "f1",
        "profit_per_10k": "profit * 10000 / n",
    }
    pivot_exprs = {
        f"{name}_{variant}": f"max({sql}) FILTER (WHERE model_version = version_{variant})"
        for name, sql in metric_exprs.items()
        for variant in "ab"
    }
    variance = "pooled * (1 - pooled) * (try_divide(1, n_a) + try_divide(1, n_b))"
    return (
        aggregate(
            variant_metrics, pair_keys, pooled="sum(correct) / sum(n)", **pivot_exprs
        )
        .fillna(0, ["n_a", "n_b"])
        .join(aggregate(overlap_days, pair_keys, n_days="count(*)"), pair_keys)
        .selectExpr(
            *pair_keys,
            "n_days",
            *pivot_exprs,
            f"try_divide(accuracy_b - accuracy_a, sqrt({variance})) AS z",
        )
        .withColumn(
            "winner", when(F.abs("z") > min_z, expr("if(z > 0, version_b, version_a)"))
        )
    )


def _with_profit(contacts: DataFrame, campaign: CampaignConfig) -> DataFrame:
    cost = (col("true_positives") + col("false_positives")) * campaign.contact_cost
    value_saved = F.round(
        col("true_positives") * campaign.customer_value * campaign.retained_share
    ).cast("long")
    return contacts.withColumns(
        {"cost": cost, "value_saved": value_saved, "profit": value_saved - cost}
    )
