"""Retention actions, probability bands, segment summaries and call lists for scored customers.

The operators take ``scores``, which has one row per customer with a ``churn_probability``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from lapsewatch.config import CUSTOMER, PROBABILITY, UNKNOWN
from lapsewatch.functions.risk import (
    MONITORING_RISK,
    OUTREACH_RISK,
    predicted_class,
    risk_level,
)

# The recommended actions for each predicted class, in order of priority.
CHURN_ACTIONS = [
    "Send personalized retention offers",
    "Provide exclusive discounts",
    "Improve customer engagement",
    "Reach out with customer support",
]
NON_CHURN_ACTIONS = [
    "Continue current engagement strategy",
    "Encourage product reviews",
    "Offer loyalty rewards",
    "Cross-sell relevant products",
]


def retention_actions(scores: DataFrame) -> DataFrame:
    """Add each customer's risk level, status and recommended actions."""
    is_predicted_churn = predicted_class() == 1
    return scores.withColumns(
        {
            "risk_level": risk_level(OUTREACH_RISK),
            "status": when(is_predicted_churn, "Will Churn").otherwise("Will Stay"),
            "actions": when(is_predicted_churn, lit(CHURN_ACTIONS)).otherwise(
                lit(NON_CHURN_ACTIONS)
            ),
        }
    )


def probability_bands(scores: DataFrame, width_pct: int = 20) -> DataFrame:
    """Count customers per probability band, including empty bands. The last band includes 1."""
    probability = col(PROBABILITY)
    bands = []
    for start in range(0, 100, width_pct):
        end = min(start + width_pct, 100)
        n = count_if(
            (probability >= start / 100)
            & (probability < end / 100 if end < 100 else probability <= 1)
        )
        share = try_divide(n, count("*"))
        bands.append(
            struct(
                lit(f"{start}-{end}%").alias("band"),
                n.alias("n_customers"),
                share.alias("share"),
            )
        )
    return scores.agg(array(*bands).alias("bands")).select(inline("bands"))


def score_summary(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-group counts of customers, predicted churners and high-risk customers, and the mean probability."""
    return scores.groupBy(*by).agg(
        count("*").alias("n_customers"),
        count_if(predicted_class() == 1).alias("predicted_churners"),
        count_if(risk_level(MONITORING_RISK) == "High").alias("high_risk_customers"),
        avg(PROBABILITY).alias("avg_churn_probability"),
    )


def segment_risk(scores: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute :func:`score_summary` for every value of every dimension in a single pass."""
    segments = scores.fillna(UNKNOWN, list(dimensions)).unpivot(
        PROBABILITY, list(dimensions), "dimension", "segment"
    )
    return score_summary(segments, ["dimension", "segment"])


def riskiest_customers(scores: DataFrame, segment_col: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by churn probability in each segment.

    Spark limits each task to ``k`` rows per segment before the shuffle.
    """
    rank_window = Window.partitionBy(segment_col).orderBy(desc(PROBABILITY), CUSTOMER)
    return (
        scores.fillna(UNKNOWN, segment_col)
        .select(
            segment_col,
            row_number().over(rank_window).alias("rank"),
            CUSTOMER,
            PROBABILITY,
        )
        .filter(col("rank") <= k)
    )
