"""Derive classes, risk tiers and summaries from churn probabilities. A value equal to a cutoff gets the lower class."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count, count_if, exp, try_divide, when

from lapsewatch.config import PROBABILITY

CHURN_CUTOFF = 0.5


class RiskCutoffs(NamedTuple):
    medium: float
    high: float


# Outreach uses lower cutoffs than the monitoring log, so it flags at-risk customers more readily.
OUTREACH_RISK = RiskCutoffs(medium=0.4, high=0.7)
MONITORING_RISK = RiskCutoffs(medium=0.5, high=0.8)


def has_valid_probability() -> Column:
    """Return a predicate that filters out null, NaN and out-of-range probabilities from failed scoring calls."""
    return col(PROBABILITY).between(0.0, 1.0)


def predicted_class() -> Column:
    return (col(PROBABILITY) > CHURN_CUTOFF).cast("int")


def risk_level(cutoffs: RiskCutoffs) -> Column:
    probability = col(PROBABILITY)
    return (
        when(probability > cutoffs.high, "High")
        .when(probability > cutoffs.medium, "Medium")
        .otherwise("Low")
    )


def prediction_summary_aggs(cutoffs: RiskCutoffs = MONITORING_RISK) -> list[Column]:
    """Return aggregate expressions for prediction volume, churn rate, mean probability and risk tier counts."""
    total = count("*")
    churners = count_if(predicted_class() == 1)
    level = risk_level(cutoffs)
    return [
        total.alias("total_predictions"),
        churners.alias("predicted_churners"),
        try_divide(churners, total).alias("churn_rate"),
        avg(PROBABILITY).alias("avg_churn_probability"),
        *(
            count_if(level == tier).alias(f"{tier.lower()}_risk_customers")
            for tier in ("High", "Medium", "Low")
        ),
    ]


def log_odds_to_probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
