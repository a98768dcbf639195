"""Column names, feature lists and default settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from types import MappingProxyType

CUSTOMER = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
CATEGORY = "product_category_name"
AS_OF = "as_of"
LABEL = "is_churn"
PROBABILITY = "churn_probability"
PREDICTED = "predicted_churn"
UNKNOWN = "unknown"

SEED = 42
TEST_FRACTION = 0.2
SCORING_DATE = datetime(2025, 8, 25)

# Population stability index (PSI): bin count, proportion used for empty bins, and the two alert thresholds.
PSI_BINS = 10
PSI_EPSILON = 0.0001
PSI_MODERATE = 0.1
PSI_DRIFT = 0.25

# Baseline metrics a release should maintain, and the drops that trigger medium- and high-severity alerts.
BASELINE_METRICS = MappingProxyType(
    {"accuracy": 0.873, "precision": 0.845, "recall": 0.792, "f1": 0.817}
)
ALERT_DROP = 0.05
SEVERE_DROP = 0.1


@dataclass(frozen=True)
class TimeWindows:
    """Snapshot offset and the lengths of the observation and prediction windows.

    The snapshot S is ``snapshot_offset_days`` before the latest purchase. Features come from
    [S - observation_days, S) and the label from [S, S + prediction_days].
    """

    snapshot_offset_days: int = 90
    observation_days: int = 180
    prediction_days: int = 90

    def __post_init__(self) -> None:
        if (
            self.snapshot_offset_days < 0
            or self.observation_days < 1
            or self.prediction_days < 1
        ):
            raise ValueError(
                f"windows must last a day or more and the offset cannot be negative: {self}"
            )


@dataclass(frozen=True)
class FeatureSet:
    """Numerical and categorical feature names, in the order the model expects."""

    numerical: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return self.numerical + self.categorical


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree hyperparameters. A depth of 5 allows 32 leaves, and ``bins`` caps the bins per numerical feature."""

    trees: int = 300
    rate: float = 0.05
    depth: int = 5
    min_leaf_rows: int = 20
    feature_share: float = 0.8
    bins: int = 255
    seed: int = SEED


@dataclass(frozen=True)
class CampaignConfig:
    """Campaign assumptions: cost per contact, customer value and retention rate of contacted churners."""

    contact_cost: int = 10
    customer_value: int = 200
    retained_share: float = 0.30


@dataclass(frozen=True)
class SearchSpace:
    """Candidate values for a random search over :class:`BoostingParams`."""

    trees: tuple[int, ...] = (25, 50, 75, 100)
    rate: tuple[float, ...] = (0.05, 0.1, 0.2)
    depth: tuple[int, ...] = (3, 4, 5)
    min_leaf_rows: tuple[int, ...] = (10, 20, 50)
    feature_share: tuple[float, ...] = (0.6, 0.8, 1.0)


@dataclass(frozen=True)
class AlertThresholds:
    """Weekly alert thresholds for drift, mean shift (in training standard deviations) and model performance."""

    psi: float = PSI_DRIFT
    max_deviations: float = 2.0
    min_precision: float = 0.75
    min_recall: float = 0.70
    max_rate_change: float = 0.1


TIME_WINDOWS = TimeWindows()
CAMPAIGN = CampaignConfig()
SEARCH_SPACE = SearchSpace()
ALERT_THRESHOLDS = AlertThresholds()

FEATURES = FeatureSet(
    numerical=(
        "recency",
        "frequency",
        "monetary",
        "avg_order_value",
        "total_items_purchased",
        "num_unique_products",
        "avg_freight_value",
        "time_since_first_purchase_days",
        "order_velocity_per_month",
        "avg_review_score",
    ),
    categorical=(
        "customer_state",
        "most_frequent_product_category",
        "payment_type_mode",
    ),
)
RFM_FEATURES = FeatureSet(("recency", "frequency", "monetary"))
COMPACT_FEATURES = FeatureSet(
    ("recency", "frequency", "monetary", "avg_order_value"), ("customer_state",)
)
LOGGED_FEATURES = FeatureSet(
    ("recency", "frequency", "monetary", "order_velocity_per_month"),
    ("customer_state", "payment_type_mode"),
)

FULL_BOOSTING = BoostingParams()
COMPACT_BOOSTING = BoostingParams(trees=500, rate=0.03)
BASELINE_BOOSTING = BoostingParams(trees=100, rate=0.1, feature_share=1.0)
