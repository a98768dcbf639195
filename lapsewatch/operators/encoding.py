"""Categorical encodings. Fitted categories are kept in a DataFrame, so there is no cardinality limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
)

from lapsewatch.config import CUSTOMER, FEATURES, LABEL, FeatureSet
from lapsewatch.operators.frames import union_by_name
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.operators.ordering import with_positions
from lapsewatch.operators.scaling import fit_standard

CATEGORY_KEY = ("feature", "category")


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns to long format, with the column name as ``feature`` and its string value as ``category``."""
    cast_exprs = (f"string(`{name}`) AS `{name}`" for name in columns)
    return df.selectExpr(*id_columns, *cast_exprs).unpivot(
        list(id_columns), None, *CATEGORY_KEY
    )


def category_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each non-null category in each column."""
    values = unpivot_categories(df, columns, by).filter(isnotnull("category"))
    return values.groupBy(*by, *CATEGORY_KEY).agg(count("*").alias("n"))


def encode_categories(
    train_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str] = FEATURES.categorical,
) -> DataFrame:
    """Return ``label_code`` and ``target_mean`` per current customer and column, fitted on the training data.

    Categories unseen in training get a null code and fall back to the overall churn rate.
    """
    grouped = (
        unpivot_categories(train_df, columns, [LABEL])
        .dropna(subset="category")
        .groupBy(*CATEGORY_KEY)
    )
    encodings = with_positions(
        grouped.agg(avg(LABEL).alias("rate")), ["feature"], ["category"]
    )
    overall_rate = train_df.agg(avg(LABEL)).scalar()
    return skew_aware_join(
        unpivot_categories(current_df, columns, [CUSTOMER]),
        encodings,
        CATEGORY_KEY,
        "left",
    ).select(
        CUSTOMER,
        *CATEGORY_KEY,
        col("position").cast("int").alias("label_code"),
        coalesce("rate", overall_rate).alias("target_mean"),
    )


def design_matrix(
    train_df: DataFrame, current_df: DataFrame, features: FeatureSet = FEATURES
) -> DataFrame:
    """Build the current customers' design matrix as (customer, slot, value) rows, fitted on the training data.

    Standardized numeric features come first, followed by one-hot slots for the training categories, ordered
    by feature and category. Only active slots are returned. Neither input may contain missing values.
    """
    scalers = fit_standard(train_df, features.numerical)
    standardized = array(*(expr(scaler.sql(name)) for name, scaler in scalers.items()))
    numeric_values = (
        current_df.select(CUSTOMER, posexplode(standardized).alias("slot", "value"))
        .filter(isnotnull("value"))
        .withColumn("feature", lit(list(features.numerical))[col("slot")])
    )

    feature_position = array_position(lit(list(features.categorical)), col("feature"))
    train_categories = category_counts(train_df, features.categorical).select(
        *CATEGORY_KEY
    )
    slots = with_positions(train_categories, [], [feature_position, "category"]).select(
        *CATEGORY_KEY,
        (col("position") + len(features.numerical)).cast("int").alias("slot"),
    )
    indicators = skew_aware_join(
        unpivot_categories(current_df, features.categorical, [CUSTOMER]),
        slots,
        CATEGORY_KEY,
    )
    return union_by_name(
        [numeric_values, indicators.withColumn("value", lit(1.0))]
    ).select(CUSTOMER, "slot", *CATEGORY_KEY, "value")
