"""Missing value imputation. Null, NaN and infinite values are all treated as missing.

Statistics are fitted and applied in separate passes, so materialize the input first if it is
expensive to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    negative,
    struct,
)

from lapsewatch.config import UNKNOWN, FeatureSet
from lapsewatch.functions.numbers import double_sql, finite, finite_sql
from lapsewatch.operators.encoding import category_counts
from lapsewatch.operators.frames import aggregate, unpivot_numeric
from lapsewatch.operators.quantiles import exact_quantiles


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column's finite values, or 0 if it has none."""
    medians = dict.fromkeys(columns, 0.0)
    if columns:
        median_rows = exact_quantiles(
            unpivot_numeric(df, columns), ["feature"], [0.5]
        ).collect()
        medians |= {row.feature: row.quantiles[0] for row in median_rows}
    return medians


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values, or 0 if it has none."""
    mean_exprs = [coalesce(avg(finite(name)), lit(0.0)).alias(name) for name in columns]
    return df.agg(*mean_exprs).first().asDict() if columns else {}


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, or ``unknown`` if it has no values. Ties resolve to the smallest value."""
    modes = dict.fromkeys(columns, UNKNOWN)
    if columns:
        mode_expr = min_by("category", struct(negative("n"), "category"))
        modes |= dict(
            category_counts(df, columns).groupBy("feature").agg(mode_expr).collect()
        )
    return modes


def impute_sql(column: str, fill_value: float) -> str:
    return f"coalesce({finite_sql(column)}, {double_sql(fill_value)})"


def fill_numeric(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace missing numeric values with a per-column constant. Imputed columns are cast to double."""
    return df.withColumns(
        {name: expr(impute_sql(name, value)) for name, value in fill_values.items()}
    )


def find_columns_with_missing(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that need imputation, so the others can keep their type and skip a sort."""
    has_missing = aggregate(
        df, [], **{name: f"any({finite_sql(name)} IS NULL)" for name in columns}
    ).first()
    return [name for name in columns if has_missing[name]]


def impute_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with each column's median."""
    return fill_numeric(df, fit_medians(df, columns))


def impute_mean_mode(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Impute numerical features with the mean and categorical ones with the mode, adding ``<column>_missing`` flags."""
    value_exprs = {name: finite(name) for name in features.numerical} | {
        name: col(name) for name in features.categorical
    }
    flagged = df.withColumns(
        {
            f"{name}_missing": value.isNull().cast("int")
            for name, value in value_exprs.items()
        }
    )
    fill_values = fit_means(df, features.numerical) | fit_modes(
        df, features.categorical
    )
    return flagged.withColumns(
        {
            name: coalesce(value, lit(fill_values[name]))
            for name, value in value_exprs.items()
        }
    )
