"""Standard and min-max scaling, fitted on one DataFrame and applied to any other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapsewatch.functions.numbers import double_sql
from lapsewatch.operators.frames import aggregate, unpivot_numeric


class ScalerParams(NamedTuple):
    """Parameters that scale x to (x - offset) / spread. The offset is ``None`` if there were no values to fit."""

    offset: float | None = None
    spread: float = 1.0

    def sql(self, value_sql: str) -> str:
        return f"({value_sql} - {double_sql(self.offset)}) / {double_sql(self.spread)}"


def fit_standard(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerParams]:
    """Fit scalers that centre on the mean and divide by the population standard deviation."""
    return _fit_scaler(df, columns, "avg(value)", "stddev_pop(value)")


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerParams]:
    """Fit scalers that map each column's range to [0, 1]. Values outside the fitted range are not clipped."""
    return _fit_scaler(df, columns, "min(value)", "max(value) - min(value)")


def rescale(df: DataFrame, scalers: Mapping[str, ScalerParams]) -> DataFrame:
    return df.withColumns(
        {name: expr(scaler.sql(f"`{name}`")) for name, scaler in scalers.items()}
    )


def _fit_scaler(
    df: DataFrame, columns: Sequence[str], offset_sql: str, spread_sql: str
) -> dict[str, ScalerParams]:
    """Compute the scaler parameters for each column.

    Constant columns get a spread of 1. They are detected by comparing min and max, because floating-point
    error can make the computed spread non-zero.
    """
    values = unpivot_numeric(df, columns)
    stats = aggregate(
        values,
        ["feature"],
        low="min(value)",
        high="max(value)",
        offset=offset_sql,
        spread=spread_sql,
    ).collect()
    scalers = {
        row.feature: (
            ScalerParams(row.offset, row.spread)
            if row.low != row.high
            else ScalerParams(row.low)
        )
        for row in stats
    }
    return dict.fromkeys(columns, ScalerParams()) | scalers
