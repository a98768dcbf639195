"""Numeric expressions for missing values, exact monetary sums and drift metrics.

Functions ending in ``_sql`` return a SQL string for use in larger expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from lapsewatch.config import PSI_EPSILON


def double_sql(value: float | None) -> str:
    """Format a number as a SQL double constant without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite_sql(column: str) -> str:
    """Cast a column to double, mapping NaN and infinity to null. Spark orders NaN above infinity."""
    return f"if(abs(double(`{column}`)) < double('inf'), double(`{column}`), NULL)"


def finite(column: str) -> Column:
    return expr(finite_sql(column))


def to_cents_sql(column: str) -> str:
    """Convert a monetary column to cents as a double, mapping NaN and infinity to null.

    Integer-valued doubles add exactly, so sums of cents do not depend on row order or
    partitioning. Unlike a cast to decimal, this preserves fractional cents and very large amounts.
    """
    scaled = f"{finite_sql(column)} * 100"
    return f"if(rint({scaled}) / 100 = `{column}`, rint({scaled}), {scaled})"


def to_cents(column: str) -> Column:
    return expr(to_cents_sql(column))


def sum_cents_as_amount(amount_in_cents: str | Column) -> Column:
    """Sum cents and convert to currency units, returning 0 if there are no values."""
    return coalesce_zero(F.sum(amount_in_cents)) / 100


def coalesce_zero(value: str | Column) -> Column:
    return coalesce(value, lit(0))


def coalesce_false(flag: str | Column) -> Column:
    return coalesce(flag, lit(False))


def psi_share_sql(count: str, total: str) -> str:
    """Return a bin's proportion of its sample. Empty bins use ``PSI_EPSILON`` to keep the logarithm finite."""
    return f"if({count} > 0, try_divide({count}, {total}), {double_sql(PSI_EPSILON)})"


def psi_term_sql(reference_share: str, current_share: str) -> str:
    """Return one bin's contribution to the population stability index."""
    return f"({current_share} - {reference_share}) * ln({current_share} / {reference_share})"
