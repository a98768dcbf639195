"""Date and time arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    extract,
    lit,
    make_dt_interval,
    sequence,
    trunc,
    when,
)


def at(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal that supports predicate pushdown. ``None`` becomes null."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def whole_days(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``; 23:00 to 01:00 returns 0."""
    return extract(lit("DAY"), end - start).cast("long")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)").cast("double") / 86_400


def truncate_to_day(timestamp: str | Column) -> Column:
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def truncate_to_week(timestamp: str | Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: str | Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def month_starts(start: Column, end: Column) -> Column:
    """Return an array of the month-start timestamps in [start, end], or null if there are none."""
    first_month = add_months(
        truncate_to_month(start - expr("INTERVAL 1 MICROSECOND")), 1
    )
    months = sequence(first_month, truncate_to_month(end), expr("INTERVAL 1 MONTH"))
    return when(first_month <= truncate_to_month(end), months).cast(
        "array<timestamp_ntz>"
    )


def in_observation_window(
    timestamp: Column, snapshot: Column, length_days: int
) -> Column:
    """Check whether the timestamp is in [snapshot - length_days, snapshot)."""
    return (timestamp >= snapshot - days(length_days)) & (timestamp < snapshot)


def in_prediction_window(
    timestamp: Column, snapshot: Column, length_days: int
) -> Column:
    """Check whether the timestamp is in [snapshot, snapshot + length_days]."""
    return timestamp.between(snapshot, snapshot + days(length_days))
