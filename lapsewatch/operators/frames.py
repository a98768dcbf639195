"""Helpers for reshaping, aggregating and ranking DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number, try_divide
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.functions.numbers import finite_sql


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate(df: DataFrame, by: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by columns and compute the named SQL aggregates.

    Wide aggregations are written as SQL strings because each operation on a ``Column`` costs a dozen
    calls into the JVM, which adds up to seconds of planning time.
    """
    return df.groupBy(*by).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few rows of settings or fitted statistics, so Spark knows its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def reindex_by_names(key: str, names: Sequence[str], df: DataFrame) -> DataFrame:
    """Return one row per name, with nulls where ``df`` has no match. ``df`` must be unique on ``key``."""
    names_df = small_table(
        df.sparkSession, [(name,) for name in names], f"{key} string"
    )
    return names_df.join(broadcast(df), key, "left")


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name: str = "feature",
) -> DataFrame:
    """Unpivot numeric columns to long format so they can all be processed in one pass.

    ``name`` holds the source column's name and ``value`` its value as a double, or null if not finite.
    """
    value_exprs = (f"{finite_sql(column)} AS `{column}`" for column in columns)
    return df.selectExpr(*id_columns, *value_exprs).unpivot(
        list(id_columns), None, name, "value"
    )


def with_share(counts: DataFrame, count_column: str) -> DataFrame:
    """Add each row's ``share`` of the total of a count column."""
    total = counts.agg(F.sum(count_column)).scalar()
    return counts.withColumn("share", try_divide(col(count_column), total))


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based row number as ``rank``. The window is unpartitioned, so the input must be of bounded size."""
    return df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    return with_rank(df.orderBy(*order_by).limit(k), *order_by)
