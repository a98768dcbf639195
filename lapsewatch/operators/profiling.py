"""Table profiling: shape, missing values and cardinality. Duplicate rows are counted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, lit, row_number
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from lapsewatch.operators.frames import aggregate, small_table, union_by_name
from lapsewatch.operators.transactions import (
    PART,
    PART_COLUMNS,
    WEIGHT,
    orders_with_copy_counts,
    weighted_transactions,
)
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import Shop

# 2^14 registers give the HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14
_COLUMN_KEY = ["table_name", "column_name"]


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_by_name(
        _with_table_name(
            name,
            aggregate(table, [], n_rows="count(*)", n_columns=str(len(table.columns))),
        )
        for name, table in tables.items()
    )


def missing_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the columns with null or NaN values, ranked within each table by descending missing count."""

    def build_counts_sql(field: StructField) -> str:
        value = (
            f"nanvl(`{field.name}`, NULL)" if _is_float(field) else f"`{field.name}`"
        )
        return f"count(*) AS n_rows, count_if({value} IS NULL) AS n_missing"

    rank_window = Window.partitionBy("table_name").orderBy(
        desc("n_missing"), "column_name"
    )
    return (
        union_by_name(
            _aggregate_per_column(
                name, table, {f.name: build_counts_sql(f) for f in table.schema}
            )
            for name, table in tables.items()
        )
        .filter("n_missing > 0")
        .withColumns(
            {
                "missing_pct": expr("100 * n_missing / n_rows"),
                "rank": row_number().over(rank_window),
            }
        )
    )


def approximate_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null and approximate distinct counts of every string column, scanning each table once."""

    def build_counts_sql(column: str) -> str:
        # Hash the values first because the sketch ignores empty strings.
        sketch = f"hll_sketch_agg(if(`{column}` IS NULL, NULL, xxhash64(`{column}`)), {_SKETCH_BITS})"
        return f"count(`{column}`) AS n_filled, hll_sketch_estimate({sketch}) AS approx_distinct"

    return union_by_name(
        _aggregate_per_column(
            name,
            table,
            {
                f.name: build_counts_sql(f.name)
                for f in table.schema
                if isinstance(f.dataType, StringType)
            },
        )
        for name, table in tables.items()
    )


def column_profile(
    tables: Mapping[str, DataFrame], weight_col: str | None = None
) -> DataFrame:
    """Return each column's data type, row count, non-null count, exact distinct count and total string length.

    All columns are counted in one shuffle. If ``weight_col`` is set, it is used as each row's frequency weight.
    """
    fields = {
        name: [field for field in table.schema if field.name != weight_col]
        for name, table in tables.items()
    }

    def unpivot_table(name: str) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
        string_exprs = (
            f"string(`{f.name}`{' + 0D' if _is_float(f) else ''}) AS `{f.name}`"
            for f in fields[name]
        )
        unpivoted = (
            tables[name]
            .selectExpr(f"{weight_col or 1} AS _n", *string_exprs)
            .unpivot("_n", None, "_column", "_text")
        )
        return _with_table_name(name, unpivoted.toDF("n", "column_name", "text"))

    agg_exprs = {
        "n_rows": "sum(n)",
        "n_filled": "sum(n) FILTER (WHERE text IS NOT NULL)",
        "n_distinct": "count(text)",
        "n_chars": "sum(length(text) * n)",
    }
    value_counts = aggregate(
        union_by_name(map(unpivot_table, tables)), [*_COLUMN_KEY, "text"], n="sum(n)"
    )
    column_types = small_table(
        value_counts.sparkSession,
        [
            (name, field.name, field.dataType.simpleString())
            for name in tables
            for field in fields[name]
        ],
        "table_name string, column_name string, data_type string",
    )
    return (
        column_types.join(
            aggregate(value_counts, _COLUMN_KEY, **agg_exprs), _COLUMN_KEY, "left"
        )
        .fillna(0, list(agg_exprs))
        .withColumn("n_chars", expr("if(data_type = 'string', n_chars, NULL)"))
    )


def transaction_overview(shop: Shop) -> DataFrame:
    """Profile the type, completeness and exact cardinality of each transaction view column without building the view."""
    weighted = materialize(
        weighted_transactions(shop, materialize(orders_with_copy_counts(shop)))
    )
    parts = {
        part: weighted.filter(col(PART) == part).select(*columns, WEIGHT)
        for part, columns in PART_COLUMNS.items()
    }
    # Only the order part covers every row of the view. The unpartitioned window processes one row per column.
    view_row_count = F.max("n_rows").over(Window.partitionBy())
    return (
        column_profile(parts, WEIGHT)
        .withColumn("n_rows", view_row_count)
        .drop("table_name", "n_chars")
    )


def _aggregate_per_column(
    name: str, table: DataFrame, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate a table in a single pass and return one row of results per column."""
    structs = (
        f"struct('{column}' AS column_name, {sql})" for column, sql in agg_exprs.items()
    )
    return _with_table_name(
        name,
        aggregate(table, [], columns=f"array({', '.join(structs)})").select(
            inline("columns")
        ),
    )


def _with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")


def _is_float(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))
