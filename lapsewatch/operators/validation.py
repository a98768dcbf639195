"""Transaction validation rules, shared by file uploads and requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, isnull, when
from pyspark.sql.types import StructField

from lapsewatch.functions.fields import (
    read_decimal_number,
    read_time,
    read_whole_number,
)
from lapsewatch.sources.schemas import (
    DOUBLE,
    INT,
    REQUIRED_TRANSACTION_FIELDS,
    TIME,
    TRANSACTION_SCHEMA,
)

_PARSERS = {TIME: read_time, INT: read_whole_number, DOUBLE: read_decimal_number}


def cast_and_validate_transactions(raw_df: DataFrame) -> DataFrame:
    """Cast the twelve string columns to their schema types and list the invalid columns in ``reasons``.

    A column is invalid if its value cannot be parsed, which leaves it null, or if it is required and missing.
    The string ``NaN`` is treated as a missing amount, not a parse error. Other columns pass through unchanged.
    """
    cast_fields = [field for field in TRANSACTION_SCHEMA if field.dataType in _PARSERS]
    raw_names = {field.name: f"_sent_{field.name}" for field in cast_fields}

    def is_invalid(field: StructField) -> Column:
        if field.name in REQUIRED_TRANSACTION_FIELDS:
            return isnull(field.name)
        raw_value = col(raw_names[field.name])
        return isnull(field.name) & (
            raw_value != "NaN" if field.dataType == DOUBLE else raw_value.isNotNull()
        )

    fields_to_check = [
        field
        for field in TRANSACTION_SCHEMA
        if field.name in REQUIRED_TRANSACTION_FIELDS or field in cast_fields
    ]
    reasons = array_compact(
        array(*(when(is_invalid(field), field.name) for field in fields_to_check))
    )
    return (
        raw_df.withColumnsRenamed(raw_names)
        .withColumns(
            {
                field.name: _PARSERS[field.dataType](col(raw_names[field.name]))
                for field in cast_fields
            }
        )
        .select(*raw_df.columns, reasons.alias("reasons"))
    )
