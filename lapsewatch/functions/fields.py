"""Strict parsers for caller-supplied text. Each returns null for malformed input.

Spark's casts alone are too lenient for validation: they trim whitespace and accept partial dates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

# Accepted timestamp, integer and decimal formats.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:\z|[T ]{_TIME_OF_DAY_PATTERN}))(?:Z|[+-]\d\d:\d\d)?\z"
)
_INTEGER_PATTERN = r"\A([+-]?\d{1,9})(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"

# A CSV field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_CSV_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'


def read_time(text: Column) -> Column:
    """Parse a valid date with an optional time of day. Any time zone suffix is dropped without conversion."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def read_whole_number(text: Column) -> Column:
    """Parse an integer of up to nine digits, with an optional sign and an optional ``.0`` suffix."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def read_decimal_number(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is malformed.

    ``from_csv`` is unsuitable here: it needs the field count in advance and repairs stray quotes.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)++\z"),
        transform(
            regexp_extract_all(terminated, lit(f"({_CSV_FIELD_PATTERN}),"), 1), unquote
        ),
    )


def strip_byte_order_mark(line: Column) -> Column:
    return regexp_replace(line, r"\A\uFEFF", "")
