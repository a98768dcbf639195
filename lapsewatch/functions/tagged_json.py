"""Wrap ``from_json`` to preserve each value's JSON type and literal text for validation.

When parsed into a string field, ``12`` and ``"12"`` are indistinguishable, and ``1e0`` becomes
``1.0``. To avoid this, strings and numbers are first rewritten as pipe-tagged strings: ``"abc"`` becomes
``"|abc"`` and ``1e0`` becomes ``"1e0|"``. Member names are strings, so they are tagged too.
Tagging does not change whether a document is valid JSON.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_TAG = "|"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _build_tagged_schema(field_names: Iterable[str]) -> StructType:
    return StructType([StructField(_TAG + name, StringType()) for name in field_names])


def parse_document(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields, or return null unless the text is exactly one JSON object.

    Use :func:`get_member` to access the parsed fields.
    """
    tagged = regexp_replace(
        text, f"(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}", f'"$2{_TAG}$1"'
    )
    # from_json ignores anything after the first value, so require a sentinel immediately after it.
    # The sentinel's key is untagged, so it cannot collide with a key in the input.
    wrapped = concat(lit('{"values":['), tagged, lit(',{"end":true}]}'))
    schema = (
        StructType()
        .add(
            "values",
            ArrayType(_build_tagged_schema(field_names).add("end", StringType())),
        )
        .add("corrupt", StringType())
    )

    def extract_single_object(parsed: Column) -> Column:
        is_valid = (
            parsed["corrupt"].isNull() & get(parsed["values"], 1)["end"].isNotNull()
        )
        return when(is_valid, get(parsed["values"], 0))

    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_single_object
    )[0]


def get_member(parsed: Column, name: str) -> Column:
    """Return a member's tagged value, or null if it is missing or null. Duplicate keys resolve to the last value."""
    return parsed[_TAG + name]


def as_object(value: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields of a tagged JSON object, or return null for other types."""
    return from_json(
        when(value.startswith("{"), value),
        _build_tagged_schema(field_names),
        _STRICT_JSON_OPTIONS,
    )


def as_list(value: Column) -> Column:
    """Return the tagged elements of a JSON array, or null for other types."""
    return from_json(
        when(value.startswith("["), value),
        ArrayType(StringType()),
        _STRICT_JSON_OPTIONS,
    )


def as_string(value: Column) -> Column:
    """Return the contents of a tagged string, or null for other types."""
    return when(value.startswith(_TAG), substr(value, lit(2)))


def as_scalar_text(value: Column) -> Column:
    """Return the contents of a tagged string or the literal text of a tagged number, or null for other types."""
    return as_string(value).when(value.endswith(_TAG), substring_index(value, _TAG, 1))
