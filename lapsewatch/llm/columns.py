"""Column expressions over the ``doc_id`` and ``text`` columns of a documents table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    md5,
    regexp_extract_all,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return transform(array(value), func)[0]


def windows(
    items: Column, width: int, combine: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``combine(elements, position)`` to each sliding window of ``width`` elements.

    Bind ``items`` with :func:`bind_once` to avoid re-evaluating it for every window.
    """
    first_items = F.slice(items, 1, greatest(size(items) - (width - 1), lit(0)))
    return transform(
        first_items,
        lambda item, pos: combine(
            [item, *(items[pos + k] for k in range(1, width))], pos
        ),
    )


def row_key() -> Column:
    """Return a 16-byte hash key that distinguishes documents even when ids are null or duplicated.

    Only rows with the same ``doc_id`` and ``text`` share a key, so duplicate texts still spread across partitions.
    """
    return unhex(md5(concat_ws(":", xxhash64("text"), col("doc_id"))))


def drop_rejected_rows(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose :func:`row_key` appears in the ``key`` column of ``rejected_df``."""
    keyed_df = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return keyed_df.join(rejected_df.select("key"), "key", "left_anti").select("row.*")
