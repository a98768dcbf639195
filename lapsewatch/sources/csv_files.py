"""Lossless reading and writing of UTF-8 CSV files with headers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructField, StructType

from lapsewatch.functions.fields import parse_csv_fields, strip_byte_order_mark
from lapsewatch.session import run_concurrently
from lapsewatch.sources.schemas import INT, LONG, SHOP_KEYS, TABLE_SCHEMAS, TEXT
from lapsewatch.sources.tables import SHOP_TABLES, Shop

# RFC 4180: a quote is escaped by doubling it, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_FILE_SIZE_UPPER_BOUND = 1 << 40


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing output."""
    df.write.options(**_CSV_OPTIONS, timestampNTZFormat=ISO_TIMESTAMP_FORMAT).csv(
        path, mode="overwrite"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or directory with an explicit schema, matching each file's columns by header name.

    Extra columns are ignored. Missing columns, empty strings and NaN become null. The job fails if
    a header is missing a ``required`` column or a value cannot be cast to its type. Timestamps may
    use a space or a T between the date and time.

    Disable ``multiline`` if no value contains a line break, so that Spark can split large files.
    """

    def read_file_group(header: list[str], files: list[str]) -> DataFrame:
        if missing_columns := [name for name in required if name not in header]:
            raise ValueError(
                f"the header of {files[0]} lacks {', '.join(missing_columns)}"
            )
        positional_schema = StructType(
            [StructField(f"_{index}", TEXT) for index in range(len(header))]
        )
        raw_df = (
            spark.read.options(**_CSV_OPTIONS, multiLine=multiline)
            .schema(positional_schema)
            .csv(files)
        )
        return raw_df.select(
            *(_cast_column(field, header).alias(field.name) for field in schema)
        )

    dfs = [
        read_file_group(header, files)
        for header, files in _group_files_by_header(spark, path)
    ]
    return reduce(DataFrame.union, dfs) if dfs else spark.createDataFrame([], schema)


def read_shop_csv(spark: SparkSession, csv_dir: str, multiline: bool = True) -> Shop:
    """Read the five shop exports, each from a file or directory named ``<table>.csv``."""
    readers = (
        partial(
            read_csv,
            spark,
            f"{csv_dir}/{name}.csv",
            TABLE_SCHEMAS[name],
            SHOP_KEYS[name],
            multiline,
        )
        for name in SHOP_TABLES
    )
    return Shop(*run_concurrently(spark, readers))


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[list[str], list[str]]]:
    """Group files by header. Spark binds CSV columns by position, so each group must be read separately."""
    header = parse_csv_fields(strip_byte_order_mark(col("value")))
    groups = (
        _read_header_lines(spark, path)
        .groupBy(header)
        .agg(collect_list("file_path"))
        .collect()
    )
    for header, uris in groups:
        if header is None:
            raise ValueError(f"the header of {uris[0]} is not a CSV record")
    # Spark readers expect glob patterns, so decode the URIs and escape glob metacharacters.
    return [
        (header, [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris])
        for header, uris in groups
    ]


def _read_header_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's first non-blank line, using one task per file that stops after its first Arrow batch."""
    session = spark.newSession()
    for name in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{name}", _FILE_SIZE_UPPER_BOUND)
    lines = session.read.text(path).filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    lines = lines.select("_metadata.file_path", "value")
    return lines.mapInArrow(
        lambda batches: (batch[:1] for batch in islice(batches, 1)), lines.schema
    )


def _cast_column(field: StructField, header: list[str]) -> Column:
    if field.name not in header:
        return lit(None).cast(field.dataType)
    text = nullif(col(f"_{header.index(field.name)}"), lit(""))
    if field.dataType == TEXT:
        return text
    text = when(lower(text) != "nan", text)
    # Tools without nullable integers export 3 as 3.0 when the column contains nulls.
    value = (
        regexp_replace(text, r"\.0\z", "") if field.dataType in (INT, LONG) else text
    ).try_cast(field.dataType)
    error_message = concat(
        lit(f"{field.name} is not a valid {field.dataType.simpleString()}: "), text
    )
    return when(text.isNotNull(), coalesce(value, raise_error(error_message)))
