"""Parsing and validation of uploaded CSV files, stored as one row per line and parsed using each file's header."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    size,
    transform,
    when,
)

from lapsewatch.config import AS_OF
from lapsewatch.functions.fields import parse_csv_fields, strip_byte_order_mark
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.operators.validation import cast_and_validate_transactions
from lapsewatch.sources.schemas import TRANSACTION_SCHEMA

LINE_KEY = ("upload_id", "line_no")


def conform_uploads(lines: DataFrame) -> DataFrame:
    """Parse every non-empty line after an upload's header into the twelve transaction columns, as strings.

    Columns missing from the header are null. A line is ``malformed``, with all twelve columns null, if it or
    its header has invalid quoting or their field counts differ. ``as_of`` is the upload's start time.
    """
    headers = (
        lines.groupBy("upload_id")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by("line", "line_no").alias("header"),
            F.min("uploaded_at").alias(AS_OF),
        )
        .withColumn("names", parse_csv_fields(strip_byte_order_mark(col("header"))))
        .select(
            "upload_id",
            "header_no",
            AS_OF,
            array_size("names").alias("width"),
            transform(
                lit(TRANSACTION_SCHEMA.names),
                lambda name: array_position("names", name) - 1,
            ).alias("places"),
        )
    )
    records = (
        skew_aware_join(lines.filter(col("line") != ""), headers, ["upload_id"])
        .filter(col("line_no") > col("header_no"))
        .withColumn("fields", parse_csv_fields(col("line")))
        .withColumn("malformed", expr("(array_size(fields) = width) IS NOT TRUE"))
    )
    field_exprs = (
        f"if(malformed, NULL, nullif(get(fields, int(places[{index}])), '')) AS {name}"
        for index, name in enumerate(TRANSACTION_SCHEMA.names)
    )
    return records.selectExpr(*LINE_KEY, "malformed", *field_exprs, AS_OF, "line")


def validate_uploads(conformed: DataFrame) -> DataFrame:
    """Cast lines to the transaction schema, adding a ``valid`` flag and any rejection ``reasons``."""
    reasons = when(col("malformed"), lit(["malformed"])).otherwise(col("reasons"))
    return (
        cast_and_validate_transactions(conformed)
        .withColumn("reasons", reasons)
        .select(
            *LINE_KEY,
            (size("reasons") == 0).alias("valid"),
            "reasons",
            *TRANSACTION_SCHEMA.names,
            AS_OF,
            "line",
        )
    )


def accepted_lines(validated: DataFrame) -> DataFrame:
    return validated.filter("valid").select(*LINE_KEY, AS_OF, *TRANSACTION_SCHEMA.names)


def rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.filter(~col("valid")).select(*LINE_KEY, "reasons", "line")


def upload_sizes(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """Count the total and valid data rows per upload, including header-only uploads."""
    row_counts = validated.groupBy("upload_id").agg(
        count("*").alias("n_rows"), count_if("valid").alias("n_valid")
    )
    return (
        lines.select("upload_id")
        .distinct()
        .join(row_counts, "upload_id", "left")
        .fillna(0)
    )


def upload_previews(df: DataFrame, k: int = 10) -> DataFrame:
    """Return each upload's first ``k`` data rows, with the raw ``line`` and the ``malformed`` flag.

    Spark limits each task to ``k`` rows per upload before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("upload_id").orderBy("line_no"))
    numbered = df.select(
        *LINE_KEY,
        row_number.alias("row_no"),
        "malformed",
        *TRANSACTION_SCHEMA.names,
        "line",
    )
    return numbered.filter(col("row_no") <= k)
