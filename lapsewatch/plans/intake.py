"""Ingestion jobs for the shop's CSV exports, uploaded files and JSON requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.config import AS_OF
from lapsewatch.operators import requests, uploads
from lapsewatch.operators.profiling import column_profile
from lapsewatch.sources.csv_files import read_shop_csv
from lapsewatch.sources.storage import (
    materialize,
    new_scratch_path,
    store_table,
    store_tables,
)
from lapsewatch.sources.tables import read_shop, read_table


def ingest_entity_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Load the five CSV exports into typed tables and return a profile of each column.

    The output directory can be used as ``data_dir`` for every other job. Set ``single_line`` if no
    value contains a line break, so that Spark can split a large file across tasks.
    """
    out_dir = out_dir or new_scratch_path(spark, "shop")
    exports = read_shop_csv(spark, data_dir, multiline=not single_line).by_name()
    store_tables(out_dir, {f"{name}.parquet": table for name, table in exports.items()})
    n_missing = (col("n_rows") - col("n_filled")).alias("n_missing")
    profile = column_profile(read_shop(spark, out_dir).by_name())
    return profile.select(
        "table_name", "column_name", "n_rows", n_missing, "n_distinct", "n_chars"
    )


def conform_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded lines into the twelve transaction columns as strings, using each file's header."""
    return uploads.conform_uploads(read_table(spark, data_dir, "upload_lines")).drop(
        AS_OF, "line"
    )


def upload_previews(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the first ``k`` rows of each upload, so the sender can check how the file was parsed."""
    return uploads.upload_previews(
        uploads.conform_uploads(read_table(spark, data_dir, "upload_lines")), k
    )


def validate_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type-check uploaded lines, writing the valid ones to ``transactions`` and the rest to ``quarantine``."""
    lines = read_table(spark, data_dir, "upload_lines")
    validated_df = materialize(uploads.validate_uploads(uploads.conform_uploads(lines)))
    store_tables(
        out_dir or new_scratch_path(spark, "validated-uploads"),
        {
            "transactions": uploads.accepted_lines(validated_df),
            "quarantine": uploads.rejected_lines(validated_df),
        },
    )
    return validated_df.drop(AS_OF, "line")


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Accept or reject each request as a whole, writing the rejected ones to ``quarantine``."""
    raw_requests = read_table(spark, data_dir, "scoring_requests")
    statuses = materialize(
        requests.request_statuses(requests.parse_requests(raw_requests))
    )
    quarantine_path = (
        f"{out_dir or new_scratch_path(spark, 'validated-requests')}/quarantine"
    )
    store_table(requests.rejected_requests(raw_requests, statuses), quarantine_path)
    return statuses


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted requests into typed transaction rows, each with its request's scoring date."""
    return requests.request_transactions(
        requests.parse_requests(read_table(spark, data_dir, "scoring_requests"))
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features per request as of its scoring date, imputing nulls within each request."""
    return requests.impute_within_requests(
        requests.request_features(flatten_requests(spark, data_dir))
    )
