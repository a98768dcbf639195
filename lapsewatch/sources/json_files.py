"""JSON readers and writers for request bodies, responses and the summary log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnotnull, xxhash64

from lapsewatch.sources.csv_files import ISO_TIMESTAMP_FORMAT
from lapsewatch.sources.storage import exists


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one request body per file into the ``scoring_requests`` schema, plus a ``file`` column.

    ``request_id`` is a hash of the file path, and ``received_at`` is the file modification time.
    """
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("request_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        col("value").alias("body"),
        col("_metadata.file_path").alias("file"),
    )


def write_responses(responses: DataFrame, path: str) -> None:
    """Write one JSON line with ``request_id`` and ``response`` for each non-null response."""
    line = format_string('{"request_id":%d,"response":%s}', "request_id", "response")
    responses.filter(isnotnull("response")).select(line).write.mode("overwrite").text(
        path
    )


def append_new_records(records: DataFrame, log_dir: str, key: str) -> DataFrame:
    """Append one JSON line per record whose key is not already in the log, and return the full log."""
    spark = records.sparkSession

    def read_log() -> DataFrame:
        return (
            spark.read.schema(records.schema)
            .option("timestampNTZFormat", ISO_TIMESTAMP_FORMAT)
            .json(log_dir)
        )

    new_records = (
        records.join(read_log().select(key), key, "left_anti")
        if exists(spark, log_dir)
        else records
    )
    new_records.write.option("timestampNTZFormat", ISO_TIMESTAMP_FORMAT).json(
        log_dir, mode="append"
    )
    return read_log()
