"""Helpers for streaming files from landing directories into ``foreachBatch`` sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.sources.schemas import TABLE_SCHEMAS

# State grows with the number of distinct IDs, so keep it on disk in RocksDB instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Batch size, trigger and watermark settings for a file stream.

    ``every`` is the trigger interval of a long-running query, such as ``"1 minute"``. If unset, the
    query stops after processing the available files. ``max_lateness`` is the watermark delay, such
    as ``"30 days"``, which bounds state and drops rows older than the watermark. If unset, late rows
    are never dropped, but every ID stays in state indefinitely.
    """

    files_per_batch: int = 1000
    every: str | None = None
    max_lateness: str | None = None


DEFAULT_STREAM_CONFIG = StreamConfig()


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    config: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", config.files_per_batch
    )
    return reader.parquet(landing_dir)


def deduplicate_stream(
    df: DataFrame,
    config: StreamConfig,
    key: str = "log_id",
    time_col: str = "logged_at",
) -> DataFrame:
    """Deduplicate rows by key across micro-batches."""
    if config.max_lateness is None:
        return df.dropDuplicates([key])
    # Watermarks require a timezone-aware timestamp.
    watermarked_df = df.withColumn(
        "_time", col(time_col).cast("timestamp")
    ).withWatermark("_time", config.max_lateness)
    return watermarked_df.dropDuplicates([key, "_time"]).drop("_time")


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    config: StreamConfig,
) -> None:
    """Pass each micro-batch's new and updated rows to ``write_batch``, which must be idempotent."""
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _apply_state_defaults(stream_df.sparkSession):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    defaults = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_names = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)
