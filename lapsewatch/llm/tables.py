"""Read the stored tables of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
