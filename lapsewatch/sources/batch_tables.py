"""Idempotent Parquet sinks for jobs that write in numbered batches.

Each batch is written to its own partition directory and is committed once its marker file exists.
Readers never see a partial batch, a failed batch is overwritten on retry, and a committed batch is
never rewritten. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructField, StructType

from lapsewatch.sources.schemas import LONG
from lapsewatch.sources.storage import (
    list_dir,
    delete_owned_path,
    exists,
    write_document,
)

_BATCH = "batch"
_COMPACTED_SUFFIX = ".whole"


class AppendTable:
    """An append-only table containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            int(marker.removesuffix(_COMPACTED_SUFFIX)) for marker in self._markers()
        ]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if any(
            exists(self.spark, self._paths(batch_id, suffix)[0])
            for suffix in ("", _COMPACTED_SUFFIX)
        ):
            # A stateful stream commits its state only when the batch is consumed, so force evaluation.
            df.write.format("noop").mode("overwrite").save()
        else:
            self._store(df, batch_id)

    def read(self) -> DataFrame:
        return self.read_batches(self.batches())

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._scan(batch_ids).drop(_BATCH)

    def _store(self, df: DataFrame, batch_id: int, suffix: str = "") -> None:
        marker_path, batch_dir = self._paths(batch_id, suffix)
        df.write.parquet(batch_dir, mode="overwrite")
        write_document(self.spark, marker_path, {_BATCH: batch_id})

    def _paths(self, batch_id: int, suffix: str) -> tuple[str, str]:
        """Return the commit marker path and data directory for a batch."""
        return (
            f"{self.path}/_finished/{batch_id:020d}{suffix}",
            f"{self.path}/{_BATCH}={batch_id}",
        )

    def _markers(self) -> list[str]:
        return list_dir(self.spark, f"{self.path}/_finished")

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(_BATCH, LONG)])
        )
        if batch_ids:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{_BATCH}={batch_id}" for batch_id in batch_ids)
        )


class KeyedTable(AppendTable):
    """A merge-on-read upsert table with one row per key, taken from the latest batch containing it.

    Each batch stores only changed rows. Every ``compact_every`` batches, the table is compacted into
    a full snapshot, which limits the number of directories a read must merge. The writer then deletes
    its own batches that predate the previous snapshot, giving in-flight readers time to finish.
    Superseded batches from earlier writers are no longer read and may be archived.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_every = compact_every
        self._written: list[tuple[int, str]] = []

    def read(self) -> DataFrame:
        return self._latest(self._scan(self._live_batches()))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows matching ``keys_df``, which contains some or all of the key columns.

        Rows are filtered before versions are merged, so a small batch does not shuffle unmatched rows.
        """
        join_key = struct(*keys_df.columns)
        versions = self._scan(self._live_batches())
        keys = keys_df.select(join_key.alias("_key")).distinct()
        return self._latest(versions.join(keys, join_key == col("_key"), "left_semi"))

    def _store(self, df: DataFrame, batch_id: int, suffix: str = "") -> None:
        live_ids = self._live_batches()
        if live_ids and batch_id < live_ids[-1]:
            raise ValueError(
                f"batch {batch_id} is older than batch {live_ids[-1]}, which {self.path} already holds"
            )
        if len(live_ids) >= self.compact_every:
            df = self._latest(
                self._scan(live_ids).unionByName(df.withColumn(_BATCH, lit(batch_id)))
            )
            suffix = _COMPACTED_SUFFIX
        super()._store(df, batch_id, suffix)
        self._written.append((batch_id, suffix))
        while suffix == _COMPACTED_SUFFIX and self._written[0][0] < live_ids[0]:
            for path in self._paths(*self._written.pop(0)):
                delete_owned_path(self.spark, path)

    def _live_batches(self) -> list[int]:
        markers = self._markers()
        start = max(
            (
                index
                for index, marker in enumerate(markers)
                if marker.endswith(_COMPACTED_SUFFIX)
            ),
            default=0,
        )
        return [
            int(marker.removesuffix(_COMPACTED_SUFFIX)) for marker in markers[start:]
        ]

    def _latest(self, versions: DataFrame) -> DataFrame:
        columns = [name for name in versions.columns if name != _BATCH]
        values = struct(*(name for name in columns if name not in self.keys))
        latest_df = versions.groupBy(*self.keys).agg(
            max_by(values, _BATCH).alias("_newest")
        )
        return latest_df.select(*self.keys, "_newest.*").select(*columns)
