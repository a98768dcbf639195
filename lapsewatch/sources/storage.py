"""Utilities for shared scratch space, Parquet tables and small JSON documents on any Hadoop file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.session import run_concurrently, setting, create_local_temp_dir

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch directories to delete when the innermost scope exits.
_scratch_scope: ContextVar[list[str]] = ContextVar("scratch scope")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in one process may go without the setting.
    """
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
        or create_local_temp_dir(spark)
    )
    if not shared_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/lapsewatch/{purpose}-{uuid.uuid4().hex}"


def store_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return a DataFrame that reads it."""
    frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store_tables(folder: str, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write DataFrames concurrently with :func:`store_table`, each to ``<folder>/<name>``."""
    spark = next(iter(dfs.values())).sparkSession
    writes = (partial(store_table, df, f"{folder}/{name}") for name, df in dfs.items())
    return dict(zip(dfs, run_concurrently(spark, writes)))


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table that lasts until its :func:`scratch_scope` or the application ends.

    Like a reliable checkpoint, this truncates lineage and survives executor loss. It also enables
    column pruning, predicate pushdown and join planning based on the table's actual size.
    """
    scratch_dir = new_scratch_path(frame.sparkSession, "scratch")
    _scratch_scope.get([]).append(scratch_dir)
    return _write_scratch(frame, scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables materialized in this block on exit. Wrap each job run in one in long-lived sessions."""
    scratch_dirs: list[str] = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield scratch_dirs
    finally:
        _scratch_scope.reset(token)
        for path in scratch_dirs:
            delete_owned_path(spark, path)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch tables on return, except those its result depends on."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        outer_scope = _scratch_scope.get([])
        with scratch_scope(spark) as scratch_dirs:
            result = job(spark, *args, **kwargs)
            scanned_tables = _scanned_table_names(result) if scratch_dirs else set()
            for path in [
                path
                for path in scratch_dirs
                if path.rpartition("/")[2] in scanned_tables
            ]:
                scratch_dirs.remove(path)
                outer_scope.append(path)
        return result

    return wrapper


class Workspace:
    """A context manager that tracks the scratch tables of a large multi-step job and deletes them on exit.

    A step's shuffle files are released as soon as its table is written, so the job only needs disk
    space for its live tables and one step's shuffle files.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.free(*self._folders)

    def store(self, frame: DataFrame) -> DataFrame:
        scratch_dir = new_scratch_path(self._spark, "scratch")
        with setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            table = _write_scratch(frame, scratch_dir)
        self._folders[table] = scratch_dir
        return table

    def result(self, frame: DataFrame) -> DataFrame:
        """Materialize a table that outlives the workspace."""
        with setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            return materialize(frame)

    def free(self, *tables: DataFrame) -> None:
        """Delete tables created by :meth:`store`. They must not be read by any later step."""
        for table in tables:
            delete_owned_path(self._spark, self._folders.pop(table))


def delete_owned_path(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or directory created by this process."""
    fs, path = _get_fs_and_path(spark, location)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that readers can resolve without the Hadoop configuration."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    names = (
        status.getPath().getName()
        for status in (fs.listStatus(path) if fs.exists(path) else ())
    )
    return sorted(name for name in names if not name.startswith("."))


def write_document(spark: SparkSession, location: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing one. Timestamps use ISO 8601 format.

    The data is written to a hidden temporary file and then renamed, so a crash never leaves a new
    document partially written.
    """
    text = json.dumps(
        document, indent=2, default=lambda timestamp: timestamp.isoformat()
    )
    fs, path = _get_fs_and_path(spark, location)
    _, temp_path = _get_fs_and_path(spark, f"{path.getParent()}/.{uuid.uuid4().hex}")
    _write_bytes(fs, temp_path, f"{text}\n".encode())
    # Some file systems cannot rename onto an existing file, so fall back to a copy.
    if not fs.rename(temp_path, path):
        spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            fs, temp_path, fs, path, True, True, fs.getConf()
        )


def read_json(spark: SparkSession, location: str) -> Any:
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _write_bytes(files: Any, path: Any, data: bytes) -> None:
    stream = files.create(path, True)
    try:
        stream.write(data)
    finally:
        stream.close()


def _scanned_table_names(frame: DataFrame) -> set[str]:
    """Return the base name of each path scanned by a DataFrame or its subqueries."""
    plan = frame._jdf.queryExecution().analyzed()
    jvm = frame.sparkSession._jvm
    as_java = jvm.scala.jdk.javaapi.CollectionConverters.asJava
    leaves = (
        leaf
        for subplan in (plan, *as_java(plan.subqueriesAll()))
        for leaf in as_java(subplan.collectLeaves())
    )
    relations = (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    )
    return {
        path.getName()
        for relation in relations
        for path in as_java(relation.location().rootPaths())
    }


def _write_scratch(frame: DataFrame, folder: str) -> DataFrame:
    spark = frame.sparkSession
    frame.write.parquet(folder, compression="zstd")
    fs, path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(frame.schema).parquet(folder)


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
