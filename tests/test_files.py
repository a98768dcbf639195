"""Test CSV and JSON I/O, batch tables and shared storage. All edge-case values are synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from lapsewatch.operators.frames import small_table
from lapsewatch.plans import intake, monitoring
from lapsewatch.session import run_concurrently
from lapsewatch.sources import storage
from lapsewatch.sources.batch_tables import AppendTable, KeyedTable
from lapsewatch.sources.csv_files import read_csv, write_csv
from lapsewatch.sources.schemas import TABLE_SCHEMAS, TEXT
from lapsewatch.sources.tables import SHOP_TABLES, read_shop
from tests import made_up
from tests.compare import assert_same_rows

SCHEMA = "id int, note string, amount double, seen timestamp_ntz"


def as_loaded(value):
    return None if value == "" or value != value else value


def test_csv_round_trip_handles_edge_case_values(any_spark, tmp_path):
    notes = [
        "007",
        " a ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " ",
        "\t",
        "#x",
    ]
    notes += ["NaN", "null", "😀é", "\ufeffx", "a\x00b", "x" * 100_000, "", None]
    amounts = [0.1, -0.0, 1e-300, 1.7e308, math.inf, -math.inf, math.nan, None]
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
        None,
    ]
    rows = [
        (i, note, amounts[i % len(amounts)], timestamps[i % len(timestamps)])
        for i, note in enumerate(notes)
    ]
    df = small_table(any_spark, rows, SCHEMA)
    write_csv(df, f"{tmp_path}/out")
    assert_same_rows(
        read_csv(any_spark, f"{tmp_path}/out", df.schema),
        [tuple(map(as_loaded, row)) for row in rows],
    )


def test_read_csv_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "first.csv").write_text(
        "id,note,amount,seen\n1,a,1.5,2025-01-02 03:04:05\n"
    )
    (tmp_path / "odd [name] 100%+.csv").write_text(
        "\ufeffseen,extra,id,note\r\n2025-01-02T03:04:05,x,2.0,b\r\n"
    )
    (tmp_path / "header only.csv").write_text("note,id\n")
    seen_at = datetime(2025, 1, 2, 3, 4, 5)
    df = read_csv(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    assert_same_rows(df, [(1, "a", 1.5, seen_at), (2, "b", None, seen_at)])


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("id,amount\n1,lots\n")
    with pytest.raises(PySparkException, match="amount is not a valid double: lots"):
        read_csv(spark, str(tmp_path), StructType.fromDDL(SCHEMA)).collect()


def test_read_csv_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "semicolons.csv").write_text("id;amount\n1;2\n")
    with pytest.raises(ValueError, match="semicolons.csv lacks id"):
        read_csv(spark, str(tmp_path), StructType.fromDDL(SCHEMA), required=["id"])


def test_ingestion_returns_column_profiles(spark, messy_tables, messy_dir, tmp_path):
    for name, df in read_shop(spark, messy_dir).by_name().items():
        write_csv(df.select(*reversed(df.columns)), f"{tmp_path}/exports/{name}.csv")
    expected = []
    for name in SHOP_TABLES:
        for field in TABLE_SCHEMAS[name]:
            values = [as_loaded(row.get(field.name)) for row in messy_tables[name]]
            non_null_values = [value for value in values if value is not None]
            n_chars = sum(map(len, non_null_values)) if field.dataType == TEXT else None
            expected.append(
                (
                    name,
                    field.name,
                    len(values),
                    values.count(None),
                    len(set(non_null_values)),
                    n_chars,
                )
            )
    assert_same_rows(
        intake.ingest_entity_files(spark, f"{tmp_path}/exports", f"{tmp_path}/shop"),
        expected,
    )


def test_summary_log_appends_only_new_batches(spark, messy_tables, messy_dir, tmp_path):
    def read_log_lines() -> list[str]:
        return [
            line
            for file in tmp_path.glob("log/*/*.json")
            for line in file.read_text().splitlines()
        ]

    initial_rows = [row for row in messy_tables["serving_log"] if row["batch_id"] < 30]
    monitoring.prediction_summary_log(
        spark,
        made_up.write_tables(tmp_path, serving_log=initial_rows),
        f"{tmp_path}/log",
    )
    initial_lines = read_log_lines()
    updated_log_df = monitoring.prediction_summary_log(
        spark, messy_dir, f"{tmp_path}/log"
    )
    assert_same_rows(
        updated_log_df, monitoring.prediction_summary_log(spark, messy_dir)
    )
    assert len(initial_lines) == 30 and set(initial_lines) < set(read_log_lines())
    assert (
        datetime.fromisoformat(json.loads(initial_lines[0])["logged_at"]).year >= 2024
    )


def test_append_table_ignores_uncommitted_batch_and_preserves_committed_batch(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema)
    spark.range(50).write.parquet(f"{tmp_path}/batch=0")
    assert table.read().collect() == []
    table.write(spark.range(2), 0)
    table.write(spark.range(9), 0)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_keyed_table_upserts_across_compactions(spark, tmp_path):
    schema = StructType.fromDDL("name string, total int")
    table = KeyedTable(spark, str(tmp_path), schema, ["name"], compact_every=2)
    for batch_id, names in enumerate(
        [["a", None], ["a", "b"], ["c"], [None], ["b"], ["d"]], start=1
    ):
        table.write(
            small_table(spark, [(name, batch_id) for name in names], schema), batch_id
        )
    assert_same_rows(table.read(), [("a", 2), ("b", 5), ("c", 3), ("d", 6), (None, 4)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=5",
        "batch=6",
    }
    assert sorted(path.name for path in tmp_path.glob("batch=*")) == [
        f"batch={batch_id}" for batch_id in (3, 4, 5, 6)
    ]
    assert table.batches() == [3, 4, 5, 6]
    with pytest.raises(ValueError, match="older"):
        table.write(small_table(spark, [], schema), 0)


def test_materialize_writes_to_configured_shared_dir(spark):
    (file_path,) = storage.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert storage.get_shared_dir(spark).removeprefix("file:") in file_path


def test_shared_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_job_retains_only_scratch_tables_referenced_by_result(spark):
    files = []

    @storage.frees_scratch
    def run_job(spark):
        dfs = run_concurrently(
            spark, [lambda: storage.materialize(spark.range(0, 3, 1, 1))] * 3
        )
        files.extend(df.inputFiles()[0] for df in dfs)
        return dfs[1].select(dfs[2].agg(F.max("id")).scalar())

    with storage.scratch_scope(spark):
        assert run_job(spark).collect() == [(2,)] * 3
        assert [storage.exists(spark, file) for file in files] == [False, True, True]
    assert not any(storage.exists(spark, file) for file in files)


def test_large_csv_is_split_into_partitions_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "large.csv").write_text("\n".join(["", "id", *map(str, range(50_000))]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    df = read_csv(
        session, f"{tmp_path}/large.csv", StructType.fromDDL("id long"), multiline=False
    )
    assert df.rdd.getNumPartitions() >= 4
    assert df.agg(count("*"), F.sum("id")).first() == (50_000, sum(range(50_000)))
