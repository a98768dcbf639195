"""Tests that streams and incremental loads match batch results regardless of batching, arrival order, duplicates and restarts."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime
from functools import partial
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lapsewatch.config import CUSTOMER
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.operators.requests import request_features
from lapsewatch.plans import intake, streams
from lapsewatch.plans.sql import load_statement
from lapsewatch.sources import batch_tables
from lapsewatch.sources.tables import read_shop
from lapsewatch.streaming.rfm import RfmTable
from lapsewatch.streaming.runner import StreamConfig
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


def crash_at_marker(monkeypatch, fail_on_call: int, marked: bool) -> None:
    """Inject one failure at the n-th batch commit marker: just after writing it if `marked`, otherwise just before."""
    original_write = batch_tables.write_document
    calls = []

    def write_or_fail(*args) -> None:
        calls.append(args)
        if marked or len(calls) != fail_on_call:
            original_write(*args)
        if len(calls) == fail_on_call:
            raise OSError("simulated crash")

    monkeypatch.setattr(batch_tables, "write_document", write_or_fail)


@pytest.fixture
def interrupted(tmp_path, monkeypatch, messy_tables):
    """Return a function that runs a job on part of a table, crashes it after a commit, and restarts it.

    The restarted job receives the remaining rows plus duplicates of some that were already delivered.
    """

    def run_with_restart(job, table_name: str = "serving_log"):
        rows = messy_tables[table_name]
        job_dirs = {"landing_dir": f"{tmp_path}/landing", "out_dir": f"{tmp_path}/out"}
        made_up.write_parquet_file(
            tmp_path / "landing/first.parquet", table_name, rows[: len(rows) * 2 // 3]
        )
        crash_at_marker(monkeypatch, 1, marked=True)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            job(**job_dirs)
        made_up.write_parquet_file(
            tmp_path / "landing/second.parquet", table_name, rows[len(rows) // 3 :]
        )
        return job(**job_dirs)

    return run_with_restart


@pytest.fixture(scope="module")
def entries(messy_tables) -> list[dict]:
    return list({row["log_id"]: row for row in messy_tables["serving_log"]}.values())


def test_daily_summaries(large_spark, interrupted, entries):
    scores_by_day = defaultdict(list)
    for entry in entries:
        if (
            entry["churn_probability"] is not None
            and 0 <= entry["churn_probability"] <= 1
        ):
            scores_by_day[entry["logged_at"].date()].append(entry["churn_probability"])
    expected = []
    for day, scores in scores_by_day.items():
        n = len(scores)
        n_churners = sum(p > 0.5 for p in scores)
        n_high_risk = sum(p > 0.8 for p in scores)
        expected.append(
            (
                day,
                n,
                n_churners,
                n_churners / n,
                fmean(scores),
                n_high_risk,
                n_churners - n_high_risk,
                n - n_churners,
            )
        )
    assert_same_rows(
        interrupted(partial(streams.summary_stream, large_spark)), expected
    )


def test_latest_scores(large_spark, interrupted, messy_dir):
    columns, rows = run_sql(messy_dir, load_statement("latest_scores"))
    upserted_df = interrupted(partial(streams.latest_scores_upsert, large_spark))
    latest_rows = [
        [row[columns.index(name)] for name in upserted_df.columns[:-1]] for row in rows
    ]
    assert_same_rows(upserted_df, [(*row, int(row[-1] > 0.5)) for row in latest_rows])


def test_latency_percentiles(large_spark, interrupted, entries):
    latencies_by_group = defaultdict(list)
    for entry in entries:
        if entry["inference_time_ms"] is not None and entry["inference_time_ms"] >= 0:
            latencies_by_group[
                entry["logged_at"].date(), entry["model_version"]
            ].append(entry["inference_time_ms"])
    rows = interrupted(
        partial(streams.latency_percentile_stream, large_spark)
    ).collect()
    assert {row[:2]: row.n for row in rows} == {
        key: len(latencies) for key, latencies in latencies_by_group.items()
    }
    for row in rows:
        for percentile in (50, 95, 99):
            exact = sorted(latencies_by_group[row[:2]])[
                math.ceil(percentile * row.n / 100) - 1
            ]
            assert exact <= row[f"p{percentile}_ms"] <= exact * 1.01


def test_requests_are_scored_exactly_once(
    spark, interrupted, messy_dir, model_dir, tmp_path
):
    streamed_df = interrupted(
        partial(streams.score_request_stream, spark, model_dir=model_dir),
        "scoring_requests",
    )
    features_df = request_features(intake.flatten_requests(spark, messy_dir))
    assert_same_rows(
        streamed_df,
        ChurnModel.load(spark, model_dir).predict(
            features_df, ["request_id", CUSTOMER, "as_of"]
        ),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("request_id"),
        [(n,) for n in range(5)],
    )


def test_request_stream_does_not_start_without_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.score_request_stream(
            spark, str(tmp_path), f"{tmp_path}/absent", f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_only_events_older_than_watermark_are_dropped(large_spark, tmp_path):
    def ingest_file(filename: str, *days: int) -> dict:
        rows = [
            {
                "log_id": day,
                "logged_at": datetime(2025, 1, day),
                "churn_probability": 0.9,
            }
            for day in days
        ]
        made_up.write_parquet_file(tmp_path / "landing" / filename, "serving_log", rows)
        config = StreamConfig(max_lateness="5 days")
        summary_df = streams.summary_stream(
            large_spark, f"{tmp_path}/landing", f"{tmp_path}/out", config
        )
        return dict(summary_df.select("day", "total_predictions").collect())

    assert ingest_file("first.parquet", 20) == {date(2025, 1, 20): 1}
    assert ingest_file("second.parquet", 20, 18, 2) == {
        date(2025, 1, 20): 1,
        date(2025, 1, 18): 1,
    }


def test_overlapping_and_replayed_loads_do_not_double_count(spark, messy_dir, tmp_path):
    shop = read_shop(spark, messy_dir)
    rfm_table = RfmTable(spark, str(tmp_path))
    bucket = F.abs(F.hash("order_id")) % 3
    rfm_table.apply(shop.with_orders(bucket < 2), 1)
    rfm_table.apply(shop.with_orders(bucket > 0), 2)
    rfm_table.apply(shop.with_orders(bucket > 0), 2)
    assert_matches_sql(
        rfm_table.read(), messy_dir, load_statement("incremental_rfm_upsert")
    )


def test_loads_resume_after_crash_between_ledger_and_totals_commits(
    spark, messy_dir, tmp_path, monkeypatch
):
    crash_at_marker(monkeypatch, 4, marked=False)
    with pytest.raises(OSError, match="simulated crash"):
        streams.incremental_rfm_upsert(spark, messy_dir, str(tmp_path))
    resumed_df = streams.incremental_rfm_upsert(
        spark, messy_dir, str(tmp_path), loads=1
    )
    assert_matches_sql(resumed_df, messy_dir, load_statement("incremental_rfm_upsert"))


def test_new_order_loaded_at_high_water_mark_is_counted(spark, tmp_path):
    def write_export(name: str, n_orders: int) -> str:
        timestamps = dict.fromkeys(
            ("order_purchase_timestamp", "loaded_at"), datetime(2025, 1, 1)
        )
        orders = [
            {"order_id": f"o{n}", "customer_id": "a", **timestamps}
            for n in range(n_orders)
        ]
        accounts = [{"customer_id": "a", CUSTOMER: "c"}]
        return made_up.write_tables(
            tmp_path / name, shop_orders=orders, shop_customers=accounts
        )

    assert (
        streams.incremental_rfm_upsert(
            spark, write_export("first", 2), f"{tmp_path}/rfm"
        )
        .first()
        .frequency
        == 2
    )
    assert (
        streams.incremental_rfm_upsert(
            spark, write_export("second", 3), f"{tmp_path}/rfm"
        )
        .first()
        .frequency
        == 3
    )
