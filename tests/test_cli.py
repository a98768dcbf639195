from __future__ import annotations

from datetime import date, datetime

import pytest

from lapsewatch import cli
from lapsewatch.config import FEATURES, BoostingParams, FeatureSet


def parse_cli_args(*argv: str) -> dict:
    return vars(cli.build_parser().parse_args(argv))


def test_options_are_parsed_using_job_parameter_types():
    compact_args = parse_cli_args(
        "train_compact_model", "data", "--settings", '{"trees": 7}'
    )
    assert (
        compact_args["data_dir"],
        compact_args["out_dir"],
        compact_args["settings"],
    ) == ("data", None, BoostingParams(7, rate=0.03))
    drift_args = parse_cli_args(
        "drift_report",
        "data",
        "--as-of",
        "2025-01-02",
        "--features",
        '{"numerical": ["recency"]}',
    )
    assert (drift_args["as_of"], drift_args["features"]) == (
        datetime(2025, 1, 2),
        FeatureSet(("recency",), FEATURES.categorical),
    )
    assert parse_cli_args(
        "monthly_snapshot_backfill", "data", "--months", "2025-04-01"
    )["months"] == [date(2025, 4, 1)]
    assert parse_cli_args("performance_alerts", "data", "--baseline", '{"f1": 0.5}')[
        "baseline"
    ] == {"f1": 0.5}
    assert parse_cli_args("train_churn_model", "data", "--from-csv")["from_csv"] is True


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_job_writes_result_as_parquet(spark, messy_dir, tmp_path):
    cli.main(["top_states", messy_dir, "--k", "1", "--result", f"{tmp_path}/top"])
    assert [
        row.customer_state for row in spark.read.parquet(f"{tmp_path}/top").collect()
    ] == ["AA"]


def test_missing_model_exits_with_error_message(spark, messy_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["score_customers", messy_dir, f"{tmp_path}/absent"])
    assert "no saved churn model" in capsys.readouterr().err
