"""Tests that compare the scoring jobs with reference features scored by the same saved model."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from lapsewatch.config import CUSTOMER, FEATURES, SCORING_DATE
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.operators.frames import small_table
from lapsewatch.plans import features, scoring
from lapsewatch.plans.sql import load_statement
from lapsewatch.sources.csv_files import write_csv
from tests import by_hand, made_up
from tests.compare import assert_same_rows, run_sql

FEATURE_SCHEMA = ", ".join(
    f"{name} {'string' if name in FEATURES.categorical else 'long' if name in ('recency', 'frequency') else 'double'}"
    for name in FEATURES.names
)


@pytest.fixture(scope="module")
def predict(spark, model_dir):
    """Return a function that scores reference features keyed by group and customer."""
    model = ChurnModel.load(spark, model_dir)

    def score_features(features_by_group: dict[int, dict[str, dict]]) -> list:
        rows = [
            (key, customer, *row.values())
            for key, group in features_by_group.items()
            for customer, row in group.items()
        ]
        features_df = small_table(
            spark, rows, f"key long, {CUSTOMER} string, {FEATURE_SCHEMA}"
        )
        return sorted(model.predict(features_df, ["key", CUSTOMER]).collect())

    return score_features


def test_every_active_customer_is_scored(spark, messy_dir, model_dir, predict):
    columns, rows = run_sql(messy_dir, load_statement("snapshot_features"))
    records = [dict(zip(columns, row)) for row in rows]
    active_customers = {
        r[CUSTOMER]: {name: r[name] for name in FEATURES.names}
        for r in records
        if r["purpose"] == "scoring"
    }
    scores = scoring.score_customers(spark, messy_dir, model_dir).collect()
    assert_same_rows(scores, [row[1:] for row in predict({0: active_customers})])
    assert all(
        0 <= row.churn_probability <= 1
        and row.is_churn == (row.churn_probability > 0.5)
        for row in scores
    )


def test_empty_window_preserves_output_columns(spark, messy_dir, model_dir):
    scores_df = scoring.score_customers(
        spark, messy_dir, model_dir, as_of=datetime(2040, 1, 1)
    )
    assert scores_df.collect() == []
    assert scores_df.columns == [
        CUSTOMER,
        "recency",
        "frequency",
        "monetary",
        "churn_probability",
        "is_churn",
    ]


def test_missing_model_raises_instead_of_retraining(spark, messy_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved churn model"):
        scoring.score_customers(spark, messy_dir, f"{tmp_path}/absent")


def test_missing_feature_columns_are_treated_as_null(spark, model_dir, predict, caplog):
    actual = (
        ChurnModel.load(spark, model_dir)
        .score(small_table(spark, [(4,)], "frequency long"))
        .first()
    )
    (expected,) = predict({0: {"c": dict.fromkeys(FEATURES.names) | {"frequency": 4}}})
    assert actual.churn_probability == expected.churn_probability
    assert "Scoring without the features recency, monetary" in caplog.text


def test_uploads_are_scored_independently_as_of_upload_time(
    spark, messy_tables, messy_dir, model_dir, predict, tmp_path
):
    lines = messy_tables["upload_lines"]
    conformed = by_hand.conform_lines(lines)
    features_by_upload = {}
    for upload_id in {row["upload_id"] for row in lines}:
        typed_rows = [
            by_hand.validate_transaction(fields)[0]
            for key, fields in conformed.items()
            if key[0] == upload_id and fields
        ]
        features_by_upload[upload_id] = by_hand.features(
            typed_rows,
            min(row["uploaded_at"] for row in lines if row["upload_id"] == upload_id),
        )

    expected = predict(features_by_upload)
    assert_same_rows(
        scoring.score_uploads(spark, messy_dir, model_dir, str(tmp_path)), expected
    )
    assert spark.read.csv(f"{tmp_path}/predictions.csv", header=True).count() == len(
        expected
    )
    assert {
        row.line for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    } == {"cut,short"}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/summaries").select(
            "upload_id", "n_rows", "n_customers", "predicted_churners"
        ),
        [
            (
                key,
                sum(k == key for k, _ in conformed),
                len(group),
                sum(r.is_churn for r in expected if r.key == key),
            )
            for key, group in features_by_upload.items()
        ],
    )


def test_each_request_gets_one_response_with_sorted_predictions(
    spark, messy_tables, messy_dir, model_dir, predict, tmp_path
):
    validation_results = {
        row["request_id"]: by_hand.check_request(row["body"])
        for row in messy_tables["scoring_requests"]
    }
    features_by_request = {
        key: by_hand.features(rows, as_of)
        for key, (status, as_of, rows) in validation_results.items()
        if status == "ok"
    }
    expected_bodies = {key: {"predictions": []} for key in features_by_request}
    for row in predict(features_by_request):
        prediction = {
            name: row[name] for name in (CUSTOMER, "churn_probability", "is_churn")
        }
        expected_bodies[row.key]["predictions"].append(prediction)
    assert {"predictions": []} in expected_bodies.values()

    results = scoring.score_requests(
        spark, messy_dir, model_dir, str(tmp_path)
    ).collect()
    assert_same_rows(
        [result[:2] for result in results],
        [(key, validation[0]) for key, validation in validation_results.items()],
    )
    assert {
        result.request_id: json.loads(result.response)
        for result in results
        if result.response
    } == expected_bodies
    for result in results:
        expected_predictions = expected_bodies.get(
            result.request_id, {"predictions": []}
        )["predictions"]
        assert result.customer_ids == [
            prediction[CUSTOMER] for prediction in expected_predictions
        ]
    written_records = [
        json.loads(row.value)
        for row in spark.read.text(f"{tmp_path}/responses.jsonl").collect()
    ]
    assert {
        record["request_id"]: record["response"] for record in written_records
    } == expected_bodies
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(
        validation_results
    ) - len(features_by_request)


def test_csv_and_request_files_give_same_score_for_same_transaction(
    spark, model_dir, tmp_path
):
    transaction = made_up.make_transaction()
    (tmp_path / "joined.csv").write_text(
        f"{','.join(transaction)}\n{','.join(map(str, transaction.values()))}\n"
    )
    (tmp_path / "request.json").write_text(
        made_up.make_request_body(transaction, date="2025-06-01")
    )
    csv_result = scoring.score_transaction_files(
        spark, f"{tmp_path}/joined.csv", model_dir, datetime(2025, 6, 1)
    ).first()
    request_result = scoring.score_request_files(
        spark, f"{tmp_path}/request.json", model_dir
    ).first()
    assert csv_result[:4] == ("c1", 29, 1, 24.75)
    assert (
        json.loads(request_result.response)["predictions"][0]["churn_probability"]
        == csv_result.churn_probability
    )
    assert request_result.file.endswith("request.json")


def test_joined_csv_export_gives_same_scores_as_source_tables(
    spark, shop_dir, model_dir, tmp_path
):
    write_csv(features.transaction_view(spark, shop_dir), f"{tmp_path}/joined")
    expected = scoring.score_customers(spark, shop_dir, model_dir).collect()
    scores_df = scoring.score_transaction_files(
        spark, f"{tmp_path}/joined", model_dir, SCORING_DATE, str(tmp_path)
    )
    assert len(expected) > 500
    assert_same_rows(scores_df, expected)
    assert_same_rows(
        spark.read.schema(scores_df.schema).csv(
            f"{tmp_path}/predictions.csv", header=True
        ),
        expected,
    )
