"""Batch scoring jobs for shop customers, files and requests.

``model_dir`` is the path to a saved model, which is loaded and never refitted.
"""

from __future__ import annotations

import hashlib
from datetime import datetime
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewatch.config import AS_OF, CUSTOMER, LABEL, PROBABILITY, SCORING_DATE
from lapsewatch.functions.times import at
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.models.forest import Forest
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.models.training import read_split
from lapsewatch.operators import requests, snapshots, uploads
from lapsewatch.operators.features import build_customer_features
from lapsewatch.operators.outreach import score_summary
from lapsewatch.operators.serving import batch_summaries, build_log_entries
from lapsewatch.operators.splits import TRAIN, rows_of
from lapsewatch.sources.csv_files import read_csv, write_csv
from lapsewatch.sources.json_files import (
    append_new_records,
    read_request_files,
    write_responses,
)
from lapsewatch.sources.schemas import (
    REQUIRED_TRANSACTION_FIELDS,
    TABLE_SCHEMAS,
    TRANSACTION_SCHEMA,
)
from lapsewatch.sources.storage import (
    exists,
    frees_scratch,
    materialize,
    new_scratch_path,
    store_table,
    store_tables,
)
from lapsewatch.sources.tables import read_shop, read_table


def score_customers(
    spark: SparkSession, data_dir: str, model_dir: str, as_of: datetime = SCORING_DATE
) -> DataFrame:
    """Predict churn probability for each customer with a purchase in the observation window before ``as_of``."""
    model = ChurnModel.load(spark, model_dir)
    return model.predict(
        snapshots.scoring_features(read_shop(spark, data_dir), as_of, model.windows)
    )


def score_and_log(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str,
    log_dir: str,
    as_of: datetime = SCORING_DATE,
) -> DataFrame:
    """Score active customers with the deployed model and append the results to ``serving_log`` in ``log_dir``.

    The job is idempotent: each batch is keyed by date and model version and logged once. It returns the
    batch's log entries, which the monitoring, outreach and retraining jobs read like any other entries.
    """
    registry = ModelRegistry(spark, registry_dir)
    model = registry.load()
    release = f"v{registry.in_service()}"
    batch_id = int.from_bytes(
        hashlib.sha256(f"{release} {as_of.isoformat()}".encode()).digest()[:7]
    )
    batch_dir = f"{log_dir}/serving_log.parquet/batch_id={batch_id}"
    if not exists(spark, f"{batch_dir}/_SUCCESS"):
        scored_df = model.score(
            snapshots.scoring_features(read_shop(spark, data_dir), as_of, model.windows)
        )
        store_table(
            build_log_entries(scored_df, batch_id, release, as_of).drop("batch_id"),
            batch_dir,
        )
    return (
        read_table(spark, log_dir, "serving_log")
        .filter(f"batch_id = {batch_id}")
        .select(TABLE_SCHEMAS["serving_log"].names)
    )


@frees_scratch
def score_and_log_customers(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str,
    log_dir: str,
    batch_id: int,
    as_of: datetime = SCORING_DATE,
) -> DataFrame:
    """Score and log a batch with the deployed model, idempotently per ``batch_id``, and return the whole log.

    Version 1 is logged as release ``1.0.0``, and each entry records its batch's inference time.
    A batch summary is also appended to ``prediction_summaries``.
    """
    registry = ModelRegistry(spark, registry_dir)
    version = registry.in_service()
    model = registry.load(version)
    batch_dir = f"{log_dir}/serving_log.parquet/batch_id={batch_id}"
    if not exists(spark, f"{batch_dir}/_SUCCESS"):
        features = materialize(
            snapshots.scoring_features(read_shop(spark, data_dir), as_of, model.windows)
        )
        start_time = perf_counter()
        entries = materialize(
            build_log_entries(model.score(features), batch_id, f"{version}.0.0", as_of)
        )
        elapsed_ms = lit(round(1000 * (perf_counter() - start_time))).cast("long")
        store_table(
            entries.withColumn("inference_time_ms", elapsed_ms).drop("batch_id"),
            batch_dir,
        )
    log = read_table(spark, log_dir, "serving_log")
    summary = batch_summaries(log.filter(col("batch_id") == batch_id))
    append_new_records(summary, f"{log_dir}/prediction_summaries", "batch_id")
    return log.select(
        "batch_id",
        CUSTOMER,
        "log_id",
        "logged_at",
        "model_version",
        PROBABILITY,
        "features.*",
    )


def score_in_service(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str,
    as_of: datetime = SCORING_DATE,
) -> DataFrame:
    """Score active customers with the deployed model, adding its ``version`` and training row count, ``n_fitted``."""
    registry = ModelRegistry(spark, registry_dir)
    version = registry.in_service()
    scores = score_customers(spark, data_dir, registry.model_dir(version), as_of)
    n_fitted = rows_of(read_split(spark, registry.run_dir(version)), TRAIN).count()
    return scores.selectExpr(
        CUSTOMER,
        f"{version} AS version",
        f"{n_fitted}L AS n_fitted",
        PROBABILITY,
        LABEL,
    )


@frees_scratch
def score_exported_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SCORING_DATE
) -> DataFrame:
    """Score active customers with the externally trained boosted model in ``model_trees``."""
    forest = Forest.from_table(read_table(spark, data_dir, "model_trees"))
    features = snapshots.features_as_of(read_shop(spark, data_dir), as_of)
    return forest.score(features).select(CUSTOMER, "log_odds", PROBABILITY, LABEL)


def score_transaction_files(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    as_of: datetime,
    out_dir: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Score a CSV file or directory of pre-joined transactions as one dataset and write ``predictions.csv``.

    Set ``single_line`` if no value contains a line break, so that Spark can split a large file across tasks.
    """
    model = ChurnModel.load(spark, model_dir)
    transactions = read_csv(
        spark,
        data_dir,
        TRANSACTION_SCHEMA,
        REQUIRED_TRANSACTION_FIELDS,
        multiline=not single_line,
    )
    features = build_customer_features(
        transactions.withColumn(AS_OF, at(as_of)), windows=model.windows
    )
    predictions = materialize(model.predict(features))
    write_csv(
        predictions,
        f"{out_dir or new_scratch_path(spark, 'scored-files')}/predictions.csv",
    )
    return predictions


@frees_scratch
def score_uploads(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and score each upload independently, as of its arrival time, and write ``predictions.csv``.

    Invalid lines go to ``quarantine``. ``previews`` and ``summaries`` describe each upload.
    """
    out_dir = out_dir or new_scratch_path(spark, "scored-uploads")
    model = ChurnModel.load(spark, model_dir)
    lines = read_table(spark, data_dir, "upload_lines")
    validated_df = materialize(uploads.validate_uploads(uploads.conform_uploads(lines)))
    features = build_customer_features(
        uploads.accepted_lines(validated_df), ["upload_id"], model.windows
    )
    predictions = materialize(model.predict(features, ["upload_id", CUSTOMER]))

    write_csv(predictions, f"{out_dir}/predictions.csv")
    risk_summary = score_summary(predictions, ["upload_id"])
    summaries = uploads.upload_sizes(lines, validated_df).join(
        risk_summary, "upload_id", "left"
    )
    store_tables(
        out_dir,
        {
            "quarantine": uploads.rejected_lines(validated_df),
            "previews": uploads.upload_previews(
                validated_df.selectExpr(
                    "*", "reasons = array('malformed') AS malformed"
                )
            ),
            "summaries": summaries.fillna(
                0, ["n_customers", "predicted_churners", "high_risk_customers"]
            ),
        },
    )
    return predictions


@frees_scratch
def score_requests(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one JSON response with predictions for each valid request, and reject invalid requests.

    Responses are written to ``responses.jsonl`` and rejected requests to ``quarantine``.
    """
    return _process_requests(
        read_table(spark, data_dir, "scoring_requests"),
        ChurnModel.load(spark, model_dir),
        out_dir,
    )


@frees_scratch
def score_request_files(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score a directory with one request body per file, returning each response with its source ``file``."""
    raw_requests = read_request_files(spark, data_dir)
    responses = _process_requests(
        raw_requests, ChurnModel.load(spark, model_dir), out_dir
    )
    return responses.join(raw_requests.select("request_id", "file"), "request_id")


def _process_requests(
    raw_requests: DataFrame, model: ChurnModel, out_dir: str | None
) -> DataFrame:
    out_dir = out_dir or new_scratch_path(raw_requests.sparkSession, "scored-requests")
    parsed_requests = materialize(requests.parse_requests(raw_requests))
    statuses = requests.request_statuses(parsed_requests)
    features = requests.request_features(
        requests.request_transactions(parsed_requests), model.windows
    )
    responses = materialize(
        requests.build_responses(
            statuses, model.predict(features, ["request_id", CUSTOMER])
        )
    )
    write_responses(responses, f"{out_dir}/responses.jsonl")
    store_table(
        requests.rejected_requests(raw_requests, statuses), f"{out_dir}/quarantine"
    )
    return responses
