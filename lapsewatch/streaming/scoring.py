"""Streaming inference for scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lapsewatch.config import AS_OF, CUSTOMER
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.operators.requests import (
    parse_requests,
    rejected_requests,
    request_features,
    request_statuses,
    request_transactions,
)
from lapsewatch.sources.batch_tables import AppendTable
from lapsewatch.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    StreamConfig,
    deduplicate_stream,
    run_stream,
)

_PREDICTIONS_SCHEMA = (
    "request_id long, customer_unique_id string, as_of timestamp_ntz, recency long, frequency long, "
    "monetary double, churn_probability double, is_churn int"
)
_QUARANTINE_SCHEMA = (
    "request_id long, status string, received_at timestamp_ntz, body string"
)


def score_request_stream(
    requests: DataFrame,
    model_dir: str,
    out_dir: str,
    config: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Score each accepted request once, quarantine rejected requests, and return all stored predictions.

    Each request includes its own transaction history, so the only state is the set of processed
    request IDs. The model is loaded up front, and the stream does not start if loading fails.
    """
    spark = requests.sparkSession
    model = ChurnModel.load(spark, model_dir)
    predictions = AppendTable(
        spark, f"{out_dir}/predictions", StructType.fromDDL(_PREDICTIONS_SCHEMA)
    )
    quarantine = AppendTable(
        spark, f"{out_dir}/quarantine", StructType.fromDDL(_QUARANTINE_SCHEMA)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        parsed_df = parse_requests(batch_df).persist()
        try:
            features = request_features(request_transactions(parsed_df), model.windows)
            predictions.write(
                model.predict(features, ["request_id", CUSTOMER, AS_OF]), batch_id
            )
            quarantine.write(
                rejected_requests(batch_df, request_statuses(parsed_df)), batch_id
            )
        finally:
            parsed_df.unpersist()
            batch_df.unpersist()

    run_stream(
        deduplicate_stream(requests, config, "request_id", "received_at"),
        score_batch,
        f"{out_dir}/checkpoint",
        config,
    )
    return predictions.read()
