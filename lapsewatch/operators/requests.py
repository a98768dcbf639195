"""Validation, flattening, feature computation and responses for JSON scoring requests.

Each request arrives as a single value, so its derived data fits in one task, and per-request windows
and arrays are bounded. Redelivered requests are deduplicated first, before and after a single shuffle.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    median,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType

from lapsewatch.config import (
    AS_OF,
    CUSTOMER,
    FEATURES,
    LABEL,
    PROBABILITY,
    TIME_WINDOWS,
    TimeWindows,
)
from lapsewatch.functions.fields import read_time
from lapsewatch.functions.tagged_json import (
    as_list,
    as_object,
    as_scalar_text,
    as_string,
    get_member,
    parse_document,
)
from lapsewatch.operators.features import NULLABLE_FEATURES, build_customer_features
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.operators.validation import cast_and_validate_transactions
from lapsewatch.sources.schemas import REQUEST_FIELDS, TRANSACTION_SCHEMA

ACCEPTED = "ok"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate and parse requests into one typed row per transaction, with the request's validation status.

    ``status`` is the first match among ``malformed``, ``bad_date``, ``no_transactions``,
    ``bad_transaction`` and ``ok``. The first three produce a single row with a null ``position``.
    """
    document = col("document")
    elements = col("elements")
    request_error = (
        when(document.isNull(), "malformed")
        .when(isnull(AS_OF), "bad_date")
        .when(elements.isNull() | (size(elements) == 0), "no_transactions")
    )
    exploded = (
        requests.dropDuplicates(["request_id"])
        .select(
            "request_id", parse_document(col("body"), REQUEST_FIELDS).alias("document")
        )
        .withColumn(AS_OF, read_time(as_string(get_member(document, "current_date"))))
        .withColumn("elements", as_list(get_member(document, "transactions")))
        .select(
            "request_id",
            AS_OF,
            request_error.alias("fault"),
            when(request_error.isNull(), elements).alias("elements"),
        )
        .select(
            "request_id",
            AS_OF,
            "fault",
            posexplode_outer(elements).alias("place", "element"),
        )
        .withColumn("element", as_object(col("element"), TRANSACTION_SCHEMA.names))
    )

    raw_fields = {
        name: get_member(col("element"), name) for name in TRANSACTION_SCHEMA.names
    }
    string_fields = {
        field.name: (
            as_scalar_text if isinstance(field.dataType, NumericType) else as_string
        )(raw_fields[field.name])
        for field in TRANSACTION_SCHEMA
    }
    has_type_mismatch = reduce(
        operator.or_,
        (
            raw_fields[name].isNotNull() & value.isNull()
            for name, value in string_fields.items()
        ),
    )
    validated = cast_and_validate_transactions(
        exploded.withColumns({**string_fields, "mistyped": has_type_mismatch}).drop(
            "element"
        )
    )

    request_window = Window.partitionBy("request_id")
    n_invalid = count_if(col("mistyped") | (size("reasons") > 0)).over(request_window)
    has_transactions = isnull("fault")
    return validated.select(
        "request_id",
        coalesce(
            "fault", when(n_invalid > 0, "bad_transaction").otherwise(ACCEPTED)
        ).alias("status"),
        when(has_transactions, count("*").over(request_window)).alias("n_transactions"),
        when(has_transactions, n_invalid).alias("n_bad"),
        (col("place") + 1).alias("position"),
        AS_OF,
        *TRANSACTION_SCHEMA.names,
    )


def request_statuses(parsed: DataFrame) -> DataFrame:
    """Return one row per request with its status and its total and invalid transaction counts."""
    first_rows = parsed.filter(isnull("position") | (col("position") == 1))
    return first_rows.select("request_id", "status", "n_transactions", "n_bad")


def rejected_requests(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return one row per rejected request with its status and raw body."""
    rejected = statuses.filter(col("status") != ACCEPTED).select("request_id", "status")
    return skew_aware_join(rejected, requests, ["request_id"]).dropDuplicates(
        ["request_id"]
    )


def request_transactions(parsed: DataFrame) -> DataFrame:
    """Return the transactions of accepted requests, each with its request's scoring date."""
    return parsed.filter(col("status") == ACCEPTED).select(
        "request_id", "position", AS_OF, *TRANSACTION_SCHEMA.names
    )


def request_features(
    transactions: DataFrame, windows: TimeWindows = TIME_WINDOWS
) -> DataFrame:
    """Compute features per request and customer as of the scoring date. Missing values are not imputed."""
    features = build_customer_features(transactions, ["request_id"], windows)
    return features.select("request_id", CUSTOMER, AS_OF, *FEATURES.names)


def impute_within_requests(features: DataFrame) -> DataFrame:
    """Impute null features with the median across the request's customers, falling back to 0."""
    request_window = Window.partitionBy("request_id")
    imputed_cols = {
        name: coalesce(name, median(name).over(request_window), lit(0.0))
        for name in NULLABLE_FEATURES
    }
    return features.withColumns(imputed_cols)


def build_responses(statuses: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row per request with its status, scored customer IDs and, if accepted, the JSON response."""
    sorted_predictions = sort_array(collect_list(struct(CUSTOMER, PROBABILITY, LABEL)))
    predictions_by_request = predictions.groupBy("request_id").agg(
        sorted_predictions.alias("predictions")
    )
    return (
        statuses.join(predictions_by_request, "request_id", "left")
        .withColumn("predictions", coalesce("predictions", array()))
        .select(
            "request_id",
            "status",
            col("predictions")[CUSTOMER].alias("customer_ids"),
            when(col("status") == ACCEPTED, to_json(struct("predictions"))).alias(
                "response"
            ),
        )
    )
