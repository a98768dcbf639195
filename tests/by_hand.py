"""Naive pure-Python reference implementations for verifying the Spark jobs on small inputs."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import combinations
from statistics import fmean

from lapsewatch.sources.schemas import REQUIRED_TRANSACTION_FIELDS, TRANSACTION_SCHEMA

AMOUNTS = ("price", "freight_value", "payment_value")


class JsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line into fields character by character, returning ``None`` if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def parse_timestamp(text: str) -> datetime | None:
    pattern = re.sub("[0-9]", "0", text)
    time_patterns = [
        f"{sep}00:00:00{fraction}"
        for sep in "T "
        for fraction in ["", *("." + "0" * n for n in range(1, 7))]
    ]
    suffixes = [
        "",
        *(
            time_pattern + zone
            for time_pattern in time_patterns
            for zone in ("", "Z", "+00:00", "-00:00")
        ),
    ]
    if (
        pattern not in {"0000-00-00" + suffix for suffix in suffixes}
        or text[11:13] == "24"
    ):
        return None
    zone_length = (
        1
        if pattern.endswith("Z")
        else 6 if pattern.endswith(("+00:00", "-00:00")) else 0
    )
    try:
        return datetime.fromisoformat(text[: len(text) - zone_length])
    except ValueError:
        return None


def parse_field(name: str, text: str):
    if name == "order_purchase_timestamp":
        return parse_timestamp(text)
    if name == "order_item_id":
        digits = text.removesuffix(".0")[1 if text.startswith(("+", "-")) else 0 :]
        return (
            int(float(text))
            if digits.isascii() and digits.isdigit() and len(digits) <= 9
            else None
        )
    if name in AMOUNTS:
        try:
            return (
                float(text)
                if set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
                else None
            )
        except ValueError:
            return None
    return text


def validate_transaction(raw_fields: dict[str, str | None]) -> tuple[dict, list[str]]:
    parsed, invalid_fields = {}, []
    for name in TRANSACTION_SCHEMA.names:
        text = (
            None
            if name in AMOUNTS and raw_fields.get(name) == "NaN"
            else raw_fields.get(name)
        )
        parsed[name] = None if text is None else parse_field(name, text)
        if parsed[name] is None and (
            text is not None or name in REQUIRED_TRANSACTION_FIELDS
        ):
            invalid_fields.append(name)
    return parsed, invalid_fields


def conform_lines(lines: Iterable[dict]) -> dict[tuple[int, int], dict | None]:
    """Return each data line's raw fields, keyed by upload ID and line number. Malformed lines map to ``None``."""
    headers, conformed = {}, {}
    for row in sorted(lines, key=lambda row: row["line_no"]):
        upload_id = row["upload_id"]
        if upload_id not in headers:
            headers[upload_id] = parse_csv_line(row["line"].removeprefix("\ufeff"))
        elif row["line"]:
            header, fields = headers[upload_id], parse_csv_line(row["line"])
            raw_fields = None
            if header and fields and len(header) == len(fields):
                raw_fields = {
                    name: fields[header.index(name)] or None
                    for name in TRANSACTION_SCHEMA.names
                    if name in header
                }
            conformed[upload_id, row["line_no"]] = raw_fields
    return conformed


def check_request(body: str | None) -> tuple[str, datetime | None, list[dict | None]]:
    """Validate a request and return its status, date and parsed transactions (``None`` for each invalid one)."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_transaction(element) -> dict | None:
        if not isinstance(element, dict):
            return None
        for name in TRANSACTION_SCHEMA.names:
            allowed_types = (
                (str, JsonNumber) if name in (*AMOUNTS, "order_item_id") else (str,)
            )
            if (
                element.get(name) is not None
                and type(element[name]) not in allowed_types
            ):
                return None
        parsed, invalid_fields = validate_transaction(element)
        return None if invalid_fields else parsed

    try:
        payload = json.loads(
            body,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return "malformed", None, []
    date = payload.get("current_date")
    elements = payload.get("transactions")
    if type(date) is not str or parse_timestamp(date) is None:
        return "bad_date", None, []
    if not isinstance(elements, list) or not elements:
        return "no_transactions", None, []
    transactions = [parse_transaction(element) for element in elements]
    return (
        "bad_transaction" if None in transactions else "ok",
        parse_timestamp(date),
        transactions,
    )


def features(transactions: Iterable[dict], as_of: datetime) -> dict[str, dict]:
    """Compute the 13 features for each customer, without imputation."""
    columns_by_customer: dict[str, dict[str, list]] = defaultdict(
        lambda: defaultdict(list)
    )
    for row in transactions:
        if as_of - timedelta(days=180) <= row["order_purchase_timestamp"] < as_of:
            for name, value in row.items():
                if value is not None:
                    columns_by_customer[row["customer_unique_id"]][name].append(value)

    def mode(values: list[str]) -> str:
        counts = Counter(values)
        return min(counts, key=lambda value: (-counts[value], value), default="unknown")

    def compute_customer_features(columns: dict[str, list]) -> dict:
        n_orders = len(set(columns["order_id"]))
        tenure_days = (as_of - min(columns["order_purchase_timestamp"])).days
        return {
            "recency": (as_of - max(columns["order_purchase_timestamp"])).days,
            "frequency": n_orders,
            "monetary": math.fsum(columns["payment_value"]),
            "avg_order_value": (
                fmean(columns["payment_value"]) if columns["payment_value"] else None
            ),
            "total_items_purchased": len(columns["order_item_id"]),
            "num_unique_products": len(set(columns["product_id"])),
            "avg_freight_value": (
                fmean(columns["freight_value"]) if columns["freight_value"] else None
            ),
            "time_since_first_purchase_days": tenure_days,
            "order_velocity_per_month": (
                n_orders / (tenure_days / 30) if tenure_days else None
            ),
            "avg_review_score": 0.0,
            "customer_state": mode(columns["customer_state"]),
            "most_frequent_product_category": mode(columns["product_category_name"]),
            "payment_type_mode": mode(columns["payment_type"]),
        }

    return {
        customer_id: compute_customer_features(columns)
        for customer_id, columns in columns_by_customer.items()
    }


def pairwise_roc_auc(predictions: Iterable[tuple[int, float]]) -> float | None:
    """Compute ROC AUC as the fraction of (churned, retained) pairs that the scores rank correctly."""
    predictions = list(predictions)
    churned, retained = (
        [score for label, score in predictions if label == target_label]
        for target_label in (1, 0)
    )
    concordance = [
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in churned
        for neg_score in retained
    ]
    return fmean(concordance) if concordance else None


def metrics(predictions: Sequence[tuple[int, float]]) -> dict:
    confusion_matrix = Counter((label, score > 0.5) for label, score in predictions)
    tp = confusion_matrix[1, True]
    fp = confusion_matrix[0, True]
    fn = confusion_matrix[1, False]
    return {
        "n": len(predictions),
        "accuracy": (tp + confusion_matrix[0, False]) / len(predictions),
        "precision": tp / max(tp + fp, 1),
        "recall": tp / max(tp + fn, 1),
        "f1": 2 * tp / max(2 * tp + fp + fn, 1),
        "roc_auc": pairwise_roc_auc(predictions),
    }


def expected_log_odds(trees: Sequence[list[dict]], known_features: dict) -> float:
    """Sum the trees' expected leaf values, conditioned on a subset of the features."""

    def expected_leaf_value(nodes: list[dict], node: dict) -> float:
        if node.get("feature") is None:
            return node["leaf_value"]
        yes = nodes[node["yes_node"]]
        no = nodes[node["no_node"]]
        if node["feature"] not in known_features:
            return (
                expected_leaf_value(nodes, yes) * yes["row_count"]
                + expected_leaf_value(nodes, no) * no["row_count"]
            ) / node["row_count"]
        value = known_features[node["feature"]]
        matches_split = (
            value == node["category"]
            if isinstance(value, str)
            else value <= node["threshold"]
        )
        return expected_leaf_value(nodes, yes if matches_split else no)

    return math.fsum(expected_leaf_value(nodes, nodes[0]) for nodes in trees)


def shapley_values(trees: Sequence[list[dict]], customer: dict) -> dict[str, float]:
    """Compute exact Shapley values by enumerating every subset of the features used by the trees."""
    feature_names = sorted(
        {node["feature"] for nodes in trees for node in nodes if node.get("feature")}
    )
    subsets = [
        frozenset(subset)
        for size in range(len(feature_names) + 1)
        for subset in combinations(feature_names, size)
    ]
    log_odds = {
        subset: expected_log_odds(trees, {name: customer[name] for name in subset})
        for subset in subsets
    }
    contributions = defaultdict(float)
    for subset in subsets:
        for feature in set(feature_names) - subset:
            weight = 1 / (
                len(feature_names) * math.comb(len(feature_names) - 1, len(subset))
            )
            contributions[feature] += weight * (
                log_odds[subset | {feature}] - log_odds[subset]
            )
    return contributions
