"""Synthetic test data, much of it deliberately dirty."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewatch.config import SCORING_DATE, BoostingParams
from lapsewatch.sources.schemas import TABLE_SCHEMAS, TRANSACTION_SCHEMA

SMALL_BOOSTING_PARAMS = BoostingParams(trees=4, min_leaf_rows=5)
STUMP_BOOSTING_PARAMS = BoostingParams(trees=2, depth=1, min_leaf_rows=5)
LATEST_TIMESTAMP = datetime(2025, 8, 31, 2, 30)
SNAPSHOT = LATEST_TIMESTAMP - timedelta(days=90)

STATES = ["AA", "AA", "AA", "BB", "BB", "aa", "AA ", "", "É", "É", "Ａ", "😀", None]
CATEGORIES = ["toys", "books", "Toys", "garden", "unknown", "", None]
PAYMENT_TYPES = [
    "credit_card",
    "credit_card",
    "boleto",
    "voucher",
    "debit_card",
    "BOLETO",
    "",
    None,
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -12.5]


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are empty and omitted fields are null."""
    for table in TABLE_SCHEMAS:
        write_parquet_file(
            data_dir / f"{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def make_transaction(**overrides) -> dict:
    """Return a valid transaction payload with any field overrides applied."""
    return {
        "order_id": "o1",
        "order_purchase_timestamp": "2025-05-02T12:00:00",
        "customer_id": "a1",
        "customer_unique_id": "c1",
        "customer_state": "AA",
        "product_id": "p1",
        "product_category_name": "toys",
        "order_item_id": 1,
        "price": 20.5,
        "freight_value": 4.25,
        "payment_type": "voucher",
        "payment_value": 24.75,
    } | overrides


def make_request_body(*transactions, date: str = "2025-06-01T12:00:00") -> str:
    return json.dumps({"current_date": date, "transactions": transactions})


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small, skewed dataset: every fourth customer is a repeat buyer and one places a third of all orders."""
    rng = random.Random(seed)
    customers = [f"person{i:03d}" for i in range(240)]
    tables = _random_shop_tables(rng, customers)
    tables["serving_log"] = _add_duplicates(
        rng, [_random_log_entry(rng, log_id, customers) for log_id in range(900)]
    )
    tables["scoring_requests"] = _add_duplicates(
        rng, [_random_request(rng, request_id) for request_id in range(24)]
    )
    tables["upload_lines"] = [
        line for upload_id in range(5) for line in _random_upload(rng, upload_id)
    ]
    tables["model_trees"] = [
        {"tree_id": tree_id, "nodes": random_tree(rng, tree_id % 7)}
        for tree_id in range(10)
    ]
    return tables


def random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate the nodes of a ``model_trees`` decision tree over six features, which may repeat along a path."""
    splits = [
        lambda: {"feature": "recency", "threshold": float(rng.randrange(180))},
        lambda: {"feature": "frequency", "threshold": float(rng.randint(1, 3))},
        lambda: {"feature": "monetary", "threshold": rng.randrange(600) + 0.005},
        lambda: {
            "feature": "avg_freight_value",
            "threshold": rng.randrange(90) + 0.0001,
        },
        lambda: {
            "feature": "customer_state",
            "category": rng.choice(["AA", "", "😀", "it's \\ new"]),
        },
        lambda: {
            "feature": "payment_type_mode",
            "category": rng.choice(["boleto", "unknown"]),
        },
    ]
    nodes: list[dict] = []

    def build_subtree(remaining_depth: int) -> dict:
        node = {"node": len(nodes)}
        nodes.append(node)
        if remaining_depth == 0 or (remaining_depth < depth and rng.random() < 0.25):
            node |= {"leaf_value": rng.uniform(-1, 1), "row_count": rng.randint(1, 500)}
        else:
            yes_child = build_subtree(remaining_depth - 1)
            no_child = build_subtree(remaining_depth - 1)
            node |= rng.choice(splits)()
            node |= {
                "yes_node": yes_child["node"],
                "no_node": no_child["node"],
                "row_count": yes_child["row_count"] + no_child["row_count"],
            }
        return node

    build_subtree(depth)
    return nodes


def _random_shop_tables(
    rng: random.Random, customers: list[str]
) -> dict[str, list[dict]]:
    # Cover every window boundary, plus a timestamp in New York's daylight saving gap.
    bounds = [SNAPSHOT - timedelta(days=days) for days in (0, 7, 30, 90, 180)]
    bounds += [
        SCORING_DATE,
        SCORING_DATE - timedelta(days=180),
        datetime(2025, 5, 1),
        datetime(2025, 3, 9, 2, 30),
    ]
    timestamps = [
        bound + timedelta(microseconds=offset)
        for bound in bounds
        for offset in (-1, 0, 1)
    ] + [LATEST_TIMESTAMP, None]
    purchases = [(f"edge{i:02d}", timestamp) for i, timestamp in enumerate(timestamps)]
    for i, customer in enumerate(customers):
        purchases += [
            (customer, _random_timestamp(rng, 400)) for _ in range(1 if i % 4 else 7)
        ]
    purchases += [
        ("guest", _random_timestamp(rng, 400)) for _ in range(len(purchases) // 2)
    ]
    purchases += [
        (None, _random_timestamp(rng, 200)),
        ("", _random_timestamp(rng, 200)),
        ("guest", None),
        ("guest", SNAPSHOT),
    ]

    accounts = [{"customer_id": "idle", "customer_unique_id": "idle"}]
    orders = []
    items = []
    payments = []
    for i, (customer, timestamp) in enumerate(purchases):
        order_id, account_id = f"order{i}", f"account{i}"
        accounts.append(
            {
                "customer_id": account_id,
                "customer_unique_id": customer,
                "customer_zip_code_prefix": rng.choice(["00123", "4567", None]),
                "customer_city": rng.choice(
                    ["Alba", " alba ", "", 'a,"b"\nc', "back\\slash", "NaN", None]
                ),
                "customer_state": rng.choice(STATES),
            }
        )
        orders.append(
            {
                "order_id": order_id,
                "customer_id": {50: None, 51: "nobody"}.get(i % 97, account_id),
                "order_status": rng.choice(["delivered", "canceled", None]),
                "order_purchase_timestamp": timestamp,
                "loaded_at": (timestamp or LATEST_TIMESTAMP)
                + timedelta(days=rng.choice([0, 0, 1, 45])),
            }
        )
        parent_order_id = "lost" if i % 83 == 40 else order_id
        for position in range(rng.choice([0, 1, 1, 1, 2, 2, 5])):
            product_id = rng.choice(
                [
                    "product0",
                    f"product{rng.randrange(24)}",
                    f"product{rng.randrange(24)}",
                ]
            )
            items.append(
                {
                    "order_id": parent_order_id,
                    "order_item_id": (
                        len(items) + 1 if parent_order_id == "lost" else position + 1
                    ),
                    "product_id": product_id if rng.random() < 0.95 else None,
                    "price": _random_amount(rng),
                    "freight_value": _random_amount(rng),
                }
            )
        for position in range(rng.choice([0, 1, 1, 1, 2, 3])):
            payments.append(
                {
                    "order_id": parent_order_id,
                    "payment_sequential": (
                        len(payments) + 1 if parent_order_id == "lost" else position + 1
                    ),
                    "payment_type": rng.choice(PAYMENT_TYPES),
                    "payment_installments": rng.choice([0, 1, 1, 6, None]),
                    "payment_value": _random_amount(rng),
                }
            )
    return {
        "shop_customers": accounts,
        "shop_orders": _add_duplicates(rng, orders),
        "order_items": _add_duplicates(rng, items),
        "order_payments": _add_duplicates(rng, payments),
        "products": [
            {"product_id": f"product{n}", "product_category_name": CATEGORIES[n % 7]}
            for n in range(21)
        ],
    }


def _random_log_entry(rng: random.Random, log_id: int, customers: list[str]) -> dict:
    logged_at = (
        rng.choice([SNAPSHOT, SNAPSHOT - timedelta(days=90)])
        if log_id < 80
        else _random_timestamp(rng, 260)
    )
    if logged_at.isocalendar().week == 4:
        logged_at += timedelta(days=7)
    features = {
        "recency": (
            float(rng.randrange(200))
            if rng.random() < 0.9
            else rng.choice(EDGE_CASE_NUMBERS)
        ),
        "frequency": rng.choice([1.0, 1.0, 2.0, 5.0, None]),
        "monetary": _random_amount(rng),
        "order_velocity_per_month": _random_amount(rng),
        "customer_state": rng.choice([*STATES, "ZZ"]),
        "payment_type_mode": rng.choice(PAYMENT_TYPES),
    }
    edge_case_score = rng.choice(
        [0.0, 0.2, 0.4, 0.5, 0.6, 0.7, 0.8, 1.0, -1.0, 1.5, math.nan, None]
    )
    customer = rng.choice(
        ["guest", rng.choice(customers), rng.choice([*customers, "stranger", None])]
    )
    return {
        "log_id": log_id,
        "batch_id": log_id // 7,
        "logged_at": logged_at,
        "collected_at": logged_at,
        "customer_unique_id": f"edge{log_id % 29:02d}" if log_id < 80 else customer,
        "churn_probability": rng.choice(
            [edge_case_score, rng.random(), round(rng.random(), 2)]
        ),
        "features": features if rng.random() < 0.95 else None,
        "model_version": (
            "rare" if log_id == 5 else f"r{logged_at.year}.{logged_at.month // 4}"
        ),
        "inference_time_ms": rng.choice(
            [None, 0, -3, *(int(rng.lognormvariate(4, 2)) for _ in range(9))]
        ),
        "error_message": rng.choice(["timed out", "", *[None] * 10]),
    }


def _random_transaction(rng: random.Random) -> dict:
    return make_transaction(
        order_id=f"o{rng.randrange(6)}",
        order_purchase_timestamp=_random_timestamp(rng, 330).isoformat(),
        customer_unique_id=rng.choice(["c1", "c2", "C1", "é", "😀", "Ａ"]),
        customer_state=rng.choice(["AA", "BB", "never seen"]),
        product_id=rng.choice(["p1", "p2", None]),
        product_category_name=rng.choice(["toys", "books", None]),
        order_item_id=rng.choice([1, 2, None]),
        freight_value=rng.choice([None, rng.randrange(3000) / 100]),
        payment_type=rng.choice(["boleto", "voucher", None]),
        payment_value=rng.choice([None, rng.randrange(30000) / 100, 0.001]),
    )


def _random_request(rng: random.Random, request_id: int) -> dict:
    edge_case_bodies = {
        0: None,
        1: "not json",
        2: make_request_body(),
        3: make_request_body(make_transaction(), date="soon"),
        4: make_request_body(make_transaction(), make_transaction(price="free")),
        5: make_request_body(make_transaction(), date="2030-01-01"),
    }
    body = make_request_body(
        *(_random_transaction(rng) for _ in range(rng.randint(1, 25)))
    )
    return {
        "request_id": request_id,
        "received_at": _random_timestamp(rng, 30),
        "body": edge_case_bodies.get(request_id, body),
    }


def _random_upload(rng: random.Random, upload_id: int) -> list[dict]:
    columns = rng.sample(TRANSACTION_SCHEMA.names, len(TRANSACTION_SCHEMA))
    records = [_random_transaction(rng) for _ in range(15 * upload_id)]
    lines = [",".join(columns)] + [
        ",".join(str(record[column] or "") for column in columns) for record in records
    ]
    lines += ["cut,short", "", lines[-1]] if records else []
    start = datetime(2025, 3 + upload_id, 1)
    return [
        {
            "upload_id": upload_id,
            "line_no": i + 1,
            "uploaded_at": start + timedelta(hours=i),
            "line": line,
        }
        for i, line in enumerate(lines)
    ]


def _random_timestamp(rng: random.Random, lookback_days: int) -> datetime:
    return LATEST_TIMESTAMP - timedelta(
        seconds=rng.randrange(1, lookback_days * 86_400)
    )


def _random_amount(rng: random.Random) -> float | None:
    return (
        rng.randrange(1, 15_000) / 100
        if rng.random() < 0.9
        else rng.choice(EDGE_CASE_NUMBERS)
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows)
    return rows
