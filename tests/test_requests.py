"""Test request parsing against Python's JSON parser. All bodies are synthetic and many are deliberately malformed."""

from __future__ import annotations

import json
import random
from datetime import datetime
from statistics import median

import pytest

from lapsewatch.operators.features import NULLABLE_FEATURES
from lapsewatch.plans import intake
from tests import by_hand, made_up
from tests.compare import assert_same_rows
from tests.made_up import make_request_body, make_transaction

VALID_BODY = make_request_body(make_transaction())


def with_member(member: str) -> str:
    """Return VALID_BODY with a JSON member appended to its transaction object."""
    return VALID_BODY.replace("}]", f", {member}}}]")


def make_mutated_body(rng: random.Random) -> str:
    body = make_request_body(
        make_transaction(note={"a": [1, "x"]}), make_transaction(product_id='q"\\')
    )
    for _ in range(rng.randint(1, 2)):
        delimiter_offsets = [i for i, char in enumerate(body) if char in '{}[]",:']
        offset = rng.choice(
            [
                rng.randrange(len(body)),
                rng.choice(delimiter_offsets),
                rng.choice(delimiter_offsets) + 1,
            ]
        )
        fragment = rng.choice([*'{}[]",:\\|0-.e \n', "", "", "null", '"x":1,', ",{}"])
        body = body[:offset] + fragment + body[offset + rng.randint(0, 1) :]
    return body


@pytest.fixture(scope="module")
def bodies() -> list[str | None]:
    rng = random.Random(4)
    malformed_bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY[:50],
        "\ufeff" + VALID_BODY,
    ]
    malformed_bodies += [
        VALID_BODY + suffix
        for suffix in (
            " x",
            VALID_BODY,
            f",{VALID_BODY}",
            ",",
            "]}",
            ',{"end":true}]}',
            '],"a":[1',
        )
    ]
    malformed_bodies += [
        VALID_BODY.replace('"', "'"),
        json.dumps(VALID_BODY),
        "{1: 2}",
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
    ]
    envelopes = [
        "{}",
        f" \n{VALID_BODY}\r\n\t",
        json.dumps(json.loads(VALID_BODY), indent=2),
        VALID_BODY.replace("current", "Current"),
    ]
    for value in (
        "null",
        "20250601",
        '"2025-06-02"',
        '["2025-06-02"]',
        "[]",
        "{}",
        '"[{}]"',
        '""',
        "true",
    ):
        envelopes += [
            f'{VALID_BODY[:-1]}, "{name}": {value}}}'
            for name in ("current_date", "transactions")
        ]
    elements = [
        None,
        7,
        "text",
        json.dumps(make_transaction()),
        [make_transaction()],
        [],
        {},
        True,
        make_transaction(),
    ]
    values = '1 1.0 1.00 1e0 -0 "1" "" "NaN" NaN 1e999 true null [1] {} "1|"'.split()
    field_names = ("order_item_id", "price", "order_id", "product_id")
    members = [f'"{name}": {value}' for name in field_names for value in values]
    members += [
        r'"order_id": "a\"\\\né😀|"',
        '"Order_id": 5',
        '"meta": {"price": "free"}',
    ]
    return [
        *malformed_bodies,
        *envelopes,
        *(
            make_request_body(make_transaction(), element, element)
            for element in elements
        ),
        *map(with_member, members),
        make_request_body(
            *(make_transaction(order_id='x"' * 2_000) for _ in range(200))
        ),
        *(make_mutated_body(rng) for _ in range(3000)),
    ]


@pytest.fixture(scope="module")
def bodies_dir(tmp_path_factory, bodies) -> str:
    rows = [
        {"request_id": i, "received_at": datetime(2025, 6, 1), "body": body}
        for i, body in enumerate(bodies)
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("requests"), scoring_requests=rows + rows[::3]
    )


def test_validation_assigns_first_matching_status_and_quarantines_invalid_requests(
    spark, bodies, bodies_dir, tmp_path
):
    expected = [
        (
            request_id,
            status,
            len(transactions) or None,
            transactions.count(None) if transactions else None,
        )
        for request_id, (status, _, transactions) in enumerate(
            map(by_hand.check_request, bodies)
        )
    ]
    assert len({row[1] for row in expected}) == 5
    assert_same_rows(
        intake.validate_requests(spark, bodies_dir, str(tmp_path)), expected
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "request_id", "status", "body"
    )
    assert_same_rows(
        quarantine_df,
        [(i, status, bodies[i]) for i, status, _, _ in expected if status != "ok"],
    )


def test_valid_requests_flatten_to_typed_rows(any_spark, bodies, bodies_dir):
    expected = [
        (request_id, position, as_of, *transaction.values())
        for request_id, (status, as_of, transactions) in enumerate(
            map(by_hand.check_request, bodies)
        )
        if status == "ok"
        for position, transaction in enumerate(transactions, start=1)
    ]
    assert_same_rows(intake.flatten_requests(any_spark, bodies_dir), expected)


def test_features_and_imputation_medians_are_computed_per_request(
    spark, messy_tables, messy_dir
):
    expected = []
    for request_id, body in {
        row["request_id"]: row["body"] for row in messy_tables["scoring_requests"]
    }.items():
        status, as_of, transactions = by_hand.check_request(body)
        customers = by_hand.features(transactions, as_of) if status == "ok" else {}
        non_null_values = {
            name: [row[name] for row in customers.values() if row[name] is not None]
            for name in NULLABLE_FEATURES
        }
        for customer, row in customers.items():
            imputed = (
                median(non_null_values[name] or [0.0]) if value is None else value
                for name, value in row.items()
            )
            expected.append((request_id, customer, as_of, *imputed))
    assert_same_rows(intake.request_features(spark, messy_dir), expected)


def test_request_features_for_customer_with_two_orders(spark, tmp_path):
    recent_order = make_transaction(
        freight_value=7.39, payment_type="credit_card", payment_value=37.29
    )
    older_order = make_transaction(
        order_id="o2",
        order_purchase_timestamp="2025-04-02T12:00:00",
        product_id="p2",
        product_category_name="watches",
        freight_value=10.0,
        payment_type="boleto",
        payment_value=69.9,
    )
    input_dir = made_up.write_tables(
        tmp_path,
        scoring_requests=[
            {"request_id": 1, "body": make_request_body(recent_order, older_order)}
        ],
    )
    features = intake.request_features(spark, input_dir).first()[3:]
    assert features == (
        30,
        2,
        107.19,
        53.595,
        2,
        2,
        8.695,
        60,
        1.0,
        0.0,
        "AA",
        "toys",
        "boleto",
    )
