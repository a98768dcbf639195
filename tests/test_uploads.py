"""Tests that compare upload parsing with a character-by-character reference parser.

All input lines are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from lapsewatch.plans import intake
from lapsewatch.sources.schemas import TRANSACTION_SCHEMA
from tests import by_hand, made_up
from tests.compare import assert_same_rows

HEADER = ",".join(TRANSACTION_SCHEMA.names)
TIMESTAMP_CASES = (
    "2024-02-29|2025-02-29|2025-13-01|0000-01-01|0001-01-01|9999-12-31 23:59:59.999999|1582-10-10|2025-1-01|"
    "2025-01-01Z|2025-01-01T|2025-01-01T10:00|2025-01-01T24:00:00|2025-01-01 23:59:60|2025-03-09T02:30:00|"
    "2025-01-01T10:00:00.5Z|2025-01-01T10:00:00.1234567|2025-01-01T10:00:00.|2025-01-01T10:00:00-03:00|"
    "2025-01-01T10:00:00+0300| 2025-01-01|2025-01-01\n|2025-01-01t10:00:00|２０２５-01-01|now|NaN"
).split("|")
NUMERIC_CASES = (
    "7|+7|-7|007|7.0|7.00|7.|.5|.|-|999999999|1000000000|1e3|1E-3|1e|1e999|-0|NaN|nan|Infinity|0x10|1d|1f|1_0| 7|7\n|٧"
).split("|")


def line(**overrides) -> str:
    return ",".join(
        str(value) for value in made_up.make_transaction(**overrides).values()
    )


@pytest.fixture(scope="module")
def lines() -> list[dict]:
    rng = random.Random(3)
    quoted_line = ",".join(f'"{field}"' for field in line().split(","))
    files = [
        [
            HEADER,
            line(),
            "",
            " ",
            HEADER,
            line(),
            quoted_line,
            line() + ",",
            "," * 11,
            line(order_id='""'),
        ],
        [
            HEADER,
            line(order_id='"a,""b"""'),
            line(order_id='a"b'),
            line(order_id='"a"b'),
            line(order_id='"a'),
        ],
        [HEADER, line(product_id='"' + 'long,""' * 20_000 + '"')],
        [
            HEADER,
            *(
                line(order_purchase_timestamp=timestamp)
                for timestamp in TIMESTAMP_CASES
            ),
        ],
        [
            HEADER,
            *(
                line(
                    order_item_id=text,
                    price=text,
                    payment_value=text,
                    payment_type=text,
                )
                for text in NUMERIC_CASES
            ),
        ],
        ["\ufeff" + HEADER, line(), "\ufeff" + line()],
        ['\ufeff"price",note,price,Order_id,customer_state', "1,x,2,o1,AA"],
        [HEADER.replace(",", ";"), line().replace(",", ";"), line()],
        ['order_id,"broken', "o1,x"],
        ["", "alone", line()],
        [HEADER],
        [
            "order_id,customer_id",
            *(
                "".join(rng.choices('aa,,"""é ', k=rng.randrange(9)))
                for _ in range(3000)
            ),
        ],
    ]
    rows = [
        {
            "upload_id": upload_id,
            "line_no": 3 * index + upload_id,
            "uploaded_at": datetime(2025, 6, 1),
            "line": text,
        }
        for upload_id, file_lines in enumerate(files)
        for index, text in enumerate(file_lines)
    ]
    return rng.sample(rows, len(rows))


@pytest.fixture(scope="module")
def lines_dir(tmp_path_factory, lines) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("uploads"), upload_lines=lines)


def test_each_line_is_parsed_using_its_upload_header(any_spark, lines, lines_dir):
    expected = [
        (
            *key,
            fields is None,
            *((fields or {}).get(name) for name in TRANSACTION_SCHEMA.names),
        )
        for key, fields in by_hand.conform_lines(lines).items()
    ]
    assert_same_rows(intake.conform_uploads(any_spark, lines_dir), expected)


def test_lines_are_cast_to_schema_or_quarantined_with_reasons(
    any_spark, lines, lines_dir, tmp_path
):
    expected = []
    for key, fields in by_hand.conform_lines(lines).items():
        typed_row, reasons = by_hand.validate_transaction(fields or {})
        reasons = ["malformed"] if fields is None else reasons
        expected.append((*key, not reasons, reasons, *typed_row.values()))
    assert_same_rows(
        intake.validate_transactions(any_spark, lines_dir, str(tmp_path)), expected
    )

    raw_lines = {(row["upload_id"], row["line_no"]): row["line"] for row in lines}
    valid_df = any_spark.read.parquet(f"{tmp_path}/transactions").drop("as_of")
    assert_same_rows(valid_df, [(*row[:2], *row[4:]) for row in expected if row[2]])
    quarantine_df = any_spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(
        quarantine_df,
        [(*row[:2], row[3], raw_lines[row[:2]]) for row in expected if not row[2]],
    )


def test_previews_show_first_rows_of_each_upload(spark, lines, lines_dir):
    keys = sorted(by_hand.conform_lines(lines))
    line_nos_by_upload = {
        upload_id: [
            line_no for line_upload_id, line_no in keys if line_upload_id == upload_id
        ]
        for upload_id in dict(keys)
    }
    expected = [
        (upload_id, line_no, n + 1)
        for upload_id, line_nos in line_nos_by_upload.items()
        for n, line_no in enumerate(line_nos[:10])
    ]
    assert_same_rows(
        intake.upload_previews(spark, lines_dir).select(
            "upload_id", "line_no", "row_no"
        ),
        expected,
    )


def test_preview_preserves_raw_text_of_malformed_line(spark, tmp_path):
    lines = [
        {"upload_id": 1, "line_no": n, "line": line}
        for n, line in enumerate(["order_id,price", "o1,2", "cut"])
    ]
    previews_df = intake.upload_previews(
        spark, made_up.write_tables(tmp_path, upload_lines=lines)
    )
    assert_same_rows(
        previews_df.select("malformed", "order_id", "line"),
        [(False, "o1", "o1,2"), (True, None, "cut")],
    )
