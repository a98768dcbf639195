"""Small synthetic test corpora and reference helpers for verifying results."""

from __future__ import annotations

import random
import struct
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lapsewatch.llm.chunks import tokenizer_path
from lapsewatch.operators.frames import small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "ÉCOLE école 中文 😀\xa0x",
    "a\x00b <|endoftext|>\n\n",
]
EDGE_CASE_TEXTS.append("long " * 30_000)
# Column names the operators use internally. Every test table includes them to catch name collisions.
CONFLICTING_COLUMNS = (
    "key row n size start data order pool words value rank target runs ids".split()
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(
        small_table(
            spark, padded_rows, "doc_id long, text string, lang string, source string"
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"extra {name}") for name in CONFLICTING_COLUMNS})


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words with enough variety that n-grams do not repeat by chance."""
    return [
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def pairwise_roc_auc(predictions: Sequence[tuple[float, int]]) -> float:
    pairs = [
        (pos_score, neg_score)
        for pos_score, label in predictions
        if label
        for neg_score, other_label in predictions
        if not other_label
    ]
    return sum(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score, neg_score in pairs
    ) / len(pairs)
