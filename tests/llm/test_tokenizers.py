"""Tests for the encoder, decoder and prefix token counts against the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from lapsewatch.llm import bpe, chunks, jobs, token_counts
from lapsewatch.llm.chunks import PreTokenizer, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    library,
    reference_token_ids,
    read_parquet_rows,
)

TOKENIZER_NAMES = (jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER)
# Fragments that, when concatenated, exercise interactions between pre-tokenization, normalization and special tokens.
TEXT_FRAGMENTS = [
    *"aerstlvd'' \n\t.!1<|>İΣßéǅ中😀\x00\x0b\x1c\x85\xa0 　​",
    *("'re", "'ll", "  ", "\r\n", "\n\n", " the", "ing", "aaaa", "</w>"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]
NORMALIZATION_FRAGMENTS = ["é", "́", "̣", "각", "Å", "क़", "≠"]


def texts_strategy(fragments: list[str]) -> st.SearchStrategy[list[str]]:
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=14).map("".join),
        min_size=1,
        max_size=8,
    )


@cache
def built(kind: type, name: str):
    return kind(Path(tokenizer_path(name)).read_text())


def encode_texts(name: str, texts: list[str | None]) -> list[list[int]]:
    packed = built(bpe.Encoder, name)(pa.array(texts, pa.string()))
    return [
        np.frombuffer(ids, bpe.TOKEN_ID_DTYPE).tolist() for ids in packed.to_pylist()
    ]


def prefix_token_counts(name: str, texts: list[str | None]) -> list[list[int]]:
    return built(token_counts.PrefixCounter, name)(
        pa.array(texts, pa.string())
    ).to_pylist()


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    texts=texts_strategy(TEXT_FRAGMENTS + NORMALIZATION_FRAGMENTS)
    | st.lists(st.text(max_size=20), min_size=1, max_size=4)
)
def test_token_ids_and_totals_match_reference(name, texts):
    expected = [reference_token_ids(name, text) for text in texts]
    assert encode_texts(name, texts) == expected
    assert [
        (len(counts), counts[-1]) for counts in prefix_token_counts(name, texts)
    ] == [(len(text) + 1, len(ids)) for text, ids in zip(texts, expected)]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=texts_strategy(TEXT_FRAGMENTS))
def test_prefix_counts_match_reference(name, texts):
    assert prefix_token_counts(name, texts) == [
        [len(reference_token_ids(name, text[:k])) for k in range(len(text) + 1)]
        for text in texts
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=texts_strategy([*"ae q'r", *NORMALIZATION_FRAGMENTS]))
def test_truncation_does_not_split_combining_sequences(texts):
    for text, counts in zip(texts, prefix_token_counts(jobs.WORD_TOKENIZER, texts)):
        for budget in set(counts):
            prefix_len = max(
                k for k, n_tokens in enumerate(counts) if n_tokens <= budget
            )
            assert (
                len(reference_token_ids(jobs.WORD_TOKENIZER, text[:prefix_len]))
                == counts[prefix_len]
            )


def test_batched_texts_are_encoded_independently():
    texts = ["end\n\n", "start <|endof", "text|> it'", "s"]
    assert encode_texts(jobs.BYTE_TOKENIZER, texts) == [
        reference_token_ids(jobs.BYTE_TOKENIZER, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_very_long_words(name):
    letters = "".join(random.Random(1).choices("aeinrst", k=100_000))
    texts = [
        letters,
        "a" * 100_001,
        "=" * 30_000,
        " " * 30_000 + "x",
        "中" * 20_000,
        "é" * 20_000,
    ]
    expected = [reference_token_ids(name, text) for text in texts]
    assert encode_texts(name, texts) == expected
    assert [counts[-1] for counts in prefix_token_counts(name, texts)] == [
        len(ids) for ids in expected
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference(ids):
    decoded = built(bpe.Decoder, jobs.BYTE_TOKENIZER)(
        pa.array([pack_token_ids(ids), None])
    )
    assert decoded.to_pylist() == [
        library(jobs.BYTE_TOKENIZER).decode(ids, skip_special_tokens=False),
        "",
    ]


def test_chunk_cache_eviction_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(chunks, "_MAX_REMEMBERED_BYTES", 60)
    for text in (
        "one two three four five",
        "five six two seven",
        "one seven eight five",
    ):
        assert encode_texts(jobs.BYTE_TOKENIZER, [text]) == [
            reference_token_ids(jobs.BYTE_TOKENIZER, text)
        ]


def test_unsupported_pre_tokenizer_raises():
    definition = json.loads(Path(tokenizer_path(jobs.BYTE_TOKENIZER)).read_text())
    with pytest.raises(ValueError, match="not supported"):
        PreTokenizer(json.dumps(definition | {"pre_tokenizer": {"type": "Whitespace"}}))


def test_edge_case_rows_round_trip_through_arrays(spark):
    path = tokenizer_path(jobs.BYTE_TOKENIZER)
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]).withColumn(
        "ids", bpe.encode("text", path)
    )
    docs = docs.withColumn("ids", bpe.unpack_ids("ids"))
    rows = docs.select("text", "ids", bpe.decode(bpe.pack_ids("ids"), path)).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        ids == reference_token_ids(jobs.BYTE_TOKENIZER, text)
        and decoded == (text or "")
        for text, ids, decoded in rows
    )
    assert docs.limit(0).collect() == []


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    path = tokenizer_path(jobs.BYTE_TOKENIZER)
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(bpe.decode(bpe.encode("text", path), path)).first()[0]
        == "a�b"
    )


def test_truncate_and_tokens_in_prefix_match_reference(spark):
    name = jobs.WORD_TOKENIZER
    texts = [
        None,
        "",
        "  ",
        "Unbelievable transformations, they're saying",
        "a b c d e f",
    ] * 2
    counts = token_counts.prefix_counts("text", tokenizer_path(name))
    docs = documents(spark, [(1, text) for text in texts]).withColumn("counts", counts)
    result_cols = [
        token_counts.truncate("text", "counts", 3),
        token_counts.tokens_in_prefix("counts", 9),
    ]
    for text, truncated, n_prefix_tokens in docs.select("text", *result_cols).collect():
        prefixes = [(text or "")[:k] for k in range(len(text or "") + 1)]
        assert (
            truncated
            == [
                prefix
                for prefix in prefixes
                if len(reference_token_ids(name, prefix)) <= 3
            ][-1]
        )
        assert n_prefix_tokens == len(reference_token_ids(name, (text or "")[:9]))
    assert documents(spark, []).select(counts).collect() == []


def test_tokenizer_jobs_match_reference(spark, corpus_dir):
    round_trips = {
        row.doc_id: row for row in jobs.token_round_trip(spark, corpus_dir).collect()
    }
    budgets = {
        row.doc_id: row for row in jobs.token_budgets(spark, corpus_dir).collect()
    }
    for doc_id, text in read_parquet_rows(corpus_dir, "documents", "doc_id", "text"):
        ids, n_tokens = reference_token_ids(jobs.BYTE_TOKENIZER, text), len(
            reference_token_ids(jobs.WORD_TOKENIZER, text)
        )
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        assert round_trips[doc_id] == (doc_id, len(ids), *digests)
        assert budgets[doc_id][:4] == (
            doc_id,
            len(text.encode()),
            n_tokens,
            n_tokens > 2048,
        )
        assert (
            len(
                reference_token_ids(
                    jobs.WORD_TOKENIZER, text[: budgets[doc_id].chars_within_limit]
                )
            )
            <= 2048
        )
