"""Test that sequence packing places every token exactly once, fills context windows and balances training steps."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import jobs
from lapsewatch.llm.chunks import tokenizer_path
from lapsewatch.llm.packing import (
    TokenSpan,
    PackingConfig,
    balance_steps,
    pack_documents,
    plan_windows,
    build_training_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    documents,
    reference_token_ids,
    read_parquet_rows,
)


def check_contiguous_runs(runs: list[tuple[int, int]]) -> int:
    """Assert that the ``(start, length)`` runs are contiguous from 0 and return their total length."""
    end = 0
    for start, length in sorted(runs):
        assert start == end and length > 0
        end += length
    return end


def test_fills_long_window_from_shorter_tiers():
    assert list(plan_windows([19, 11, 5, 6, 3], [4, 8, 16])) == [
        (16, [TokenSpan(16, 0, 0)]),
        (16, [TokenSpan(11, 1, 0), TokenSpan(5, 2, 0)]),
        (8, [TokenSpan(6, 3, 0), TokenSpan(2, 0, 16)]),
        (4, [TokenSpan(3, 4, 0), TokenSpan(1, 0, 18)]),
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 70), max_size=30))
def test_all_windows_except_last_are_full(lengths):
    windows = list(plan_windows(lengths, [4, 8, 32]))
    token_counts = [sum(span.length for span in spans) for _, spans in windows]
    assert token_counts[:-1] == [context_length for context_length, _ in windows[:-1]]
    assert all(
        n_tokens <= context_length
        for n_tokens, (context_length, _) in zip(token_counts, windows)
    )
    spans = [span for _, spans in windows for span in spans]
    assert [
        check_contiguous_runs([(s.start, s.length) for s in spans if s.document == k])
        for k in range(len(lengths))
    ] == lengths


def test_rejects_non_divisible_tiers():
    with pytest.raises(ValueError, match="divide"):
        PackingConfig(tiers=(300, 1024))


def test_packs_edge_cases_and_duplicates_exceeding_pool_size(large_spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (0, "same id")] + [
        (7, "said over and over")
    ] * 2_000
    config = PackingConfig(tiers=(16, 64), devices=2, pool_bytes=2_000)
    pieces_df = pack_documents(
        documents(large_spark, rows).repartition(4),
        tokenizer_path(jobs.BYTE_TOKENIZER),
        config,
    )
    sequences = build_training_sequences(
        balance_steps(pieces_df, config), pad_id=-1
    ).collect()
    for row in sequences:
        assert (
            len(row.input_ids)
            == row.context
            == sum(row.piece_lengths) + row.input_ids.count(-1)
        )
    expected = Counter(
        token
        for _, text in rows
        for token in [*reference_token_ids(jobs.BYTE_TOKENIZER, text), 1]
    )
    assert (
        Counter(token for row in sequences for token in row.input_ids if token >= 0)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert balance_steps(jobs.pack_with_checksums(documents(spark, []))).collect() == []


def test_job_output_is_complete_balanced_and_deterministic(spark, corpus_dir):
    pieces = jobs.packed_sequences(spark, corpus_dir).collect()
    texts = read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    token_ids = {
        doc_id: [*reference_token_ids(jobs.BYTE_TOKENIZER, text), 1]
        for doc_id, text in texts
    }
    runs_by_doc = defaultdict(list)
    runs_by_sequence = defaultdict(list)
    costs_by_step = defaultdict(Counter)
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(
                token_ids[piece.doc_id][piece.start : piece.start + piece.length]
            )
        )
        runs_by_doc[piece.doc_id].append((piece.start, piece.length))
        runs_by_sequence[piece.sequence_id, piece.context].append(
            (piece.offset, piece.length)
        )
        costs_by_step[piece.step_id, piece.context][piece.device] += piece.length**2
    assert {
        doc_id: check_contiguous_runs(runs) for doc_id, runs in runs_by_doc.items()
    } == {k: len(ids) for k, ids in token_ids.items()}
    assert (
        sum(
            check_contiguous_runs(runs) != context_length
            for (_, context_length), runs in runs_by_sequence.items()
        )
        <= 1
    )
    assert {context_length for _, context_length in runs_by_sequence} == {
        512,
        1024,
        2048,
    }

    assert len(costs_by_step) == len({step_id for step_id, _ in costs_by_step})
    total_cost = sum(device_costs.total() for device_costs in costs_by_step.values())
    assert (
        total_cost
        / sum(
            max(device_costs.values()) * len(device_costs)
            for device_costs in costs_by_step.values()
        )
        > 0.97
    )

    repartitioned_df = jobs.read_table(spark, corpus_dir, "documents").repartition(5)
    assert sorted(
        balance_steps(jobs.pack_with_checksums(repartitioned_df).drop("ids")).collect()
    ) == sorted(pieces)
