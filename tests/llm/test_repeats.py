"""Tests for repeated-passage removal against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import bwt, jobs
from lapsewatch.llm.repeats import remove_repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, read_parquet_rows


def repeated_byte_masks(texts: list[str | None], length: int) -> list[np.ndarray]:
    """Return a boolean mask per text marking the bytes covered by a repeated window."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [
            hash(data[offset : offset + length])
            for offset in range(len(data) - length + 1)
        ]
        for data in encoded
    ]
    window_counts = Counter(
        window for text_windows in windows for window in text_windows
    )
    masks = [np.zeros(len(data), dtype=bool) for data in encoded]
    for mask, text_windows in zip(masks, windows):
        for offset, window in enumerate(text_windows):
            if window_counts[window] > 1:
                mask[offset : offset + length] = True
    return masks


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2]))


def kept_bytes(text: str | None, mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


def assert_matches_reference(spark, rows, length, **options):
    docs = documents(spark, rows).repartition(3)
    result = remove_repeats(docs, length, **options).collect()
    assert Counter(row[: len(docs.columns)] for row in result) == Counter(
        map(tuple, docs.collect())
    )
    for row, mask in zip(
        result, repeated_byte_masks([row.text for row in result], length)
    ):
        assert row.removed == mask_to_spans(mask)
        assert row.kept_bytes == kept_bytes(row.text, mask)
        runs = groupby(zip((row.text or "").encode(), mask), key=lambda pair: pair[1])
        kept_segments = (
            bytes(byte for byte, _ in pairs).decode(errors="ignore")
            for is_removed, pairs in runs
            if not is_removed
        )
        assert row.kept_text == "".join(kept_segments)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(text=st.lists(st.integers(1, 3), max_size=60), limit=st.integers(1, 12))
def test_suffix_array_and_capped_lcp_match_reference(text, limit):
    text = [*text, 0]
    symbols = np.array(text, dtype=np.uint16)
    suffixes = bwt.build_suffix_array(symbols)
    assert suffixes.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    expected_lcp = [
        min(limit, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in pairwise(suffixes)
    ]
    assert bwt.build_lcp_array(symbols[suffixes - 1], limit).tolist() == [
        0,
        *expected_lcp,
    ]


def test_edge_case_rows_and_min_length_boundary(spark):
    rng = random.Random(1)
    exact, short, repeated, halved, duplicate = (
        "".join(random_words(rng, 20))[:size] for size in (40, 39, 50, 60, 45)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (10, f"1{exact}2"),
            (10, f"3{exact}4"),
            (None, f"5{short}6"),
            (None, f"7{short}8"),
        ),
        *((11, f"é{repeated}中 and è{repeated}丰"), (12, "ab" * 21), (13, "xy" * 20)),
        *(
            (14, halved),
            (15, halved[:30]),
            (16, halved[30:]),
            (17, duplicate),
            (17, duplicate),
        ),
    ]
    assert_matches_reference(spark, rows, 40)


def test_skewed_passage_is_split_to_fit_block_size(large_spark):
    rng = random.Random(2)
    passage = " ".join(random_words(rng, 30))
    rows = [
        (
            k,
            " ".join(
                [
                    *random_words(rng, 12),
                    passage[rng.randrange(90) :],
                    *random_words(rng, 12),
                ]
            ),
        )
        for k in range(150)
    ]
    rows += [
        (k, "".join(rng.choices("ab", weights=[20, 1], k=200))) for k in range(150, 170)
    ]
    assert_matches_reference(large_spark, rows, 60, block_bytes=1_500)


def test_long_text_with_thousands_of_repeats(spark):
    rng = random.Random(3)
    passages = [" ".join(random_words(rng, 20)) for _ in range(2_000)]
    text = " ".join(
        part for passage in passages * 2 for part in (passage, *random_words(rng, 25))
    )
    assert_matches_reference(spark, [(1, text)], 80)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input(spark, rows):
    assert_matches_reference(spark, rows, 400)


def test_repeated_passages_job_matches_reference(spark, corpus_dir):
    ids, texts = zip(*read_parquet_rows(corpus_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(mask),
            mask.sum(),
            len(mask_to_spans(mask)),
            hashlib.sha256(kept_bytes(text, mask)).hexdigest(),
        )
        for doc_id, text, mask in zip(ids, texts, repeated_byte_masks(texts, 400))
    ]
    assert sorted(jobs.repeated_passages(spark, corpus_dir).collect()) == sorted(
        expected
    )
