"""Test that losses from sharded n-gram counts match in-memory target and background models."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from lapsewatch.llm import jobs
from lapsewatch.llm.cross_entropy import NgramConfig, cross_entropy_difference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    pairwise_roc_auc,
    documents,
    read_parquet_rows,
)


def reference_loss_differences(
    texts: list[str | None], in_target: list[bool], config: NgramConfig
) -> list[list[float]]:
    """Compute each text's per-token loss differences using leave-one-out models."""
    tokenized = [
        [word.decode().lower() for word in (text or "").encode().split()]
        for text in texts
    ]
    word_counts = Counter(word for words in tokenized for word in words)
    vocabulary = {word for word, n in word_counts.items() if n >= config.min_count}
    bos, unk, eos = 0, 1, 2
    padded = [
        [bos] * config.order + [w if w in vocabulary else unk for w in words] + [eos]
        for words in tokenized
    ]
    ngrams = [
        [
            [tuple(tokens[pos - k : pos + 1]) for k in range(config.order)]
            for pos in range(config.order, len(tokens))
        ]
        for tokens in padded
    ]
    counts = [
        Counter(
            key
            for token_ngrams in doc_ngrams
            for ngram in token_ngrams
            for key in (ngram, (*ngram[:-1], None))
        )
        for doc_ngrams in ngrams
    ]
    background_counts = sum(counts, Counter())
    target_counts = sum(
        (doc_counts for doc_counts, is_target in zip(counts, in_target) if is_target),
        Counter(),
    )

    def token_loss(
        token_ngrams: list[tuple], model: Counter, target_size: int
    ) -> float:
        scale = target_size / max(model[None,], 1)
        probability = (scale * model[token_ngrams[0]] + 1) / (
            target_size + len(vocabulary) + 2
        )
        for ngram in token_ngrams[1:]:
            context_count = scale * model[*ngram[:-1], None]
            probability = (scale * model[ngram] + config.prior * probability) / (
                context_count + config.prior
            )
        return -math.log2(probability)

    differences = []
    for doc_ngrams, doc_counts, is_target in zip(ngrams, counts, in_target):
        target, background = (
            target_counts - doc_counts if is_target else target_counts
        ), background_counts - doc_counts
        differences.append(
            [
                token_loss(token_ngrams, target, target[None,])
                - token_loss(token_ngrams, background, target[None,])
                for token_ngrams in doc_ngrams
            ]
        )
    return differences


@pytest.mark.parametrize("order", [1, 3])
def test_losses_match_reference_across_blocks_and_shards(large_spark, order):
    rng = random.Random(order)
    vocabulary = ["the", "Of", "É", *(f"w{k}" for k in range(60))]
    texts = [
        " ".join(
            rng.choices(vocabulary, [1 / k for k in range(1, 64)], k=rng.randint(1, 40))
        )
        for _ in range(40)
    ]
    rows = [(k % 7 or None, text) for k, text in enumerate(texts + EDGE_CASE_TEXTS)]
    rows += rows[:3]
    config = NgramConfig(order=order, prior=3.0, block_bytes=300, shard_tokens=3_000)
    target_df = documents(
        large_spark, [(doc_id, None) for doc_id in (1, 2, 2, 99, None)]
    )
    scored_df = cross_entropy_difference(
        documents(large_spark, rows), target_df, config, per_token=True
    )

    def comparison_key(doc_id: int | None, differences: list[float]) -> tuple:
        return doc_id, *(round(difference, 7) for difference in differences)

    expected = reference_loss_differences(
        [text for _, text in rows], [doc_id in (1, 2) for doc_id, _ in rows], config
    )
    actual = scored_df.collect()
    assert Counter(
        comparison_key(row.doc_id, row.loss_differences) for row in actual
    ) == Counter(
        comparison_key(row[0], differences) for row, differences in zip(rows, expected)
    )
    for row in actual:
        assert row.score == (
            pytest.approx(sum(row.loss_differences) / (row.n_words + 1))
            if row.n_words
            else None
        )


@pytest.mark.parametrize("rows", [[], [(1, "no target here"), (2, "nor here")]])
def test_scores_are_zero_when_target_is_empty(spark, rows):
    scored_df = cross_entropy_difference(documents(spark, rows), documents(spark, []))
    assert [row.score for row in scored_df.collect()] == [0] * len(rows)


def test_job_gives_low_quality_documents_higher_scores(spark, corpus_dir):
    scores = dict(
        jobs.target_likeness(spark, corpus_dir).select("doc_id", "score").collect()
    )
    assert len(scores) == len(read_parquet_rows(corpus_dir, "documents", "doc_id"))
    labels = read_parquet_rows(corpus_dir, "labels", "doc_id", "quality")
    assert (
        pairwise_roc_auc(
            [(scores[doc_id], 1 - quality_label) for doc_id, quality_label in labels]
        )
        > 0.7
    )
