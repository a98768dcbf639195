"""Test that quality counts are exact and that thresholds adapt to each language and source."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lapsewatch.llm import jobs, quality, sketches
from lapsewatch.operators.frames import small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, read_parquet_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + k
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_on_edge_cases_and_base_thresholds(spark):
    words = random_words(random.Random(1), 60)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \n \nx\r\nx\n\xa0\n\xa0",
        "<a> | #1 *$%& ^",
    ]
    texts += [
        " ".join(doc_words)
        for doc_words in (
            words[:49],
            words[:50],
            words[:45] + words[:15],
            words[:44] + words[:15],
        )
    ]
    rows = [(k % 3 or None, text, None, None) for k, text in enumerate(texts)] * 2
    results = (
        quality.evaluate_quality(documents(spark, rows))
        .select("doc_id", *COUNT_COLUMNS, "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in results) == Counter(
        (row[0], *reference_quality_counts(row[1])) for row in rows
    )
    assert not any(row.kept for row in results if row.base_failed)
    assert all(row.kept for row in results if row.n_words == 50)


def test_outlier_thresholds_depend_on_language_and_source(large_spark):
    rng = random.Random(2)

    def make_text(with_symbols: bool) -> str:
        return (" && " if with_symbols else " ").join(random_words(rng, 60))

    groups = (
        [("en", "news", False)] * 600
        + [("en", "code", True)] * 120
        + [("de", None, True)] * 120
    )
    groups += [("de", "small", True), (None, None, False)]
    expected_rows = [
        (k, make_text(with_symbols), lang, source)
        for k, (lang, source, with_symbols) in enumerate(groups)
    ]
    low_quality_rows = [
        (0, make_text(True), "en", "news"),
        (None, make_text(True), "en", "small"),
        (-1, None, "en", "news"),
    ]
    filtered_df = quality.drop_low_quality(
        documents(large_spark, expected_rows + low_quality_rows)
    )
    assert Counter(filtered_df.collect()) == Counter(
        documents(large_spark, expected_rows).collect()
    )


def test_merged_sketches_stay_within_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 900), np.zeros(100))
    batched_rows = [("g", k % 7, value) for k, value in enumerate(values)]
    df = small_table(spark, batched_rows, "g string, batch int, value double")
    probabilities = {"zero": 0.05, "median": 0.5, "high": 0.99}
    actual = sketches.quantiles(
        sketches.merge_sketches(sketches.build_sketch(df, ["g", "batch"]), ["g"]),
        ["g"],
        probabilities,
    ).first()
    assert actual.n == 1_000
    for name, probability in probabilities.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probability, method="lower"),
            rel=sketches.RELATIVE_ERROR,
        )


def test_empty_input_returns_no_rows(spark):
    assert quality.drop_low_quality(documents(spark, [])).collect() == []


def test_plan_has_no_python_udfs_or_cross_joins(spark):
    signals_df = quality.measure(documents(spark, [(1, "text")]).repartition(2))
    evaluated_df = quality.apply_thresholds(
        signals_df,
        quality.compute_thresholds(quality.build_signal_sketches(signals_df)),
    )
    plan = evaluated_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_job_matches_reference_on_stored_corpus(spark, corpus_dir):
    results = {
        row.doc_id: row for row in jobs.document_quality(spark, corpus_dir).collect()
    }
    for doc_id, text in read_parquet_rows(corpus_dir, "documents", "doc_id", "text"):
        assert tuple(
            results[doc_id][name] for name in COUNT_COLUMNS
        ) == reference_quality_counts(text)
    for doc_id, quality_label in read_parquet_rows(
        corpus_dir, "labels", "doc_id", "quality"
    ):
        assert results[doc_id].kept == (
            quality_label == 1 and not results[doc_id].base_failed
        )
