"""Test that each pipeline stage removes the content it targets and leaves clean documents unchanged."""

from __future__ import annotations

import random

import corpus_pipeline
from lapsewatch.llm import jobs
from lapsewatch.operators.frames import small_table
from lapsewatch.sources.storage import store_table
from tests.llm.corpus import reference_token_ids, random_words, with_conflicting_columns


def write_test_corpus(
    spark, data_dir, texts: list[tuple], toxicity_labels: list[tuple]
) -> str:
    rows = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in texts
    ]
    docs_df = small_table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    store_table(
        with_conflicting_columns(docs_df).withColumn("removed", docs_df.lang),
        f"{data_dir}/documents.parquet",
    )
    store_table(
        small_table(spark, toxicity_labels, "doc_id long, toxic int"),
        f"{data_dir}/labels.parquet",
    )
    return str(data_dir)


def test_injected_defects_are_removed_at_expected_stage(spark, tmp_path):
    rng = random.Random(1)
    texts = {k: " ".join(random_words(rng, 120)) for k in [*range(100), None]}
    passage = " ".join(random_words(rng, 51))
    # "zwyx" is a synthetic stand-in for a toxic term.
    texts |= {k: f"{texts[k]}. You zwyx!" for k in range(20)}
    texts |= {20: None, 21: "too short", 22: texts[22].replace(" ", " ### ")}
    texts |= {31: texts[30], 32: f"{texts[30]} and more"}
    texts |= {40: f"{texts[40]} é{passage}é", 41: f"è{passage}è {texts[41]}"}
    data_dir = write_test_corpus(
        spark,
        tmp_path,
        [*texts.items(), (50, texts[50])],
        [(k, int(k < 20)) for k in range(100)],
    )

    docs_df, remaining_ids = jobs.read_table(spark, data_dir, "documents"), set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(20), [20, 21, 22], [31, 32], []]
    ):
        input_df, docs_df = docs_df, store_table(
            stage(spark, docs_df, data_dir), f"{tmp_path}/{name}"
        )
        remaining_ids -= set(dropped_ids)
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )

    expected_texts = {
        k: texts[k].replace(f"{passage}é", "").replace(f"{passage}è", "")
        for k in remaining_ids
    }
    expected_rows = [(text, len(text), "en") for text in expected_texts.values()]
    assert sorted(docs_df.select("text", "n_chars", "removed").collect()) == sorted(
        expected_rows
    )
    token_counts = (
        corpus_pipeline.pack(spark, docs_df, data_dir)
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert dict(token_counts) == {
        k: len(reference_token_ids(jobs.BYTE_TOKENIZER, text)) + 1
        for k, text in expected_texts.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_test_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
