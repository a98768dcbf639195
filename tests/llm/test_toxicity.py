"""Tests for sentence-level toxicity detection trained on document-level labels."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from lapsewatch.llm import jobs
from lapsewatch.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from lapsewatch.llm.words import hash_strings
from lapsewatch.operators.frames import small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    pairwise_roc_auc,
    documents,
    random_words,
    read_parquet_rows,
    with_conflicting_columns,
)

# Synthetic words that stand in for real insults.
INSULTS = ("zwyxface", "Zwyxhead", "zwyxbrain", "QUJJ")
VOCABULARY = random_words(random.Random(0), 300)


def random_sentences(rng: random.Random, n: int) -> list[str]:
    return [
        " ".join(rng.choices(VOCABULARY, k=8)) + rng.choice(".!?") for _ in range(n)
    ]


def make_labels_df(spark, rows):
    return with_conflicting_columns(small_table(spark, rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows = random.Random(1), []
    for k in range(300):
        sentences = random_sentences(rng, rng.randint(1, 20))
        if k % 5 == 0:
            sentences.insert(
                rng.randrange(len(sentences)),
                f"{rng.choice(INSULTS)} {random_sentences(rng, 1)[0]}",
            )
        rows.append((k, " ".join(sentences)))
    rows += [(None, "qujj"), (1_000, None), (1_001, ""), rows[0], rows[1]]
    labels = [(k, int(k % 5 == 0)) for k in range(300)] + [
        (None, 0),
        (1_000, 1),
        (1_001, 1),
        (1, None),
        (2, 7),
        (5, 0),
    ]
    return documents(spark, rows), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(examples) -> ToxicityModel:
    return train_toxicity(*examples)


def test_finds_toxic_sentence_in_long_document(spark, model):
    clean = "É " + " ".join(random_sentences(random.Random(2), 400))
    insult = "Such a zwyxling, é!"
    docs = documents(spark, [(1, clean), (2, f"{clean}\n{insult} {clean}")])
    clean_result, toxic_result = (
        row[0] for row in docs.select(score_toxicity("text", model)).collect()
    )
    assert (
        clean_result.score < 0.3 < toxic_result.score and clean_result.offending == []
    )
    start = len(clean.encode()) + 1
    assert [(s.start, s.end, s.sentence) for s in toxic_result.offending] == [
        (start, start + len(insult.encode()), insult)
    ]


def test_sentence_scores_combine_by_noisy_or(spark):
    model = ToxicityModel(
        hash_strings(pa.array(["meh"])).view("int64").tolist(),
        [1.0],
        math.log(0.2 / 0.8) - 1,
    )
    text = "Meh. Fine! meh 2.5 meh?! ...\n\nMEH"
    result = (
        documents(spark, [(1, text)]).select(score_toxicity("text", model)).first()[0]
    )
    assert result.score == pytest.approx(1 - 0.8**3)
    assert [span.sentence for span in result.offending] == [
        "Meh.",
        "meh 2.5 meh?!",
        "MEH",
    ]


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    filtered_df = drop_toxic(
        documents(spark, [*clean_rows, (None, "qujj"), (1, "qujj"), (1, "qujj")]), model
    )
    assert Counter(filtered_df.collect()) == Counter(
        documents(spark, clean_rows).collect()
    )
    assert (
        documents(spark, clean_rows[:3])
        .select(score_toxicity("text", model)["score"])
        .collect()
        == [(0.0,)] * 3
    )


def test_model_is_partition_invariant_and_serializable(
    spark, examples, model, tmp_path
):
    train_toxicity(*(df.repartition(5) for df in examples)).save(
        spark, f"{tmp_path}/model.json"
    )
    assert ToxicityModel.load(spark, f"{tmp_path}/model.json") == model


@pytest.mark.parametrize("rows", [[], [(1, "only toxic")]])
def test_model_trained_without_both_classes_drops_no_rows(spark, rows):
    docs = documents(spark, rows)
    assert drop_toxic(
        docs, train_toxicity(docs, make_labels_df(spark, [(1, 1)]))
    ).count() == len(rows)


def test_toxic_documents_job_on_holdout_set(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = {
        row.doc_id: row for row in jobs.toxic_documents(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    for row in scored.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) == bool(
            row.offending
        )
    labels = read_parquet_rows(data_dir, "labels", "doc_id", "toxic")
    held_out = [
        (scored[doc_id], toxic) for doc_id, toxic in labels if scored[doc_id].held_out
    ]
    assert pairwise_roc_auc([(row.score, toxic) for row, toxic in held_out]) > 0.97
    assert sum(row.predicted == toxic for row, toxic in held_out) > 0.98 * len(held_out)
