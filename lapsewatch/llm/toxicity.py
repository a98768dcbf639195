"""Toxicity detection with multiple-instance learning: a sentence-level model trained on document labels only.

Each sentence's toxicity probability is a logistic function of its features, and a document is toxic if
any sentence is (noisy-OR). Maximising the likelihood of the document labels identifies the predictive
features, and the sentence probabilities then locate the toxic content. A sentence with none of those
features scores 0, so length alone never makes a document toxic. During training, a *leak* term accounts
for toxic labels that no sentence explains.

Features are lowercased words and their prefixes, which act as language-independent stems. A sentence
ends at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace. The text is the model's only
input.

Text that is null or has no words scores 0. Null ids and labels other than 0 and 1 are ignored. An id or
text with conflicting labels counts as toxic, and identical texts are deduplicated. No features are learned
unless both classes are present. Scoring needs no shuffle and ignores other columns.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    expr,
    make_valid_utf8,
    xxhash64,
)

from lapsewatch.llm.arrays import (
    isin_bytes,
    run_start_mask,
    factorize,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    iter_row_slices,
    split_batches,
    unpack_binary,
)
from lapsewatch.llm.words import find_words, hash_strings
from lapsewatch.operators.frames import aggregate
from lapsewatch.sources.storage import Workspace, read_json, write_document

THRESHOLD = 0.3

_SEPARATORS = (string.whitespace + string.punctuation).encode()
_STEM_LETTERS = range(4, 9)
_MIN_ODDS_RATIO = 4
_RESULT_SCHEMA = "struct<score: double, offending: array<struct<start: long, end: long, score: double, sentence: string>>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Training samples at most ``max_examples`` whole labelled documents by id hash, and selects the
    ``max_features`` features most over-represented in the toxic ones. Weights are non-negative, and
    ``penalty`` is the L1 regularization strength, which drives most of them to 0. Each step masks a
    ``dropout`` fraction of the sentences in toxic documents; otherwise a single insult would explain
    a document's label and the others in it would never be learned.
    """

    max_examples: int = 20_000
    max_features: int = 5_000
    bias: float = -7.0
    penalty: float = 0.2
    dropout: float = 0.4
    steps: int = 400
    step_size: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes in ``features``, their ``weights`` and the sentence-level ``bias``."""

    features: list[int]
    weights: list[float]
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        write_document(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls(**read_json(spark, path))


class _Sentences(NamedTuple):
    """The sentences of a batch in columnar form.

    ``text``, ``starts`` and ``ends`` hold each sentence's document index and byte range. ``of_word`` and
    ``spelling`` hold each word's sentence index and vocabulary index. ``features`` holds the feature
    hashes of each vocabulary entry.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of_word: np.ndarray
    spelling: np.ndarray
    features: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` and the ``toxic`` column of ``labels``, joined on ``doc_id``."""
    valid_labels = aggregate(
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)"),
        ["doc_id"],
        toxic="max(int(toxic))",
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    examples = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(broadcast(sampled_labels), "doc_id")
    )
    examples = aggregate(
        examples, ["doc_id", "toxic"], text="make_valid_utf8(max(text))"
    )

    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.store(
            aggregate(examples, ["text"], toxic="max(toxic)").withColumn(
                "order", xxhash64("text")
            )
        )
        features = _select_features(examples, config.max_features)
        schema = "order long, toxic int, sentences array<int>, features array<int>"
        bags = (
            examples.mapInArrow(partial(_build_feature_bags, features=features), schema)
            .toArrow()
            .sort_by("order")
        )
    weights = (
        _fit_noisy_or(bags, len(features), config) if len(features) else np.empty(0)
    )
    return ToxicityModel(
        features[weights > 0].tolist(), weights[weights > 0].tolist(), config.bias
    )


def score_toxicity(
    text: Column | str, model: ToxicityModel, threshold: float = THRESHOLD
) -> Column:
    """Return a struct of the document's ``score`` and its ``offending`` sentences, with byte offsets and scores.

    Sentences that reach the threshold are reported. If only the document does, its top-scoring sentence is reported.
    """
    features = np.array(model.features, dtype=np.int64)
    weights = np.array(model.weights)
    bias = model.bias

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _score_texts(texts[rows], features, weights, bias, threshold)
                for rows in iter_row_slices(texts)
            )

    return arrow_udf(score_batches, _RESULT_SCHEMA)(make_valid_utf8(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below the threshold, preserving all columns."""
    return docs.filter(score_toxicity("text", model, threshold)["score"] < threshold)


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the top features by log-likelihood ratio among those that raise the odds of a toxic label."""
    base_rate = examples.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, dtype=np.int64)
    counts = examples.mapInArrow(
        _count_document_frequencies, "feature long, toxic long, n long"
    )
    counts = aggregate(
        counts, ["feature"], toxic="sum(toxic)", clean="sum(n - toxic)", n="sum(n)"
    )
    counts = counts.filter(
        f"toxic > 1 AND toxic > {_MIN_ODDS_RATIO * base_rate / (1 - base_rate)}D * clean"
    )
    llr_expr = f"toxic * ln(toxic / n / {base_rate}D) + coalesce(clean * ln(clean / n / {1 - base_rate}D), 0)"
    top_features = counts.orderBy(expr(llr_expr).desc(), "feature").limit(max_features)
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sentences = _split_sentences(*unpack_binary(batch["text"]))
        features, codes = factorize(sentences.features.ravel())
        word_features = codes.reshape(sentences.features.shape)[sentences.spelling]
        doc_idx, feature_idx = _distinct_pairs(
            sentences.text[sentences.of_word, None], word_features, len(features)
        )
        n_toxic = np.bincount(
            feature_idx[batch["toxic"].to_numpy()[doc_idx] == 1],
            minlength=len(features),
        )
        yield pa.record_batch(
            {
                "feature": features,
                "toxic": n_toxic,
                "n": np.bincount(feature_idx, minlength=len(features)),
            }
        )


def _build_feature_bags(
    batches: Iterable[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode each document as a bag of (sentence index, feature index) pairs, stored in parallel arrays."""
    for batch in split_batches(batches, "text"):
        sentences = _split_sentences(*unpack_binary(batch["text"]))
        sentence_idx, feature_idx = _match_sentence_features(sentences, features)
        doc_starts = np.searchsorted(sentences.text, np.arange(len(batch) + 1))
        offsets, local_idx = (
            np.searchsorted(sentence_idx, doc_starts),
            sentence_idx - doc_starts[sentences.text[sentence_idx]],
        )
        pairs = {"sentences": local_idx, "features": feature_idx}
        list_cols = {
            name: to_list_array(values.astype(np.int32), offsets)
            for name, values in pairs.items()
        }
        yield pa.record_batch(
            {"order": batch["order"], "toxic": batch["toxic"], **list_cols}
        )


def _fit_noisy_or(
    bags: pa.Table, n_features: int, config: TrainingConfig
) -> np.ndarray:
    """Maximise the penalised noisy-OR likelihood with projected Adam. The last parameter is the leak's log-odds."""
    is_toxic = bags["toxic"].to_numpy() == 1
    feature_idx = pc.list_flatten(bags["features"]).to_numpy()
    bag_idx = lengths_to_run_ids(pc.list_value_length(bags["features"]).to_numpy())
    is_sentence_start = run_start_mask(bag_idx) | run_start_mask(
        pc.list_flatten(bags["sentences"]).to_numpy()
    )
    sentence_idx = np.cumsum(is_sentence_start) - 1
    bag_idx = bag_idx[is_sentence_start]

    parameters = np.append(np.zeros(n_features), config.bias)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    rng = np.random.default_rng(config.seed)
    for step in range(1, config.steps + 1):
        leak = parameters[-1]
        keep_mask = ~is_toxic[bag_idx] | (rng.random(len(bag_idx)) >= config.dropout)
        logits = config.bias + np.bincount(sentence_idx, parameters[feature_idx])
        hazard = np.logaddexp(0, leak) + np.bincount(
            bag_idx, np.logaddexp(0, logits) * keep_mask, len(is_toxic)
        )
        hazard_grad = np.where(is_toxic, -1 / np.expm1(np.minimum(hazard, 50)), 1)
        weight_grad = np.bincount(
            feature_idx,
            (hazard_grad[bag_idx] * _sigmoid(logits) * keep_mask)[sentence_idx],
            n_features,
        )
        gradient = np.append(
            weight_grad + config.penalty, hazard_grad.sum() * _sigmoid(leak)
        )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rate = (
            config.step_size * (1 - (step - 1) / config.steps) / np.sqrt(1 - 0.9**step)
        )
        parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1]


def _score_texts(
    texts: pa.Array,
    features: np.ndarray,
    weights: np.ndarray,
    bias: float,
    threshold: float,
) -> pa.Array:
    data, offsets = unpack_binary(texts)
    sentences = _split_sentences(data, offsets)
    sentence_idx, feature_idx = _match_sentence_features(sentences, features)
    weight_sums = np.bincount(sentence_idx, weights[feature_idx], len(sentences.text))
    logits = np.where(weight_sums > 0, bias + weight_sums, -np.inf)
    doc_scores = -np.expm1(
        -np.bincount(sentences.text, np.logaddexp(0, logits), len(texts)).astype(float)
    )

    sentence_scores = _sigmoid(logits)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, sentences.text, sentence_scores)
    cutoffs = np.where(
        doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
    )
    flagged_idx = np.flatnonzero(sentence_scores >= cutoffs[sentences.text])
    doc_idx = sentences.text[flagged_idx]
    starts = sentences.starts[flagged_idx]
    ends = sentences.ends[flagged_idx]
    sentence_texts = pa.array(
        [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.string()
    )
    fields = [
        starts - offsets[doc_idx],
        ends - offsets[doc_idx],
        sentence_scores[flagged_idx],
        sentence_texts,
    ]
    offending = pa.StructArray.from_arrays(
        fields, ["start", "end", "score", "sentence"]
    )
    offending = to_list_array(
        offending, lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    )
    return pa.StructArray.from_arrays([doc_scores, offending], ["score", "offending"])


def _split_sentences(data: np.ndarray, offsets: np.ndarray) -> _Sentences:
    """Split texts into sentences, from first word through closing punctuation. Sentences without words are dropped."""
    words = find_words(data, offsets, _SEPARATORS)
    is_boundary = np.append(data == ord("\n"), True)
    is_boundary[1:-1] |= isin_bytes(b".!?", data[:-1]) & isin_bytes(
        string.whitespace.encode(), data[1:]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_offsets = np.searchsorted(words.starts, bounds)
    nonempty = np.flatnonzero(np.diff(word_offsets))
    starts = words.starts[word_offsets[nonempty]]

    features = [hash_strings(words.vocabulary)]
    for stem_length in _STEM_LETTERS:
        stems = pc.dictionary_encode(
            pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length)
        )
        features.append(
            splitmix64(hash_strings(stems.dictionary))[stems.indices.to_numpy()]
        )
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    sentence_idx = lengths_to_run_ids(np.diff(word_offsets)[nonempty])
    return _Sentences(
        doc_idx,
        starts,
        bounds[nonempty + 1],
        sentence_idx,
        words.tokens,
        np.column_stack(features).view(np.int64),
    )


def _match_sentence_features(
    sentences: _Sentences, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, index into ``features``) matches, sorted by sentence."""
    feature_idx = (
        pc.index_in(sentences.features.ravel(), pa.array(features))
        .fill_null(-1)
        .to_numpy()
    )
    feature_idx = feature_idx.reshape(sentences.features.shape)
    matched_words = np.flatnonzero((feature_idx >= 0).any(axis=1)[sentences.spelling])
    word_idx, col_idx = np.nonzero(feature_idx[sentences.spelling[matched_words]] >= 0)
    word_idx = matched_words[word_idx]
    return _distinct_pairs(
        sentences.of_word[word_idx],
        feature_idx[sentences.spelling[word_idx], col_idx],
        len(features),
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray, right_cardinality: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left * right_cardinality + right, axis=None)
    return np.divmod(pairs[run_start_mask(pairs)], max(right_cardinality, 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
