"""Score documents by cross-entropy difference (Moore and Lewis, 2010), using corpus-wide counts.

Two word n-gram models share the same order, smoothing, vocabulary and effective sample size: a
target model of the target documents and a background model of all documents. Words below a minimum
corpus frequency map to a single unknown token. A token's target loss minus its background loss is
negative when the token is more typical of the target. Scoring is leave-one-out: a document's own
counts are excluded from both models, so being in the target gives it no advantage. The counts of
its duplicates are not excluded, so deduplicate first.

The vocabulary and models are never collected, and no text is shuffled. Documents are tokenized
into blocks within their partitions. Each block sends the counts of its distinct n-grams to the
shards that own them, and receives the totals in single precision. A very common n-gram therefore
costs one entry per block. N-grams are identified by 64-bit hashes.

Text is lower-cased and split on ASCII whitespace. A null text, or one without words, has null
scores. Every row is counted and scored regardless of its id; a null id is never in the target. With
no target text all differences are 0. Other columns are ignored.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
)

from lapsewatch.llm import arrays
from lapsewatch.llm.arrays import (
    factorize,
    splitmix64,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from lapsewatch.llm.columns import text_or_empty
from lapsewatch.llm.words import find_words, hash_strings
from lapsewatch.operators.frames import aggregate, union_by_name
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.sources.storage import Workspace

Block = dict[str, np.ndarray]

# _END and _UNKNOWN are both block vocabulary indices and keys. _BEGIN is the start-of-document key.
_END, _UNKNOWN, _BEGIN = 0, 1, 2


@dataclass(frozen=True)
class NgramConfig:
    """The n-gram ``order``, the ``min_count`` for a word to be in the vocabulary, and the smoothing ``prior``.

    Each order is smoothed towards the next lower one with ``prior`` pseudo-counts per context.
    Block and shard sizes do not affect the result.
    """

    order: int = 2
    min_count: int = 5
    prior: float = 100.0
    block_bytes: int = 4 << 20
    shard_tokens: int = 1 << 20


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    config: NgramConfig = NgramConfig(),
    per_token: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``target_entropy``, ``background_entropy`` and ``score``.

    ``target`` lists the target documents by ``doc_id``; to score against another corpus, append it to ``docs``.
    Entropies are in bits per token, including an end-of-document token. The score is target minus background
    entropy, so lower is closer to the target. ``per_token`` adds ``loss_differences``, whose mean is the score.
    """
    id_type = docs.select("doc_id").dtypes[0][1]
    block_schema = f"doc_ids array<{id_type}>, arrays binary, tokens long"
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    with Workspace(docs.sparkSession) as workspace:
        raw_blocks = texts.mapInArrow(
            partial(_tokenize, block_bytes=config.block_bytes), block_schema
        )
        raw_blocks = workspace.store(
            raw_blocks.withColumn("block", monotonically_increasing_id())
        )
        n_shards = math.ceil(
            (raw_blocks.agg(F.sum("tokens")).first()[0] or 1) / config.shard_tokens
        )

        def prepare(block_row: pa.Table, updates: pa.Table) -> pa.Table:
            return _prepare_block(block_row, updates, config.min_count, n_shards)

        positions = raw_blocks.select(
            "block", posexplode("doc_ids").alias("in_target", "doc_id")
        )
        target_positions = skew_aware_join(
            positions, target.select("doc_id").distinct(), ["doc_id"], "left_semi"
        ).drop("doc_id")
        updates = workspace.store(
            union_by_name(
                [_aggregate_ngram_counts(raw_blocks, 1, n_shards), target_positions]
            )
        )
        schema = f"{block_schema}, block long, target_tokens long, words double"
        blocks = workspace.store(
            raw_blocks.groupBy("block")
            .cogroup(updates.groupBy("block"))
            .applyInArrow(prepare, schema)
        )
        workspace.free(raw_blocks, updates)
        stats_df = aggregate(
            blocks,
            [],
            target="sum(target_tokens)",
            all="sum(tokens)",
            words="round(sum(words))",
        )
        corpus_stats = stats_df.first()

        def score(block_row: pa.Table, responses: pa.Table) -> pa.Table:
            block = arrays.unbundle(block_row["arrays"][0])
            losses = _compute_token_losses(
                block, responses, corpus_stats, config, n_shards
            )
            return _build_score_table(
                block_row["doc_ids"][0].values, block["lengths"], losses, per_token
            )

        totals = union_by_name(
            workspace.store(_aggregate_ngram_counts(blocks, order, n_shards))
            for order in range(1, config.order + 1)
        )
        schema = f"doc_id {id_type}, n_words long, target_entropy double, background_entropy double, score double"
        schema += ", loss_differences array<double>" if per_token else ""
        return workspace.result(
            blocks.groupBy("block")
            .cogroup(totals.groupBy("block"))
            .applyInArrow(score, schema)
        )


def _aggregate_ngram_counts(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the corpus-wide target and background counts of the n-grams of one order, per block and shard."""

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, serialized in zip(
                batch["block"].to_pylist(), batch["arrays"]
            ):
                yield _build_count_requests(
                    block_id, arrays.unbundle(serialized), order, n_shards
                )

    def sum_shard_counts(shard_requests: pa.Table) -> pa.Table:
        keys, offsets = unpack_binary(
            shard_requests["keys"].combine_chunks(), np.uint64
        )
        counts = unpack_binary(shard_requests["counts"].combine_chunks(), np.uint32)[
            0
        ].reshape(-1, 2)
        _, codes = factorize(keys)
        totals = (
            np.column_stack([np.bincount(codes, col) for col in counts.T])
            .astype(np.float32)
            .take(codes, axis=0)
        )
        return shard_requests.select(["block", "shard"]).append_column(
            "totals", pack_binary(totals.ravel(), 2 * offsets)
        )

    requests = blocks.select("block", "arrays").mapInArrow(
        emit_requests, "block long, shard long, keys binary, counts binary"
    )
    responses = requests.groupBy("shard").applyInArrow(
        sum_shard_counts, "block long, shard long, totals binary"
    )
    return responses.withColumn("order", lit(order))


def _build_count_requests(
    block_id: int, block: Block, order: int, n_shards: int
) -> pa.RecordBatch:
    """Group a block's distinct n-grams by shard, with their target and background counts within the block."""
    keys, indices = _extract_ngrams(block, order)
    indices_by_model = indices[np.repeat(block["target"], block["lengths"])], indices
    counts = np.column_stack(
        [np.bincount(idx, minlength=len(keys)) for idx in indices_by_model]
    ).astype(np.uint32)
    shard_ids, sort_order = _partition_keys(keys, n_shards)
    shard_starts = np.flatnonzero(arrays.run_start_mask(shard_ids[sort_order]))
    offsets = np.append(shard_starts, len(keys))
    return pa.record_batch(
        {
            "block": np.full(len(shard_starts), block_id),
            "shard": shard_ids[sort_order[shard_starts]].astype(np.int64),
            "keys": pack_binary(keys[sort_order], offsets),
            "counts": pack_binary(counts.take(sort_order, axis=0).ravel(), 2 * offsets),
        }
    )


def _totals(
    keys: np.ndarray, responses: pa.Table, order: int, n_shards: int
) -> np.ndarray:
    """Unpack the corpus-wide counts from the shard responses, aligned with ``keys``."""
    packed_totals = (
        responses.filter(pc.field("order") == order)
        .sort_by("shard")["totals"]
        .combine_chunks()
    )
    totals = np.empty((len(keys), 2))
    totals[_partition_keys(keys, n_shards)[1]] = unpack_binary(
        packed_totals, np.float32
    )[0].reshape(-1, 2)
    return totals


def _partition_keys(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's shard id and the indices that stably sort the keys by shard."""
    shard_ids = (keys % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    return shard_ids, np.argsort(shard_ids, kind="stable")


def _tokenize(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into blocks of word hashes (``keys``), indices into them (``tokens``) and document lengths."""
    for batch in arrays.split_batches(batches, "text", block_bytes):
        words = find_words(*unpack_binary(batch["text"]), string.whitespace.encode())
        tokens = np.insert(words.tokens + 2, words.offsets[1:], _END)
        keys = np.append(
            np.array([_END, _UNKNOWN], dtype=np.uint64), hash_strings(words.vocabulary)
        )
        is_target = np.zeros(len(batch), dtype=bool)
        block = arrays.bundle(
            keys=keys,
            tokens=tokens,
            lengths=np.diff(words.offsets) + 1,
            target=is_target,
        )
        doc_ids = arrays.to_list_array(batch["doc_id"], [0, len(batch)])
        yield pa.record_batch(
            {"doc_ids": doc_ids, "arrays": [block], "tokens": [len(tokens)]}
        )


def _prepare_block(
    block_row: pa.Table, updates: pa.Table, min_count: int, n_shards: int
) -> pa.Table:
    """Flag a block's target documents and replace its rare words with the unknown token."""
    block = arrays.unbundle(block_row["arrays"][0])
    block["target"][updates["in_target"].drop_null().to_numpy()] = True
    totals = _totals(block["keys"], updates, 1, n_shards)[:, 1]
    in_vocab = totals >= min_count
    in_vocab[[_END, _UNKNOWN]] = False
    # Each block contributes its fraction of a word's occurrences, so the sum over all blocks counts the word once.
    vocab_share = (
        np.bincount(block["tokens"], minlength=len(in_vocab))[in_vocab]
        / totals[in_vocab]
    ).sum()

    in_vocab[[_END, _UNKNOWN]] = True
    token_map = np.where(in_vocab, np.cumsum(in_vocab) - 1, _UNKNOWN).astype(np.int32)
    prepared = arrays.bundle(
        **block
        | {"keys": block["keys"][in_vocab], "tokens": token_map[block["tokens"]]}
    )
    block_stats = {
        "target_tokens": [block["lengths"][block["target"]].sum()],
        "words": [vocab_share],
    }
    return pa.table(
        dict(zip(block_row.column_names, block_row.columns))
        | {"arrays": [prepared], **block_stats}
    )


def _extract_ngrams(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-gram keys and, for each token, the index of the n-gram ending at it."""
    if order == 1:
        return block["keys"], block["tokens"]
    word_keys = keys = block["keys"][block["tokens"]]
    for length in range(2, order + 1):
        context_keys = np.roll(keys, 1)
        context_keys[lengths_to_offsets(block["lengths"])[:-1]] = _BEGIN
        keys = splitmix64(splitmix64(context_keys + np.uint64(length)) ^ word_keys)
    return factorize(keys)


def _compute_token_losses(
    block: Block,
    responses: pa.Table,
    corpus_stats: Row,
    config: NgramConfig,
    n_shards: int,
) -> np.ndarray:
    """Compute each token's loss in bits. Arrays have one column per model: target, then background."""
    lengths = block["lengths"]
    doc_indices = arrays.lengths_to_run_ids(block["lengths"])
    doc_starts = lengths_to_offsets(lengths)[:-1]
    in_model = np.column_stack([block["target"], np.ones(len(lengths))])
    n_other_tokens = (
        np.array([corpus_stats.target, corpus_stats.all]) - in_model * lengths[:, None]
    )
    # Scale the background counts down to the target size so that both models are smoothed equally.
    scale = np.repeat(
        n_other_tokens[:, :1] / np.maximum(n_other_tokens, 1), lengths, axis=0
    )
    in_model = np.repeat(in_model, lengths, axis=0)

    def get_leave_one_out_counts(order: int) -> np.ndarray:
        keys, indices = _extract_ngrams(block, order)
        _, doc_ngram_codes = factorize(doc_indices * len(keys) + indices)
        own_counts = np.bincount(doc_ngram_codes)[doc_ngram_codes, None] * in_model
        return (
            np.maximum(
                _totals(keys, responses, order, n_shards).take(indices, axis=0)
                - own_counts,
                0,
            )
            * scale
        )

    counts = get_leave_one_out_counts(1)
    probability = (counts + 1) / (
        n_other_tokens[doc_indices, :1] + corpus_stats.words + 2
    )
    # The start-of-document context occurs once per document, so reuse the end token's count.
    end_counts = counts[doc_starts + lengths - 1]
    for order in range(2, config.order + 1):
        context_counts = np.roll(counts, 1, axis=0)
        context_counts[doc_starts] = end_counts
        counts = get_leave_one_out_counts(order)
        probability = (counts + config.prior * probability) / (
            context_counts + config.prior
        )
    return -np.log2(probability)


def _build_score_table(
    doc_ids: pa.Array, lengths: np.ndarray, losses: np.ndarray, per_token: bool
) -> pa.Table:
    offsets = lengths_to_offsets(lengths)
    target, background = (np.add.reduceat(losses, offsets[:-1]) / lengths[:, None]).T
    entropies = {
        "target_entropy": target,
        "background_entropy": background,
        "score": target - background,
    }
    columns = {"doc_id": doc_ids, "n_words": lengths - 1}
    columns |= {
        name: pa.array(values, mask=lengths == 1) for name, values in entropies.items()
    }
    if per_token:
        columns["loss_differences"] = arrays.to_list_array(
            losses[:, 0] - losses[:, 1], offsets
        )
    return pa.table(columns)
