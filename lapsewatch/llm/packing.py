"""Hierarchical multi-length packing of documents into training sequences (Yao et al., 2025).

Each document is assigned to the smallest context size, or *tier*, that fits it. Tiers are packed from
longest to shortest, and leftover space in their windows is filled from the shorter tiers. If no whole
document fits, one is split, so all but one window per pool are full. Finally, the sequences of each
tier are grouped into training steps that balance attention cost across devices.

Documents are hash-partitioned by id and text into *pools* of a few megabytes. This shuffles the
corpus, bounds task memory and makes the result independent of the input partitioning.

Null text is treated as empty and produces only the end-of-document token. Every row is packed
regardless of its id, and rows are not deduplicated. Other columns are ignored.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from lapsewatch.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    split_batches,
    unpack_binary,
)
from lapsewatch.llm.bpe import TOKEN_ID_DTYPE, pack_id_lists, unpack_ids
from lapsewatch.llm.chunks import CachedChunkMapper, PreTokenizer, broadcast_tokenizer
from lapsewatch.llm.columns import text_or_empty
from lapsewatch.operators.frames import aggregate
from lapsewatch.operators.ordering import with_positions
from lapsewatch.sources.storage import Workspace

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, context long, ids binary"
_ROW_BYTES = 32


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: context sizes (each must divide the next), end-of-document token id and devices per step."""

    tiers: tuple[int, ...] = (512, 1024, 2048)
    end_id: int = 1
    devices: int = 8
    pool_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.tiers, default=0) < 1 or any(
            size <= prev or size % prev for prev, size in pairwise(self.tiers)
        ):
            raise ValueError("tiers must be positive, and each must divide the next")


class TokenSpan(NamedTuple):
    """A contiguous range of tokens in one document."""

    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    ``start``, ``length`` and ``doc_tokens`` locate the piece in its document. ``sequence_id`` and ``offset`` locate it
    in a sequence of size ``context``. ``ids`` holds its token ids in the binary format of :mod:`lapsewatch.llm.bpe`.
    """
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    texts = texts.withColumn("order", xxhash64("doc_id", "text"))
    with Workspace(docs.sparkSession) as workspace:
        key_sizes = workspace.store(
            aggregate(
                texts,
                ["order"],
                n="count(*)",
                bytes=f"sum(octet_length(text) + {_ROW_BYTES})",
            )
        )
        num_pools = math.ceil(
            (key_sizes.agg(F.sum("bytes")).first()[0] or 1) / config.pool_bytes
        )
        skewed_keys = workspace.result(
            key_sizes.filter(f"n > 1 AND bytes > {config.pool_bytes}").select(
                "order", "n"
            )
        )

    # Salt rows with enough duplicates to fill a pool. The partition id keeps the salt stable across task retries.
    salt = when(col("n").isNull(), 0).otherwise(spark_partition_id())
    pooled_df = texts.join(skewed_keys, "order", "left").withColumn(
        "pool", pmod(xxhash64("order", salt), num_pools)
    )
    get_tokenizer = broadcast_tokenizer(tokenizer_file, _build_library_encoder)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(key[0].as_py() << 32)
        for documents in _tokenize_pool(
            batches, get_tokenizer(), 4 * config.pool_bytes
        ):
            yield _build_piece_batch(documents, config, sequence_ids)

    id_type = docs.select("doc_id").dtypes[0][1]
    return (
        pooled_df.drop("n")
        .groupBy("pool")
        .applyInArrow(pack_pool, f"doc_id {id_type}, {_PIECE_SCHEMA}")
    )


def balance_steps(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``step_id``, ``device`` and the sequence's ``attention_cost`` (sum of squared piece lengths) to each piece.

    Each step uses a single tier, with a per-device token budget equal to the largest context size. Sequences
    are ranked globally by cost within each tier and assigned to devices in snake order to avoid
    stragglers. Only the last step of each tier can be incomplete.
    """
    with Workspace(pieces.sparkSession) as workspace:
        pieces = workspace.result(pieces)
    sequences = aggregate(
        pieces, ["sequence_id", "context"], attention_cost="sum(length * length)"
    )
    ranked_df = with_positions(
        sequences, ["context"], [desc("attention_cost"), "sequence_id"]
    )
    num_devices, tiers = config.devices, config.tiers
    tier_idx_sql = (
        f"array_position(array({', '.join(f'{size}L' for size in tiers)}), context) - 1"
    )
    steps = ranked_df.selectExpr(
        "sequence_id",
        "attention_cost",
        f"position DIV ({num_devices * tiers[-1]} DIV context) * {len(tiers)} + {tier_idx_sql} AS step_id",
        f"int(least(position % {2 * num_devices}, {2 * num_devices - 1} - position % {2 * num_devices})) AS device",
    )
    return pieces.join(steps, "sequence_id").select(
        *pieces.columns, "attention_cost", "step_id", "device"
    )


def build_training_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``input_ids`` padded to the context size and ``piece_lengths`` for masking attention."""
    group_keys = [
        name
        for name in ("sequence_id", "context", "step_id", "device")
        if name in pieces.columns
    ]
    sorted_pieces_sql = "sort_array(collect_list(struct(offset, length, ids)))"
    sequences = aggregate(
        pieces.withColumn("ids", unpack_ids("ids")),
        group_keys,
        pieces=sorted_pieces_sql,
        n="sum(length)",
    )
    padded_ids_sql = f"concat(flatten(pieces.ids), array_repeat({pad_id}, int(context - n))) AS input_ids"
    return sequences.selectExpr(
        *group_keys, padded_ids_sql, "pieces.length AS piece_lengths"
    )


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[TokenSpan]]]:
    """Yield the context size and token spans of each window. Only the last window may be partially filled."""
    max_context = tiers[-1]
    buckets: list[list[TokenSpan]] = [[] for _ in tiers]
    for doc_idx, length in enumerate(lengths):
        remainder = length % max_context
        yield from (
            (max_context, [TokenSpan(max_context, doc_idx, start)])
            for start in range(0, length - remainder, max_context)
        )
        if remainder:
            buckets[bisect_left(tiers, remainder)].append(
                TokenSpan(remainder, doc_idx, length - remainder)
            )
    for bucket in buckets:
        bucket.sort()

    for tier_idx in reversed(range(len(tiers))):
        while buckets[tier_idx]:
            window = _fill_window(tiers[tier_idx], buckets[: tier_idx + 1])
            yield tiers[bisect_left(tiers, sum(span.length for span in window))], window


def _fill_window(capacity: int, buckets: Sequence[list[TokenSpan]]) -> list[TokenSpan]:
    """Greedily pack the longest spans that fit, largest tier first, then split the shortest to fill any space left."""
    window = []
    for bucket in reversed(buckets):
        while num_fitting := bisect_right(
            bucket, capacity, key=lambda span: span.length
        ):
            window.append(bucket.pop(num_fitting - 1))
            capacity -= window[-1].length
    if capacity and (bucket := next(filter(None, buckets), None)):
        span = bucket.pop(0)
        window.append(span._replace(length=capacity))
        insort(
            bucket,
            TokenSpan(span.length - capacity, span.document, span.start + capacity),
        )
    return window


def _build_library_encoder(definition: str) -> CachedChunkMapper:
    # Spark allocates one core per task, so disable multithreading in the tokenizers library.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: list[str]) -> pa.Array:
        return pack_id_lists(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    chunks, add_special_tokens=False
                )
            ]
        )

    return CachedChunkMapper(PreTokenizer(definition), encode)


def _tokenize_pool(
    batches: Iterable[pa.RecordBatch], tokenize: Callable, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a pool's documents, yielding a single batch unless duplicate rows push the pool over ``max_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, "text"):
        buffer.append(
            batch.select(["doc_id", "order"]).append_column(
                "ids", tokenize(batch["text"])
            )
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes > max_bytes:
            yield pa.concat_batches(buffer).sort_by("order")
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer).sort_by("order")


def _build_piece_batch(
    documents: pa.RecordBatch, config: PackingConfig, sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    token_ids, offsets = unpack_binary(documents["ids"], TOKEN_ID_DTYPE)
    token_ids = np.insert(token_ids, offsets[1:], config.end_id)
    doc_lengths = np.diff(offsets) + 1
    rows = []
    for (context, window), sequence_id in zip(
        plan_windows(doc_lengths.tolist(), config.tiers), sequence_ids
    ):
        offset = 0
        for span in window:
            rows.append(
                (span.document, span.start, span.length, sequence_id, offset, context)
            )
            offset += span.length

    # Sorted in document order, the pieces cover token_ids with no gaps or overlaps.
    doc_idx, start, length, sequence_id, offset, context = np.array(
        sorted(rows), dtype=np.int64
    ).T
    columns = [
        documents["doc_id"].take(doc_idx),
        start,
        length,
        doc_lengths[doc_idx],
        sequence_id,
        offset,
        context,
    ]
    names = ["doc_id", *(field.split()[0] for field in _PIECE_SCHEMA.split(", "))]
    return pa.record_batch(
        [*columns, pack_binary(token_ids, lengths_to_offsets(length))], names
    )
