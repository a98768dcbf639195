"""Exact substring deduplication: removes repeated passages from a corpus using sharded suffix arrays.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the smallest hash among its
substrings of a shorter, fixed length, so identical windows have the same anchor at any position.
Consecutive windows with the same anchor form a *segment*. Segments are partitioned by anchor, so all
occurrences of a window reach the same task, where :mod:`lapsewatch.llm.bwt` finds the repeats.

Three optimisations keep shards small without changing the result. Segments whose anchor occurs only
once in the corpus cannot contain a repeat and are filtered out. Identical segments are deduplicated and
indexed once with a count. Segments of a skewed anchor that exceeds one block are split again using
longer anchors; once anchors are as long as a window, each has a single distinct segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lapsewatch.llm import bwt
from lapsewatch.llm.arrays import (
    run_start_mask,
    splitmix64,
    lengths_to_offsets,
    split_batches,
    unpack_binary,
)
from lapsewatch.llm.columns import bind_once, row_key, text_or_empty
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.sources.storage import Workspace

MIN_LENGTH = 400
BLOCK_BYTES = 512 << 10

_NARROWING_FACTOR = 8
_HASH_BATCH_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Adds or replaces:

    - ``removed``: the maximal removed spans, as sorted ``start`` and ``end`` byte offsets;
    - ``kept_bytes``: exactly the remaining bytes;
    - ``kept_text``: the remaining characters, excluding any split by a span boundary.

    Null text is treated as empty. Duplicate rows count as repeats of each other, and ids may be null or non-unique.
    ``block_bytes`` is the approximate size of one suffix array; it does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = docs.select(
        row_key().alias("key"),
        text_or_empty().cast("binary").alias("data"),
        lit(1).alias("copies"),
    )
    with Workspace(docs.sparkSession) as workspace:
        spans = _find_repeated_spans(
            texts, min_length, max(2 * min_length // 3, 1), block_bytes, workspace
        )
        merged_spans = workspace.result(_merge_spans(spans))

    joined_df = docs.select(row_key().alias("key"), struct("*").alias("row")).join(
        merged_spans, "key", "left"
    )
    text_bytes = coalesce("row.text", lit("")).cast("binary")
    removed_spans = coalesce("runs", array())
    new_columns = {
        "removed": removed_spans,
        "kept_bytes": bind_once(
            text_bytes, lambda data: _remove_spans(data, removed_spans)
        ).cast("binary"),
        "kept_text": bind_once(
            text_bytes,
            lambda data: _remove_spans(
                data,
                transform(removed_spans, partial(_expand_to_char_boundaries, data)),
            ),
        ),
    }
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    )
    result_df = joined_df.select(
        "row", *(column.alias(name) for name, column in new_columns.items())
    )
    return result_df.select(*passthrough_columns, *new_columns)


def _find_repeated_spans(
    texts: DataFrame, length: int, choices: int, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that together cover the repeated windows in ``texts``.

    ``choices`` is the number of candidate anchor substrings per window, and so the maximum windows per segment.
    """
    split_fn = partial(_split_into_segments, length=length, choices=choices)
    schema = "key binary, start int, size int, anchor long, digest binary, copies int, sightings long"
    segments = workspace.store(texts.mapInArrow(split_fn, schema))
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("sightings").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    occurrences = workspace.store(
        skew_aware_join(segments, repeated_anchors, ["anchor"], "left_semi")
    )
    workspace.free(segments)

    distinct_segments = workspace.store(_deduplicate_segments(occurrences, texts))
    skewed_anchors = (
        distinct_segments.groupBy("anchor")
        .agg(F.sum("size").alias("bytes"))
        .filter(col("bytes") > block_bytes)
    )
    skewed_anchors = workspace.store(
        skewed_anchors.filter(lit(choices > 1)).select("anchor")
    )
    shards = skew_aware_join(
        distinct_segments, skewed_anchors, ["anchor"], "left_anti"
    ).repartition("anchor")
    search_fn = partial(_search_segments, length=length, block_bytes=block_bytes)
    spans = shards.sortWithinPartitions("anchor").mapInArrow(
        search_fn, "key binary, start int, end int"
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = distinct_segments.join(
            skewed_anchors, "anchor", "left_semi"
        ).select("key", "data", "copies")
        spans = spans.union(
            _find_repeated_spans(
                skewed_segments,
                length,
                max(choices // _NARROWING_FACTOR, 1),
                block_bytes,
                workspace,
            )
        )

    joined_df = occurrences.join(spans.toDF("digest", "first", "last"), "digest")
    return joined_df.selectExpr("key", "start + first AS start", "start + last AS end")


def _deduplicate_segments(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment, keyed by digest, with its bytes and its copy count capped at 2."""
    first_occurrences = occurrences.groupBy("digest", "anchor", "size").agg(
        F.min(struct("key", "start")).alias("first"),
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
    )
    segment = struct("first.start", "size", "digest", "anchor", "copies")
    segments_by_key = first_occurrences.groupBy(col("first.key").alias("key")).agg(
        sort_array(collect_list(segment)).alias("wanted")
    )

    def extract_segment(data: Column, occurrence: Column) -> Column:
        segment_bytes = data.substr(occurrence["start"] + 1, occurrence["size"]).alias(
            "data"
        )
        return struct(
            occurrence["digest"].alias("key"),
            segment_bytes,
            *(occurrence[name].alias(name) for name in ("copies", "anchor", "size")),
        )

    segments = bind_once(
        col("data"), lambda data: transform("wanted", partial(extract_segment, data))
    )
    return (
        texts.select("key", "data")
        .join(segments_by_key, "key")
        .select(inline(segments))
        .distinct()
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.distinct().withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    numbered_df = flagged_df.withColumn("run", F.sum("opens").over(window_spec))
    merged_df = numbered_df.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("runs")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans`` into a string, without validating it as UTF-8."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(data)))
    return array_join(
        zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        ),
        "",
    )


def _expand_to_char_boundaries(data: Column, run: Column) -> Column:
    """Expand a span until both ends fall on UTF-8 character boundaries."""

    def align_offset(offset: Column, step: int) -> Column:
        candidates = (offset + step * k for k in range(3))
        aligned = (
            when(~data.substr(pos + 1, lit(1)).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        )
        return coalesce(*aligned, offset + 3 * step)

    return struct(
        align_offset(run["start"], -1).alias("start"),
        align_offset(run["end"], 1).alias("end"),
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments, each with a 128-bit SHA-256 prefix and its anchor's occurrence count (``sightings``)."""
    powers = np.cumprod(np.full(_HASH_BATCH_SIZE + length, _HASH_BASE, dtype=np.uint64))
    for batch in split_batches(batches, "data"):
        data, offsets = unpack_binary(batch["data"])
        if len(data) < length:
            continue
        chunk_starts = range(0, len(data) - length + 1, _HASH_BATCH_SIZE)
        chunk_results = (
            _compute_anchors(
                data[start : start + _HASH_BATCH_SIZE + length - 1],
                length,
                choices,
                powers,
            )
            for start in chunk_starts
        )
        anchors, ends_with_anchor = map(np.concatenate, zip(*chunk_results))

        # Split runs of the same anchor at both ends of each text's window range, and long runs into fixed-size parts.
        window_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        bounds = np.unique(
            np.concatenate(
                [np.flatnonzero(run_start_mask(anchors)), offsets, window_limits]
            )
        )
        text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        segment_counts = np.where(
            bounds[:-1] < window_limits[text_idx], -(-np.diff(bounds) // choices), 0
        )
        run_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
        starts = (
            bounds[run_idx]
            + (np.arange(len(run_idx)) - lengths_to_offsets(segment_counts)[run_idx])
            * choices
        )
        ends = np.minimum(starts + choices, bounds[run_idx + 1]) + length - 1

        # In periodic text an anchor recurs within one segment, whose windows may then duplicate each other.
        recurrences = np.subtract(
            *np.searchsorted(
                np.flatnonzero(ends_with_anchor), [ends - length, starts], side="right"
            )
        )
        data_view, row_idx = memoryview(data), text_idx[run_idx]
        digests = [
            hashlib.sha256(data_view[start:end]).digest()[:16]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_idx),
                "start": (starts - offsets[row_idx]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "digest": pa.array(digests, pa.binary()),
                "copies": batch["copies"].take(row_idx),
                "sightings": batch["copies"].to_numpy()[row_idx] + recurrences,
            }
        )


def _compute_anchors(
    data: np.ndarray, length: int, choices: int, powers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum polynomial hash over its ``choices`` substrings, and whether the last one attains it."""
    anchor_length = length - choices + 1
    prefix_sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    # Multiply by descending powers to make each substring's hash independent of its position.
    min_hashes = hashes = splitmix64(
        (prefix_sums[anchor_length:] - prefix_sums[:-anchor_length])
        * powers[::-1][: len(data) - anchor_length + 1]
    )
    num_covered = 1
    while num_covered < choices:
        step = min(num_covered, choices - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered += step
    return min_hashes, min_hashes == hashes[choices - 1 :]


def _search_segments(
    batches: Iterable[pa.RecordBatch], length: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows in each segment. The input must be sorted by anchor."""
    for block in _rebatch_by_anchor(batches, block_bytes):
        data, offsets = unpack_binary(block["data"])
        repeat_starts = np.flatnonzero(
            bwt.find_repeat_starts(data, offsets, block["copies"].to_numpy(), length)
        )
        segment_idx = np.searchsorted(offsets, repeat_starts, side="right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(repeat_starts - np.arange(len(repeat_starts)) + segment_idx)
        )
        starts = repeat_starts[run_starts] - offsets[segment_idx[run_starts]]
        ends = starts + np.diff(run_starts, append=len(repeat_starts)) + length - 1
        keys = block["key"].take(segment_idx[run_starts])
        yield pa.record_batch(
            {
                "key": keys,
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``block_bytes``, never splitting an anchor's segments across batches."""
    buffer = None
    for batch in split_batches(batches, "data", block_bytes):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_run_start = np.flatnonzero(run_start_mask(buffer["anchor"].to_numpy()))[-1]
        if last_run_start:
            yield buffer[:last_run_start]
            buffer = buffer[last_run_start:]
    if buffer is not None:
        yield buffer
