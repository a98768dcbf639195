"""Exact token counts for every prefix of a text, and column expressions that query them.

Truncating a token sequence is not the same as tokenizing the truncated text, because the last word
merges differently. A single dynamic programming pass computes the counts for all prefixes: a prefix's
last token is the only one that ends there and is compatible with the last token of the preceding prefix.

:func:`prefix_counts` builds the array of counts, which can be stored with the text. The other column
functions are JVM expressions over that array and never re-tokenize. Rows are processed independently,
without a shuffle, so ids, duplicates and other columns have no effect. Null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    coalesce,
    element_at,
    get,
    greatest,
    least,
    left,
    lit,
    make_valid_utf8,
    size,
    transform,
    when,
)
from tokenizers import PreTokenizedString, normalizers

from lapsewatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from lapsewatch.llm.chunks import CachedChunkMapper, PreTokenizer, tokenizer_udf
from lapsewatch.llm.vocabulary import NO_TOKEN, Vocabulary


def prefix_counts(text: Column | str, tokenizer_file: str) -> Column:
    """Return an array whose element ``k`` (zero-based) is the token count of the text's first ``k`` characters.

    Counts match the ``tokenizers`` library without added special tokens; a special token inside the text
    counts as one token. If the tokenizer composes a letter with its combining marks, a prefix that ends
    inside that sequence gets the count of the composed character, so truncation never splits it.
    """
    return tokenizer_udf(tokenizer_file, PrefixCounter, "array<int>")(
        make_valid_utf8(text)
    )


def total_tokens(counts: Column | str) -> Column:
    return element_at(counts, -1).cast("long")


def tokens_in_prefix(counts: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    return get(counts, least(greatest(lit(n_chars), lit(0)), size(counts) - 1)).cast(
        "long"
    )


def max_prefix_length(counts: Column | str, max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``max_tokens`` tokens.

    Counts can decrease as a word grows, so the search cannot stop at the first prefix that exceeds the limit.
    """
    max_tokens = greatest(lit(max_tokens), lit(0))
    max_length = array_max(
        transform(
            counts, lambda n_tokens, n_chars: when(n_tokens <= max_tokens, n_chars)
        )
    )
    return (
        when(total_tokens(counts) <= max_tokens, size(counts) - 1)
        .otherwise(max_length)
        .cast("long")
    )


def truncate(
    text: Column | str, counts: Column | str, max_tokens: Column | int
) -> Column:
    """Truncate a text to its longest prefix with at most ``max_tokens`` tokens."""
    return left(
        coalesce(make_valid_utf8(text), lit("")),
        max_prefix_length(counts, max_tokens).cast("int"),
    )


def word_prefix_counts(vocabulary: Vocabulary, word: str) -> list[int]:
    """Return the token count of each prefix of a word when encoded as a standalone word."""
    compatible = vocabulary.compatible
    vocab_size = vocabulary.size
    # For each prefix of a longer word: its token count, and its last token's row offset in the compatibility table.
    inner_counts = [0] * (len(word) + 1)
    row_offsets = [0] * (len(word) + 1)
    counts = inner_counts.copy()
    for last_idx, (length, inner_id, final_id) in vocabulary.matches(word):
        end = last_idx + 1
        start = end - length
        if (
            not inner_counts[end]
            and inner_id != NO_TOKEN
            and (not start or compatible[row_offsets[start] + inner_id])
        ):
            inner_counts[end], row_offsets[end] = (
                inner_counts[start] + 1,
                inner_id * vocab_size,
            )
        if (
            not counts[end]
            and final_id != NO_TOKEN
            and (not start or compatible[row_offsets[start] + final_id])
        ):
            counts[end] = inner_counts[start] + 1
    return counts


class PrefixCounter:
    """Computes prefix token counts for a batch of texts as cumulative sums of each chunk's per-character deltas."""

    def __init__(self, definition: str) -> None:
        self._splitter = PreTokenizer(definition)
        self._vocabulary = Vocabulary(definition)
        self._compose = normalizers.NFC().normalize_str
        self._widths: dict[str, int] = {}
        self._chunks = CachedChunkMapper(self._splitter, self._steps)

    def __call__(self, texts: pa.Array) -> pa.Array:
        deltas, offsets = unpack_binary(self._chunks(texts), np.int32)
        starts = offsets + np.arange(len(offsets))
        cumulative = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
        return to_list_array(
            cumulative - np.repeat(cumulative[starts[:-1]], np.diff(starts)), starts
        )

    def _steps(self, chunks: list[str]) -> pa.Array:
        offsets = lengths_to_offsets(list(map(len, chunks)))
        counts = np.fromiter(chain.from_iterable(map(self._table, chunks)), np.int32)
        deltas = np.delete(
            np.diff(counts, prepend=np.int32(0)), offsets[:-1] + np.arange(len(chunks))
        )
        return pack_binary(deltas, offsets)

    def _table(self, chunk: str) -> list[int]:
        if chunk.isascii() and chunk.removeprefix(" ").isalpha():
            (word,) = self._splitter.words(chunk)
            return [0] * (len(chunk) - len(word)) + word_prefix_counts(
                self._vocabulary, word
            )
        counts = [0]
        for text, special_token in self._splitter.around_specials(chunk):
            # An incomplete special token is tokenized as ordinary text.
            segment_counts = self._ordinary(text + special_token[:-1])
            if special_token:
                segment_counts.append(segment_counts[len(text)] + 1)
            counts += [counts[-1] + n_tokens for n_tokens in segment_counts[1:]]
        return counts

    def _ordinary(self, text: str) -> list[int]:
        nfc_text = (
            self._compose(text)
            if self._splitter.composes and not text.isascii()
            else text
        )
        nfc_counts = self._composed(nfc_text)
        if nfc_text == text:
            return nfc_counts
        counts, nfc_offset = [0], 0
        for end in range(1, len(text) + 1):
            segment = self._compose(text[len(counts) - 1 : end])
            if nfc_text.startswith(segment, nfc_offset):
                nfc_offset += len(segment)
                counts += [nfc_counts[nfc_offset]] * (end + 1 - len(counts))
        return counts + [nfc_counts[-1]] * (len(text) + 1 - len(counts))

    def _composed(self, text: str) -> list[int]:
        """Return the prefix counts of a text that can be normalized character by character."""
        counts, total = [0], 0
        previous_start = previous_total = 0
        for word, start, end in self._placed_words(text):
            word_counts = word_prefix_counts(self._vocabulary, word)
            # One source character can expand into the end of a word and the start of the next.
            no_overlap = len(counts) <= start + 1
            counts += [total] * (start + 1 - len(counts))
            counts[start + 1 :] = [
                total + word_counts[n]
                for n in self._ends(text[start:end], len(word), no_overlap)
            ]

            # A word's first two characters may split differently alone: as whitespace, or a partial contraction ('re).
            if text[start] == "'" or (start and text[start].isspace()):
                for prefix_end in range(start + 1, min(start + 2, end) + 1):
                    parts = self._splitter.words(text[previous_start:prefix_end])
                    counts[prefix_end] = previous_total + sum(
                        word_prefix_counts(self._vocabulary, part)[-1] for part in parts
                    )
            if no_overlap:
                previous_start, previous_total = start, total
            total += word_counts[-1]
        return counts + [total] * (len(text) + 1 - len(counts))

    def _ends(
        self, source_chars: str, n_symbols: int, no_overlap: bool
    ) -> Sequence[int]:
        """Return how many of a word's symbols are complete after each of its source characters."""
        if source_chars.isascii():
            return range(1, n_symbols + 1)
        if no_overlap:
            return [*accumulate(map(self._width, source_chars[:-1])), n_symbols]
        return [
            n_symbols - remaining
            for remaining in accumulate(
                map(self._width, source_chars[:0:-1]), initial=0
            )
        ][::-1]

    def _placed_words(self, text: str) -> list[tuple[str, int, int]]:
        pretokenized = PreTokenizedString(text)
        if self._splitter.normalizer:
            pretokenized.normalize(self._splitter.normalizer.normalize)
        self._splitter.pre_tokenizer.pre_tokenize(pretokenized)
        return [
            (word, start, end) for word, (start, end), _ in pretokenized.get_splits()
        ]

    def _width(self, character: str) -> int:
        if character not in self._widths:
            self._widths[character] = sum(map(len, self._splitter.words(character)))
        return self._widths[character]
