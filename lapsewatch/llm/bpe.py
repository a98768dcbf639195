"""Column functions for backtracking byte-pair encoding (BPE) and offset-table decoding.

Token ids are *packed* as little-endian unsigned 32-bit integers in a binary column, which is the
storage format of the training data. :func:`unpack_ids` and :func:`pack_ids` convert to and from arrays.

Results match the ``tokenizers`` library without added special tokens, truncation or padding.
Special tokens in the text map to their ids. Null text and null ids are treated as empty, and
invalid UTF-8 is replaced with U+FFFD. Rows are processed independently with no shuffle, so
document ids, duplicate rows and other columns do not affect the result.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_compact, arrow_udf, make_valid_utf8

from lapsewatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from lapsewatch.llm.chunks import CachedChunkMapper, PreTokenizer, tokenizer_udf
from lapsewatch.llm.vocabulary import SYMBOL_TO_BYTE, NO_TOKEN, Vocabulary

TOKEN_ID_DTYPE = np.dtype("<u4")


def encode(text: Column | str, tokenizer_file: str) -> Column:
    """Encode text as packed token ids."""
    return tokenizer_udf(tokenizer_file, Encoder, "binary")(make_valid_utf8(text))


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """Decode packed ids. Special tokens are kept, unknown ids are skipped, and end-of-word suffixes become spaces."""
    return tokenizer_udf(tokenizer_file, Decoder, "string")(ids)


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed ids to an array of integers."""

    def unpack_batch(column: pa.Array) -> pa.Array:
        return to_list_array(*unpack_binary(column, np.dtype("<i4")))

    return arrow_udf(unpack_batch, "array<int>")(ids)


def pack_ids(ids: Column | str) -> Column:
    """Convert an array of integers to packed ids, skipping null elements."""

    def pack_batch(column: pa.Array) -> pa.Array:
        return pack_binary(
            column.flatten().to_numpy().astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    return arrow_udf(pack_batch, "binary")(array_compact(ids))


def pack_id_lists(ids: list[list[int]]) -> pa.Array:
    return pack_binary(
        np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
        lengths_to_offsets(list(map(len, ids))),
    )


def encode_word(vocabulary: Vocabulary, word: str) -> list[int]:
    """Encode a word in linear time, producing the same tokens as applying the BPE merges in order.

    Greedily picks the longest token compatible with the previous one. If there is none, marks the position as a
    dead end and retries with a shorter previous token. No position is entered twice, which bounds the backtracking.
    """
    word_length = len(word)
    lengths = vocabulary.length
    next_shorter = vocabulary.next_shorter
    compatible = vocabulary.compatible
    longest_match = [NO_TOKEN] * (word_length + 1)
    for last_pos, (match_length, inner_token, final_token) in vocabulary.matches(word):
        token = inner_token if last_pos + 1 < word_length else final_token
        if token != NO_TOKEN:
            longest_match[last_pos + 1 - match_length] = token

    tokens: list[int] = []
    dead_ends: set[int] = set()
    pos, token = 0, longest_match[0]
    while pos < word_length:
        if token == NO_TOKEN:
            dead_ends.add(pos)
            pos -= lengths[tokens[-1]]
            token = next_shorter[tokens.pop()]
        elif pos + lengths[token] not in dead_ends and (
            not tokens or compatible[tokens[-1] * vocabulary.size + token]
        ):
            tokens.append(token)
            pos += lengths[token]
            token = longest_match[pos]
        else:
            token = next_shorter[token]
    return tokens


class Encoder:
    """Encodes a batch of texts."""

    def __init__(self, definition: str) -> None:
        self._splitter = PreTokenizer(definition)
        self._vocabulary = Vocabulary(definition)
        self._chunks = CachedChunkMapper(
            self._splitter, lambda chunks: pack_id_lists(list(map(self._ids, chunks)))
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self._chunks(texts)

    def _ids(self, chunk: str) -> list[int]:
        ids = []
        for text, special_token in self._splitter.around_specials(chunk):
            for word in self._splitter.words(text):
                ids += encode_word(self._vocabulary, word)
            if special_token:
                ids.append(self._splitter.special_ids[special_token])
        return ids


class Decoder:
    """Decodes a batch of packed ids using a contiguous buffer of token bytes and an offset table indexed by id."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        suffix = config["model"].get("end_of_word_suffix")
        id_to_bytes = {}
        for token, token_id in config["model"]["vocab"].items():
            stem, separator = (
                (token.removesuffix(suffix), b" ")
                if suffix and token.endswith(suffix)
                else (token, b"")
            )
            if SYMBOL_TO_BYTE.keys() >= set(stem):
                id_to_bytes[token_id] = bytes(map(SYMBOL_TO_BYTE.get, stem)) + separator
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._unknown = max(id_to_bytes) + 1
        self._bytes, self._offsets = unpack_binary(
            pa.array(
                [id_to_bytes.get(token_id) for token_id in range(self._unknown + 1)]
            )
        )

    def __call__(self, column: pa.Array) -> pa.Array:
        ids, row_offsets = unpack_binary(column, TOKEN_ID_DTYPE)
        ids = np.minimum(ids, self._unknown)
        lengths = self._offsets[ids + 1] - self._offsets[ids]
        texts = pack_binary(
            self._bytes[concat_ranges(self._offsets[ids], lengths)],
            lengths_to_offsets(lengths)[row_offsets],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
