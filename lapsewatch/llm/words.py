"""Split a batch of texts into lowercased words without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lapsewatch.llm.arrays import isin_bytes, pack_binary


class Words(NamedTuple):
    """Each word's starting byte offset and index into the batch's ``vocabulary``, and each text's first word index."""

    starts: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Words:
    """Split a buffer of concatenated, valid UTF-8 texts into words on ASCII separators."""
    is_word_byte = ~isin_bytes(separators, data)
    is_start = np.append(True, ~is_word_byte)
    is_start[offsets] = True
    is_start = is_start[:-1] & is_word_byte
    word_bytes = data[is_word_byte]
    encoded = pc.dictionary_encode(
        pack_binary(
            word_bytes,
            np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes)),
        )
    )
    lowercased = pc.dictionary_encode(
        pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    )
    starts = np.flatnonzero(is_start)
    tokens = lowercased.indices.take(encoded.indices).to_numpy()
    return Words(
        starts, tokens, np.searchsorted(starts, offsets), lowercased.dictionary
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
