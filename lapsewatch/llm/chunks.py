"""Split texts into chunks that tokenize independently, so each distinct chunk is processed only once.

A chunk is typically a word with its leading space. Boundaries are computed on the bytes of a whole batch,
at positions where the supported split patterns always end a word regardless of the wider context.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from lapsewatch.llm.arrays import (
    isin_bytes,
    pack_binary,
    iter_row_slices,
    unpack_binary,
)

_MAX_REMEMBERED_BYTES = 96 << 20

# Split pattern for vocabularies with an end-of-word suffix. The byte-level pattern is built into the library.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_PRE_TOKENIZERS = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_END_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)
_NFC = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenizer_udf(
    path: str, factory: Callable[[str], Callable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``factory(definition)`` to small slices of a column."""
    get_kernel = broadcast_tokenizer(path, factory)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                get_kernel()(batch[row_slice]) for row_slice in iter_row_slices(batch)
            )

    return arrow_udf(apply, return_type)


def broadcast_tokenizer(path: str, factory: Callable[[str], Any]) -> Callable[[], Any]:
    """Broadcast a tokenizer file and return a getter for ``factory(definition)``, built once per Python worker."""
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_build() -> Any:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(state["definition"])
        return state["built"]

    return get_or_build


class PreTokenizer:
    """Runs the steps that precede the tokenizer model: special token matching, normalization and word splitting."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        pre_tokenizers = [
            _drop_key(step, "trim_offsets")
            for step in _steps(config["pre_tokenizer"], "pretokenizers")
        ]
        normalizers = _steps(config["normalizer"], "normalizers")
        allowed = (
            (_NFC, _LOWERCASE, _WHITESPACE_NORMALIZER)
            if pre_tokenizers == _SUPPORTED_PRE_TOKENIZERS[1]
            else (_NFC, _LOWERCASE)
        )
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if pre_tokenizers not in _SUPPORTED_PRE_TOKENIZERS or any(
            step not in allowed for step in normalizers
        ):
            raise ValueError(
                "the tokenizer's normalizer or split pattern is not supported"
            )
        for token in config["added_tokens"]:
            if any(map(token.get, unsupported_flags)) or re.search(
                r"\s|^[A-Za-z]*$", token["content"]
            ):
                raise ValueError(
                    f"the added token {token['content']!r} is not supported"
                )

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.composes = _NFC in normalizers
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = re.compile(f"({special_pattern})")
        self._special_bytes = re.compile(special_pattern.encode())
        empty_vocab_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer

    def around_specials(self, text: str) -> Iterator[tuple[str, str]]:
        """Split text into (ordinary text, following special token) pairs. The last pair's special token is empty."""
        parts = [*self._special.split(text), ""]
        return zip(parts[::2], parts[1::2])

    def words(self, text: str) -> list[str]:
        """Normalize ordinary text and split it into words, with one symbol per byte."""
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(text)]

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk start offsets in concatenated UTF-8 texts, followed by the final end offset.

        A chunk ends before a run of whitespace, after a single line break or tab, and between an ASCII letter
        and an ASCII non-letter. These boundaries are also valid for every prefix of a text.
        """
        is_space = isin_bytes(string.whitespace.encode(), data)
        is_letter = isin_bytes(string.ascii_letters.encode(), data)
        is_space_lead = isin_bytes(_UNICODE_SPACE_LEAD_BYTES, data)
        is_non_space = ~(
            is_space
            | is_space_lead
            | np.roll(is_space_lead, 1)
            | np.roll(is_space_lead, 2)
        )
        starts_space_run = is_space & np.roll(is_non_space, 1)
        is_boundary = np.append(starts_space_run, False)
        is_boundary[1:-1] |= (
            starts_space_run[:-1] & (data[:-1] != ord(" ")) & is_non_space[1:]
        )
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        for special_match in self._special_bytes.finditer(memoryview(data)):
            is_boundary[special_match.start() + 1 : special_match.end()] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


class CachedChunkMapper:
    """Maps each text to the concatenated values of its chunks, caching chunks and values in two Arrow arrays.

    When the cache is full, the newer half is evicted, because frequent chunks tend to be cached early.
    """

    def __init__(
        self,
        pre_tokenizer: PreTokenizer,
        compute_values: Callable[[list[str]], pa.Array],
    ) -> None:
        self._splitter = pre_tokenizer
        self._work_out = compute_values
        self._chunks = self._values = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(texts)
        bounds = self._splitter.bounds(data, offsets)
        chunks = pc.dictionary_encode(pack_binary(data, bounds))
        values, value_offsets = unpack_binary(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return pack_binary(values, value_offsets[np.searchsorted(bounds, offsets)])

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        while self._chunks.nbytes + self._values.nbytes > _MAX_REMEMBERED_BYTES:
            self._chunks, self._values = (
                cached[: len(cached) // 2] for cached in (self._chunks, self._values)
            )
        input_indices = pc.index_in(self._chunks, distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()

        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._chunks) + np.arange(len(miss_indices))
        uncached = distinct_chunks.take(miss_indices)
        values = self._work_out(
            uncached.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._chunks, self._values = pa.concat_arrays(
            [self._chunks, uncached]
        ), pa.concat_arrays([self._values, values])
        return self._values.take(cache_indices)


def _steps(component: dict | None, name: str) -> list[dict]:
    return [] if component is None else component.get(name, [component])


def _drop_key(step: dict, key: str) -> dict:
    return {name: value for name, value in step.items() if name != key}
