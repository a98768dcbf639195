"""Lookup tables for the BPE encoders, built from a tokenizer file of the ``tokenizers`` library.

They rely on a property of byte-pair encoding: a token sequence is the encoding of its text if and only
if every adjacent pair is *compatible*, meaning that the pair's text encodes to those same two tokens. See
van Antwerpen and Neubeck, "So many tokens, so little time" (2024), and Berglund and van der Merwe,
"Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import ahocorasick

NO_TOKEN = -1
_MAX_CACHED_PAIRS = 1 << 19

# Byte-level vocabularies map these bytes to themselves. The rest map to consecutive code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


class _PairCache(dict):
    """A lazily populated, size-bounded cache, since there are billions of possible token pairs."""

    def __init__(self, predicate: Callable[[int], bool]) -> None:
        super().__init__()
        self._decide = predicate

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        return self.setdefault(pair, self._decide(pair))


class Vocabulary:
    """An Aho-Corasick automaton of the tokens, and the ``compatible`` lookup table, keyed by ``left * size + right``.

    With an end-of-word suffix, many strings have two tokens: an *inner* (mid-word) and a *final* (end-of-word) one.
    """

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain byte-level BPE models are supported")
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.size = max(ids.values()) + 1
        self._rank = [-1] * self.size
        self._halves: list[tuple[int, int] | None] = [None] * self.size
        self._merges: dict[int, int] = {}
        self.compatible = _PairCache(
            lambda pair: self._stay_apart(*divmod(pair, self.size))
        )

        # A token is reachable only if its own text encodes to it; an earlier merge across its two parts prevents that.
        reachable = {symbol + end for symbol in SYMBOL_TO_BYTE for end in ("", suffix)}
        if not reachable <= ids.keys():
            raise ValueError("the vocabulary must have a token for every byte")
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(ids[left], ids[right])
            ):
                reachable.add(left + right)
                self._merges[ids[left] * self.size + ids[right]] = rank
                self._rank[ids[left + right]], self._halves[ids[left + right]] = rank, (
                    ids[left],
                    ids[right],
                )

        final_ids = {
            token.removesuffix(suffix): ids[token]
            for token in reachable
            if token.endswith(suffix)
        }
        inner_ids = (
            {token: ids[token] for token in reachable if not token.endswith(suffix)}
            if suffix
            else final_ids
        )
        self.length = [0] * self.size
        self.next_shorter = [NO_TOKEN] * self.size
        self._automaton = ahocorasick.Automaton()
        for text in inner_ids.keys() | final_ids.keys():
            token_ids = inner_ids.get(text, NO_TOKEN), final_ids.get(text, NO_TOKEN)
            self._automaton.add_word(text, (len(text), *token_ids))
            prefix_id = next(
                (
                    inner_ids[text[:end]]
                    for end in range(len(text) - 1, 0, -1)
                    if text[:end] in inner_ids
                ),
                NO_TOKEN,
            )
            for token_id in set(token_ids) - {NO_TOKEN}:
                self.length[token_id], self.next_shorter[token_id] = (
                    len(text),
                    prefix_id,
                )
        self._automaton.make_automaton()

    def matches(self, word: str) -> Iterator[tuple[int, tuple[int, int, int]]]:
        """Find all tokens in a word as ``(last index, (length, inner id, final id))``, by index and longest first."""
        return self._automaton.iter(word)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check compatibility by undoing both tokens' merges, latest first, to detect an earlier cross-boundary merge."""
        rank, rank_limit = self._rank, math.inf
        while self._merges.get(left * self.size + right, rank_limit) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = self._halves[left][1]
            elif rank[right] >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie with the right token's.
                rank_limit = rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False
