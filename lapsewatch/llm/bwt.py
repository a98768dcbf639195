"""Find long repeated substrings in a block of text using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built by breadth-first backward extension, following Beller, Gog, Ohlebusch
and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013).
"""

from __future__ import annotations

import numpy as np

from lapsewatch.llm.arrays import run_start_mask, lengths_to_run_ids, concat_ranges

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS, _FIRST_DEPTH = 9, 4


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions that start a ``length``-byte substring occurring at least twice.

    ``data`` holds concatenated strings delimited by ``offsets``, and ``copy_counts`` gives the number of
    occurrences each string represents. Matches never cross string boundaries.
    """
    string_ids = lengths_to_run_ids(np.diff(offsets))
    positions = np.arange(len(data)) + string_ids
    symbols = np.full(len(data) + len(offsets), _SEPARATOR, dtype=np.uint16)
    symbols[positions] = data.astype(np.uint16) + _FIRST_BYTE
    symbols[-1] = _END
    in_bounds = np.arange(len(data)) + length <= offsets[1:][string_ids]
    weights = np.zeros(len(symbols), dtype=np.int64)
    weights[positions] = copy_counts[string_ids] * in_bounds

    suffix_array = build_suffix_array(symbols)
    is_group_start = build_lcp_array(symbols[suffix_array - 1], length) < length
    occurrences = np.add.reduceat(weights[suffix_array], np.flatnonzero(is_group_start))
    is_repeated = np.empty(len(symbols), dtype=bool)
    is_repeated[suffix_array] = (occurrences > 1)[np.cumsum(is_group_start) - 1]
    return is_repeated[positions] & in_bounds


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The input must end with a unique 0 sentinel.

    A suffix's rank is the first row of its group. Only groups with tied suffixes are sorted again.
    """
    size = len(symbols)
    padded = np.concatenate([symbols, np.zeros(_FIRST_DEPTH, symbols.dtype)]).astype(
        np.int64
    )
    keys = sum(
        padded[k : k + size] << _SYMBOL_BITS * (_FIRST_DEPTH - 1 - k)
        for k in range(_FIRST_DEPTH)
    )
    rank = np.empty(size, dtype=np.int64)
    rows = starts = np.arange(size)
    prefix_length = _FIRST_DEPTH
    while len(rows):
        keys, starts = _sort_pairs_by_key(keys, starts, size.bit_length())
        is_group_start = run_start_mask(keys)
        group_rank = np.maximum.accumulate(rows * is_group_start)
        rank[starts] = group_rank
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, starts = rows[tied], starts[tied]
        keys = group_rank[tied] * size + rank[starts + prefix_length]
        prefix_length *= 2
    suffix_array = np.empty_like(rank)
    suffix_array[rank] = np.arange(size)
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    The frontier holds the suffix array intervals of equal-length substrings. Prepending a symbol gives
    the interval of a longer substring. If that interval ends at an unvisited boundary, the LCP at that
    boundary equals the length before extension. Entries left at ``max_lcp`` have an LCP of at least that value.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, dtype=np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)

    # Find an interval's distinct symbols by BWT run: each symbol's first and last run give its LF-mapped interval.
    is_run_start = run_start_mask(bwt)
    run_ids = np.cumsum(is_run_start, dtype=np.int32) - 1
    run_first = np.flatnonzero(is_run_start).astype(np.int32)
    run_last = np.append(run_first[1:], np.int32(size)) - 1
    run_order = np.argsort(bwt[run_first], kind="stable")
    repeat_idx = np.flatnonzero(~run_start_mask(bwt[run_first][run_order]))
    prev_run = np.full(len(run_first), -1, np.int32)
    next_run = np.full(len(run_first), len(run_first), np.int32)
    prev_run[run_order[repeat_idx]], next_run[run_order[repeat_idx - 1]] = (
        run_order[repeat_idx - 1],
        run_order[repeat_idx],
    )

    lcp = np.full(size + 1, max_lcp, dtype=np.int32)
    lcp[0] = 0
    low = np.array([0], np.int32)
    high = np.array([size - 1], np.int32)
    for length in range(max_lcp):
        low_run, high_run = run_ids[low], run_ids[high]
        spans_runs = low_run != high_run
        if spans_runs.any():
            low_run = low_run[spans_runs]
            high_run = high_run[spans_runs]
            runs = concat_ranges(low_run, high_run - low_run + 1)
            interval_ids = lengths_to_run_ids(high_run - low_run + 1)
            lows = np.maximum(run_first[runs], low[spans_runs][interval_ids])[
                prev_run[runs] < low_run[interval_ids]
            ]
            highs = np.minimum(run_last[runs], high[spans_runs][interval_ids])[
                next_run[runs] > high_run[interval_ids]
            ]
            low = np.concatenate(
                [lf_mapping[low[~spans_runs]], np.sort(lf_mapping[lows])]
            )
            high = np.concatenate(
                [lf_mapping[high[~spans_runs]], np.sort(lf_mapping[highs])]
            )
        else:
            low, high = lf_mapping[low], lf_mapping[high]
        unvisited = lcp[high + 1] == max_lcp
        low, high = low[unvisited], high[unvisited]
        if not len(low):
            break
        lcp[high + 1] = length
    return lcp[:-1]


def _sort_pairs_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and values by key. Pairs that fit in one int64 are packed first, which is several times faster."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    pairs = np.sort(keys << value_bits | values)
    return pairs >> value_bits, pairs & ((1 << value_bits) - 1)
