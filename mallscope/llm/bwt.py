"""Compute the longest common prefix (LCP) array of a block of short strings from its Burrows-Wheeler transform.

The breadth-first expansion follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013), but stops early at a length threshold.
"""

from __future__ import annotations

import numpy as np

from mallscope.llm.arrays import run_start_mask, concat_ranges, stable_argsort
from mallscope.llm.slabs import Slab

END = 0


def encode_with_sentinels(strings: Slab) -> np.ndarray:
    """Encode each byte as its value plus one and append ``END`` to each string."""
    return np.insert(strings.data.astype(np.uint16) + 1, strings.offsets[1:], END)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Sentinels are treated as distinct and ordered by position."""
    num_symbols = len(symbols)
    key_bits = 64 - num_symbols.bit_length()
    if key_bits < 2 * num_symbols.bit_length():
        raise ValueError("a block must have fewer than 2**21 symbols")
    sentinel_positions = np.flatnonzero(symbols == END)
    ranks = symbols.astype(np.uint64) + np.uint64(len(sentinel_positions))
    ranks[sentinel_positions] = np.arange(len(sentinel_positions))
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length() or 1
        keys = ranks.copy()
        for part in range(1, key_bits // rank_bits):
            keys <<= rank_bits
            keys[: max(num_symbols - part * prefix_length, 0)] |= ranks[
                part * prefix_length :
            ]
        prefix_length *= key_bits // rank_bits
        order = stable_argsort(keys)
        is_group_start = run_start_mask(keys[order])
        if is_group_start.all():
            return order
        ranks[order] = np.cumsum(is_group_start) - 1


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length between each suffix array row and the previous row, capped at ``max_lcp``.

    Rows that share a prefix form an interval. Extending the intervals for all prefixes of one length
    backwards by a symbol gives the intervals for the next length, and the first interval to end at a row determines
    the next row's LCP. Values are therefore found in increasing order, and the search stops at ``max_lcp``.
    """
    num_rows = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    first_column = bwt[symbol_order]
    is_group_start = run_start_mask(first_column) | (first_column == END)
    is_group_end = np.roll(is_group_start, -1)

    # For each row, compute its LF mapping and the previous and next rows with the same BWT symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, num_rows), np.int32)
    lf_mapping[symbol_order] = np.arange(num_rows)
    prev_occurrence[symbol_order] = np.where(
        is_group_start, -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        is_group_end, num_rows, np.roll(symbol_order, -1)
    )
    prev_occurrence[bwt == END], next_occurrence[bwt == END] = num_rows, -1

    lcp = np.full(num_rows + 1, max_lcp, np.int32)
    starts = np.flatnonzero(is_group_start)
    ends = np.flatnonzero(is_group_end) + 1
    lcp[0] = lcp[ends] = 0
    for prefix_length in range(1, max_lcp):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        # The extended intervals are disjoint, so starts and ends stay aligned when sorted independently.
        new_starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, sizes)]]
        )
        new_ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, sizes)]])
            + 1
        )
        is_unvisited = lcp[new_ends] == max_lcp
        starts = new_starts[is_unvisited]
        ends = new_ends[is_unvisited]
        lcp[ends] = prefix_length
        if not len(starts):
            break
    return lcp[:num_rows]
