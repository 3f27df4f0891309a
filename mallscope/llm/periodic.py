"""Detect long runs of a short repeating pattern, such as separator lines, where nearly every window is a duplicate.

Every window in such a run is a rotation of the first, so only the two ends of the run need to be searched. The
interior is removed if and only if the last byte of the first window is removed, because that byte is covered by
every rotation and by no other window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mallscope.llm.slabs import Slab, to_list_array

MAX_PERIOD = 64
MIN_RUN_WINDOWS = 10


def find_periodic_run_interiors(
    slab: Slab, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start and end offsets of long periodic runs, trimmed by ``length`` bytes at each end."""
    min_run_length = MIN_RUN_WINDOWS * length
    periods = np.arange(1, min(length, MAX_PERIOD) + 1)
    padded = np.append(slab.data, np.zeros(MAX_PERIOD + 8, np.uint8))
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    # Every long run spans two consecutive probes, so only periods that match at both need a full comparison.
    probes = np.arange(0, len(slab.data), min_run_length // 3)[:, None]
    probe_matches = uint64_windows[probes] == uint64_windows[probes + periods]
    long_runs = [np.zeros((0, 2), np.int64)]
    for period in periods[
        (probe_matches[1:] & probe_matches[:-1]).any(axis=0)
    ].tolist():
        is_repeat = np.zeros(len(slab.data) + period + 1, bool)
        is_repeat[period : len(slab.data)] = slab.data[period:] == slab.data[:-period]
        is_repeat[slab.offsets[:, None] + np.arange(period)] = False
        runs = np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2) + [
            1 - period,
            1,
        ]
        long_runs.append(runs[runs[:, 1] - runs[:, 0] >= min_run_length])
    starts, ends = np.unique(np.concatenate(long_runs), axis=0).T
    return starts + length, ends - length


def is_in_run_interior(
    slab: Slab, length: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each byte range lies entirely within the interior of a periodic run."""
    interior_starts, interior_ends = find_periodic_run_interiors(slab, length)
    return (
        ends
        <= np.append(0, interior_ends)[
            interior_starts.searchsorted(starts, side="right")
        ]
    )


def with_middles(slab: Slab, cuts: pa.ListArray, length: int) -> pa.Array:
    """Add a run's interior to its text's removal spans if ``cuts`` covers the last byte of the run's first window."""
    interior_starts, interior_ends = find_periodic_run_interiors(slab, length)
    row_indices = np.repeat(np.arange(len(cuts)), cuts.value_lengths().fill_null(0))
    starts, ends = (
        bounds.to_numpy() + slab.offsets[row_indices]
        for bounds in cuts.flatten().flatten()
    )
    is_covered = np.sort(starts).searchsorted(interior_starts) > np.sort(
        ends
    ).searchsorted(interior_starts)
    starts, ends = np.append(starts, interior_starts[is_covered]), np.append(
        ends, interior_ends[is_covered]
    )
    order = np.argsort(starts)
    row_indices = slab.rows_at(starts[order])
    spans = pa.StructArray.from_arrays(
        [bounds[order] - slab.offsets[row_indices] for bounds in (starts, ends)],
        ["start", "end"],
    )
    return to_list_array(spans, np.bincount(row_indices, minlength=len(cuts)))
