"""Small numpy building blocks for the work inside tasks."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers, one to one, into evenly spread unsigned 64-bit values."""
    mixed = values.astype(np.uint64) + GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _FIRST
    mixed = (mixed ^ (mixed >> 27)) * _SECOND
    return mixed ^ (mixed >> 31)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= GOLDEN
        combined += hashes[step : step + count]
    return mix64(combined + np.uint64(width))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def group_minimum(values: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each value the least one of its group; ``opens`` marks the first member of each group."""
    return np.minimum.reduceat(values, np.flatnonzero(opens))[np.cumsum(opens) - 1]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of keys that leave room for their index in 64 bits, which makes it several times faster."""
    bits = len(keys).bit_length()
    packed = keys.astype(np.uint64) << bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64(2**bits - 1)).view(np.int64)


def sliding_minimum(
    values: np.ndarray, width: int, add_distance: bool = False
) -> np.ndarray:
    """The least of every ``width`` consecutive values, in a logarithmic number of passes.

    With ``add_distance`` each value is raised by its distance from the start of the window. If the low bits of
    all values are zero, those of the result then say where the first minimum lies.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(
            values[:-step], values[step:] + step if add_distance else values[step:]
        )
        covered += step
    return values
