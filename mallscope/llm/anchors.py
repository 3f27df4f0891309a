"""Find candidate duplicate text segments without shuffling the texts.

Each fixed-length window selects an anchor, a substring about two thirds as long, based only on its own content.
Identical windows therefore select identical anchors, and a window with a unique anchor cannot be a duplicate.
Adjacent windows usually select the same anchor and are grouped into a segment. Anchors are selected with the
mod-minimizer scheme of Groot Koerkamp and Pibiri (2024).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mallscope.llm.arrays import (
    run_start_mask,
    group_minimum,
    mix64,
    sliding_minimum,
    stable_argsort,
)
from mallscope.llm.frames import get_shuffle_partitions
from mallscope.llm.periodic import is_in_run_interior
from mallscope.llm.slabs import Slab, map_slabs, iter_slabs

# There is about one segment per dozen bytes, so segments are packed into one row per slab and bucket for the shuffle.
SEGMENT_DTYPE = np.dtype(
    [("anchor", "<u4"), ("size", "<u2"), ("start", "<u4"), ("text_key", "<i8")]
)
SLAB_BYTES = 2**22
SEGMENTS_PER_BUCKET = 2**19
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def find_shared_segments(
    texts_df: DataFrame, length: int, total_bytes: int
) -> DataFrame:
    """Return ``text_key, start, size, anchor`` for each segment that shares its anchor with another segment.

    ``texts_df`` holds the text bytes and their ``text_key``; identical texts count as one. Anchors are compared by
    hash, so the result includes a few false positives and duplicate rows. The only segments missed are those in the
    interior of a long periodic run (see ``periodic``).
    """
    buckets = max(
        get_shuffle_partitions(texts_df),
        total_bytes // (_count_anchor_positions(length) * SEGMENTS_PER_BUCKET),
    )
    bucketed_df = map_slabs(
        texts_df,
        partial(_bucket_segments, length=length, buckets=buckets),
        "bucket long, packed binary",
        SLAB_BYTES,
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        _filter_shared_anchors, "text_key long, start int, size int, anchor int"
    )


def compute_anchor_segments(
    slab: Slab, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start offset, byte size and anchor hash. Every window belongs to exactly one segment."""
    num_positions = _count_anchor_positions(length)
    num_bytes = len(slab.data)
    padded = np.append(slab.data, np.zeros(length, np.uint8))
    offset_mask = np.uint32(2 ** (2 * num_positions).bit_length() - 1)
    priorities = (
        np.ndarray(num_bytes + 2 * num_positions - 1, "<u4", padded, strides=(1,))
        * _HASH_MULTIPLIER
        & ~offset_mask
    )
    anchor_offsets = (
        sliding_minimum(priorities, 2 * num_positions, add_distance=True) & offset_mask
    )
    anchor_offsets = np.minimum(
        anchor_offsets, anchor_offsets - np.uint32(num_positions)
    )

    window_start_limits = np.maximum(slab.offsets[1:] - length + 1, slab.offsets[:-1])
    is_boundary = np.ones(num_bytes + 1, bool)
    is_boundary[1:num_bytes] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
    is_boundary[slab.offsets] = is_boundary[window_start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    has_full_window = (
        boundaries[:-1] < window_start_limits[slab.rows_at(boundaries[:-1])]
    )
    starts = boundaries[:-1][has_full_window]
    sizes = np.diff(boundaries)[has_full_window] + length - 1

    anchor_size = length - num_positions + 1
    anchor_starts = starts + anchor_offsets[starts]
    uint64_view = np.ndarray(num_bytes, "<u8", padded, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, anchor_size - 8, 8), anchor_size - 8]:
        hashes = mix64(hashes ^ uint64_view[anchor_starts + offset])
    return starts, sizes, hashes


def _count_anchor_positions(length: int) -> int:
    """Return the number of possible anchor start positions in a window."""
    return max(1, 3 * length // 8)


def _bucket_segments(
    large: Slab, text_keys: pa.Array, length: int, buckets: int
) -> dict:
    """Hash-partition segments into buckets by anchor.

    To avoid skew from frequent anchors, an anchor that repeats within the slab is sent to its hash bucket only once.
    All of its segments also go to a bucket salted per slab, where they match each other.
    """
    parts = [
        _records(slab, keys, length)
        for slab, keys in iter_slabs(large.to_arrow(), text_keys)
    ]
    records, hashes = (np.concatenate(column) for column in zip(*parts))
    order = stable_argsort(records["anchor"])
    is_group_start = run_start_mask(hashes[order])
    first_indices = order[is_group_start]
    repeated_indices = order[~(is_group_start & np.roll(is_group_start, -1))]
    slab_salt = text_keys.to_numpy().view(np.uint64).sum()
    bucket_ids = (
        np.concatenate(
            [hashes[first_indices], mix64(hashes[repeated_indices] + slab_salt)]
        )
        >> 32
    ).view(np.int64) % buckets
    order = stable_argsort(bucket_ids)
    packed = records.take(np.concatenate([first_indices, repeated_indices])[order])
    bucket_ids = bucket_ids[order]
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(starts, len(bucket_ids)) * SEGMENT_DTYPE.itemsize
    return {
        "bucket": bucket_ids[starts],
        "packed": Slab(packed.view(np.uint8), offsets).to_arrow(),
    }


def _records(
    slab: Slab, text_keys: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, sizes, hashes = compute_anchor_segments(slab, length)
    keep_mask = ~is_in_run_interior(slab, length, starts, starts + sizes)
    starts = starts[keep_mask]
    sizes = sizes[keep_mask]
    hashes = hashes[keep_mask]
    row_indices = slab.rows_at(starts)
    records = np.empty(len(starts), SEGMENT_DTYPE)
    records["anchor"], records["size"] = hashes.astype(np.uint32), sizes
    records["start"], records["text_key"] = (
        starts - slab.offsets[row_indices],
        text_keys.to_numpy()[row_indices],
    )
    return records, hashes


def _filter_shared_anchors(bucket: pa.Table) -> pa.Table:
    records = Slab.of(bucket["packed"].combine_chunks()).data.view(SEGMENT_DTYPE)
    records = records.take(stable_argsort(records["anchor"]))
    segment_ids = records["text_key"] + records["start"]
    is_group_start = run_start_mask(records["anchor"])
    has_unique_anchor = group_minimum(
        segment_ids == group_minimum(segment_ids, is_group_start), is_group_start
    )
    shared = np.flatnonzero(~has_unique_anchor)
    shared = records.take(shared[np.unique(segment_ids[shared], return_index=True)[1]])
    int32_columns = {
        name: shared[name].astype(np.int32) for name in ("start", "size", "anchor")
    }
    return pa.table({"text_key": shared["text_key"].copy(), **int32_columns})
