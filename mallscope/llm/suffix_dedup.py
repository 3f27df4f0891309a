"""Exact substring deduplication: remove every long byte string that also occurs in an earlier document.

No corpus-wide suffix array is built. Identical windows have identical anchors (see ``anchors``), so candidate
segments are shuffled by anchor, and each task indexes its partition in small blocks. Within a block, interval
expansion on the Burrows-Wheeler transform (see ``bwt``) groups the suffixes that share a prefix of the minimum
length, and each group identifies the earliest document containing that window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.llm.anchors import find_shared_segments
from mallscope.llm.arrays import run_start_mask, group_minimum, concat_ranges
from mallscope.llm.bwt import (
    compute_bounded_lcp,
    build_suffix_array,
    encode_with_sentinels,
)
from mallscope.llm.frames import MAX_LONG, ROW_KEY, AliasedInput, checkpoint, settle
from mallscope.llm.periodic import with_middles
from mallscope.llm.slabs import Slab, map_slabs
from mallscope.llm.spans import remove_spans
from mallscope.operators.joins import LookupTable, join_summary

BLOCK_BYTES = 2**18
# An anchor whose segments exceed this many bytes is salted across several groups.
GROUP_BYTES = 2**17
# Gathering bytes needs an index array many times their size, so substrings are gathered in batches.
SUBSTRING_BATCH_SIZE = 2**14


def remove_repeated_substrings(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a lower ID.

    Texts are compared as UTF-8 bytes. Matches may overlap, never cross document boundaries, and are always evaluated
    against the original input. Repeats within a single document are kept.

    Adds ``kept`` (the remaining bytes, which may end mid-character), ``spans`` (the merged half-open ranges that
    were removed), ``n_bytes`` and ``n_removed``. Rows with a null ID sort last. Rows that share an ID are not
    deduplicated against each other, so duplicate rows get the same result.
    """
    if not 16 <= min_length <= 4096:
        raise ValueError("min_length must be between 16 and 4096")
    source = AliasedInput(docs)
    df = source.keyed()
    content = source.text.cast("binary").alias("content")
    size = F.octet_length(source.text).cast("long")

    # Search only the earliest of each set of identical texts; later copies are removed in full.
    fingerprints = settle(
        df.filter(size >= min_length).select(
            *ROW_KEY, F.sha1(content).alias("digest"), size.alias("end")
        )
    )
    originals = settle(
        fingerprints.groupBy("text_key", "digest").agg(
            F.min("seniority").alias("earliest")
        )
    )
    duplicates = fingerprints.join(originals, ["text_key", "digest"]).filter(
        F.col("seniority") > F.col("earliest")
    )

    total_bytes = fingerprints.agg(F.sum("end")).first()[0] or 0
    segments = checkpoint(
        find_shared_segments(df.select(content, "text_key"), min_length, total_bytes)
    )
    candidates = (
        _assign_segment_groups(segments.rows)
        .groupBy("text_key")
        .agg(F.collect_set("stretch").alias("stretches"))
    )
    candidates = checkpoint(
        candidates.join(
            originals.select("text_key", F.col("earliest").alias("seniority")),
            "text_key",
        )
    )
    segments.folder.discard()
    fragments = map_slabs(
        df.join(candidates.rows, ROW_KEY).select(content, *ROW_KEY, "stretches"),
        _extract_fragments,
        "fragment binary, seniority long, text_key long, start int, group long",
    )
    duplicate_ranges = _find_duplicate_ranges(fragments, min_length)
    candidates.folder.discard()

    spans = duplicate_ranges.unionByName(
        duplicates.select(*ROW_KEY, F.lit(0).cast("long").alias("start"), "end")
    )
    spans_by_doc = spans.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("cuts")
    )
    expand_ranges = partial(with_middles, length=min_length)
    result = remove_spans(
        df.join(spans_by_doc, ROW_KEY, "left"), content, F.col("cuts"), expand_ranges
    )
    return source.finish(
        result, "kept", "spans", n_bytes=size, n_removed=size - F.length("kept")
    )


def _assign_segment_groups(stretches: DataFrame) -> DataFrame:
    """Assign each segment to a group by anchor, salting skewed anchors. Salted groups have odd IDs."""
    salt_counts = stretches.groupBy("anchor").agg(
        F.ceil(F.sum("size") / GROUP_BYTES).alias("parts")
    )
    df = LookupTable(salt_counts.filter(F.col("parts") > 1), ["anchor"]).join(
        stretches, "left"
    )
    salt = F.pmod(F.xxhash64("text_key", "start"), F.col("parts"))
    group = F.hash("anchor", salt).cast("long") * 2 + salt.isNotNull().cast("long")
    return df.select(
        "text_key", F.struct("start", "size", group.alias("group")).alias("stretch")
    )


def _find_duplicate_ranges(fragments: DataFrame, length: int) -> DataFrame:
    """Return the byte ranges of all windows that also occur in an earlier document."""
    block_results = settle(
        fragments.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_search_blocks, length=length, block_bytes=BLOCK_BYTES),
            "seniority long, text_key long, start long, end long, contested binary",
        )
    )
    # A window that is the earliest in one salted group must still be compared across the anchor's other groups.
    unresolved = block_results.filter(F.col("contested").isNotNull())
    earliest_by_window = unresolved.groupBy("contested").agg(
        F.min("seniority").alias("earliest")
    )
    duplicates = join_summary(unresolved, earliest_by_window, "contested").filter(
        F.col("seniority") > F.col("earliest")
    )
    columns = [*ROW_KEY, "start", "end"]
    return (
        block_results.filter(F.col("contested").isNull())
        .select(columns)
        .unionByName(duplicates.select(columns))
    )


def _extract_fragments(
    slab: Slab, seniority: pa.Array, text_key: pa.Array, stretches: pa.ListArray
) -> dict:
    rows = np.repeat(np.arange(len(stretches)), stretches.value_lengths())
    start, size, group = stretches.flatten().flatten()
    return {
        "fragment": _gather_substrings(
            slab.data, slab.offsets[rows] + start.to_numpy(), size.to_numpy()
        ),
        "seniority": seniority.take(rows),
        "text_key": text_key.take(rows),
        "start": start,
        "group": group,
    }


def _gather_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    batch_slices = (
        slice(offset, offset + SUBSTRING_BATCH_SIZE)
        for offset in range(0, len(starts) + 1, SUBSTRING_BATCH_SIZE)
    )
    gathered = np.concatenate(
        [
            data.take(concat_ranges(starts[batch], sizes[batch]))
            for batch in batch_slices
        ]
    )
    return Slab(gathered, np.append(0, np.cumsum(sizes))).to_arrow()


def _search_blocks(
    batches: Iterator[pa.RecordBatch], length: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Search a partition for duplicate windows in blocks of whole groups. The input must be sorted by group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(run_start_mask(batch["group"].to_numpy()))
        block_starts = group_starts[
            run_start_mask(
                Slab.of(batch["fragment"]).offsets[group_starts] // block_bytes
            )
        ].tolist()
        for start, end in zip(block_starts, block_starts[1:]):
            yield _search_block(batch[start:end], length)
        pending = [batch[last_start:] for last_start in block_starts[-1:]]
    for block in pending:
        yield _search_block(block, length)


def _search_block(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return runs of windows found in an earlier document in the block, plus unresolved windows of salted anchors."""
    encoded = block["fragment"].dictionary_encode()
    distinct = Slab.of(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    seniority = block["seniority"].to_numpy()
    owner_ids = np.full(len(encoded.dictionary), MAX_LONG)
    np.minimum.at(owner_ids, codes, seniority)
    sizes = np.diff(distinct.offsets)
    groups = np.empty_like(owner_ids)
    groups[codes] = block["group"].to_numpy()

    # A fragment whose group contains only copies of itself does not need to be indexed.
    needs_index = ~(run_start_mask(groups) & np.roll(run_start_mask(groups), -1))
    earliest = np.repeat(owner_ids, sizes)
    if needs_index.any():
        indexed = Slab.of(encoded.dictionary.filter(needs_index))
        earliest[np.repeat(needs_index, sizes)] = find_earliest_owners(
            indexed, owner_ids[needs_index], length
        )

    window_counts = sizes[codes] - length + 1
    rows = np.repeat(np.arange(len(codes)), window_counts)
    window_offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
    positions = distinct.offsets[codes][rows] + window_offsets
    is_duplicate = earliest[positions] < seniority[rows]
    is_run_start = run_start_mask(is_duplicate) | (window_offsets == 0)
    unresolved = np.flatnonzero(
        ~is_duplicate & (block["group"].to_numpy() % 2 == 1)[rows]
    )
    first_windows = np.append(np.flatnonzero(is_duplicate & is_run_start), unresolved)
    last_windows = np.append(
        np.flatnonzero(is_duplicate & np.roll(is_run_start, -1)), unresolved
    )

    source_rows = block.select([*ROW_KEY, "start"]).take(rows[first_windows])
    window_bytes = _gather_substrings(
        distinct.data, positions[unresolved], np.full(len(unresolved), length)
    )
    return pa.record_batch(
        {
            "seniority": source_rows["seniority"],
            "text_key": source_rows["text_key"],
            "start": source_rows["start"].to_numpy() + window_offsets[first_windows],
            "end": source_rows["start"].to_numpy()
            + window_offsets[last_windows]
            + length,
            "contested": pa.concat_arrays(
                [
                    pa.nulls(len(first_windows) - len(unresolved), pa.binary()),
                    window_bytes,
                ]
            ),
        }
    )


def find_earliest_owners(
    strings: Slab, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the minimum owner ID among the strings containing the ``length``-byte window at each byte position."""
    symbols = encode_with_sentinels(strings)
    suffix_array = build_suffix_array(symbols)
    lcp = compute_bounded_lcp(symbols[suffix_array - 1], length)
    earliest = np.repeat(owner_ids, np.diff(strings.offsets) + 1)
    earliest[suffix_array] = group_minimum(earliest[suffix_array], lcp < length)
    return earliest[symbols > 0]
