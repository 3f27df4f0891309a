"""Substring deduplication using content-defined chunking.

Each text is split at the local minima of a gear rolling hash. Boundaries depend only on the surrounding bytes,
so a passage is chunked the same way wherever it appears, and an insertion affects only adjacent chunks.
Text with a short period has only tied minima, and is split at those into equal-sized chunks of whole periods.
Chunks are deduplicated by digest, keeping the first occurrence.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from mallscope.llm.arrays import run_start_mask, mix64, concat_ranges, sliding_minimum
from mallscope.llm.frames import (
    ROW_KEY,
    AliasedInput,
    with_columns_evaluated_once,
    settle,
)
from mallscope.llm.slabs import Slab, map_slabs
from mallscope.llm.spans import remove_spans

# With 16-bit gear values, a byte is shifted out of the hash after 16 steps.
GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
GEAR_WINDOW = 16
MAX_CHUNK_SIZE_FACTOR = 8


def remove_repeated_chunks(
    docs_df: DataFrame, mean_chunk: int = 40, min_span: int = 64
) -> DataFrame:
    """Remove chunks that occur earlier in the same text or in a document with a smaller ``doc_id``.

    Only spans of at least ``min_span`` bytes are removed, because a single short chunk may repeat by chance. Up to
    one or two chunks may remain at each end of a duplicate passage. Multi-byte characters are never split.

    Returns the deduplicated ``text``, ``spans`` (the removed half-open UTF-8 byte ranges), ``n_bytes`` and
    ``n_removed``. Null text stays null, and rows with a null id are ordered last. Duplicate rows count as one
    document and get the same result; different texts with the same id are ordered by their hash.
    """
    if mean_chunk < 8 or min_span < 1:
        raise ValueError("mean_chunk must be at least 8 and min_span at least 1")
    source = AliasedInput(docs_df)
    keyed_df = source.keyed()
    text_bytes = source.text.cast("binary")
    chunks_df = map_slabs(
        keyed_df.select(text_bytes, *ROW_KEY),
        partial(_hash_chunks, mean_chunk=mean_chunk),
        "high long, low long, seniority long, text_key long, start long, end long",
    )
    # Aggregating to first occurrences avoids a join on the digest and reduces a frequent chunk to one row per task.
    first_chunks_df = chunks_df.groupBy("high", "low").agg(
        F.min(F.struct(*ROW_KEY, "start", "end")).alias("first")
    )
    grouped_by_doc = first_chunks_df.select("first.*").groupBy(*ROW_KEY)
    boundaries_df = grouped_by_doc.agg(
        *(
            F.sort_array(F.collect_list(column)).alias(column + "s")
            for column in ("start", "end")
        )
    )
    gaps = F.zip_with(F.array_prepend("ends", 0), "starts", _span)

    def meets_min_span(span: Column) -> Column:
        return span["end"] - span["start"] >= min_span

    gaps_df = settle(
        boundaries_df.select(
            *ROW_KEY,
            F.filter(gaps, meets_min_span).alias("gaps"),
            F.array_max("ends").alias("last"),
        )
    )
    num_bytes = F.octet_length(source.text).cast("long")
    duplicate_spans = F.array_append(
        F.coalesce("gaps", F.array()), _span(F.coalesce("last", F.lit(0)), num_bytes)
    )
    joined_df = with_columns_evaluated_once(
        keyed_df.join(gaps_df, ROW_KEY, "left"),
        cuts=F.filter(duplicate_spans, meets_min_span),
    )
    return source.finish(
        remove_spans(joined_df, text_bytes, F.col("cuts")),
        "spans",
        text=F.when(source["text"].isNotNull(), F.col("kept").cast("string")),
        n_bytes=num_bytes,
        n_removed=num_bytes - F.length("kept"),
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR_TABLE[byte]`` at every byte, doubling the window width on each pass."""
    hashes = GEAR_TABLE.take(data)
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def find_chunk_boundaries(slab: Slab, mean_chunk: int) -> np.ndarray:
    """Return the start offset of each chunk in a slab, followed by the end offset of the last chunk."""
    radius = mean_chunk // 2
    hashes = compute_gear_hashes(slab.data)
    window_minima = sliding_minimum(np.pad(hashes, radius), radius)
    cut_points = np.flatnonzero(
        (hashes <= window_minima[: len(hashes)])
        & (hashes <= window_minima[radius + 1 :])
    )
    row_indices = slab.rows_at(cut_points)
    # Drop cut points near either end of a text, where they would depend on adjacent texts in the slab.
    cut_points = cut_points[
        (cut_points >= slab.offsets[row_indices] + radius + GEAR_WINDOW)
        & (cut_points + radius < slab.offsets[row_indices + 1])
    ]
    boundaries = np.sort(
        np.concatenate([_downsample_tied_minima(cut_points, radius), slab.offsets])
    )

    max_chunk_size = MAX_CHUNK_SIZE_FACTOR * mean_chunk
    subchunk_counts = -(-np.diff(boundaries) // max_chunk_size)
    subchunk_indices = concat_ranges(np.zeros_like(subchunk_counts), subchunk_counts)
    starts = (
        np.repeat(boundaries[:-1], subchunk_counts) + subchunk_indices * max_chunk_size
    )
    is_interior = starts != slab.offsets[slab.rows_at(starts)]
    for _ in range(3):
        starts -= is_interior & (slab.data[starts] & 0xC0 == 0x80)
    return np.append(starts[run_start_mask(starts)], len(slab.data))


def _downsample_tied_minima(minima: np.ndarray, radius: int) -> np.ndarray:
    """Downsample each run of tied minima at a regular stride so they are over ``radius`` apart, like other minima."""
    gaps = np.diff(minima, prepend=-radius - 1)
    indices = np.arange(len(minima))
    index_in_run = indices - np.maximum.accumulate(np.where(gaps > radius, indices, 0))
    return minima[index_in_run % (radius // gaps + 1) == 0]


def _hash_chunks(
    slab: Slab, seniority: pa.Array, text_key: pa.Array, mean_chunk: int
) -> dict:
    boundaries = find_chunk_boundaries(slab, mean_chunk)
    text_bytes = slab.data.tobytes()
    offsets = boundaries.tolist()
    digests = b"".join(
        [
            xxh3_128_digest(text_bytes[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    row_indices = slab.rows_at(boundaries[:-1])
    return {
        "high": high,
        "low": low,
        "seniority": seniority.take(row_indices),
        "text_key": text_key.take(row_indices),
        "start": boundaries[:-1] - slab.offsets[row_indices],
        "end": boundaries[1:] - slab.offsets[row_indices],
    }


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
