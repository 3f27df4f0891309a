"""Remove byte ranges from texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from mallscope.llm.slabs import Slab, to_list_array, with_slab_columns

SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_spans(
    df: DataFrame,
    content: Column,
    ranges: Column,
    expand_ranges: Callable[[Slab, pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Add ``kept`` (the bytes outside the half-open ``ranges``) and ``spans`` (the merged ranges that were removed).

    Ranges may be overlapping, adjacent or unsorted, and null means no ranges. The optional ``expand_ranges``
    callback can add to a slab's ranges before they are removed.
    """

    def process_slab(slab: Slab, slab_ranges: pa.Array) -> dict[str, pa.Array]:
        return _remove_slab_spans(
            slab, expand_ranges(slab, slab_ranges) if expand_ranges else slab_ranges
        )

    return with_slab_columns(
        df,
        process_slab,
        f"kept binary, spans {SPANS_TYPE}",
        content,
        ranges,
        size=2**20,
    )


def _remove_slab_spans(slab: Slab, ranges: pa.ListArray) -> dict[str, pa.Array]:
    rows = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0))
    starts, ends = (
        np.sort(bound.to_numpy() + slab.offsets[rows])
        for bound in ranges.flatten().flatten()
    )
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts, ends, rows = (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        rows[is_span_start],
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(slab.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(rows, np.arange(len(ranges) + 1))
    removed_before = np.append(0, np.cumsum(ends - starts))[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - slab.offsets[rows], ends - slab.offsets[rows]], ["start", "end"]
    )
    return {
        "kept": Slab(slab.data[keep_mask], slab.offsets - removed_before).to_arrow(),
        "spans": to_list_array(spans, np.diff(span_offsets)),
    }
