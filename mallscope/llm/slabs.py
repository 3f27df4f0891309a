"""Process Arrow batches in slabs: contiguous byte arrays of several texts, sized to fit in the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLAB_BYTES = 2**17


class Slab(NamedTuple):
    """Texts packed into one byte array, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Slab:
        """Build a slab from an Arrow array of texts, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and their byte offsets. The texts must be valid UTF-8."""
        code_points = np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), "<u4")
        return code_points.astype(np.int64), np.flatnonzero(self.data & 0xC0 != 0x80)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def iter_slabs(
    texts: pa.Array, *other_columns: pa.Array, size: int = SLAB_BYTES
) -> Iterator[tuple]:
    """Split a batch into slabs of about ``size`` bytes and yield each with the matching rows of the other columns."""
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(Slab.of(texts).offsets[:-1] // size)) + 1).tolist(),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield Slab.of(texts[start:end]), *(
            column[start:end] for column in other_columns
        )


def map_slabs(
    df: DataFrame, func: Callable[..., dict], schema: str, size: int = SLAB_BYTES
) -> DataFrame:
    """Apply ``func`` to each slab, producing any number of output rows.

    The first column holds the texts; the remaining columns are passed as additional arguments.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for args in iter_slabs(*batch.columns, size=size):
                yield pa.record_batch(func(*args))

    return df.mapInArrow(process_batches, schema)


def with_slab_columns(
    df: DataFrame,
    func: Callable[..., dict],
    schema: str,
    *input_columns: Column,
    size: int = SLAB_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes for each text in a slab. Only ``input_columns`` leave the JVM."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(func(*args)) for args in iter_slabs(*columns, size=size)
        ]
        return pa.concat_batches(results).to_struct_array()

    return df.select(
        "*", F.inline(F.array(F.arrow_udf(process_batch, schema)(*input_columns)))
    )


def to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.Array:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def build_code_point_table(
    code_points: np.ndarray, char_to_value: Callable[[str], int]
) -> np.ndarray:
    """Build a lookup table indexed by code point, populated only for the given code points."""
    table = np.zeros(code_points.max(initial=0) + 1, np.int64)
    table[code_points] = 1
    present = np.flatnonzero(table)
    table[present] = [char_to_value(chr(code_point)) for code_point in present.tolist()]
    return table
