"""Assign rows to contiguous shards of nearly equal size using global prefix sums.

Rows are range-partitioned and sorted, and each partition computes a running total of its row sizes. The
per-partition totals then give every row its global byte offset, and the corpus is split into equal byte ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.llm.frames import AliasedInput, settle


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text (0 if null) plus one byte for the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order: Sequence[str] = ("doc_id", "text"),
    size_column: str | None = None,
) -> DataFrame:
    """Assign each row to a shard, adding ``size``, ``byte_offset``, ``shard`` and ``slot``.

    ``byte_offset`` is the total size of all preceding rows, and ``slot`` is the zero-based row number in the shard.
    In (shard, slot) order, rows are sorted by the first ``order`` column, nulls last. Ties are broken by a hash of
    the ``order`` columns, then by input partition.

    A row belongs to the shard that contains its midpoint, so a shard deviates from its target size by less than the
    largest row, and may be empty if a row exceeds that target. Duplicate rows and texts get no special handling.
    Sizes come from ``stored_size``, or from ``size_column`` if given, where nulls and values below 1 count as 1.
    """
    if num_shards < 1 or not order:
        raise ValueError("at least one shard and one order column are needed")
    source = AliasedInput(docs)
    size = (
        F.greatest(source[size_column], F.lit(1)).cast("long")
        if size_column
        else stored_size(source["text"])
    )
    # End the sort key with the input partition ID so that even identical rows can span several range partitions.
    tiebreaker = F.xxhash64(*(source[name] for name in order))
    df = source.rows.withColumns(
        {"size": size, "tie": tiebreaker, "origin": F.spark_partition_id()}
    )
    sort_key = [source[order[0]].asc_nulls_last(), F.col("tie"), F.col("origin")]
    df = df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    running_totals_udf = F.arrow_udf(
        _compute_running_totals, "bytes long, rows long"
    ).asNondeterministic()
    df = settle(
        df.withColumns(
            {"part": F.spark_partition_id(), "within": running_totals_udf("size")}
        )
    )

    # The broadcasts hold one row per partition and one per shard, so they are bounded by config, not data volume.
    byte_offset = F.col("bytes_before") + F.col("within.bytes")
    row_number = F.col("rows_before") + F.col("within.rows")
    partition_offsets, total_bytes = _compute_partition_offsets(df)
    df = df.join(F.broadcast(partition_offsets), "part").withColumns(
        {"byte_offset": byte_offset, "number": row_number}
    )
    shard_expr = f"(2 * cast(byte_offset AS decimal(20)) + size) * {int(num_shards)} div {2 * max(total_bytes, 1)}"
    df = df.withColumn("shard", F.expr(shard_expr).cast("int"))
    shard_starts = df.groupBy("shard").agg(F.min("number").alias("first_number"))
    df = df.join(F.broadcast(shard_starts), "shard")
    return source.finish(
        df, "size", "byte_offset", "shard", slot=F.col("number") - F.col("first_number")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet to a new folder, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_partition_offsets(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each partition's starting byte and row offsets, and the total size in bytes."""
    totals = df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    totals = totals.toArrow().sort_by("part")
    sizes = totals["bytes"].to_numpy()
    counts = totals["rows"].to_numpy()
    offsets = {
        "part": totals["part"],
        "bytes_before": sizes.cumsum() - sizes,
        "rows_before": counts.cumsum() - counts,
    }
    return df.sparkSession.createDataFrame(pa.table(offsets)), int(sizes.sum())


def _compute_running_totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the number of bytes and rows that precede each row in its partition."""
    seen_bytes = seen_rows = 0
    for batch in batches:
        sizes = batch.to_numpy()
        offsets = [
            seen_bytes + sizes.cumsum() - sizes,
            seen_rows + np.arange(len(sizes)),
        ]
        yield pa.StructArray.from_arrays(offsets, ["bytes", "rows"])
        seen_bytes = seen_bytes + int(sizes.sum())
        seen_rows = seen_rows + len(sizes)
