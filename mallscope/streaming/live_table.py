"""Exactly-once upserts from a streaming aggregation into a date-partitioned table, without a watermark.

Records can arrive days late and must all be counted, so state is never evicted. Spark's RocksDB state store keeps
inactive keys on disk at no processing cost. Each micro-batch emits only the changed rows. They are written as plain
Parquet, partitioned by date and batch ID, so a replayed batch overwrites its own files and readers select each key's
rows from its latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mallscope.session import session_option
from mallscope.sources.tables import Table
from mallscope.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_CHANGELOG_CHECKPOINTING_CONF = (
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled"
)
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Arguments: warehouse, target table, the micro-batch's changed rows and the batch ID.
BatchWriter = Callable[[Warehouse, Table, DataFrame, int], None]


def stream_table(
    spark: SparkSession,
    table: Table,
    source_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using a raw table's schema."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def get_checkpoint_dir(warehouse: Warehouse, name: str) -> str:
    """Return a stream's checkpoint directory. The checkpoint is only valid together with its output table."""
    return (warehouse.root / f"_streams/{name}").path


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or an available-now trigger if no interval is given."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{checkpoint_dir}/checkpoint").start()


def upsert(warehouse: Warehouse, table: Table, changed: DataFrame, batch: int) -> None:
    """Write new row versions for the keys changed in a micro-batch. This operation is idempotent."""
    versioned_df = changed.hint("rebalance", *table.partition_by).withColumn(
        "batch", F.lit(batch)
    )
    warehouse.overwrite_partitions(table, versioned_df)


def start_table_sink(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    interval: str | None = None,
    write_batch: BatchWriter = upsert,
) -> StreamingQuery:
    """Start writing a streaming aggregation's updates to a table, resuming from any existing checkpoint."""
    warehouse.create(table)
    writer = stream_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda changed, batch: write_batch(warehouse, table, changed, batch)
    )
    with (
        session_option(
            warehouse.spark,
            f"{_STATE_STORE_CONF_PREFIX}.providerClass",
            _ROCKSDB_PROVIDER,
        ),
        # Disable changelog checkpointing for available-now jobs, which would replay it row by row on every start.
        session_option(
            warehouse.spark,
            _CHANGELOG_CHECKPOINTING_CONF,
            "true" if interval else "false",
        ),
        # Tracking the state row count for progress metrics costs an extra lookup per write.
        session_option(
            warehouse.spark,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows",
            "false",
        ),
    ):
        return start(writer, get_checkpoint_dir(warehouse, table.name), interval)
