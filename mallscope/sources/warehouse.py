"""Partition-level reads and writes for path-based and catalog tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallscope.sources.catalog import CatalogTable, HashedPathCatalogTable
from mallscope.sources.files import Location
from mallscope.sources.folder_table import DIGEST_COLUMNS, FolderTable, Partition
from mallscope.sources.manifest import Manifest
from mallscope.sources.scope import ALL_PARTITIONS, PartitionFilter
from mallscope.sources.tables import Table

NUM_BUCKETS = 64


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been loaded or computed yet."""


class Warehouse:
    """Stores each table at ``<root>/<name>.parquet``, as a single file or an optionally partitioned directory.

    ``sources`` maps external tables to a path or, if the value contains no slash, to a table name in the
    session catalog. These tables are read and written in place.
    """

    def __init__(
        self, spark: SparkSession, root: str, sources: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._paths = {
            table: source for table, source in (sources or {}).items() if "/" in source
        }
        self._names = {
            table: source
            for table, source in (sources or {}).items()
            if "/" not in source
        }

    def location(self, table: Table) -> Location:
        """Return the table's storage location, whether or not it exists yet."""
        if table.name in self._names:
            raise ValueError(
                f"{table.name} is {self._names[table.name]} of the catalog and has no folder here"
            )
        return Location(
            self.spark,
            self._paths.get(table.name, f"{self.root.path}/{table.name}.parquet"),
        )

    def address(self, table: Table) -> str:
        """Return the table's catalog name, falling back to its full path."""
        return self._names.get(table.name) or self.location(table).uri

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._stored(table).exists()

    def manifest(
        self, table: Table, scope: PartitionFilter = ALL_PARTITIONS
    ) -> Manifest:
        """Return the file manifest for ``scope``, ignoring filters on non-partition columns."""
        partition_filter = {
            key: allowed
            for key, allowed in scope.items()
            if {*key.split("/")} <= {*table.partition_by}
        }
        return self._stored(table).manifest(partition_filter)

    def is_streamed(self, table: Table) -> bool:
        """Return whether the table is managed by a streaming file sink."""
        return FolderTable(self.spark, table, self.location(table)).is_streamed()

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._stored(table).create()

    def partitions(
        self, table: Table, scope: PartitionFilter = ALL_PARTITIONS
    ) -> list[Partition]:
        """List the stored partitions matching ``scope`` without scanning other directories."""
        return self._stored(table).partitions(scope)

    def periods(self, table: Table) -> list[str]:
        """List a raw table's days or months from its partition values, falling back to a data scan.

        Leading and trailing empty partitions are excluded, so a rolled-back day no longer extends the range.
        """
        (column,) = table.partition_by
        if not (
            partition_values := sorted(
                partition.values[column] for partition in self.partitions(table)
            )
        ):
            return sorted(
                period
                for (period,) in self.read(table).select(column).distinct().collect()
            )
        for index in (0, -1):
            while (
                partition_values
                and self.read(table, {column: [partition_values[index]]}).isEmpty()
            ):
                del partition_values[index]
        return partition_values

    def read(self, table: Table, scope: PartitionFilter = ALL_PARTITIONS) -> DataFrame:
        """Read the rows matching ``scope``. Only matching files are listed, regardless of the table's history.

        For tables with an ``upsert_key``, return each key's rows from the latest batch that updated it.
        """
        storage = self._stored(table)
        if not storage.exists():
            raise MissingTableError(f"there is no table {table.name} at {storage}")
        if not table.upsert_key:
            return storage.read(scope)
        version_rank = F.rank().over(
            Window.partitionBy(*table.upsert_key).orderBy(F.desc("batch"))
        )
        return (
            storage.read(scope)
            .withColumn("age", version_rank)
            .filter("age = 1")
            .select(table.columns)
        )

    def replace(
        self, table: Table, df: DataFrame, scope: PartitionFilter = ALL_PARTITIONS
    ) -> None:
        """Replace all data in ``scope`` with ``df``.

        Dynamic partition overwrite only touches partitions that receive rows. Existing partitions in scope
        that receive none are explicitly emptied so they do not retain stale data.
        """
        self._stored(table).replace(df, scope)

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``.

        New files are staged and committed only after every task succeeds, so an interrupted job
        leaves no partially written partitions and is always safe to retry.
        """
        self._stored(table).overwrite_partitions(df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table. Unlike ``replace``, this is not idempotent; see ``appends``."""
        self._stored(table).append(df)

    def _stored(self, table: Table) -> FolderTable | CatalogTable:
        if table.name in self._names:
            return CatalogTable(self.spark, table.as_stored, self._names[table.name])
        return FolderTable(self.spark, table.as_stored, self.location(table))


class CatalogWarehouse(Warehouse):
    """Stores Parquet tables in one namespace of the session catalog so other users can query them by name.

    Tables joined on user ID are bucketed to avoid shuffles. ``buckets`` sets the bucket count, which is also
    the number of tasks that write and join them. Set it to 0 to disable bucketing.
    """

    def __init__(self, spark: SparkSession, namespace: str, buckets: int = NUM_BUCKETS):
        spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])
        super().__init__(spark, spark.catalog.getDatabase(namespace).locationUri)
        self._namespace = namespace
        self._buckets = buckets

    def address(self, table: Table) -> str:
        return f"{self._namespace}.{table.name}"

    def _stored(self, table: Table) -> FolderTable | CatalogTable:
        name_and_location = self.address(table), self.location(table)
        if DIGEST_COLUMNS.keys() & table.partition_by:
            return HashedPathCatalogTable(self.spark, table, *name_and_location)
        return CatalogTable(
            self.spark, table.as_stored, *name_and_location, self._buckets
        )
