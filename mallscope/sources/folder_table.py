"""Path-based tables stored as a Parquet file or directory, optionally partitioned."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from mallscope.sources.files import Location
from mallscope.sources.manifest import Manifest
from mallscope.sources.scope import (
    ALL_PARTITIONS,
    PartitionFilter,
    matches_partition,
    get_filter_columns,
    apply_partition_filter,
)
from mallscope.sources.tables import Table

# Values such as mall names may be empty, long, or contain characters the locale cannot encode in a path. Data is
# therefore partitioned by these digest columns, and the original value is stored in the data files.
DIGEST_COLUMNS = {
    "part_mall": "mall_digest",
    "delivery": "delivery_digest",
    "inventory": "inventory_digest",
}
# The commit log of a streaming file sink. Readers ignore any file that it does not list.
_STREAM_METADATA_DIR = "_spark_metadata"


@dataclass(frozen=True)
class Partition:
    """A partition's directory (or its name, for catalog tables) and its partition column values."""

    path: str
    values: Mapping[str, str]


class FolderTable:
    """A Parquet table accessed by path. See ``Warehouse`` for method documentation."""

    def __init__(self, spark: SparkSession, table: Table, location: Location):
        self.spark = spark
        self.table = table
        self.location = location
        self._levels = [
            DIGEST_COLUMNS.get(column, column) for column in table.partition_by
        ]

    def __str__(self) -> str:
        return self.location.path

    def exists(self) -> bool:
        return self.location.exists()

    def is_streamed(self) -> bool:
        return (self.location / _STREAM_METADATA_DIR).exists()

    def create(self) -> None:
        if not self.exists():
            self.location.make_folder()

    def partitions(
        self, scope: PartitionFilter = ALL_PARTITIONS, depth: int | None = None
    ) -> list[Partition]:
        if not self._is_divided():
            return []
        digests = {
            level: [*map(name_digest, scope[name])]
            for name, level in DIGEST_COLUMNS.items()
            if name in scope
        }
        matches = [Partition(self.location.path, {})]
        for column in self._levels[:depth]:
            children = (
                child for parent in matches for child in self._children(parent, column)
            )
            matches = [
                child
                for child in children
                if matches_partition({**scope, **digests}, child.values)
            ]
        return matches

    def manifest(self, scope: PartitionFilter) -> Manifest:
        return Manifest.of(self.spark, self._paths(scope))

    def read(self, scope: PartitionFilter) -> DataFrame:
        if not (paths := self._paths(scope)):
            return self.table.empty(self.spark)
        reader = self.spark.read.schema(self.table.ddl)
        if paths != [self.location.path]:
            reader = reader.option("basePath", self.location.path)
        return apply_partition_filter(
            reader.parquet(*paths).selectExpr(*self.table.columns), scope
        )

    def replace(self, df: DataFrame, scope: PartitionFilter) -> None:
        """Overwrite the partitions in scope, truncating those that receive no new rows.

        A stale partition is detected by one of its old files still existing after the overwrite.
        """
        if not self._levels:
            self._writer(df).mode("overwrite").parquet(self.location.path)
            return
        partition_dirs = [
            Location(self.spark, partition.path) for partition in self.partitions(scope)
        ]
        old_files = [partition_dir.any_content() for partition_dir in partition_dirs]
        self.overwrite_partitions(df)
        for partition_dir, old_file in zip(partition_dirs, old_files):
            if old_file and (partition_dir / old_file).exists():
                self.table.empty(self.spark).drop(*self._levels).write.mode(
                    "overwrite"
                ).parquet(partition_dir.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        if not self._is_divided():
            raise ValueError(
                f"{self} is not a batch table divided by {', '.join(self.table.partition_by)}"
            )
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.location.path)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.location.path)

    def _paths(self, scope: PartitionFilter) -> list[str]:
        """Return the paths to scan: matching partitions at the deepest filtered level, or else the table root."""
        levels = [
            level
            for level, column in enumerate(self.table.partition_by, 1)
            if column in get_filter_columns(scope)
        ]
        if levels and self._is_divided():
            return [partition.path for partition in self.partitions(scope, max(levels))]
        return [self.location.path] if self.location.any_content() else []

    def _is_divided(self) -> bool:
        """Return whether the table's data, if any, is in partition directories that can be handled individually."""
        entry = self.location.any_content()
        return (entry is None or "=" in entry) and not self.is_streamed()

    def _children(self, parent: Partition, column: str) -> list[Partition]:
        return [
            Partition(
                f"{parent.path}/{name}",
                {**parent.values, column: unquote(name.removeprefix(f"{column}="))},
            )
            for name in Location(self.spark, parent.path).names()
            if name.startswith(f"{column}=")
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        digests = {
            level: F.md5(name)
            for name, level in DIGEST_COLUMNS.items()
            if level in self._levels
        }
        return (
            self.table.conform(df).withColumns(digests).write.partitionBy(*self._levels)
        )


def name_digest(name: str) -> str:
    """Return the MD5 digest used in place of a name in partition paths."""
    return hashlib.md5(name.encode(), usedforsecurity=False).hexdigest()
