"""Change detection for tables, based on file metadata rather than file contents."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.sources.scope import ALL_PARTITIONS, PartitionFilter, matches_partition


def digest(*values: object) -> str:
    """Return a truncated SHA-256 hash of the values' ``repr``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:24]


@dataclass(frozen=True)
class Manifest:
    """The partition values and a fingerprint of the files for each data directory."""

    folders: Sequence[tuple[Mapping[str, str], str]] = ()

    @classmethod
    def of(cls, spark: SparkSession, paths: Sequence[str]) -> Manifest:
        """Build a manifest by hashing the path, size and modification time of every data file at or under ``paths``."""
        return cls(
            [
                (parse_partition_values(path), fingerprint)
                for path, fingerprint in _compute_folder_digests(spark, paths)
            ]
        )

    @classmethod
    def of_partitions(
        cls, spark: SparkSession, partitions: Iterable[tuple[Mapping[str, str], str]]
    ) -> Manifest:
        """Like ``of``, but takes (partition values, directory URI) pairs, so paths need not be Hive-style.

        If several partitions share a directory, its files count toward each of them.
        """
        partitions_by_uri, entries = defaultdict(list), []
        for values, uri in partitions:
            partitions_by_uri[uri].append(values)
        for path, fingerprint in _compute_folder_digests(
            spark, sorted(partitions_by_uri)
        ):
            path_prefixes = accumulate(path.split("/"), "{}/{}".format)
            matches = [
                values
                for uri in path_prefixes
                for values in partitions_by_uri.get(uri, [])
            ]
            entries += [(values, fingerprint) for values in matches or [{}]]
        return cls(entries)

    @classmethod
    def of_rows(cls, df: DataFrame, partition_by: Sequence[str]) -> Manifest:
        """Build a manifest by hashing row contents, for views or tables in external systems with no input files."""
        row_hash = F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(20,0)")
        stats_df = df.groupBy(
            *(F.col(name).cast("string") for name in partition_by)
        ).agg(F.count("*"), F.sum(row_hash))
        return cls(
            [
                (dict(zip(partition_by, row)), digest(*row))
                for row in sorted(stats_df.collect(), key=repr)
            ]
        )

    def depending_on(self, definition: str) -> Manifest:
        """Return a copy that also tracks a view definition, since changing it can affect rows in every scope."""
        return Manifest([*self.folders, ({}, digest(definition))])

    def version(self, scope: PartitionFilter = ALL_PARTITIONS) -> str:
        """Return a version hash of the files in scope. Files outside any partition count toward every scope."""
        return digest(
            [
                fingerprint
                for values, fingerprint in self.folders
                if matches_partition(scope, values)
            ]
        )

    def versions(self, column: str, periods: Sequence[str]) -> dict[str, str]:
        """Return the ``version`` for each of the given days or months."""
        return {period: self.version({column: [period]}) for period in periods}


def lookup_version(period_column: str, versions: Mapping[str, str]) -> Column:
    """Look up each row's version by its value in ``period_column``."""
    key_value_arrays = (
        F.lit(list(items)).cast("array<string>")
        for items in (versions, versions.values())
    )
    return F.map_from_arrays(*key_value_arrays)[F.col(period_column)]


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse the trailing ``column=value`` segments of a path."""
    segments = re.search(r"(/[^/=]+=[^/]*)*$", f"/{path}")[0].split("/")[1:]
    return {
        column.lower(): unquote(value)
        for column, _, value in (segment.partition("=") for segment in segments)
    }


def _compute_folder_digests(
    spark: SparkSession, paths: Sequence[str]
) -> list[tuple[str, str]]:
    """Return a digest per directory. File hashes are summed on executors, so only one row each is collected."""
    if not paths:
        return []
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escaped_paths)
    )
    # Spark sizes tasks as if it were reading file contents, which would create far too many for a metadata scan.
    files_df = files_df.coalesce(spark.sparkContext.defaultParallelism)
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    stats_df = files_df.groupBy(F.regexp_replace("path", "/[^/]*$", "")).agg(
        F.count("*"), F.sum(file_hash)
    )
    return [
        (directory, digest(*stats)) for directory, *stats in sorted(stats_df.collect())
    ]
