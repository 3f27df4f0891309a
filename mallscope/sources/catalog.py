"""Tables registered in the Spark session catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from functools import partial
from itertools import dropwhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mallscope.session import session_option, run_concurrently
from mallscope.sources.files import Location
from mallscope.sources.folder_table import (
    DIGEST_COLUMNS,
    FolderTable,
    Partition,
    name_digest,
)
from mallscope.sources.manifest import Manifest, parse_partition_values
from mallscope.sources.scope import (
    ALL_PARTITIONS,
    Between,
    PartitionFilter,
    matches_partition,
    apply_partition_filter,
)
from mallscope.sources.tables import BY_DAY, BY_MONTH, BY_WEEK, Table

# The catalog does not support empty partition values. This placeholder is read back as null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PERIOD_COLUMNS = {*BY_DAY, *BY_WEEK, *BY_MONTH}
# Maximum number of periods to look up individually. Above this, listing all partitions once is cheaper.
MAX_PARTITION_LOOKUPS = 7


class CatalogTable:
    """A table read and written through the catalog, regardless of partition locations or file format.

    A missing table is created as Parquet, at ``location`` if given, and with ``buckets`` buckets if the table
    definition has a bucket column. See ``Warehouse`` for method documentation.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        name: str,
        location: Location | None = None,
        buckets: int = 0,
    ):
        self.spark = spark
        self.table = table
        self.name = name
        self._location = location
        self._buckets = buckets if table.bucket_by else 0

    def __str__(self) -> str:
        return self.name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        if self.exists():
            if self._location and not self._location.exists():
                raise ValueError(
                    f"{self.name} is a table that these jobs did not create, and is left untouched"
                )
            return
        clauses = [
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({self.table.ddl}) USING parquet"
        ]
        sql_args = [self.name]
        if self.table.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(self.table.partition_by)})")
        if self._buckets:
            clauses.append(
                f"CLUSTERED BY ({self.table.bucket_by}) INTO {self._buckets} BUCKETS"
            )
        if self._location:
            self._location.make_folder()
            clauses.append("LOCATION ?")
            sql_args.append(self._location.uri)
        self.spark.sql(" ".join(clauses), sql_args)

    def partitions(self, scope: PartitionFilter = ALL_PARTITIONS) -> list[Partition]:
        if (
            not self.table.partition_by
            or not self.exists()
            or not self._is_divided_alike()
        ):
            return []
        queries = (
            f"SHOW PARTITIONS IDENTIFIER(?) {clause}"
            for clause in _build_pruning_clauses(self.table, scope)
        )
        names = [
            name
            for query in queries
            for (name,) in self.spark.sql(query, [self.name]).collect()
        ]
        candidates = (Partition(name, parse_partition_values(name)) for name in names)
        return [
            partition
            for partition in candidates
            if matches_partition(scope, partition.values)
        ]

    def manifest(self, scope: PartitionFilter) -> Manifest:
        """Build a manifest from partition locations if the catalog tracks them. Views use their input files."""
        if not self.exists():
            return Manifest()
        self.spark.catalog.refreshTable(self.name)
        details = self._details()
        if (
            details.get("Partition Provider") == "Catalog"
            and self.table.partition_by
            and self._is_divided_alike()
        ):
            partitions = self.partitions(scope)
            uris = run_concurrently(
                self.spark,
                *(partial(self._folder_of, partition) for partition in partitions),
            )
            return Manifest.of_partitions(
                self.spark, ((p.values, uri) for p, uri in zip(partitions, uris) if uri)
            )
        df = self.read(scope)
        if not (files := [unquote(file) for file in df.inputFiles()]):
            return Manifest.of_rows(df, self.table.partition_by)
        file_manifest = Manifest.of(self.spark, files)
        return (
            file_manifest.depending_on(details["View Text"])
            if "View Text" in details
            else file_manifest
        )

    def read(self, scope: PartitionFilter) -> DataFrame:
        return apply_partition_filter(
            self.table.conform(self.spark.table(self.name)), scope
        )

    def replace(self, df: DataFrame, scope: PartitionFilter) -> None:
        if not (existing_partitions := self.partitions(scope)):
            self.overwrite_partitions(df)
            return
        written_partitions = _write_and_collect_partitions(
            self.table, df, self.overwrite_partitions
        )
        nulls = ", ".join(
            ["NULL"]
            * (len(self.spark.table(self.name).columns) - len(self.table.partition_by))
        )
        for partition in existing_partitions:
            if partition.values not in written_partitions:
                target = f"IDENTIFIER(?) {_partition_clause(partition.values)}"
                self.spark.sql(
                    f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false", [self.name]
                )

    def overwrite_partitions(self, df: DataFrame) -> None:
        self.create()
        if not self._is_divided_alike():
            partition_columns = ", ".join(self.table.partition_by) or "nothing"
            raise ValueError(
                f"{self.name} is not a table divided by {partition_columns}, and is not written"
            )
        # Set this on the session: insertInto ignores the writer option, and static mode would truncate the table.
        with session_option(
            df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            self._arranged(df).write.insertInto(self.name, overwrite=True)
        # A streaming micro-batch runs in its own session, so refresh the table in this one.
        self.spark.catalog.refreshTable(self.name)

    def append(self, df: DataFrame) -> None:
        self.create()
        self._arranged(df).write.insertInto(self.name)

    def _details(self, partition_clause: str = "") -> dict[str, str]:
        """Return catalog metadata for the table or one partition.

        Duplicate keys keep their first value, since partition details are listed before the table's storage details.
        """
        rows = self.spark.sql(
            f"DESCRIBE EXTENDED IDENTIFIER(?) {partition_clause}", [self.name]
        ).collect()
        details = dropwhile(lambda row: not row.col_name.startswith("# Detailed"), rows)
        return {row.col_name: row.data_type for row in reversed(list(details))}

    def _folder_of(self, partition: Partition) -> str | None:
        """Return the URI of a partition's directory, or None if the registered location does not exist."""
        location = Location(
            self.spark, self._details(_partition_clause(partition.values))["Location"]
        )
        return location.uri if location.exists() else None

    def _is_divided_alike(self) -> bool:
        col_names = [
            row.col_name.lower()
            for row in self.spark.sql("DESCRIBE IDENTIFIER(?)", [self.name]).collect()
        ]
        partition_columns = (
            col_names[col_names.index("# col_name") + 1 :]
            if "# col_name" in col_names
            else []
        )
        return set(partition_columns) == set(self.table.partition_by)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Reorder columns to match the target table, as inserts are positional. Extra target columns are null."""
        target_columns = [
            column.lower() for column in self.spark.table(self.name).columns
        ]
        if missing := [
            column for column in self.table.columns if column not in target_columns
        ]:
            raise ValueError(
                f"{self.name} has no column {', '.join(missing)}, and is not written"
            )
        df = self.table.conform(df)
        if self._buckets:
            # Repartition by the bucket column so that tasks do not each write a file to every bucket.
            df = df.repartition(self._buckets, self.table.bucket_by)
        return df.select(
            *(
                F.col(column) if column in self.table.types else F.lit(None)
                for column in target_columns
            )
        )


class HashedPathCatalogTable(FolderTable):
    """A catalog table partitioned by values that may not be path-safe, such as mall names.

    Data is written to directories named by a hash of the value. Each written partition is then registered in the
    catalog under the original value, so filters on that value still get partition pruning.
    """

    def __init__(
        self, spark: SparkSession, table: Table, name: str, location: Location
    ):
        super().__init__(spark, table, location)
        self._entry = CatalogTable(spark, table, name, location)

    def create(self) -> None:
        self._entry.create()

    def replace(self, df: DataFrame, scope: PartitionFilter) -> None:
        super().replace(df, scope)
        self.spark.catalog.refreshTable(self._entry.name)

    def overwrite_partitions(self, df: DataFrame) -> None:
        self._write_and_register(df, super().overwrite_partitions)

    def append(self, df: DataFrame) -> None:
        self._write_and_register(df, super().append)

    def _write_and_register(
        self, df: DataFrame, write_fn: Callable[[DataFrame], None]
    ) -> None:
        self.create()
        clauses = []
        for values in _write_and_collect_partitions(self.table, df, write_fn):
            segments = (
                (
                    f"{DIGEST_COLUMNS[column]}={name_digest(value)}"
                    if column in DIGEST_COLUMNS
                    else f"{column}={value}"
                )
                for column, value in values.items()
            )
            clauses.append(
                f"{_partition_clause(values)} LOCATION {_to_sql_literal('/'.join([self.location.uri, *segments]))}"
            )
        if clauses:
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD IF NOT EXISTS {' '.join(clauses)}",
                [self._entry.name],
            )


def _build_pruning_clauses(table: Table, scope: PartitionFilter) -> list[str]:
    """Build one PARTITION clause per period when the scope is small, to avoid listing all of the table's partitions."""
    for key, allowed in scope.items():
        columns, labels = key.split("/"), (
            allowed.labels(MAX_PARTITION_LOOKUPS)
            if isinstance(allowed, Between)
            else allowed
        )
        if (
            {*columns} <= {*table.partition_by} & PERIOD_COLUMNS
            and labels is not None
            and len(labels) <= MAX_PARTITION_LOOKUPS
        ):
            return [
                _partition_clause(dict(zip(columns, label.split("/"))))
                for label in sorted(set(labels))
            ]
    return [""]


def _partition_clause(values: Mapping[str, str]) -> str:
    return f"PARTITION ({', '.join(f'{column} = {_to_sql_literal(value or _HIVE_DEFAULT_PARTITION)}' for column, value in values.items())})"


def _to_sql_literal(text: str) -> str:
    """Quote a string and Unicode-escape its special characters, as partition specs do not accept SQL parameters."""
    escaped = re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text)
    return f"'{escaped}'"


def _write_and_collect_partitions(
    table: Table, df: DataFrame, write_fn: Callable[[DataFrame], None]
) -> list[dict[str, str]]:
    """Write a DataFrame and return the distinct partition values observed during the write."""
    observation = Observation()
    partition = F.struct(
        *(F.col(column).cast("string").alias(column) for column in table.partition_by)
    )
    write_fn(
        df.observe(observation, F.to_json(F.collect_set(partition)).alias("partitions"))
    )
    return json.loads(observation.get.get("partitions") or "[]")
