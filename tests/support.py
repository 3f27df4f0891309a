"""Helpers for building small inputs, and for comparing results regardless of row order and floating-point noise."""

from __future__ import annotations

import math
import os
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mallscope.sources.tables import Table

Rows = list[dict[str, Any]]

# Synthetic phone numbers.
ANN, BOB, CAT, DAN = (f"1200000000{digit}" for digit in "1234")


def make_df(
    spark: SparkSession, schema: Table | str, rows: list[dict | tuple], **defaults: Any
) -> DataFrame:
    """Build a DataFrame from tuples or dicts, filling omitted columns with the given defaults or null."""
    spark_schema = StructType.fromDDL(
        schema.ddl if isinstance(schema, Table) else schema
    )
    records = [
        defaults
        | (row if isinstance(row, dict) else dict(zip(spark_schema.names, row)))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_epoch_millis(local_time: str, day: str = "20200101") -> int:
    """Convert a local time in the sample city (UTC+8) to epoch milliseconds."""
    return round(datetime.fromisoformat(f"{day}T{local_time}+08:00").timestamp() * 1000)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every data file under a directory, for detecting rewrites."""
    return {file: file.stat().st_mtime_ns for file in Path(directory).rglob("part-*")}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for file in Path(directory).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> Rows:
    result = connection.execute(sql)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_spark_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def assert_same_rows(actual: Rows | DataFrame, expected: Rows | DataFrame) -> None:
    """Assert that columns and rows match, including duplicates. Ignore row order and compare doubles to eight digits."""
    actual, expected = (
        collect_spark_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(left) == list(
            right
        ), f"columns {list(left)} instead of {list(right)}"
        assert all(
            map(_values_equal, left.values(), right.values())
        ), f"{left} instead of {right}"


def _sort_key(row: dict[str, Any]) -> tuple[list[str], list[str]]:
    non_float_fields = [
        f"{name}={value!r}"
        for name, value in row.items()
        if value is not None and not isinstance(value, float)
    ]
    return non_float_fields, [
        f"{name}={value:.6f}" for name, value in row.items() if isinstance(value, float)
    ]


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return type(left) is type(right) and left == right
