"""Partition filters (scopes) that select which partitions of a table a job reads or overwrites.

A scope maps each partition column to its allowed values. For composite keys, both the column names and
their values are joined by a slash: ``{"start_date/end_date": ["20200101/20200107"]}``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Between:
    """An inclusive range of ``yyyyMMdd`` dates. An omitted bound leaves that end unbounded."""

    low: str = "00000000"
    high: str = "99999999"

    def __contains__(self, label: str) -> bool:
        return self.low <= label <= self.high

    def labels(self, limit: int) -> list[str] | None:
        """Return the dates in the range, or None if there are more than ``limit`` or a bound is not a valid date."""
        try:
            start = date.fromisoformat(self.low)
            end = date.fromisoformat(self.high)
        except ValueError:
            return None
        offsets = range((end - start).days + 1)
        return (
            [f"{start + timedelta(offset):%Y%m%d}".zfill(8) for offset in offsets]
            if len(offsets) <= limit
            else None
        )


PartitionFilter = Mapping[str, Sequence[str] | Between]
ALL_PARTITIONS: PartitionFilter = MappingProxyType({})


def get_filter_columns(scope: PartitionFilter) -> set[str]:
    """Return the partition columns that a scope filters on."""
    return {column for key in scope for column in key.split("/")}


def matches_partition(scope: PartitionFilter, partition: Mapping[str, str]) -> bool:
    """Return whether a partition matches the scope, ignoring conditions on columns it has no value for."""
    for key, allowed in scope.items():
        values = [partition.get(column) for column in key.split("/")]
        if None not in values and "/".join(values) not in allowed:
            return False
    return True


def apply_partition_filter(df: DataFrame, scope: PartitionFilter) -> DataFrame:
    """Filter a DataFrame to the partitions in scope."""
    for key, allowed in scope.items():
        value = F.concat_ws("/", *key.split("/")) if "/" in key else F.col(key)
        if isinstance(allowed, Between):
            df = df.filter(value.between(allowed.low, allowed.high))
        else:
            df = df.filter(value.isin(list(allowed)))
    return df
