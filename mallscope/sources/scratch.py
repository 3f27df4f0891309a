"""Intermediate results, written to the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from mallscope.sources.files import Location

_snapshots_to_free: ContextVar[list[Snapshot] | None] = ContextVar(
    "snapshots_to_free", default=None
)


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_get_private_temp_dir().name}"


@cache
def _get_private_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is readable only by the current user and deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="mallscope-", ignore_cleanup_errors=True)


class ScratchFolder(Location):
    """A unique scratch directory for this run, deleted when the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark,
            f"{get_shared_scratch_dir(spark).rstrip('/')}/mallscope-{uuid.uuid4().hex}",
        )
        self.make_folder()
        self._system.deleteOnExit(self._hadoop_path)

    def discard(self) -> None:
        """Delete the directory early to free space. Call only once nothing reads from it anymore."""
        self._system.delete(self._hadoop_path, True)


class Snapshot:
    """A DataFrame materialized as Parquet.

    Unlike caching, this truncates the lineage. Unlike ``checkpoint()``, it preserves column pruning and
    accurate size statistics for downstream plans.
    """

    def __init__(self, rows: DataFrame):
        self.folder = ScratchFolder(rows.sparkSession)
        if (tracked_snapshots := _snapshots_to_free.get()) is not None:
            tracked_snapshots.append(self)
        rows.write.mode("append").parquet(self.folder.path)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self.folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame to avoid recomputing it when it is read more than once."""
    return Snapshot(rows).rows


@contextmanager
def freeing_snapshots() -> Iterator[None]:
    """Delete the snapshots created in the block on exit. Results that depend on them must be written by then."""
    tracked_snapshots: list[Snapshot] = []
    token = _snapshots_to_free.set(tracked_snapshots)
    try:
        yield
    finally:
        _snapshots_to_free.reset(token)
        for snapshot in tracked_snapshots:
            snapshot.folder.discard()
