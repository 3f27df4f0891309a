"""Spark session setup for the CLI, and a helper for running independent jobs concurrently."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these options do not affect results. Resource sizing is left to spark-submit.
SPARK_TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterations and consecutive weeks repeat the same query plans; these options let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Tuning for jobs that group and join by user; these options do not affect results either.
PER_USER_TUNING_CONF = {
    # The two-level aggregate hash map only helps with low-cardinality grouping keys.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Avoid another shuffle when data already partitioned or bucketed by user is joined on user and period.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
MAX_CONCURRENT_ACTIONS = 8

_options_lock = threading.Lock()
_option_ref_counts: Counter = Counter()
_previous_option_values: dict[tuple[int, str], str | None] = {}


def build_session(
    app_name: str = "mallscope",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a Spark session, or return the existing one."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_TUNING_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_option(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set an option. Threads using the same value may overlap; the last to exit restores the original."""
    option_id = id(spark), key
    with _options_lock:
        if not _option_ref_counts[option_id]:
            _previous_option_values[option_id] = spark.conf.get(key, None)
        spark.conf.set(key, value)
        _option_ref_counts[option_id] += 1
    try:
        yield
    finally:
        with _options_lock:
            _option_ref_counts[option_id] -= 1
            if not _option_ref_counts[option_id]:
                spark.conf.unset(key)
                if (
                    previous_value := _previous_option_values.pop(option_id)
                ) is not None:
                    spark.conf.set(key, previous_value)


@contextmanager
def per_user_tuning(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``PER_USER_TUNING_CONF`` to the session."""
    with ExitStack() as stack:
        for key, value in PER_USER_TUNING_CONF.items():
            stack.enter_context(session_option(spark, key, value))
        yield


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent actions concurrently, up to ``at_once`` at a time, to make use of idle executor cores.

    Actions inherit the caller's job group, tags and context. All actions finish before this returns or raises.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
