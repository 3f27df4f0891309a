"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mallscope.sources.scratch import Snapshot

# Join key for attaching results to their input rows. The text hash distinguishes rows that share an id.
ROW_KEY = ["seniority", "text_key"]
MAX_LONG = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class AliasedInput:
    """An operator's input, with its columns aliased to avoid name collisions with intermediate columns."""

    def __init__(self, table: DataFrame):
        self._names = table.columns
        self.rows = table.toDF(
            *(f"_input_{index}" for index in range(len(self._names)))
        )

    def __getitem__(self, name: str) -> Column:
        return F.col(
            f"_input_{[input_name.lower() for input_name in self._names].index(name.lower())}"
        )

    def __contains__(self, name: str) -> bool:
        return name.lower() in (input_name.lower() for input_name in self._names)

    @property
    def tie_breaker(self) -> Column:
        """A hash of all columns except ``text``, used to break ties between rows with the same ``ROW_KEY``."""
        other_columns = (
            column
            for column, name in zip(self.rows.columns, self._names)
            if name.lower() != "text"
        )
        return F.xxhash64(F.struct(*other_columns).cast("string"))

    @property
    def text(self) -> Column:
        return F.coalesce(self["text"], F.lit(""))

    def keyed(self) -> DataFrame:
        """Return the rows with the ``ROW_KEY`` columns added. ``seniority`` is ``doc_id``, with nulls sorting last."""
        sort_key = F.coalesce(self["doc_id"].cast("long"), F.lit(MAX_LONG))
        return self.rows.withColumns(
            {"seniority": sort_key, "text_key": F.xxhash64(self.text)}
        )

    def finish(
        self, df: DataFrame, *result_names: str, **computed_columns: Column
    ) -> DataFrame:
        """Select the input columns under their original names. Results replace same-named columns or are appended."""
        results = {name: F.col(name) for name in result_names} | computed_columns
        columns = []
        for index, name in enumerate(self._names):
            if name.lower() in results:
                columns.append(results.pop(name.lower()).alias(name.lower()))
            else:
                columns.append(F.col(f"_input_{index}").alias(name))
        return df.select(
            *columns, *(column.alias(name) for name, column in results.items())
        )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Catalyst may inline a projected expression into downstream filters and into lambdas, where it would be
    re-evaluated for every array element. It never inlines generator output.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def sample_by_hash(df: DataFrame, size: int, seed: int = 0) -> list[Row]:
    """Collect up to ``size`` distinct rows, sampled and ordered by a hash of their values. Scans the input twice.

    A plain top-k would have every task send its local top rows, so the data transferred would grow with the corpus.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 1)
    n_distinct = df.agg(F.approx_count_distinct(row_hash)).first()[0]
    candidates = df.filter(row_hash / 2.0**63 * n_distinct <= 2 * size + 100)
    return candidates.distinct().orderBy(row_hash).limit(size).collect()


def settle(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with ``checkpoint`` and return the result, which is retained until the application ends."""
    return checkpoint(df).rows


def checkpoint(df: DataFrame) -> Snapshot:
    """Write ``df`` to the shared directory and clean up its upstream shuffle files, which retries no longer need."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return Snapshot(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
