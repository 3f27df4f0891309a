"""Resample a corpus to target proportions using iterative proportional fitting (raking).

Token counts are aggregated per cell, i.e. per combination of source, language and topic. Each cell has a weight.
Raking rescales the weights one dimension at a time until the expected token counts match the target marginals in
all dimensions. Each document is then sampled at its cell's calibrated rate.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.llm.frames import AliasedInput, settle
from mallscope.operators.joins import LookupTable
from mallscope.sources.scratch import Snapshot

log = logging.getLogger(__name__)

# Maximum number of cells to rake in memory. Larger inputs use the same algorithm in Spark.
CELLS_IN_MEMORY = 200_000
# Without this limit, the weights of cells that miss their target even at the rate cap would grow unbounded.
MAX_WEIGHT = 1e12
# Log a warning when a value's expected token count is below this fraction of its target.
TARGET_MET_RATIO = 0.99


class NestedTarget(NamedTuple):
    """A target that splits the budget of each ``column`` value in proportion to token counts raised to ``power``.

    Use it for nested columns, such as topics within languages, where independent targets could not both be met.
    """

    column: str
    power: float


# Relative weights by value, or an exponent on token counts: 1 preserves the distribution and 0 makes it uniform.
Target = Mapping[str | None, float] | float | NestedTarget
# The cells with their updated ``weight``, and whether all rates converged within the tolerance.
RakingResult = tuple[DataFrame, bool]


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    budget: float,
    max_repeats: float = 1.0,
    seed: int = 0,
    sweeps: int = 100,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Sample about ``budget`` times the corpus's ``n_tokens``, matching the target proportions in each named column.

    Adds ``rate``, the expected number of copies of a row, and ``n_copies``, the number sampled. Rates are capped at
    ``max_repeats``, so a value too rare to meet its target is included in full and the sample may be under budget.
    If targets conflict, the last one takes precedence. Values are compared as strings, null is a distinct value, and
    values missing from a mapping are not sampled. Null or negative token counts are treated as 0, and cells without
    tokens are not sampled. The random draw depends only on the seed, id and text, so duplicates get the same result.
    Non-convergence and missed targets are logged as warnings; use ``build_mixture_report`` for details.
    """
    weights = [
        weight
        for target in targets.values()
        if isinstance(target, Mapping)
        for weight in target.values()
    ]
    if (
        not targets
        or min(budget, max_repeats, sweeps) <= 0
        or min(weights, default=0) < 0
    ):
        raise ValueError(
            "targets must be given and not negative, and budget, max_repeats and sweeps positive"
        )
    source = AliasedInput(docs)
    df, levels = _with_levels(source, targets)
    cells = settle(
        df.groupBy(*levels)
        .agg(F.sum("own_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    rake = _rake_in_memory if cells.count() <= CELLS_IN_MEMORY else _rake_in_spark
    initial_df = _with_target_tokens(cells, targets, budget).withColumn(
        "weight", F.lit(1.0)
    )
    fitted_df, converged = rake(initial_df, levels, max_repeats, sweeps, tolerance)
    if not converged:
        log.warning("the mixture has not settled after %s sweeps", sweeps)
    # Capped cells do not respond to rescaling, so the last target needs extra iterations to take precedence.
    fitted_df, _ = rake(fitted_df, levels[-1:], max_repeats, sweeps, tolerance)
    fitted_df = fitted_df.withColumn(
        "rate", F.least("weight", F.lit(float(max_repeats)))
    )
    marginals_df = _compute_marginals(
        fitted_df.withColumn("expected", F.col("tokens") * F.col("rate")),
        targets,
        "expected",
    )
    shortfalls = marginals_df.filter(
        F.col("expected") < TARGET_MET_RATIO * F.col("wanted")
    ).groupBy("column")
    for name, count, min_ratio in shortfalls.agg(
        F.count("*"), F.min(F.try_divide("expected", "wanted"))
    ).collect():
        log.warning(
            "%s values of %s fall short of their targets; one gets %.1f%%",
            count,
            name,
            100 * min_ratio,
        )
    rates_df = fitted_df.select(*levels, F.round("rate", 9).alias("rate"))

    rate = F.coalesce("rate", F.lit(0.0))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), source["doc_id"], source.text), 11)
        / 2.0**53
    )
    df = LookupTable(rates_df, levels).join(df, "left")
    return source.finish(
        df, rate=rate, n_copies=F.ceil(rate - uniform_draw).cast("int")
    )


def explode_sampled_copies(mixture_df: DataFrame) -> DataFrame:
    """Repeat each row of a ``mix_to_targets`` result ``n_copies`` times."""
    source = AliasedInput(mixture_df)
    return source.finish(
        source.rows.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), source["n_copies"]))
        )
    )


def build_mixture_report(
    mixture_df: DataFrame, targets: Mapping[str, Target], budget: float
) -> DataFrame:
    """Report the input ``tokens`` and the ``wanted``, ``expected`` and ``drawn`` counts per ``column`` and ``value``."""
    source = AliasedInput(mixture_df)
    df, levels = _with_levels(source, targets)
    multipliers = {
        "tokens": F.lit(1),
        "expected": source["rate"],
        "drawn": source["n_copies"],
    }
    cells = df.groupBy(*levels).agg(
        *(
            F.sum(F.col("own_tokens") * multiplier).alias(name)
            for name, multiplier in multipliers.items()
        )
    )
    return _compute_marginals(
        _with_target_tokens(settle(cells.filter("tokens > 0")), targets, budget),
        targets,
        *multipliers,
    )


def _with_levels(
    source: AliasedInput, targets: Mapping[str, Target]
) -> tuple[DataFrame, list[str]]:
    levels = {
        level: _null_safe_join_key(source[name])
        for name, level in _level_column_names(targets).items()
    }
    tokens = F.greatest(source["n_tokens"], F.lit(0)).cast("double")
    return source.rows.withColumns({**levels, "own_tokens": tokens}), list(levels)


def _level_column_names(targets: Mapping[str, Target]) -> dict[str, str]:
    return {name: f"level_{index}" for index, name in enumerate(targets)}


def _compute_marginals(
    cells: DataFrame, targets: Mapping[str, Target], *sum_columns: str
) -> DataFrame:
    marginal_dfs = []
    for name, level in _level_column_names(targets).items():
        value = F.when(F.col(level) != "null", F.substr(level, F.lit(2))).alias("value")
        agg_exprs = [
            F.max(f"wanted_{level}").alias("wanted"),
            *(F.sum(column).alias(column) for column in sum_columns),
        ]
        marginal_dfs.append(
            cells.groupBy(F.lit(name).alias("column"), value).agg(*agg_exprs)
        )
    return reduce(DataFrame.unionByName, marginal_dfs)


def _with_target_tokens(
    cells: DataFrame, targets: Mapping[str, Target], budget: float
) -> DataFrame:
    """Join each dimension's target token counts onto the cells."""
    levels = _level_column_names(targets)
    budget_tokens = budget * (cells.agg(F.sum("tokens")).first()[0] or 0)
    nested_targets = {
        name: target
        for name, target in targets.items()
        if isinstance(target, NestedTarget)
    }
    plain_targets = {
        name: target for name, target in targets.items() if name not in nested_targets
    }
    if (
        not {target.column for target in nested_targets.values()}
        <= plain_targets.keys()
    ):
        raise ValueError(
            "a target within another column needs a plain target for that column"
        )
    allocations = {
        name: _allocate_token_budget(cells, levels[name], target, budget_tokens)
        for name, target in plain_targets.items()
    }
    for name, (column, power) in nested_targets.items():
        level, parent_level = levels[name], levels[column]
        shares_df = cells.groupBy(parent_level, level).agg(
            F.pow(F.sum("tokens"), float(power)).alias("share")
        )
        totals_df = shares_df.groupBy(parent_level).agg(F.sum("share").alias("whole"))
        shares_df = shares_df.join(totals_df, parent_level).join(
            allocations[column], parent_level
        )
        allocations[name] = shares_df.groupBy(level).agg(
            F.expr(f"sum(wanted_{parent_level} * share / whole) AS wanted_{level}")
        )
    return reduce(
        lambda df, name: df.join(allocations[name], levels[name]), targets, cells
    )


def _null_safe_join_key(value: Column) -> Column:
    """Build a non-null join key that distinguishes null from every string value."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("null"))


def _allocate_token_budget(
    cells: DataFrame, level: str, target: Target, budget_tokens: float
) -> DataFrame:
    """Allocate the token budget across the values of one dimension."""
    if isinstance(target, Mapping):
        map_args = [
            column
            for value, weight in target.items()
            for column in (_null_safe_join_key(F.lit(value)), F.lit(float(weight)))
        ]
        share = F.coalesce(
            F.try_element_at(
                F.create_map(*map_args).cast("map<string, double>"), level
            ),
            F.lit(0.0),
        )
    else:
        share = F.pow("tokens", float(target))
    shares_df = (
        cells.groupBy(level)
        .agg(F.sum("tokens").alias("tokens"))
        .select(level, share.alias("share"))
    )
    total_share = shares_df.agg(F.sum("share")).first()[0] or 1.0
    return shares_df.select(
        level, (F.col("share") * (budget_tokens / total_share)).alias(f"wanted_{level}")
    )


def _rake_in_memory(
    cells: DataFrame, levels: list[str], cap: float, sweeps: int, tolerance: float
) -> RakingResult:
    table = cells.toArrow().sort_by([(level, "ascending") for level in levels])
    codes = {
        level: table[level].combine_chunks().dictionary_encode().indices.to_numpy()
        for level in levels
    }
    tokens = table["tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    for _ in range(sweeps):
        prev_rates = np.minimum(weights, cap)
        for level in levels:
            expected = np.bincount(codes[level], tokens * np.minimum(weights, cap))[
                codes[level]
            ]
            factors = np.divide(
                table[f"wanted_{level}"],
                expected,
                out=np.zeros(len(table)),
                where=expected > 0,
            )
            weights = np.minimum(weights * factors, MAX_WEIGHT)
        if (
            converged := np.abs(np.minimum(weights, cap) - prev_rates).max(initial=0)
            <= tolerance
        ):
            break
    fitted_table = table.drop_columns("weight").append_column(
        "weight", pa.array(weights)
    )
    return cells.sparkSession.createDataFrame(fitted_table), converged


def _rake_in_spark(
    cells: DataFrame, levels: list[str], cap: float, sweeps: int, tolerance: float
) -> RakingResult:
    rate = F.least("weight", F.lit(float(cap)))
    snapshot = Snapshot(cells)
    for _ in range(sweeps):
        df = snapshot.rows.withColumn("before", rate)
        for level in levels:
            expected_df = df.groupBy(level).agg(
                F.sum(F.col("tokens") * rate).alias("expected")
            )
            factor = F.coalesce(F.try_divide(f"wanted_{level}", "expected"), F.lit(0.0))
            weight = F.least(F.col("weight") * factor, F.lit(MAX_WEIGHT))
            prev_snapshot = snapshot
            snapshot = Snapshot(
                df.join(expected_df, level)
                .withColumn("weight", weight)
                .drop("expected")
            )
            prev_snapshot.folder.discard()
            df = snapshot.rows
        if converged := df.filter(F.abs(rate - F.col("before")) > tolerance).isEmpty():
            break
    return snapshot.rows, converged
