"""Z-score standardisation within each week or month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions.numbers import stddev_or_null
from mallscope.operators.joins import join_period_summary


def with_z_scores(
    df: DataFrame, period_col: str, metrics: Mapping[str, Column]
) -> DataFrame:
    """Add a z-score column named after each metric, using the period's mean and population standard deviation.

    A score is null if the metric is null or constant within the period. The statistics are aggregated
    and joined back, because a window function would shuffle an entire period into a single task.
    """
    with_metrics = df.withColumns(dict(metrics))
    means = (F.avg(name).alias(f"_mean_{name}") for name in metrics)
    stddevs = (stddev_or_null(name).alias(f"_std_{name}") for name in metrics)
    period_stats = with_metrics.groupBy(period_col).agg(*means, *stddevs)
    z_scores = (
        f"try_divide({name} - _mean_{name}, _std_{name}) AS {name}" for name in metrics
    )
    return join_period_summary(with_metrics, period_stats, [period_col]).selectExpr(
        *df.columns, *z_scores
    )
