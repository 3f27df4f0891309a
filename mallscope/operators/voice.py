"""Monthly call totals per phone number, with outlier detection for diallers, hotlines and couriers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions.numbers import stddev_or_null, log_scale, integer_divide
from mallscope.operators.joins import join_period_summary
from mallscope.operators.standardise import with_z_scores
from mallscope.settings import DEFAULTS, Settings

SUM_COLUMNS = [
    "calling_dur",
    "called_dur",
    "calling_cnt",
    "called_cnt",
    "one_min_calling_cnt",
    "local_call_cnt",
    "toll_call_cnt",
    "roam_call_cnt",
]
COUNT_MEASURES = ["calling_cnt", "called_cnt", "one_min_calling_cnt", "loc_cnt"]
# Mean outgoing call duration divided by outgoing call count. The only measure where low values indicate an outlier.
DIALLER_MEASURE = "calling_univ"
# A high mean duration only counts as an outlier if the call count's z-score also exceeds this threshold.
FREQUENT_CALLER_STDDEVS = 1.0


def aggregate_monthly_calls(
    voice_by_cell: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate calls across all cells per local mobile number and month, without rounding the means."""
    is_local_mobile = (F.col("home_region_code") == settings.region_code) & F.col(
        "serv_no"
    ).between("1", "2")
    return (
        voice_by_cell.filter(is_local_mobile)
        .groupBy(F.col("serv_no").alias("userid"), "part_month")
        .agg(
            F.count("*").alias("loc_cnt"),
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        )
        .withColumns(
            {
                f"{side}_avg": F.try_divide(f"{side}_dur", f"{side}_cnt")
                for side in ("calling", "called")
            }
        )
        .withColumn(DIALLER_MEASURE, F.try_divide("calling_avg", "calling_cnt"))
    )


def flag_outliers(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``part_valid``, false where z-scores suggest non-personal use, and truncate the mean durations."""
    threshold = settings.outlier_deviations
    outlier_conditions = [F.col(f"z_{name}") > threshold for name in COUNT_MEASURES]
    outlier_conditions.append(F.col(f"z_{DIALLER_MEASURE}") < -threshold)
    for side in ("calling", "called"):
        outlier_conditions.append(
            (F.col(f"z_{side}_avg") > threshold)
            & (F.col(f"z_{side}_cnt") > FREQUENT_CALLER_STDDEVS)
        )
    measures = {f"z_{name}": value for name, value in _log_transform_measures().items()}
    flagged = with_z_scores(totals, "part_month", measures).withColumns(
        {
            # greatest() skips nulls, so a condition that evaluates to null is treated as false.
            "part_valid": ~F.greatest(F.lit(False), *outlier_conditions),
            "calling_avg": integer_divide("calling_dur", "calling_cnt"),
            "called_avg": integer_divide("called_dur", "called_cnt"),
        }
    )
    return flagged.drop("calling_dur", "called_dur", *measures)


def compute_sigma_bands(totals: DataFrame, max_stddevs: int = 4) -> DataFrame:
    """Count phone numbers beyond 0 to ``max_stddevs`` standard deviations per measure, for tuning thresholds."""
    group_keys = ["part_month", "measure"]
    log_cols = _log_transform_measures()
    values = (
        totals.withColumns(log_cols)
        .unpivot("part_month", list(log_cols), "measure", "value")
        .filter("value IS NOT NULL")
    )
    statistics = values.groupBy(*group_keys).agg(
        F.avg("value").alias("mean"), stddev_or_null("value").alias("std")
    )
    value = F.col("value")
    mean = F.col("mean")
    margin = F.col("k") * F.col("std")
    is_outlier = F.when(
        F.col("measure") == DIALLER_MEASURE, value < mean - margin
    ).otherwise(value > mean + margin)
    bands = statistics.withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.lit(max_stddevs)))
    )
    return (
        join_period_summary(values, bands, group_keys)
        .groupBy(*group_keys, "k")
        .agg(
            F.count("*").alias("value_cnt"),
            F.first("mean").alias("mean"),
            F.coalesce(F.first("std"), F.lit(0.0)).alias("std"),
            F.count_if(is_outlier).alias("beyond_cnt"),
        )
    )


def _log_transform_measures() -> dict[str, Column]:
    log_cols = {
        name: log_scale(name) for name in ("calling_avg", "called_avg", *COUNT_MEASURES)
    }
    return {**log_cols, DIALLER_MEASURE: F.ln(DIALLER_MEASURE)}
