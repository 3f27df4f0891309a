from datetime import date

import pytest
from pyspark.sql import functions as F

from mallscope.functions import clock, geo, numbers, parsing
from mallscope.settings import DEFAULTS
from tests.support import make_df, to_epoch_millis


def evaluate_expression(spark, data_type, inputs, expression):
    df = make_df(spark, f"v {data_type}", [(value,) for value in inputs])
    return dict(df.select("v", expression).collect())


def test_integer_parsing_is_strict(spark):
    expected = {"7": 7, "+07": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", "", " 7", "7\N{LINE SEPARATOR}", "7.0", "1e3", "７", "\\N", None]
    )
    assert (
        evaluate_expression(
            spark, "string", expected, parsing.integer(F.col("v"), "int")
        )
        == expected
    )


def test_decimal_parsing_accepts_only_plain_notation(spark):
    expected = {"126.5": 126.5, "-3": -3.0} | dict.fromkeys(
        ["1e3", "NaN", ".5", "5.", "1.5d", " 1", ""]
    )
    assert (
        evaluate_expression(
            spark, "string", expected, parsing.plain_decimal(F.col("v"))
        )
        == expected
    )


def test_invalid_dates_parse_to_null(spark):
    expected = {"20200229": date(2020, 2, 29)} | dict.fromkeys(
        ["20190229", "00000000", "2020011", "202001011", ""]
    )
    assert (
        evaluate_expression(
            spark, "string", expected, parsing.parse_compact_date(F.col("v"))
        )
        == expected
    )
    expected = {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(
        ["2020-2-9", "2020-02", "2020-02-30", "20200229"]
    )
    assert (
        evaluate_expression(spark, "string", expected, parsing.iso_date(F.col("v")))
        == expected
    )


def test_day_labels_round_trip_through_dates(spark):
    labels = ["20200229", "19991231", "09990101"]
    assert evaluate_expression(
        spark, "string", labels, clock.format_day_label(clock.day_label_to_date("v"))
    ) == dict(zip(labels, labels))


def test_time_of_day_is_local_and_truncates_milliseconds(spark):
    expected = {
        to_epoch_millis("21:59:59.999"): "21:59:59",
        to_epoch_millis("00:00:00"): "00:00:00",
        0: "08:00:00",
        -1: "07:59:59",
    }
    assert (
        evaluate_expression(
            spark,
            "long",
            expected,
            clock.format_time_of_day(clock.second_of_day("v", 8)),
        )
        == expected
    )


def test_computes_week_start_and_day_type(spark):
    week_starts = {
        "20200101": date(2020, 1, 1),
        "20200107": date(2020, 1, 1),
        "20191231": date(2019, 12, 25),
    }
    assert (
        evaluate_expression(
            spark,
            "string",
            week_starts,
            clock.week_start(clock.day_label_to_date("v"), 2),
        )
        == week_starts
    )
    day_types = {
        "20200103": "weekday",
        "20200104": "weekend",
        "20200105": "weekend",
        "20200106": "weekday",
    }
    assert (
        evaluate_expression(
            spark, "string", day_types, clock.day_type(clock.day_label_to_date("v"))
        )
        == day_types
    )


def test_integer_divide_truncates_toward_zero_and_returns_null_for_zero_divisor(spark):
    assert evaluate_expression(
        spark, "long", [2, -2, 0], numbers.integer_divide(F.lit(7), "v")
    ) == {2: 3, -2: -3, 0: None}


def test_clipping_preserves_null(spark):
    expected = {5.0: 2.0, -5.0: -2.0, 1.5: 1.5, None: None}
    assert (
        evaluate_expression(
            spark, "double", expected, numbers.clip_symmetric(F.col("v"), 2.0)
        )
        == expected
    )


def test_growth_rate_is_zero_without_baseline(spark):
    expected = {2.0: 0.5, 0.0: 0.0, None: 0.0, 3.0 + 1e-12: 0.0}
    assert (
        evaluate_expression(
            spark, "double", expected, numbers.growth_rate(F.lit(3.0), "v")
        )
        == expected
    )


def test_stddev_is_null_for_constant_values(spark):
    assert (
        make_df(spark, "v double", [(0.1,)] * 3)
        .agg(numbers.stddev_or_null("v"))
        .first()[0]
        is None
    )


def test_distance_uses_local_metres_per_degree(spark):
    df = make_df(
        spark,
        "a double, b double, c double, d double",
        [(126.5, 45.8, 126.503, 45.804)],
    )
    metres = df.select(geo.distance_metres("a", "b", "c", "d", DEFAULTS)).first()[0]
    assert metres == pytest.approx((232.563**2 + 444.78**2) ** 0.5)


def test_district_lookup_returns_first_match_and_excludes_boundaries(spark):
    expected = {
        126.457: "other",
        126.56: "songbei",
        126.565: "shida",
        126.605: "center",
        126.707: "other",
    }
    assert (
        evaluate_expression(
            spark,
            "double",
            expected,
            geo.lookup_district(F.col("v"), F.lit(45.8), DEFAULTS),
        )
        == expected
    )
