"""Test column expressions on hand-picked values. The malformed lines and numbers are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from classmill.functions import accidents
from classmill.functions.arrays import dot_product, elements_are_finite
from classmill.functions.labels import (
    binary_label,
    multiclass_label,
    predict_at_threshold,
)
from classmill.functions.numbers import parse_decimal, parse_integer
from classmill.functions.text import active_flag_names
from classmill.functions.times import calendar_parts, parse_timestamp
from classmill.runtime.frames import create_local_dataframe
from classmill.sources.training_files import line_validation_error


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column function maps each input to its expected output."""

    def assert_outputs(column_fn, cases, data_type="string"):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        input_df = create_local_dataframe(
            spark, [(value,) for value, _ in cases], f"x {data_type}"
        )
        actual = [row[0] for row in input_df.select(column_fn(F.col("x"))).collect()]
        assert actual == [expected for _, expected in cases]

    return assert_outputs


def test_parses_timestamps_without_timezone_conversion(check):
    check(
        parse_timestamp,
        {
            "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
            "2020-12-31 23:59:59.999999999": datetime(2020, 12, 31, 23, 59, 59, 999999),
            "2019-02-29 00:00:00": None,
            "2020-01-01 10:00:00+01:00": None,
            "2020-01-01 10:00:00\n": None,
            "2020-01-01": None,
            None: None,
        },
    )


def test_strict_parsing_raises_on_malformed_timestamps_but_allows_nulls(check):
    def parse_strict(text):
        return parse_timestamp(text, strict=True)

    check(parse_strict, {"2020-01-01 00:00:00": datetime(2020, 1, 1), None: None})
    with pytest.raises(SparkRuntimeException, match="malformed time: 'soon'"):
        check(parse_strict, {"soon": None})


def test_weeks_start_on_monday_and_years_have_365_days(check):
    check(
        lambda text: F.array(*calendar_parts(parse_timestamp(text)).values()),
        {
            "2020-02-29 00:00:00": [2020, 2, 5, 60, 0],
            "2020-03-01 23:00:00": [2020, 3, 6, 60, 23],
            "2021-03-01 07:59:59": [2021, 3, 0, 60, 7],
            "2020-12-31 12:00:00": [2020, 12, 3, 365, 12],
        },
    )


def test_wind_flags(check):
    check(
        lambda text: active_flag_names(
            accidents.wind_flags(accidents.simplify_wind(text))
        ),
        {
            "NNE": ["wind_north"],
            "VAR": ["wind_variable"],
            "CALM": ["wind_calm"],
            "Northwest": ["wind_north", "wind_west"],
            **dict.fromkeys(["N", "SW", "nne", "", None], []),
        },
    )


def test_weather_flags_can_overlap_and_ignore_ascii_case_only(check):
    check(
        lambda text: active_flag_names(accidents.weather_flags(text)),
        {
            "Snow Grains": ["is_raining", "is_snowing"],
            "T-STORM": ["is_heavy_rain"],
            "Squalls": ["is_heavy_snow"],
            "Heavy  Rain": ["is_raining"],
            **dict.fromkeys(["Haze", "\u017fnow", None], []),
        },
    )


def test_night_flag(check):
    check(accidents.night_flag, {"Night": 1, "overNIGHT ": 1, "Day": 0, None: 0})


def test_zipcode_to_int(check):
    check(
        accidents.zipcode_to_int,
        {"43068-3402": 43068, "02134": 2134, "1234": None, " 12345": None, None: None},
    )


def test_severity_bands_and_label_encoding(check):
    check(
        accidents.severity_band,
        {1: "Moderate", 2: "Moderate", 3: "Major", 4: "Severe", 5: "5", None: None},
        "int",
    )
    check(
        lambda token: multiclass_label(token, ["Minor", "Moderate", "Major"]),
        {"Minor": 0, "Moderate": 1, "Major": 2, "Severe": 3, "moderate": 3},
    )


def test_binary_label_requires_exact_match_for_normal(check):
    check(binary_label, {"normal": 0, "Normal": 1, "normal.": 1, "normal ": 1})


def test_score_at_threshold_predicts_positive(check):
    cases = {
        0.7: 1,
        math.nextafter(0.7, 0): 0,
        math.nan: None,
        math.inf: None,
        None: None,
    }
    check(lambda score: predict_at_threshold(score, 0.7), cases, "double")


def test_strict_numeric_parsing(check):
    check(
        parse_integer,
        {
            "-9223372036854775808": -(2**63),
            "9223372036854775808": None,
            "1.0": None,
            " 1": None,
        },
    )
    check(
        parse_decimal,
        {
            "8.0E-7": 8e-7,
            "-.5": -0.5,
            **dict.fromkeys(["NaN", "1e999", "1d", "1 ", ""]),
        },
    )


def test_line_validation_reports_first_error(check):
    check(
        lambda line: line_validation_error(line, 2),
        {
            **dict.fromkeys(["1.5,2,normal", "\ufeff1.5,2,normal", " 1e3 ,+.5, "]),
            **dict.fromkeys(["", "\ufeff"], "blank"),
            **dict.fromkeys(["1,normal", "1,2,normal,", " "], "wrong_width"),
            **dict.fromkeys(
                ["1.5,,normal", "x,2,", "NaN,2,a", "1e999,2,a", "9" * 310 + ",2,a"],
                "bad_number",
            ),
            "1,2,": "no_label",
        },
    )


def test_array_helpers(check):
    cases = [
        ([1.0, -1e308], True),
        ([], True),
        ([1.0, math.nan], False),
        ([-math.inf, 0.0], False),
    ]
    check(elements_are_finite, cases, "array<double>")
    check(
        lambda _: dot_product("x", [2.0, 0.0, -1e-05]),
        [([1.5, math.nan, 1e5], 2.0)],
        "array<double>",
    )
