"""Tests for column expressions, covering edge cases and parity with Python's parsing and formatting."""

import datetime as dt
import math
from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridtally.functions import base, numbers, periods, text, units
from tests.support import by_hand

few_examples = settings(max_examples=15, deadline=None, derandomize=True, database=None)


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    dtype=pa.string(),
) -> list:
    df = spark.createDataFrame(pa.table({"x": pa.array(list(values), dtype)}))
    return [value for (value,) in df.select(expression(F.col("x"))).collect()]


def assert_evaluates_to(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    cases: dict,
    dtype=pa.string(),
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, dtype))) == cases


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "-5": -5.0,
        ".5": 0.5,
        "5.": 5.0,
        "+1.2E3": 1200.0,
        " 7\t": 7.0,
        "\v7\r\n": 7.0,
        "1" + "0" * 120: 1e120,
    }
    invalid = [
        None,
        "",
        "-",
        "--",
        ".",
        "1-",
        "1.2.3",
        "1,204.5",
        "12d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
    ]
    assert_evaluates_to(
        spark,
        numbers.to_number,
        valid | dict.fromkeys([*invalid, "٣", "7\xa0", "7\x00", "1 2", "e5"]),
    )


@few_examples
@given(
    st.lists(st.text("0123456789.+-eEdx \t\n", max_size=7), min_size=50, max_size=200)
)
def test_to_number_matches_python_parsing(spark, raw_values):
    assert evaluate(spark, numbers.to_number, raw_values) == [
        by_hand.number(value) for value in raw_values
    ]


def test_clean_number_strips_commas_and_defaults_to_zero(spark):
    assert_evaluates_to(
        spark,
        numbers.clean_number,
        {"1,200": 1200.0, "-5": -5.0, "-": 0.0, "": 0.0, None: 0.0, "x": 0.0},
    )


def test_is_close_uses_strict_tolerance_and_finite_nulls_nan_and_inf(spark):
    cases = {1.00009: True, 1.0001: False, 0.9999: False, None: False}
    assert_evaluates_to(
        spark,
        lambda value: numbers.is_close(value, F.lit(1.0), 0.0001),
        cases,
        pa.float64(),
    )
    assert_evaluates_to(
        spark,
        numbers.finite,
        {math.nan: None, -math.inf: None, -2.0: -2.0},
        pa.float64(),
    )


def test_period_parsing_requires_exact_format(spark):
    malformed = [
        "2020-13",
        "2020-00",
        "2020-1",
        "0999-01",
        "2020/01",
        "2020-01\n",
        "2020-01-01",
        "2020",
    ]
    invalid = dict.fromkeys([None, *malformed])
    assert_evaluates_to(
        spark,
        periods.parse_period,
        invalid | {"2020-02": dt.date(2020, 2, 1), "9999-12": dt.date(9999, 12, 1)},
    )
    assert_evaluates_to(
        spark,
        lambda period: periods.parse_period(period, "annual"),
        {"2020": dt.date(2020, 1, 1), "2019p": None},
    )
    assert_evaluates_to(
        spark,
        periods.year_prefix,
        {"2022/03": 2022, "202013": 2020, "21-07": None, "+123": None, "": None},
    )


def test_parse_month_code_accepts_one_or_two_digit_months(spark):
    invalid = dict.fromkeys(["1960M13", "1960M0", "1960M001", "1960m01", "($/bbl)"])
    assert_evaluates_to(
        spark,
        periods.parse_month_code,
        invalid | {"1960M01": dt.date(1960, 1, 1), "1960M7": dt.date(1960, 7, 1)},
    )


def test_year_spine_starts_at_first_january_in_range(spark):
    cases = {
        dt.date(2010, 1, 1): [2010, 2015, 2020],
        dt.date(2010, 2, 1): [2011, 2016],
        dt.date(2020, 2, 1): None,
    }
    assert_evaluates_to(
        spark,
        lambda start: periods.year_spine(start, F.lit(dt.date(2020, 3, 1)), 5),
        cases,
        pa.date32(),
    )


def test_date_functions_handle_leap_years_and_utc(spark):
    assert_evaluates_to(
        spark, periods.hours_in_year, {2023: 8760, 2024: 8784, 1900: 8760}, pa.int32()
    )
    late_evening = dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    assert_evaluates_to(
        spark,
        periods.utc_date,
        {late_evening: dt.date(1969, 12, 31)},
        pa.timestamp("us", "UTC"),
    )


def test_decode_text_falls_back_from_utf8_to_cp1252_to_null(spark):
    cases = {
        "Ñ–".encode(): "Ñ–",
        "Ñ".encode("utf-8-sig"): "Ñ",
        "Ñ–€".encode("cp1252"): "Ñ–€",
        b"\xc3\x91\xff": "Ã‘ÿ",
    }
    assert_evaluates_to(
        spark, text.decode_text, cases | {b"a\x81": None, b"": ""}, pa.binary()
    )


def test_strip_text_trims_only_leading_and_trailing_unicode_whitespace(spark):
    assert_evaluates_to(
        spark,
        text.strip_text,
        {"\xa0\t a  b\u2003\r\n": "a  b", " ": "", "\u200ba": "\u200ba", None: None},
    )


def test_classify_keywords_uses_first_matching_rule(spark):
    rules = {"Coal": ["coal"], "Gas": ["gas"], "Oil": ["petroleum", "oil"]}
    cases = {
        "Coal gas": "Coal",
        "Motor GASoline": "Gas",
        "Heavy fuel oil": "Oil",
        "Peat": "Other",
    }
    assert_evaluates_to(
        spark, lambda name: text.classify_keywords(name, rules, "Other"), cases
    )
    assert_evaluates_to(
        spark,
        text.slugify,
        {" Natural Gas\t": "_natural_gas\t", "KÉROSÈNE": "kérosène"},
    )


def test_format_measure_matches_python_formatting(spark):
    rounding_ties = [thousandths / 1000 for thousandths in range(0, 30_000, 5)] + [
        1234.5,
        1_234_567.875,
        999.995,
    ]
    values = rounding_ties + [
        math.nextafter(value, math.inf) for value in rounding_ties
    ]
    assert evaluate(
        spark,
        lambda value: text.format_measure(value, 2, grouped=True),
        values,
        pa.float64(),
    ) == [f"{value:,.2f}" for value in values]
    assert evaluate(
        spark,
        lambda value: text.format_measure(value, 1, suffix="B"),
        values,
        pa.float64(),
    ) == [f"{value:.1f}B" for value in values]


def test_convert_units_is_exact_in_both_directions(spark):
    assert_evaluates_to(
        spark,
        lambda price: units.convert_units(price, "$/bbl", "$/MMBtu"),
        {61.3: 61.3 / 5.8},
        pa.float64(),
    )
    assert_evaluates_to(
        spark,
        lambda power: units.convert_units(power, "GW", "MW"),
        {1.5: 1500.0},
        pa.float64(),
    )
    with pytest.raises(ValueError, match="no conversion"):
        units.convert_units("x", "MW", "QBTU")


def test_static_lookups_return_null_for_unknown_keys(spark):
    assert_evaluates_to(
        spark,
        lambda code: base.map_values(code, {"NG": "Gas"}),
        {"NG": "Gas", "ng": None, None: None},
    )
    assert_evaluates_to(
        spark,
        lambda fuel: base.ordinal(fuel, ["Coal", "Wind"]),
        {"Wind": 2, "Peat": None, None: None},
    )
