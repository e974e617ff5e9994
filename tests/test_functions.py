"""Tests for column expressions against known expected values."""

import calendar
import datetime as dt
import math
import string
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, expr

from tabsmith.functions import dates, draws, scores, sql, text
from tabsmith.sources.storage import create_small_dataframe


def evaluate(spark, expression, rows, schema):
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_text_ratios(spark):
    texts = [
        ("ab12",),
        ("a,b!",),
        ("a٣²1",),
        ("a\\b]",),
        ("\U0001f600\n",),
        ("",),
        (None,),
    ]
    digit_ratios = evaluate(spark, text.digit_ratio("t"), texts, "t string")
    punctuation_ratios = evaluate(spark, text.punctuation_ratio("t"), texts, "t string")
    assert digit_ratios == [0.5, 0, 0.5, 0, 0, 0, None]
    assert punctuation_ratios == [0, 0.5, 0, 0.5, 0, 0, None]


def test_ratios_count_exactly_decimal_digits_and_ascii_punctuation(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode) if chr(code).isprintable()
    ]
    digits = "".join(character for character in characters if character.isdecimal())
    others = "".join(set(characters) - set(digits) - set(string.punctuation))
    texts = [(digits,), (string.punctuation,), (others,)]
    assert evaluate(spark, text.digit_ratio("t"), texts, "t string") == [1, 0, 0]
    assert evaluate(spark, text.punctuation_ratio("t"), texts, "t string") == [0, 1, 0]


@pytest.mark.parametrize(
    ("characters", "share"),
    [("a-c", 3 / 8), ("^b", 2 / 8), ("\\d", 0), ("\U0001f600", 1 / 8), ("", 0)],
)
def test_character_set_is_not_treated_as_regex(spark, characters, share):
    ratio = text.punctuation_ratio("t", characters)
    assert evaluate(spark, ratio, [("abc-^12\U0001f600",)], "t string") == [share]


def test_days_to_anniversary_over_leap_years(spark):
    origins = [
        dt.date(*day)
        for day in ((2000, 2, 29), (1999, 2, 28), (1900, 1, 1), (2040, 3, 1))
    ]
    days = [dt.date(2023, 1, 1) + dt.timedelta(offset) for offset in range(800)]

    def compute_expected_days(day, origin):
        for year in (day.year, day.year + 1):
            last_day = calendar.monthrange(year, origin.month)[1]
            if (
                anniversary := dt.date(year, origin.month, min(origin.day, last_day))
            ) >= day:
                return (anniversary - day).days

    pairs = [(day, origin) for day in days for origin in origins]
    actual = evaluate(
        spark, dates.days_to_anniversary("d", "o"), pairs, "d date, o date"
    )
    assert actual == [compute_expected_days(*pair) for pair in pairs]


def test_anniversary_week_flags(spark):
    birthday = dt.date(1990, 6, 15)
    pairs = [
        (dt.date(2021, 6, 15) - dt.timedelta(d), birthday)
        for d in (0, 6, 7, 20, 21, -1)
    ]
    pairs += [(birthday, None), (None, None), (None, birthday)]
    flags = evaluate(
        spark, dates.anniversary_week_flags("d", "o", 2), pairs, "d date, o date"
    )
    assert flags == [[1, 0, 0], [1, 0, 0], [0, 1, 0], [0, 0, 1], *[[0, 0, 0]] * 4, None]


def test_threshold_is_inclusive_in_double_precision(spark):
    rows = [(0.7,), (math.nextafter(0.7, 0),), (None,), (math.nan,)]
    assert evaluate(spark, scores.apply_threshold("s", 0.7), rows, "s double") == [
        1,
        0,
        None,
        None,
    ]


@pytest.mark.parametrize("delimiter", ["|", ".", "::", "\\"])
def test_delimiter_is_not_treated_as_regex(spark, delimiter):
    lines = [(f"12{delimiter}3.0",), ("12x3",)]
    parsed_fields = array(*scores.parse_label_and_prediction("line", delimiter))
    assert evaluate(spark, parsed_fields, lines, "line string") == [
        [12, 3],
        [None, None],
    ]


def test_random_draws_are_uniform_and_independent(spark):
    samples_df = spark.range(100_000).select(
        draws.uniform(1, "split", "id").alias("a"),
        draws.uniform(1, "fold", "id").alias("b"),
        draws.uniform(2, "split", "id").alias("c"),
        "id",
    )
    pdf = samples_df.toPandas()
    assert pdf.a.between(0, 1, inclusive="left").all()
    assert pdf.a.quantile([0.1, 0.5, 0.9]).to_list() == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.01
    )
    assert pdf.corr().a[1:].abs().max() < 0.015


@settings(max_examples=10, deadline=None)
@given(st.lists(st.none() | st.floats(allow_nan=False), max_size=30))
def test_double_array_literal_round_trip(spark, values):
    assert evaluate(spark, expr(sql.double_array_literal(values)), [(0,)], "x int") == [
        values
    ]
