from __future__ import annotations

from datetime import date, datetime

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketmill.functions import numbers, text, times
from marketmill.functions.geo import great_circle_km
from marketmill.workspace import create_local_dataframe

few_examples = settings(max_examples=8, deadline=None, database=None)


def evaluate_column_function(spark, column_fn, data_type, values):
    df = create_local_dataframe(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@few_examples
@given(st.lists(st.text("abZéÃçжЖ '-.3\t\n 🙂"), min_size=40))
def test_title_case_matches_python(spark, cities):
    assert evaluate_column_function(spark, text.title_case, "string", cities) == [
        city.title() for city in cities
    ]


def test_two_places_matches_numpy_rounding(spark):
    values = np.arange(-5000, 5000) / 1000
    assert (
        evaluate_column_function(spark, numbers.two_places, "double", values)
        == values.round(2).tolist()
    )


def test_cents_rounds_half_away_from_zero(spark):
    expected = {
        0.125: 13,
        -0.125: -13,
        19.99: 1999,
        0.004: 0,
        None: None,
        -1.005: -101,
        1e20: 10**22,
    }
    expected |= {(10 * cents + 5) / 1000: cents + 1 for cents in range(20_000)}
    assert evaluate_column_function(spark, numbers.cents, "double", expected) == list(
        expected.values()
    )


def test_snake_case_replaces_spaces_but_not_tabs(spark):
    names = [" Casa  É\tX", None]
    assert evaluate_column_function(spark, text.snake_case, "string", names) == [
        "_casa__é\tx",
        None,
    ]


def test_distinct_words_casefolds_and_deduplicates(spark):
    actual = evaluate_column_function(
        spark, text.distinct_words, "string", ["Straße, STRASSE! Não 3 не"]
    )
    assert actual == [["strasse", "não", "не"]]


@few_examples
@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=20))
def test_parse_time_parses_valid_timestamps(spark, timestamps):
    formatted = [timestamp.strftime("%Y-%m-%d %H:%M:%S") for timestamp in timestamps]
    parsed = evaluate_column_function(
        spark, lambda col: times.parse_time(col).cast("string"), "string", formatted
    )
    assert parsed == formatted


def test_parse_time_returns_null_for_invalid_value_or_format(spark):
    invalid_values = [
        "2022-02-30 10:00:00",
        "2022-01-01 24:00:00",
        "2022-01-01",
        "2022-01-01T10:00:00",
        "2022-01-01 10:00:00\n",
        "2022-01-01 10:00:00.5",
        " 2022-01-01 10:00:00",
        "01/02/2022 10:00:00",
        "soon",
        None,
    ]
    assert evaluate_column_function(
        spark, times.parse_time, "string", invalid_values
    ) == [None] * len(invalid_values)


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    """The session time zone skips from 02:00 to 03:00 on this date."""
    start, end = (
        times.parse_time(lit(f"2021-03-14 {time_of_day}"))
        for time_of_day in ("02:30:00", "04:00:00")
    )
    exprs = times.hours_between(start, end), times.hour_start(start).cast("string")
    assert tuple(spark.range(1).select(*exprs).first()) == (1.5, "2021-03-14 02:00:00")


def test_date_keys_and_periods(spark):
    assert evaluate_column_function(
        spark, times.date_key, "date", [date(2022, 7, 9), None]
    ) == [20220709, None]
    periods = evaluate_column_function(
        spark, times.reporting_periods, "date", [date(2022, 7, 9)]
    )
    assert periods == [["2022-07", "2022-Q3", "2022", "all"]]


def test_great_circle_distances(spark):
    pairs = [
        (12.3, 45.6, 12.3, 45.6),
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 0.0, -90.0, 0.0),
    ]
    df = create_local_dataframe(spark, pairs, "a double, b double, c double, d double")
    distances_km = [row[0] for row in df.select(great_circle_km(*"abcd")).collect()]
    assert distances_km[0] == 0
    np.testing.assert_allclose(distances_km[1:], [6371 * np.pi / 180, 6371 * np.pi])
