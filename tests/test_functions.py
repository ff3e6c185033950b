"""Tests for clock, date and distance expressions, using Python's datetime as a reference."""

import math
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from flightmart.functions import clocks, dates
from flightmart.functions.geo import EARTH_RADIUS_KM, great_circle_km
from flightmart.functions.registry import register_functions
from flightmart.sources.literals import create_literal_df
from tests.comparison import assert_rows

CLOCK_TIMES = [None, -(2**31), 2**31 - 1, *range(-1500, 3000)]


def parse_minutes_leniently(hhmm: int | None) -> int | None:
    if hhmm is None or 60 <= hhmm < 100 or hhmm >= 2400:
        return None
    hours, minutes = divmod(hhmm, 100)
    return hhmm if hhmm < 60 else hours * 60 + minutes


def twelve_hour_text(minutes: int | None) -> str | None:
    if minutes is None:
        return None
    return (datetime(2000, 1, 1) + timedelta(minutes=minutes % 1440)).strftime(
        "%I:%M:%S %p"
    )


@pytest.fixture
def all_clocks(spark):
    return create_literal_df(spark, zip(CLOCK_TIMES), "clock int")


def test_clock_text_formats_edge_cases(spark):
    expected = {
        0: "12:00:00 AM",
        5: "12:05:00 AM",
        175: "02:15:00 AM",
        1200: "12:00:00 PM",
        2399: "12:39:00 AM",
        -5: "11:55:00 PM",
        60: None,
        2400: None,
        None: None,
    }
    df = create_literal_df(spark, zip(expected), "clock int")
    assert_rows(df.select("clock", clocks.clock_text("clock")), expected.items())


def test_column_and_sql_functions_parse_clock_times_identically(spark, all_clocks):
    expected = [
        (c, parse_minutes_leniently(c), twelve_hour_text(parse_minutes_leniently(c)))
        for c in CLOCK_TIMES
    ]
    columns = clocks.day_minutes("clock"), clocks.clock_text("clock")
    assert_rows(all_clocks.select("clock", *columns), expected)

    register_functions(spark)
    sql_exprs = "hhmm_to_minutes(clock)", "twelve_hour_text(hhmm_to_minutes(clock))"
    assert_rows(all_clocks.selectExpr("clock", *sql_exprs), expected)


def test_strict_parsing_accepts_only_valid_times(all_clocks):
    parsed_df = all_clocks.select(
        "clock", clocks.strict_day_minutes("clock").alias("minutes")
    )
    valid_times = product(range(24), range(60))
    assert_rows(
        parsed_df.dropna(),
        [(100 * hour + minute, 60 * hour + minute) for hour, minute in valid_times],
    )


def test_weekday_numbering_starts_on_sunday(spark):
    saturday = date(2024, 3, 9)
    expected = {n: f"{saturday + timedelta(days=n):%A}" for n in range(1, 8)}
    expected |= dict.fromkeys([0, 8, -1, -(2**31), None])
    df = create_literal_df(spark, zip(expected), "n int")
    assert_rows(df.select("n", dates.weekday_name("n")), expected.items())


def test_invalid_dates_return_null_without_raising(spark):
    def date_or_none(*parts):
        try:
            return date(*parts)
        except (TypeError, ValueError):
            return None

    years = [None, 0, 1, 1582, 1900, 2000, 2023, 2024, 9999, 10000]
    parts = list(
        product(years, [None, 0, 2, 4, 10, 13], [None, 0, 1, 10, 28, 29, 30, 31, 32])
    )
    df = create_literal_df(spark, parts, "year int, month int, day int")
    assert_rows(
        df.select("*", dates.flight_date()), [(*p, date_or_none(*p)) for p in parts]
    )


def test_scheduled_times_ignore_session_time_zone_dst(spark):
    # In the session time zone, the first time falls in a DST gap and the second is ambiguous.
    times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23),
    ]
    df = create_literal_df(
        spark,
        [(ts.year, ts.month, ts.day, 100 * ts.hour + ts.minute) for ts in times],
        "year int, month int, day int, scheduled_departure int",
    )
    scheduled_at = dates.minute_to_timestamp(dates.scheduled_departure_minute())
    assert_rows(
        df.select(scheduled_at, dates.as_utc_instant(scheduled_at)), zip(times, times)
    )


def test_period_number_uses_exact_floor_division(spark):
    ticks = [-(2**62) - 1, -61, -60, -1, 0, 59, 60, 2**62 + 1]
    df = create_literal_df(spark, zip(ticks), "tick bigint")
    periods = df.select("tick", dates.period_number(F.col("tick"), 60))
    assert_rows(periods, [(tick, tick // 60) for tick in ticks])


def test_great_circle_distance(spark):
    half_circumference = math.pi * EARTH_RADIUS_KM
    cases = {
        "same place": ((10.0, 20.0, 10.0, 20.0), 0.0),
        "antipodes": ((0.0, 0.0, 0.0, 180.0), half_circumference),
        "across the date line": ((0.0, 179.5, 0.0, -179.5), half_circumference / 180),
        "null": ((None, 0.0, 0.0, 0.0), None),
        "not a number": ((0.0, math.nan, 0.0, 0.0), None),
        "infinite": ((0.0, 0.0, math.inf, 0.0), None),
    }
    df = create_literal_df(
        spark,
        [(name, *coordinates) for name, (coordinates, _) in cases.items()],
        "name string, a double, b double, c double, d double",
    )
    distances = df.select("name", great_circle_km(*map(F.col, "abcd")))
    assert_rows(distances, [(name, km) for name, (_, km) in cases.items()])
