"""Test reports on a few synthetic flights against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from flightmart import schemas
from flightmart.plans.dimensions import AIRLINE_DIMENSION, AIRPORT_DIMENSION
from flightmart.plans.events import build_change_events, build_filing_events
from flightmart.plans.fact import Star, fact_rows
from flightmart.plans.silver import silver_rows
from flightmart.reports import star as reports
from flightmart.reports.operations import compute_schedule_padding
from flightmart.reports.reliability import compute_restatements, find_low_volume_days
from tests.builders import flight, make_df
from tests.comparison import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def star(spark):
    airlines = [
        {"iata_code": "XA", "airline": "Xa"},
        {"iata_code": "XB", "airline": "Xb"},
    ]
    airports = [
        {
            "iata_code": code,
            "country": "C",
            "state": state,
            "latitude": 0.0,
            "longitude": longitude,
        }
        for code, state, longitude in [("AAA", "S", 0.0), ("BBB", "T", 90.0)]
    ]
    return_route = {"origin_airport": "BBB", "destination_airport": "AAA"}
    flights = [
        flight(1, departure_delay=10, arrival_delay=14),
        flight(
            2, departure_delay=20, arrival_delay=40, weather_delay=30, airline_delay=10
        ),
        flight(3, departure_delay=None, arrival_delay=-6, **return_route),
        flight(4, airline="XB"),
        flight(5, airline="unknown"),
        flight(6, arrival_time=None),
    ]
    members = {
        AIRLINE_DIMENSION: AIRLINE_DIMENSION.first_load(
            make_df(spark, airlines, schemas.AIRLINES)
        ),
        AIRPORT_DIMENSION: AIRPORT_DIMENSION.first_load(
            make_df(spark, airports, schemas.AIRPORTS)
        ),
    }
    return Star(fact_rows(silver_rows(make_df(spark, flights)), members), members)


def test_punctuality_ranking(star):
    expected = [
        (2024, 3, "XA", "Xa", 3, 2 / 3, 16.0, 2),
        (2024, 3, "XB", "Xb", 1, 1.0, 0.0, 1),
    ]
    assert_rows(reports.rank_airlines_by_punctuality(star), expected)


def test_delay_cause_breakdown(star):
    zero_delay_rows = [
        ("XA", cause, 0, 0, 0.0)
        for cause in ("air_system", "security", "late_aircraft")
    ]
    zero_delay_rows += [("XB", cause, 0, 0, None) for cause in schemas.DELAY_CAUSES]
    expected = [
        ("XA", "weather", 30, 1, 0.75),
        ("XA", "airline", 10, 1, 0.25),
        *zero_delay_rows,
    ]
    assert_rows(reports.summarize_delay_causes(star.fact), expected)


def test_geography_rollup(star):
    assert_rows(
        reports.roll_up_by_geography(star),
        [
            ("airport", "C", "S", "AAA", 3, 10.0, 2),
            ("state", "C", "S", None, 3, 10.0, 2),
            ("airport", "C", "T", "BBB", 1, None, 1),
            ("state", "C", "T", None, 1, None, 1),
            ("country", "C", None, None, 4, 10.0, 2),
            ("all", None, None, None, 4, 10.0, 2),
        ],
    )


def test_traffic_between_states(star):
    quarter_equator_km = pytest.approx(6371 * math.pi / 2, rel=1e-5)
    assert collect_sorted_rows(reports.summarize_traffic_between_states(star)) == [
        ("C", "S", "C", "T", 3, 18.0, quarter_equator_km),
        ("C", "T", "C", "S", 1, -6.0, quarter_equator_km),
    ]


def test_worst_routes(star):
    worst_routes_df = reports.find_worst_routes(star.fact, per_airline=1, min_flights=1)
    assert_rows(
        worst_routes_df,
        [("XA", 1, "AAA", "BBB", 2, 27.0), ("XB", 1, "AAA", "BBB", 1, 0.0)],
    )


def test_low_volume_days_include_trailing_missing_days_and_second_week(spark):
    daily_counts = {("XA", day): 1 for day in range(1, 19)} | {
        ("XB", day): 10 for day in range(1, 22)
    }
    daily_counts |= {("XB", 9): 2, ("XB", 10): 5}
    airline_days = [
        airline_day for airline_day, count in daily_counts.items() for _ in range(count)
    ]
    flights = [
        flight(n, airline=airline, day=day)
        for n, (airline, day) in enumerate(airline_days)
    ]
    missing_days = [("XA", date(2024, 3, day), 0, 1.0) for day in (19, 20, 21)]
    assert_rows(
        find_low_volume_days(make_df(spark, [*flights, flight(-1, year=2042)])),
        [*missing_days, ("XB", date(2024, 3, 9), 2, 10.0)],
    )


def test_restatements(spark):
    received_later = {"received_at": datetime(2024, 3, 11)}
    flights_df = make_df(
        spark, [*map(flight, [1, 1, 2, 4]), flight(3, arrival_delay=20)]
    )
    corrected_flights = [
        flight(1, arrival_delay=15, **received_later),
        flight(2, month=4, **received_later),
    ]
    corrections = [
        {"correction_id": n, **record} for n, record in enumerate(corrected_flights)
    ]
    withdrawals = [{"withdrawal_id": 1, "flight_id": 4, **received_later}]
    changes_df = build_change_events(
        make_df(spark, corrections, schemas.FLIGHT_CORRECTIONS),
        make_df(spark, withdrawals, schemas.FLIGHT_WITHDRAWALS),
    )
    assert_rows(
        compute_restatements(build_filing_events(flights_df).unionByName(changes_df)),
        [("XA", 2024, 3, 4, 1, 2, 2, 0.75), ("XA", 2024, 4, 0, 0, 1, 0, None)],
    )


def test_schedule_padding(spark):
    flights = [
        *[flight(1, departure_delay=20, arrival_delay=5)] * 2,
        flight(2, departure_delay=30, arrival_delay=35, scheduled_time=80),
        flight(3, cancelled=1),
        flight(4, arrival_delay=None),
    ]
    assert_rows(
        compute_schedule_padding(make_df(spark, flights)),
        [("XA", "AAA", "BBB", 2, 70.0, 5.0, 2, 1)],
    )
