"""Tests that sketch-based estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from flightmart.plans.profiling import approx_column_cardinality
from flightmart.reports import estimates
from flightmart.schemas import FLIGHTS
from tests.builders import flight, make_df
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["odd", "larger_sample"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinalities(spark, data_dir):
    sql = " UNION ALL ".join(
        f"SELECT '{name}', count({name}), count(DISTINCT {name}) FROM flights"
        for name in FLIGHTS.names
    )
    exact = collect_sorted_rows(run_sql(data_dir, sql))
    expected = [
        (name, non_null, approx_count(distinct)) for name, non_null, distinct in exact
    ]
    assert collect_sorted_rows(approx_column_cardinality(spark, data_dir)) == expected


def test_distinct_aircraft_at_every_grain(spark, data_dir):
    sql = """
        SELECT CASE grouping(origin_airport, month)
                   WHEN 0 THEN 'month' WHEN 1 THEN 'airport' ELSE 'all' END,
               origin_airport, year, month, count(DISTINCT tail_number)
        FROM flights WHERE tail_number IS NOT NULL
        GROUP BY GROUPING SETS ((origin_airport, year, month), (origin_airport), ())
    """
    actual = collect_sorted_rows(estimates.approx_distinct_aircraft(spark, data_dir))
    assert actual == [
        (*group, approx_count(count))
        for *group, count in collect_sorted_rows(run_sql(data_dir, sql))
    ]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT airline, year, month, list(arrival_delay ORDER BY arrival_delay)
        FROM flights WHERE arrival_delay IS NOT NULL GROUP BY ALL
    """
    actual = collect_sorted_rows(estimates.approx_delay_quantiles(spark, data_dir))
    for row, (*group, delays) in zip(
        actual, collect_sorted_rows(run_sql(data_dir, sql)), strict=True
    ):
        assert row[:4] == (*group, len(delays))
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert value in delays
            assert bisect_left(delays, value) / len(delays) <= quantile + 0.005
            assert bisect_right(delays, value) / len(delays) >= quantile - 0.005


def assert_busy_routes_found(result, exact):
    estimated = {
        (origin, destination): count
        for origin, destination, count in collect_sorted_rows(result)
    }
    counts = {
        (origin, destination): count
        for origin, destination, count in collect_sorted_rows(exact)
    }
    total = sum(counts.values())
    assert {
        route for route, count in counts.items() if count >= 0.002 * total
    } <= estimated.keys()
    for route, estimate in estimated.items():
        assert counts[route] >= 0.001 * total
        assert abs(estimate - counts[route]) <= 0.0005 * total


def test_busy_routes(spark, data_dir):
    sql = """
        SELECT origin_airport, destination_airport, count(*) FROM flights
        WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY ALL
    """
    result = estimates.approx_busiest_routes(spark, data_dir)
    assert_busy_routes_found(result, run_sql(data_dir, sql))


def test_busy_routes_when_cardinality_exceeds_sketch_capacity(spark):
    destination = F.expr("string(CASE WHEN id % 5 = 0 THEN id % 500 ELSE id + 500 END)")
    flights = spark.range(300_000).select(
        F.lit("AAA").alias("origin_airport"), destination.alias("destination_airport")
    )
    exact = flights.groupBy(*flights.columns).count()
    assert_busy_routes_found(estimates.find_busy_routes(flights), exact)


def test_estimates_are_empty_without_usable_flights(spark):
    flights = make_df(
        spark, [flight(1, origin_airport=None, tail_number=None, arrival_delay=None)]
    )
    assert estimates.find_busy_routes(flights).collect() == []
    assert estimates.estimate_delay_quantiles(flights).collect() == []
    assert (
        estimates.estimate_distinct_aircraft(
            estimates.aircraft_sketches(flights)
        ).collect()
        == []
    )
