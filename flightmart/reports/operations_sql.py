"""DuckDB reference queries for the jobs in `operations`."""

from flightmart.flights_sql import DISTINCT_FLIGHTS
from flightmart.plans.silver_sql import SILVER_FLIGHTS, clock_to_timestamp

DELAYS_BY_WEEKDAY_AND_HOUR = f"""
    SELECT day_of_week_name, hour({clock_to_timestamp("scheduled_departure")})::INT AS departure_hour,
        count(*) AS flight_count, count(*) FILTER (departure_delay >= 15) AS late_flights,
        avg(departure_delay) AS mean_departure_delay
    FROM ({SILVER_FLIGHTS}) GROUP BY ALL
"""

CANCELLATIONS = f"""
    SELECT airline, year, month, count(*) AS flight_count,
        count(*) FILTER (cancelled = 1) AS cancelled_flights,
        count(*) FILTER (diverted = 1) AS diverted_flights,
        count(*) FILTER (cancelled = 1 AND cancellation_reason = 'A') AS reason_a,
        count(*) FILTER (cancelled = 1 AND cancellation_reason = 'B') AS reason_b,
        count(*) FILTER (cancelled = 1 AND cancellation_reason = 'C') AS reason_c,
        count(*) FILTER (cancelled = 1 AND cancellation_reason = 'D') AS reason_d,
        cancelled_flights - reason_a - reason_b - reason_c - reason_d AS reason_other,
        cancelled_flights / flight_count AS cancelled_share
    FROM ({DISTINCT_FLIGHTS}) GROUP BY airline, year, month
"""

DELIVERY_LAGS = f"""
    SELECT airline, lag_days, count(*) AS flight_count, any_value(share) AS cumulative_share
    FROM (
        SELECT airline, (received_at::DATE - flight_date)::INT AS lag_days,
            cume_dist() OVER (PARTITION BY airline ORDER BY lag_days) AS share
        FROM ({DISTINCT_FLIGHTS}) WHERE flight_date IS NOT NULL
    )
    GROUP BY airline, lag_days
"""

ROUTE_PERCENTILES = f"""
    SELECT origin_airport, destination_airport, n AS flight_count,
        delays[(50 * n + 99) // 100] AS p50, delays[(90 * n + 99) // 100] AS p90,
        delays[(99 * n + 99) // 100] AS p99, delays[n] AS max_delay
    FROM (
        SELECT origin_airport, destination_airport, count(*) AS n,
            list(arrival_delay ORDER BY arrival_delay) AS delays
        FROM ({DISTINCT_FLIGHTS})
        WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
            AND arrival_delay IS NOT NULL
        GROUP BY origin_airport, destination_airport
    )
"""

SCHEDULE_PADDING = f"""
    SELECT airline, origin_airport, destination_airport, count(*) AS flight_count,
        avg(scheduled_time) AS mean_planned_minutes,
        avg(departure_delay::BIGINT - arrival_delay) AS mean_padding_minutes,
        count(*) FILTER (departure_delay >= 15) AS late_departures,
        count(*) FILTER (departure_delay >= 15 AND arrival_delay < 15) AS recovered_flights
    FROM ({DISTINCT_FLIGHTS})
    WHERE cancelled = 0 AND scheduled_time > 0
        AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
    GROUP BY airline, origin_airport, destination_airport
"""
