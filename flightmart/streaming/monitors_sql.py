"""DuckDB SQL reference queries for the jobs in `monitors`."""

from flightmart.flights_sql import SCHEDULED_FLIGHTS

HOURLY_DELAYS = f"""
    SELECT origin_airport, date_trunc('hour', due_at) AS window_start, count(*) AS flight_count,
        count(*) FILTER (cancelled = 1) AS cancelled_flights,
        count(*) FILTER (departure_delay >= 15) AS late_flights,
        avg(departure_delay) AS mean_departure_delay
    FROM ({SCHEDULED_FLIGHTS}) WHERE origin_airport IS NOT NULL GROUP BY ALL
"""

AIRCRAFT_STATUS = f"""
    SELECT tail_number, flight_id AS last_flight_id, due_at AS last_due_at,
        destination_airport AS last_airport, arrival_delay AS last_arrival_delay,
        count(*) OVER aircraft AS flight_count,
        coalesce(sum(distance) OVER aircraft, 0)::BIGINT AS total_distance
    FROM ({SCHEDULED_FLIGHTS}) WHERE cancelled = 0 AND tail_number IS NOT NULL
    WINDOW aircraft AS (PARTITION BY tail_number)
    QUALIFY row_number() OVER (aircraft ORDER BY due_at DESC, flight_id DESC) = 1
"""

DELAY_EPISODES = f"""
    WITH late AS (
        SELECT *, date_diff('minute', lag(due_at) OVER (
            PARTITION BY origin_airport ORDER BY due_at, flight_id), due_at) AS gap
        FROM ({SCHEDULED_FLIGHTS}) WHERE departure_delay >= 15 AND origin_airport IS NOT NULL
    )
    SELECT origin_airport, min(due_at) AS first_due_at, max(due_at) AS last_due_at,
        count(*) AS flight_count, sum(departure_delay)::BIGINT AS delay_minutes
    FROM (
        SELECT *, count(*) FILTER (gap > 120) OVER (
            PARTITION BY origin_airport ORDER BY due_at, flight_id) AS episode
        FROM late
    )
    GROUP BY origin_airport, episode
"""
