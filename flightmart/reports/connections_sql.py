"""DuckDB reference queries for the jobs in `connections`."""

from flightmart.flights_sql import SCHEDULED_FLIGHTS

CONNECTION_COUNTS = f"""
    WITH flown AS (
        SELECT *, due_at + to_minutes(scheduled_time) AS planned
        FROM ({SCHEDULED_FLIGHTS}) WHERE cancelled = 0
    ),
    counted AS (
        SELECT a.flight_id, count(*) AS offered,
            count(*) FILTER (onward.due_at < a.planned + to_minutes(a.arrival_delay::BIGINT + 45))
            AS missed
        FROM flown a
        JOIN flown onward
            ON onward.airline = a.airline AND onward.origin_airport = a.destination_airport
            AND onward.due_at BETWEEN a.planned + to_minutes(45) AND a.planned + to_minutes(180)
        GROUP BY a.flight_id
    )
    SELECT flight_id, coalesce(offered, 0) AS offered_connections,
        coalesce(missed, 0) AS missed_connections
    FROM flown LEFT JOIN counted USING (flight_id)
    WHERE scheduled_time > 0 AND arrival_delay IS NOT NULL
"""

NEXT_FLIGHTS = f"""
    WITH due AS ({SCHEDULED_FLIGHTS}),
    flown AS (
        SELECT * FROM due WHERE cancelled = 0
        QUALIFY row_number() OVER (
            PARTITION BY origin_airport, destination_airport, due_at ORDER BY flight_id) = 1
    )
    SELECT c.flight_id, flown.flight_id AS next_flight_id, flown.airline AS next_airline,
        date_diff('minute', c.due_at, flown.due_at) AS wait_minutes
    FROM (FROM due WHERE cancelled = 1) c
    ASOF LEFT JOIN flown ON c.origin_airport = flown.origin_airport
        AND c.destination_airport = flown.destination_airport AND c.due_at < flown.due_at
"""
