"""DuckDB reference queries for the jobs in `rotations`."""

from flightmart.flights_sql import SCHEDULED_FLIGHTS

_LINKED_LEGS = f"""
    SELECT *, lag(leg) OVER (PARTITION BY tail_number ORDER BY due_at, flight_id) AS previous
    FROM ({SCHEDULED_FLIGHTS}) leg WHERE cancelled = 0 AND tail_number IS NOT NULL
"""

TURNAROUNDS = f"""
    SELECT flight_id, tail_number, previous.flight_id AS previous_flight_id,
        date_diff('minute', previous.due_at, due_at) + departure_delay
            - previous.scheduled_time - previous.arrival_delay AS ground_minutes,
        previous.destination_airport = origin_airport AS same_airport
    FROM ({_LINKED_LEGS})
"""

DELAY_CHAINS = f"""
    WITH judged AS (
        SELECT *, (late_aircraft_delay > 0 AND previous.arrival_delay > 0
                   AND previous.destination_airport = origin_airport) IS TRUE AS inherited
        FROM ({_LINKED_LEGS})
    ),
    chained AS (
        SELECT *, count(*) FILTER (NOT inherited) OVER (
            PARTITION BY tail_number ORDER BY due_at, flight_id) AS chain_no
        FROM judged
    )
    SELECT first(flight_id ORDER BY due_at, flight_id) AS root_flight_id, tail_number,
        last(flight_id ORDER BY due_at, flight_id) AS last_flight_id,
        count(*) - 1 AS knock_on_flights,
        (sum(late_aircraft_delay) FILTER (inherited))::BIGINT AS knock_on_minutes
    FROM chained GROUP BY tail_number, chain_no HAVING count(*) > 1
"""
