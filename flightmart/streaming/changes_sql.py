"""DuckDB SQL reference queries for the results of the jobs in `changes`."""

LATEST_ACTIVE_FLIGHTS = """
    SELECT * EXCLUDE (precedence, correction_id)
    FROM (
        SELECT *, 1 AS precedence FROM flights
        UNION ALL BY NAME
        SELECT *, 2 AS precedence FROM flight_corrections
        UNION ALL BY NAME
        SELECT flight_id, received_at, 3 AS precedence FROM flight_withdrawals
    )
    WHERE flight_id IS NOT NULL
    QUALIFY precedence <> 3 AND row_number() OVER (
        PARTITION BY flight_id ORDER BY received_at DESC, precedence DESC, correction_id DESC) = 1
"""

CORRECTIONS_WITHIN_A_WEEK = """
    SELECT DISTINCT correction_id, flight_id,
        floor((epoch_us(c.received_at) - epoch_us(f.received_at)) / 1e6)::BIGINT AS lag_seconds,
        c.arrival_delay::BIGINT - f.arrival_delay AS arrival_delay_change
    FROM flight_corrections c JOIN flights f USING (flight_id)
    WHERE c.received_at BETWEEN f.received_at - INTERVAL 1 HOUR AND f.received_at + INTERVAL 7 DAYS
"""
