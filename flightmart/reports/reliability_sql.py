"""DuckDB reference queries for the jobs in `reliability`."""

from flightmart.flights_sql import DISTINCT_FLIGHTS

LOW_VOLUME_DAYS = f"""
    WITH days AS (
        SELECT airline, flight_date, count(*) AS flights FROM ({DISTINCT_FLIGHTS})
        WHERE airline IS NOT NULL AND flight_date IS NOT NULL GROUP BY ALL
    ),
    dates AS (SELECT DISTINCT flight_date FROM days),
    judged AS (
        SELECT DISTINCT airline, flight_date + unnest([7, 14, 21, 28]) AS day FROM days
    )
    SELECT airline, day AS flight_date,
        (SELECT coalesce(max(flights), 0) FROM days d
         WHERE d.airline = j.airline AND d.flight_date = day) AS flight_count,
        (SELECT sum(flights) * 7 / (day - min(d.flight_date)) FROM days d
         WHERE d.airline = j.airline AND day - d.flight_date IN (7, 14, 21, 28)) AS usual_flights
    FROM judged j
    WHERE 2 * flight_count < usual_flights AND day <= (
        SELECT max(d.flight_date) FROM dates d, dates e
        WHERE d.flight_date - e.flight_date BETWEEN 1 AND 7
    )
"""

RESTATEMENTS = """
    WITH events AS (
        SELECT *, 1 AS precedence, 0 AS id FROM flights
        UNION ALL BY NAME
        SELECT *, 2 AS precedence, correction_id AS id FROM flight_corrections
        UNION ALL BY NAME
        SELECT *, 3 AS precedence, withdrawal_id AS id FROM flight_withdrawals
    ),
    reports AS (
        (SELECT *, false AS stands FROM events WHERE flight_id IS NOT NULL AND precedence < 3
         QUALIFY row_number() OVER (
             PARTITION BY flight_id ORDER BY received_at, precedence, id) = 1)
        UNION ALL
        (SELECT *, true FROM events WHERE flight_id IS NOT NULL
         QUALIFY precedence < 3 AND row_number() OVER (
             PARTITION BY flight_id ORDER BY received_at DESC, precedence DESC, id DESC) = 1)
    )
    SELECT airline, year, month,
        count(*) FILTER (NOT stands) AS first_flights,
        count(*) FILTER (NOT stands AND arrival_delay >= 15) AS first_late,
        count(*) FILTER (stands) AS final_flights,
        count(*) FILTER (stands AND arrival_delay >= 15) AS final_late,
        final_late / nullif(final_flights, 0) - first_late / nullif(first_flights, 0)
            AS late_share_change
    FROM reports GROUP BY airline, year, month
"""
