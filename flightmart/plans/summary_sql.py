"""DuckDB reference query for the job in `summary`."""

from flightmart.flights_sql import CORRECTED_FLIGHTS

RECOMPUTED_SUMMARY = f"""
    SELECT airline, year, month, count(*) AS flight_count,
        count(*) FILTER (arrival_delay >= 15) AS late_flights,
        max(arrival_delay) AS max_arrival_delay
    FROM (SELECT DISTINCT * FROM ({CORRECTED_FLIGHTS}))
    ANTI JOIN flight_withdrawals USING (flight_id)
    GROUP BY airline, year, month
"""
