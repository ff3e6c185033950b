"""DuckDB reference queries for the jobs in `row_changes`."""

from flightmart.flights_sql import LATEST_AND_UNIDENTIFIED_CORRECTIONS
from flightmart.plans.bronze_sql import BRONZE_FLIGHTS
from flightmart.plans.silver_sql import HAS_ACTUAL_TIMES


def build_merged_flights_sql(source: str) -> str:
    """Return SQL for flights with arrivals updated from query `source`, plus its unmatched rows."""
    return f"""
        SELECT * FROM flights ANTI JOIN ({source}) USING (flight_id)
        UNION ALL
        SELECT f.* REPLACE (s.arrival_time AS arrival_time, s.arrival_delay AS arrival_delay)
        FROM flights f JOIN ({source}) s ON f.flight_id = s.flight_id
        UNION ALL
        SELECT * FROM ({source}) ANTI JOIN flights USING (flight_id)
    """


MERGED_FLIGHTS = build_merged_flights_sql(LATEST_AND_UNIDENTIFIED_CORRECTIONS)

AMBIGUOUS_FLIGHT_IDS = """
    SELECT flight_id, source_rows, distinct_corrections, target_rows
    FROM (
        SELECT flight_id, count(*) AS source_rows,
            count(DISTINCT correction_id) AS distinct_corrections
        FROM flight_corrections GROUP BY flight_id
    )
    JOIN (SELECT flight_id, count(*) AS target_rows FROM flights GROUP BY flight_id)
        USING (flight_id)
    WHERE source_rows > 1
"""

FLIGHTS_WITHOUT_CLOCKS_BEYOND_MIDNIGHT = """
    SELECT * FROM flights WHERE (departure_time > 2400 OR arrival_time > 2400) IS NOT TRUE
"""

FLIGHTS_NOT_WITHDRAWN = (
    "SELECT * FROM flights ANTI JOIN flight_withdrawals USING (flight_id)"
)

MONTHS_AFTER_RELOAD = f"""
    SELECT year, month, count(*) AS row_count, sum(arrival_delay)::BIGINT AS arrival_delay_sum
    FROM (
        SELECT * FROM flights WHERE (year = 2024 AND month = 12) IS NOT TRUE
        UNION ALL BY NAME
        SELECT * FROM ({BRONZE_FLIGHTS}) WHERE year = 2024 AND month = 12
    )
    GROUP BY year, month
"""

UPSERTED_FLIGHTS = f"""
    WITH source AS ({LATEST_AND_UNIDENTIFIED_CORRECTIONS})
    SELECT *, 'untouched' AS row_class FROM flights ANTI JOIN source USING (flight_id)
    UNION ALL
    SELECT *, 'replaced' FROM source SEMI JOIN flights USING (flight_id)
    UNION ALL
    SELECT *, 'new' FROM source ANTI JOIN flights USING (flight_id)
"""

DELETED_ROWS_BY_MONTH = f"""
    SELECT month, count(*) AS rows_before,
        count(*) FILTER (NOT {HAS_ACTUAL_TIMES}) AS rows_deleted,
        count(*) FILTER ({HAS_ACTUAL_TIMES}) AS rows_after
    FROM flights GROUP BY month
"""
