"""DuckDB reference queries for the jobs in `versions`."""

from flightmart.flights_sql import LATEST_CORRECTIONS
from flightmart.plans.row_changes_sql import build_merged_flights_sql
from flightmart.plans.silver_sql import HAS_ACTUAL_TIMES

SOURCE_AND_CLONE_BY_MONTH = f"""
    SELECT 'source' AS table_name, month, count(*) AS row_count
    FROM flights WHERE diverted IS DISTINCT FROM 1 GROUP BY month
    UNION ALL
    SELECT 'clone', month, count(*) FROM flights WHERE {HAS_ACTUAL_TIMES} GROUP BY month
"""

SILVER_VERSIONS_BY_MONTH = f"""
    SELECT 0 AS version, month, count(*) AS row_count,
        count(*) FILTER (NOT {HAS_ACTUAL_TIMES}) AS missing_clock_rows, 28 AS column_count
    FROM flights GROUP BY month
    UNION ALL
    SELECT 1, month, count(*), 0, 28 FROM flights WHERE {HAS_ACTUAL_TIMES} GROUP BY month
    UNION ALL
    SELECT 2, month, count(*), 0, 33 FROM flights WHERE {HAS_ACTUAL_TIMES} GROUP BY month
"""

NET_FLIGHT_CHANGES = f"""
    WITH earlier AS (SELECT DISTINCT * FROM flights),
    later AS (
        SELECT DISTINCT * FROM ({build_merged_flights_sql(LATEST_CORRECTIONS)}) WHERE {HAS_ACTUAL_TIMES}
    )
    SELECT coalesce(earlier.flight_id, later.flight_id) AS flight_id,
        CASE WHEN earlier.flight_id IS NULL THEN 'insert'
             WHEN later.flight_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
        earlier.arrival_time AS old_arrival_time, later.arrival_time AS new_arrival_time,
        earlier.arrival_delay AS old_arrival_delay, later.arrival_delay AS new_arrival_delay
    FROM earlier FULL JOIN later ON earlier.flight_id = later.flight_id
    WHERE earlier IS DISTINCT FROM later
"""

VERSIONS_AFTER_EXPIRY = f"""
    SELECT version, version > 0 AS readable,
        CASE WHEN version > 0 THEN (SELECT count(*) FROM flights WHERE {HAS_ACTUAL_TIMES}) END
        AS row_count
    FROM (VALUES (0), (1), (2)) versions(version)
"""

SILVER_VERSIONS_VIA_CATALOG = f"""
    SELECT version, month, ['CLONE', 'DELETE', 'REPLACE TABLE AS SELECT'][version + 1] AS operation,
        row_count AS current_rows, column_count AS current_columns, row_count AS version_rows,
        if(version > 0, row_count, NULL) AS rows_after_expiry
    FROM ({SILVER_VERSIONS_BY_MONTH})
"""
