"""DuckDB reference queries for the jobs in `code_audit`."""

from string import ascii_lowercase, ascii_uppercase

from flightmart.plans.fact_sql import build_star_join_sql
from flightmart.plans.silver_sql import HAS_ACTUAL_TIMES


def _normalize_code(code: str) -> str:
    return f"translate(trim({code}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def _build_audit_sql(role: str, code_column: str, lookup_table: str) -> str:
    return f"""
        SELECT '{role}' AS code_role, code,
            (SELECT count(*) FROM {lookup_table} WHERE iata_code = code) AS dimension_rows, flight_rows,
            EXISTS (FROM {lookup_table} WHERE {_normalize_code("iata_code")} = {_normalize_code("code")}) AS near
        FROM (
            SELECT {code_column} AS code, count(*) AS flight_rows
            FROM flights WHERE {HAS_ACTUAL_TIMES} GROUP BY code
        )
    """


UNMATCHED_CODES = f"""
    SELECT * EXCLUDE (near),
        CASE WHEN code IS NULL THEN 'null' WHEN dimension_rows > 1 THEN 'repeated'
             WHEN near THEN 'spelling' ELSE 'unknown' END AS problem
    FROM (
        {_build_audit_sql("airline", "airline", "airlines")}
        UNION ALL {_build_audit_sql("origin", "origin_airport", "airports")}
        UNION ALL {_build_audit_sql("destination", "destination_airport", "airports")}
    )
    WHERE dimension_rows <> 1
"""

SUGGESTED_ORIGINS = """
    WITH origins AS (
        SELECT DISTINCT origin_airport AS code, airline, flight_number, distance,
            EXISTS (FROM airports WHERE iata_code = origin_airport) AS known
        FROM flights WHERE origin_airport IS NOT NULL
    ),
    totals AS (
        SELECT code AS unknown_code, count(airline || flight_number || distance) AS total_services
        FROM origins WHERE NOT known GROUP BY code
    ),
    best AS (
        SELECT u.code AS unknown_code, k.code AS suggested_code, count(*) AS shared
        FROM origins u JOIN origins k USING (airline, flight_number, distance)
        WHERE NOT u.known AND k.known
        GROUP BY u.code, k.code
        QUALIFY row_number() OVER (PARTITION BY u.code ORDER BY shared DESC, k.code) = 1
    )
    SELECT unknown_code, suggested_code, coalesce(shared, 0) AS shared_services, total_services
    FROM totals LEFT JOIN best USING (unknown_code)
"""

ROWS_PER_LAYER = f"""
    WITH fact AS (
        SELECT flight_id, count(*) AS copies
        FROM {build_star_join_sql("SELECT DISTINCT * FROM flights")} GROUP BY flight_id
    )
    SELECT year, month, count(*) AS bronze_rows,
        count(*) FILTER (NOT {HAS_ACTUAL_TIMES}) AS deleted_rows,
        count(*) FILTER ({HAS_ACTUAL_TIMES}) AS silver_rows,
        count(*) FILTER ({HAS_ACTUAL_TIMES} AND copies IS NULL) AS unmatched_rows,
        coalesce(sum(copies - 1), 0)::BIGINT AS extra_rows,
        coalesce(sum(copies), 0)::BIGINT AS fact_rows
    FROM flights LEFT JOIN fact USING (flight_id)
    GROUP BY year, month
"""
