"""DuckDB SQL equivalents of the shared rules in `flights`, over views named after the raw tables.

Modules ending in `_sql` hold reference queries for the corresponding jobs, written for clarity
rather than performance. The jobs never run this SQL; the tests use it to verify their output.
"""

DATED_FLIGHTS = """
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END
              AS flight_date
    FROM flights
"""

# Deduplicated flights. flight_date and due_at are null when invalid.
DISTINCT_FLIGHTS = f"""
    SELECT DISTINCT *,
        CASE WHEN scheduled_departure BETWEEN 0 AND 2359 AND scheduled_departure % 100 < 60
             THEN flight_date + to_hours(scheduled_departure // 100)
                              + to_minutes(scheduled_departure % 100) END AS due_at
    FROM ({DATED_FLIGHTS})
"""

SCHEDULED_FLIGHTS = f"SELECT * FROM ({DISTINCT_FLIGHTS}) WHERE due_at IS NOT NULL"

LATEST_CORRECTIONS = """
    SELECT * EXCLUDE (correction_id) FROM flight_corrections WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flight_id ORDER BY received_at DESC, correction_id DESC) = 1
"""

LATEST_AND_UNIDENTIFIED_CORRECTIONS = f"""
    SELECT * FROM ({LATEST_CORRECTIONS})
    UNION ALL
    SELECT * EXCLUDE (correction_id)
    FROM (SELECT DISTINCT * FROM flight_corrections WHERE flight_id IS NULL)
"""

CORRECTED_FLIGHTS = f"""
    SELECT * FROM flights ANTI JOIN flight_corrections USING (flight_id)
    UNION ALL
    SELECT * FROM ({LATEST_CORRECTIONS})
"""
