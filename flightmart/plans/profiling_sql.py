"""DuckDB reference queries for the jobs in `profiling`."""

from flightmart.flights_sql import DATED_FLIGHTS
from flightmart.plans.bronze_sql import VALIDATED_LINES, SPLIT_LINES, is_integer
from flightmart.plans.silver_sql import clock_text, day_minutes, weekday_name
from flightmart.sources.raw import RAW_TABLES

MISSING_CLOCK_COUNTS = """
    SELECT column_name, count(*) AS null_count
    FROM (
        SELECT 'departure_time' AS column_name FROM flights WHERE departure_time IS NULL
        UNION ALL
        SELECT 'arrival_time' FROM flights WHERE arrival_time IS NULL
    )
    GROUP BY column_name
"""

NULLS_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) FILTER ("{column}" IS NULL) AS null_count,
            null_count / nullif(row_count, 0) AS null_share
        FROM {table}"""
    for table in ("flights", "airlines", "airports")
    for column in RAW_TABLES[table].names
)

FIELD_TYPES_PER_FILE = rf"""
    WITH cells AS (
        SELECT file_name, unnest(range(1, 28)) AS field_position, unnest(fields) AS cell
        FROM ({SPLIT_LINES}) WHERE len(fields) = 27
    ),
    positions AS (
        SELECT file_name, unnest(range(1, 28)) AS field_position
        FROM (SELECT DISTINCT file_name FROM flight_csv_lines)
    )
    SELECT file_name, field_position::INT AS field_position,
        CASE WHEN count(cell) = 0 THEN 'string'
             WHEN bool_and({is_integer("cell", "INT")}) THEN 'int'
             WHEN bool_and({is_integer("cell", "BIGINT")}) THEN 'bigint'
             WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
             THEN 'double' ELSE 'string' END AS inferred_type,
        count(cell) AS value_count
    FROM positions
    LEFT JOIN (FROM cells WHERE cell IS NOT NULL) USING (file_name, field_position)
    GROUP BY file_name, field_position
"""

REJECTED_LINES = f"""
    SELECT file_name, line_no, reason, bad_column, line_text
    FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

CLOCK_VALUES = f"""
    SELECT clock, count(*) AS uses, {day_minutes("clock")} AS day_minutes,
        {clock_text("clock")} AS clock_text
    FROM (
        SELECT unnest([scheduled_departure, departure_time, scheduled_arrival, arrival_time]) clock
        FROM flights
    )
    GROUP BY clock
"""

WEEKDAY_AGREEMENT = f"""
    SELECT *, coalesce(day_of_week_name = calendar_name, false) AS agrees
    FROM (
        SELECT airline, {weekday_name("day_of_week")} AS day_of_week_name,
            dayname(flight_date) AS calendar_name, count(*) AS row_count
        FROM ({DATED_FLIGHTS}) GROUP BY ALL
    )
"""
