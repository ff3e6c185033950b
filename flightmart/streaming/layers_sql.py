"""DuckDB SQL reference queries for the results of the jobs in `layers`."""

from flightmart.plans.bronze_sql import VALIDATED_LINES, RECORDS_WITH_LINEAGE
from flightmart.plans.fact_sql import TRACEABLE_FACT
from flightmart.plans.silver_sql import SILVER_FLIGHTS

METRICS_PER_FILE = f"""
    SELECT file_name, count(line_no) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
    FROM (SELECT DISTINCT file_name FROM flight_csv_lines)
    LEFT JOIN ({VALIDATED_LINES}) USING (file_name)
    GROUP BY file_name
"""

STREAMED_BRONZE = RECORDS_WITH_LINEAGE

STREAMED_SILVER = f"""
    SELECT DISTINCT flight_id, month, scheduled_departure_ts, scheduled_arrival_ts,
        departure_time_ts, arrival_time_ts, day_of_week_name
    FROM ({SILVER_FLIGHTS})
"""

STREAMED_FACT = TRACEABLE_FACT
