"""DuckDB reference queries for the jobs in `silver`."""

from flightmart.flights_sql import DISTINCT_FLIGHTS
from flightmart.schemas import CLOCK_COLUMNS

HAS_ACTUAL_TIMES = "(departure_time IS NOT NULL AND arrival_time IS NOT NULL)"


def day_minutes(hhmm: str) -> str:
    """Return SQL that leniently parses an HHMM time into minutes since midnight."""
    return f"""CASE WHEN {hhmm} < 60 THEN {hhmm}
                    WHEN {hhmm} BETWEEN 100 AND 2399 THEN {hhmm} - 40 * ({hhmm} // 100) END"""


def clock_to_timestamp(hhmm: str) -> str:
    """Return SQL that leniently parses an HHMM time into a timestamp on a fixed date."""
    return f"(TIMESTAMP '2000-01-01' + to_minutes({day_minutes(hhmm)}))"


def clock_text(hhmm: str) -> str:
    """Return SQL that formats an HHMM time as a 12-hour string."""
    return f"strftime({clock_to_timestamp(hhmm)}, '%I:%M:%S %p')"


def weekday_name(weekday: str) -> str:
    """Return SQL that maps a weekday number (1 = Sunday, 7 = Saturday) to its name."""
    return f"CASE WHEN {weekday} BETWEEN 1 AND 7 THEN dayname(DATE '2000-01-01' + {weekday} % 7) END"


def build_silver_sql(bronze_query: str) -> str:
    """Return SQL that transforms the result of `bronze_query` into silver rows."""
    formatted_times = ", ".join(
        f"{clock_text(name)} AS {name}_ts" for name in CLOCK_COLUMNS
    )
    return f"""
        SELECT *, {formatted_times}, {weekday_name("day_of_week")} AS day_of_week_name
        FROM ({bronze_query}) WHERE {HAS_ACTUAL_TIMES}
    """


SILVER_FLIGHTS = build_silver_sql("FROM flights")

FLIGHT_TIMESTAMPS = f"""
    WITH same_day AS (
        SELECT *,
            CASE WHEN scheduled_arrival BETWEEN 0 AND 2359 AND scheduled_arrival % 100 < 60
                 THEN due_at::DATE + to_hours(scheduled_arrival // 100)
                                   + to_minutes(scheduled_arrival % 100) END AS shown
        FROM ({DISTINCT_FLIGHTS})
    )
    SELECT flight_id, due_at AS scheduled_departure_at,
        if(shown < due_at, shown + INTERVAL 1 DAY, shown) AS scheduled_arrival_at,
        due_at + to_minutes(departure_delay) AS departure_at,
        scheduled_arrival_at + to_minutes(arrival_delay) AS arrival_at
    FROM same_day
"""
