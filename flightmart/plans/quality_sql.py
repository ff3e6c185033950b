"""DuckDB reference queries for the jobs in `quality`."""

from flightmart.flights_sql import DISTINCT_FLIGHTS
from flightmart.schemas import CLOCK_COLUMNS, DELAY_CAUSES


def _is_valid_clock(clock: str) -> str:
    return f"({clock} BETWEEN 0 AND 2400 AND {clock} % 100 < 60)"


RULE_VIOLATIONS = f"""
    WITH records AS ({DISTINCT_FLIGHTS})
    SELECT flight_id, 'bad_date' AS rule_name FROM records WHERE flight_date IS NULL
    UNION ALL
    SELECT flight_id, 'bad_clock' FROM records
    WHERE NOT ({" AND ".join(map(_is_valid_clock, CLOCK_COLUMNS))})
    UNION ALL
    SELECT flight_id, 'cancelled_but_arrived' FROM records
    WHERE cancelled = 1 AND arrival_time IS NOT NULL
    UNION ALL
    SELECT flight_id, 'delay_mismatch' FROM records
    WHERE {_is_valid_clock("scheduled_departure")} AND {_is_valid_clock("departure_time")}
        AND (departure_delay::BIGINT + scheduled_departure // 100 * 60 + scheduled_departure % 100
             - departure_time // 100 * 60 - departure_time % 100) % 1440 <> 0
    UNION ALL
    SELECT flight_id, 'cause_sum' FROM records
    WHERE list_sum([{", ".join(DELAY_CAUSES.values())}]) <> arrival_delay
"""

_NATURAL_KEY = (
    "year, month, day, airline, flight_number, origin_airport, scheduled_departure"
)

DEDUPLICATED_FLIGHTS = f"""
    SELECT flight_id, arrival_delay, received_at,
        count(DISTINCT flight_id) OVER same AS filings, count(*) OVER same AS deliveries
    FROM flights
    WINDOW same AS (
        PARTITION BY {_NATURAL_KEY}, if(({_NATURAL_KEY.replace(",", " ||")}) IS NULL, flight_id, NULL)
    )
    QUALIFY row_number() OVER (same ORDER BY received_at DESC, flight_id DESC) = 1
"""
