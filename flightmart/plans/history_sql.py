"""DuckDB reference queries for the jobs in `history`."""

from flightmart.flights_sql import SCHEDULED_FLIGHTS
from flightmart.plans.dimensions_sql import AIRPORT_ATTRIBUTES, nulls_first

FLIGHT_REVISIONS = """
    WITH changes AS (
        SELECT flight_id, 'filed' AS event_type, 1 AS precedence, 0 AS id, received_at,
            arrival_time, arrival_delay
        FROM flights
        UNION
        SELECT flight_id, 'corrected', 2, correction_id, received_at, arrival_time, arrival_delay
        FROM flight_corrections
        UNION
        SELECT flight_id, 'withdrawn', 3, withdrawal_id, received_at, NULL, NULL
        FROM flight_withdrawals
    )
    SELECT flight_id, (row_number() OVER in_order)::INT AS revision, event_type,
        arrival_time, arrival_delay,
        received_at AS valid_from, lead(received_at) OVER in_order AS valid_to,
        if(valid_to IS NULL AND event_type <> 'withdrawn', 'Y', 'N') AS current_record
    FROM changes WHERE flight_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY flight_id ORDER BY received_at, precedence, id)
"""

# Excludes the surrogate key, whose exact values are not guaranteed.
AIRPORT_VERSIONS = f"""
    WITH loaded AS (
        SELECT *, TIMESTAMP '1900-01-01' AS start_date FROM airports WHERE iata_code IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY iata_code ORDER BY {nulls_first(AIRPORT_ATTRIBUTES)}) = 1
    ),
    reported AS (
        SELECT iata_code, {AIRPORT_ATTRIBUTES}, effective_at FROM airport_updates
        WHERE iata_code IS NOT NULL AND (effective_at > TIMESTAMP '1900-01-01'
                                         OR iata_code NOT IN (SELECT iata_code FROM loaded))
        QUALIFY row_number() OVER (PARTITION BY iata_code, effective_at ORDER BY update_id DESC) = 1
    ),
    changed AS (
        SELECT * FROM (FROM loaded UNION ALL FROM reported)
        QUALIFY row({AIRPORT_ATTRIBUTES}) IS DISTINCT FROM
            lag(row({AIRPORT_ATTRIBUTES})) OVER (PARTITION BY iata_code ORDER BY start_date)
    )
    SELECT iata_code AS iata_airport_code, {AIRPORT_ATTRIBUTES},
        if(lead(start_date) OVER in_order IS NULL, 'Y', 'N') AS current_record,
        start_date, lead(start_date) OVER in_order AS end_date
    FROM changed
    WINDOW in_order AS (PARTITION BY iata_code ORDER BY start_date)
"""

AIRPORTS_AS_OF_DEPARTURE = f"""
    WITH reports AS (
        SELECT * FROM airport_updates
        QUALIFY row_number() OVER (PARTITION BY iata_code, effective_at ORDER BY update_id DESC) = 1
    ),
    listed AS (SELECT iata_code, min(airport) AS airport FROM airports GROUP BY iata_code)
    SELECT flight_id,
        o.update_id AS origin_update_id,
        if(o.update_id IS NULL, listed_o.airport, o.airport) AS origin_name,
        d.update_id AS destination_update_id,
        if(d.update_id IS NULL, listed_d.airport, d.airport) AS destination_name
    FROM ({SCHEDULED_FLIGHTS})
    ASOF LEFT JOIN reports o ON o.iata_code = origin_airport AND due_at >= o.effective_at
    ASOF LEFT JOIN reports d ON d.iata_code = destination_airport AND due_at >= d.effective_at
    LEFT JOIN listed listed_o ON listed_o.iata_code = origin_airport
    LEFT JOIN listed listed_d ON listed_d.iata_code = destination_airport
"""
