"""DuckDB reference queries for the jobs in `network`."""

from flightmart.flights_sql import SCHEDULED_FLIGHTS

LEGS = """
    SELECT DISTINCT flight_id, airline, year, month, origin_airport src, destination_airport dst
    FROM flights WHERE cancelled = 0 AND origin_airport <> destination_airport
"""

HOPS_FROM_HUBS = f"""
    WITH RECURSIVE legs AS (FROM ({LEGS}) WHERE airline IS NOT NULL),
    routes AS (SELECT DISTINCT airline, src, dst FROM legs),
    hubs AS (
        SELECT airline, src AS hub_airport FROM legs GROUP BY airline, src
        QUALIFY row_number() OVER (PARTITION BY airline ORDER BY count(*) DESC, src) = 1
    ),
    reached(airline, airport_code, leg_count) USING KEY (airline, airport_code) AS (
        SELECT airline, hub_airport, 0 FROM hubs
        UNION ALL
        SELECT DISTINCT r.airline, dst, leg_count + 1
        FROM reached r JOIN routes ON routes.airline = r.airline AND src = airport_code
        WHERE NOT EXISTS (
            FROM recurring.reached known
            WHERE known.airline = r.airline AND known.airport_code = dst)
    )
    SELECT airline, airport_code, hub_airport, leg_count
    FROM (SELECT DISTINCT airline, unnest([src, dst]) AS airport_code FROM routes)
    JOIN hubs USING (airline)
    LEFT JOIN reached USING (airline, airport_code)
"""

MONTHLY_COMPONENTS = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT airline, year, month, unnest([src, dst]) AS a, unnest([dst, src]) AS b
        FROM ({LEGS}) WHERE airline IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    ),
    labels(airline, year, month, airport_code, label) AS (
        SELECT airline, year, month, a, a FROM links
        UNION
        SELECT airline, year, month, b, label
        FROM labels JOIN links USING (airline, year, month) WHERE a = airport_code AND label < b
    )
    SELECT airline, year, month, airport_code, min(label) AS component_code,
        count(*) OVER (PARTITION BY airline, year, month, min(label)) AS component_size
    FROM labels GROUP BY airline, year, month, airport_code
"""

FASTEST_JOURNEYS = f"""
    WITH RECURSIVE timetable AS (
        SELECT flight_date, origin_airport AS src, destination_airport AS dst, due_at,
            due_at + to_minutes(scheduled_time) AS lands_at
        FROM ({SCHEDULED_FLIGHTS})
        WHERE cancelled = 0 AND scheduled_time > 0 AND src IS NOT NULL AND dst IS NOT NULL
    ),
    hub AS (SELECT src FROM timetable GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
    journeys(flight_date, airport_code, arrival, legs) AS (
        SELECT flight_date, dst, lands_at, 1 FROM timetable WHERE src = (FROM hub)
        UNION
        SELECT t.flight_date, dst, lands_at, legs + 1
        FROM journeys j JOIN timetable t ON t.flight_date = j.flight_date AND src = airport_code
        WHERE due_at >= arrival + INTERVAL 45 MINUTES
    )
    SELECT flight_date, airport_code, min(arrival) AS earliest_arrival,
        first(legs ORDER BY arrival, legs) AS leg_count
    FROM journeys WHERE airport_code <> (FROM hub) GROUP BY flight_date, airport_code
"""
