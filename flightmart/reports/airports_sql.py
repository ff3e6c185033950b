"""DuckDB reference queries for the jobs in `airports`."""

from flightmart.flights_sql import DISTINCT_FLIGHTS, SCHEDULED_FLIGHTS

ROLLING_DELAYS = f"""
    SELECT DISTINCT origin_airport, flight_date,
        count(*) OVER one_day AS day_flights, avg(departure_delay) OVER one_day AS day_mean_delay,
        count(*) OVER one_week AS week_flights,
        avg(departure_delay) OVER one_week AS week_mean_delay
    FROM ({DISTINCT_FLIGHTS})
    WHERE flight_date IS NOT NULL AND origin_airport IS NOT NULL AND departure_delay IS NOT NULL
    WINDOW one_day AS (PARTITION BY origin_airport, flight_date),
        one_week AS (PARTITION BY origin_airport ORDER BY flight_date
                     RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

DISRUPTION_STREAKS = f"""
    WITH disrupted AS (
        SELECT origin_airport, flight_date, count(*) AS departures,
            count(*) FILTER (cancelled = 1 OR departure_delay >= 15) AS hits
        FROM ({DISTINCT_FLIGHTS}) WHERE flight_date IS NOT NULL AND origin_airport IS NOT NULL
        GROUP BY origin_airport, flight_date HAVING hits / departures >= 0.5
    ),
    first_days AS (
        SELECT origin_airport, flight_date AS first_date FROM disrupted today
        WHERE NOT EXISTS (
            FROM disrupted
            WHERE origin_airport = today.origin_airport AND flight_date = today.flight_date - 1)
    )
    SELECT d.origin_airport, first_date, max(flight_date) AS last_date, count(*)::INT AS day_count,
        sum(departures)::BIGINT AS flight_count, sum(hits)::BIGINT AS hit_flights
    FROM disrupted d
    ASOF JOIN first_days f ON d.origin_airport = f.origin_airport AND flight_date >= first_date
    GROUP BY d.origin_airport, first_date HAVING count(*) >= 2
"""

BUSIEST_HOURS = f"""
    WITH due AS ({SCHEDULED_FLIGHTS}),
    movements AS (
        SELECT origin_airport AS airport_code, due_at AS moment FROM due
        UNION ALL
        SELECT destination_airport, due_at + to_minutes(scheduled_time) FROM due
        WHERE scheduled_time > 0
    )
    SELECT airport_code, first(moment ORDER BY in_hour DESC, moment) AS peak_start,
        max(in_hour) AS peak_movements, count(*) AS total_movements
    FROM (
        SELECT *, count(*) OVER (
            PARTITION BY airport_code ORDER BY moment
            RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTES FOLLOWING) AS in_hour
        FROM movements WHERE airport_code IS NOT NULL
    )
    GROUP BY airport_code
"""
