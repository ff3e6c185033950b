"""DuckDB reference queries for the jobs in `star`."""

from flightmart.plans.fact_sql import FLIGHT_FACT, build_star_join_sql
from flightmart.schemas import DELAY_CAUSES

PUNCTUALITY_RANKING = f"""
    SELECT *, (rank() OVER (PARTITION BY year, month ORDER BY on_time_share DESC))::INT month_rank
    FROM (
        SELECT year, month, flight.airline, carrier.airline AS airline_name,
            count(*) AS flight_count,
            count(*) FILTER (arrival_delay < 15) / count(*) AS on_time_share,
            avg(arrival_delay) AS mean_arrival_delay
        FROM {build_star_join_sql()} WHERE arrival_delay IS NOT NULL GROUP BY ALL
    )
"""

_CAUSE_MINUTES = " UNION ALL ".join(
    f"SELECT airline, '{cause}' AS cause, coalesce({column}, 0) AS minutes FROM fact"
    for cause, column in DELAY_CAUSES.items()
)

CAUSE_BREAKDOWN = f"""
    WITH fact AS ({FLIGHT_FACT})
    SELECT airline, cause, sum(minutes)::BIGINT AS delay_minutes,
        count(*) FILTER (minutes > 0) AS affected_flights,
        sum(minutes) / nullif(sum(sum(minutes)) OVER (PARTITION BY airline), 0) AS minute_share
    FROM ({_CAUSE_MINUTES}) GROUP BY airline, cause
"""

GEOGRAPHY_ROLLUP = f"""
    SELECT CASE grouping(origin.country, origin.state, origin_airport)
               WHEN 0 THEN 'airport' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all'
           END AS grain,
        origin.country, origin.state, origin_airport, count(*) AS flight_count,
        avg(departure_delay) AS mean_departure_delay,
        count(DISTINCT flight.airline) AS airline_count
    FROM {build_star_join_sql()}
    GROUP BY ROLLUP (origin.country, origin.state, origin_airport)
    HAVING count(*) > 0
"""

# Central angle between the two airports, computed from the chord length on the unit sphere.
_CENTRAL_ANGLE = """
    2 * asin(list_distance(
        [cos(lat_o) * cos(lon_o), cos(lat_o) * sin(lon_o), sin(lat_o)],
        [cos(lat_d) * cos(lon_d), cos(lat_d) * sin(lon_d), sin(lat_d)]
    ).least(2) / 2)
"""

TRAFFIC_BETWEEN_STATES = f"""
    SELECT origin_country, origin_state, destination_country, destination_state,
        count(*) AS flight_count, avg(arrival_delay) AS mean_arrival_delay,
        avg(CASE WHEN isfinite(lat_o + lon_o + lat_d + lon_d) THEN 6371 * {_CENTRAL_ANGLE} END) AS mean_km
    FROM (
        SELECT origin.country AS origin_country, origin.state AS origin_state,
            destination.country AS destination_country, destination.state AS destination_state,
            radians(origin.latitude) AS lat_o, radians(origin.longitude) AS lon_o,
            radians(destination.latitude) AS lat_d, radians(destination.longitude) AS lon_d,
            arrival_delay
        FROM {build_star_join_sql()}
    )
    GROUP BY ALL
"""

WORST_ROUTES = f"""
    SELECT airline,
        (row_number() OVER (
            PARTITION BY airline
            ORDER BY sum(arrival_delay) / count(*) DESC, origin_airport, destination_airport
        ))::INT AS route_rank,
        origin_airport, destination_airport,
        count(*) AS flight_count, avg(arrival_delay) AS mean_arrival_delay
    FROM ({FLIGHT_FACT}) WHERE arrival_delay IS NOT NULL
    GROUP BY airline, origin_airport, destination_airport
    HAVING count(*) >= 5
    QUALIFY route_rank <= 5
"""
