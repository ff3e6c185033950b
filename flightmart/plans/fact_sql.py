"""DuckDB reference queries for the jobs in `fact` and `warehouse`."""

from flightmart.flights_sql import CORRECTED_FLIGHTS
from flightmart.plans.bronze_sql import BRONZE_AIRLINES, BRONZE_AIRPORTS, BRONZE_FLIGHTS
from flightmart.plans.dimensions_sql import (
    AIRLINE_MEMBERS,
    AIRPORT_MEMBERS,
    UPSERTED_AIRPORT_MEMBERS,
    build_airline_dimension_sql,
    build_airport_dimension_sql,
)
from flightmart.plans.silver_sql import SILVER_FLIGHTS, build_silver_sql

_KEYS = """
    origin.iata_airport_code_skey AS iata_airport_code_skey_origin,
    destination.iata_airport_code_skey AS iata_airport_code_skey_dest,
    carrier.iata_airline_code_skey
"""

_PUBLISHED_COLUMNS = f"""
    {_KEYS}, origin_airport, destination_airport, flight.airline, year, month, day,
    day_of_week_name, scheduled_departure_ts, scheduled_arrival_ts, departure_time_ts,
    arrival_time_ts, departure_delay, arrival_delay, cancelled, diverted, cancellation_reason,
    air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay
"""

_TRACEABLE_COLUMNS = (
    f"flight_id, {_KEYS}, year, month, day, departure_delay, arrival_delay"
)


def build_star_join_sql(
    flights_sql: str = "FROM flights",
    airlines_sql: str = "FROM airlines",
    airports_sql: str = "FROM airports",
) -> str:
    """Build a FROM clause joining `flight`, `carrier`, `origin` and `destination` from bronze."""
    airport_dimension_sql = build_airport_dimension_sql(airports_sql)
    return f"""
        ({build_silver_sql(flights_sql)}) flight
        JOIN ({build_airline_dimension_sql(airlines_sql)}) carrier ON iata_airline_code = flight.airline
        JOIN ({airport_dimension_sql}) origin ON origin.iata_airport_code = origin_airport
        JOIN ({airport_dimension_sql}) destination ON destination.iata_airport_code = destination_airport
    """


FLIGHT_FACT = f"SELECT {_PUBLISHED_COLUMNS} FROM {build_star_join_sql()}"

FLIGHT_FACT_FROM_CSV = f"""
    SELECT {_PUBLISHED_COLUMNS} FROM {build_star_join_sql(BRONZE_FLIGHTS, BRONZE_AIRLINES, BRONZE_AIRPORTS)}
"""

TRACEABLE_FACT = f"SELECT {_TRACEABLE_COLUMNS} FROM {build_star_join_sql()}"

CORRECTED_FACT = (
    f"SELECT {_TRACEABLE_COLUMNS} FROM {build_star_join_sql(CORRECTED_FLIGHTS)}"
)

BACKFILLED_FACT = f"""
    WITH grown AS ({UPSERTED_AIRPORT_MEMBERS})
    SELECT {_TRACEABLE_COLUMNS},
        greatest(iata_airport_code_skey_origin, iata_airport_code_skey_dest)
            > (SELECT count(*) FROM airports) AS backfilled
    FROM ({SILVER_FLIGHTS}) flight
    JOIN ({AIRLINE_MEMBERS}) carrier ON iata_airline_code = flight.airline
    JOIN grown origin ON origin.iata_airport_code = origin_airport
    JOIN grown destination ON destination.iata_airport_code = destination_airport
"""


def _build_key_lookup_sql(members: str, code_column: str, flight_codes_sql: str) -> str:
    return f"""
        SELECT {code_column} AS code, min({code_column}_skey) AS skey, false AS placeholder
        FROM ({members}) GROUP BY {code_column}
        UNION ALL
        SELECT code, (SELECT count(*) FROM ({members})) + row_number() OVER (ORDER BY code), true
        FROM (SELECT DISTINCT unnest({flight_codes_sql}) AS code FROM silver)
        ANTI JOIN ({members}) ON code = {code_column}
        WHERE code IS NOT NULL
    """


FACT_WITH_INFERRED_MEMBERS = f"""
    WITH silver AS ({SILVER_FLIGHTS}),
    carriers AS ({_build_key_lookup_sql(AIRLINE_MEMBERS, "iata_airline_code", "[airline]")}),
    places AS ({_build_key_lookup_sql(
        AIRPORT_MEMBERS, "iata_airport_code", "[origin_airport, destination_airport]"
    )})
    SELECT flight_id,
        coalesce(o.skey, 0)::INT AS iata_airport_code_skey_origin,
        coalesce(d.skey, 0)::INT AS iata_airport_code_skey_dest,
        coalesce(c.skey, 0)::INT AS iata_airline_code_skey,
        coalesce(o.placeholder OR d.placeholder OR c.placeholder, true) AS inferred
    FROM silver
    LEFT JOIN places o ON o.code = origin_airport
    LEFT JOIN places d ON d.code = destination_airport
    LEFT JOIN carriers c ON c.code = airline
"""
