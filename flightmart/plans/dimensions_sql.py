"""DuckDB reference queries for the jobs in `dimensions`."""

AIRPORT_ATTRIBUTES = "airport, city, state, country, latitude, longitude"

_OPEN_VALIDITY = """
    'Y' AS current_record, TIMESTAMP '1900-01-01' AS start_date, NULL::TIMESTAMP AS end_date
"""


def nulls_first(columns: str) -> str:
    """Build an ascending, nulls-first ORDER BY list from the comma-separated `columns`."""
    return ", ".join(f"{column} NULLS FIRST" for column in columns.split(", "))


def build_airline_dimension_sql(bronze_sql: str) -> str:
    """Build the query for the airline dimension's initial load from `bronze_sql`."""
    return _build_initial_load_sql(bronze_sql, "iata_airline_code", "airline")


def build_airport_dimension_sql(bronze_sql: str) -> str:
    """Build the query for the airport dimension's initial load from `bronze_sql`."""
    return _build_initial_load_sql(bronze_sql, "iata_airport_code", AIRPORT_ATTRIBUTES)


def _build_initial_load_sql(bronze_sql: str, code_column: str, attributes: str) -> str:
    order_by = nulls_first(f"iata_code, {attributes}")
    return f"""
        SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS {code_column}_skey,
            iata_code AS {code_column}, {attributes}, {_OPEN_VALIDITY}
        FROM ({bronze_sql})
    """


AIRLINE_MEMBERS = build_airline_dimension_sql("FROM airlines")

AIRPORT_MEMBERS = build_airport_dimension_sql("FROM airports")

_SERVICE = "airline, flight_number, origin_airport, destination_airport"

SERVICE_MEMBERS = f"""
    SELECT row_number() OVER (ORDER BY {nulls_first(_SERVICE)}) AS service_skey, *, {_OPEN_VALIDITY}
    FROM (SELECT DISTINCT {_SERVICE} FROM flights)
"""

UPSERTED_AIRPORT_MEMBERS = f"""
    WITH members AS ({AIRPORT_MEMBERS}),
    latest AS (
        SELECT iata_code AS iata_airport_code, {AIRPORT_ATTRIBUTES}
        FROM airport_updates WHERE iata_code IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY iata_code ORDER BY effective_at DESC, update_id DESC) = 1
    )
    SELECT iata_airport_code_skey, iata_airport_code, {AIRPORT_ATTRIBUTES}
    FROM members ANTI JOIN latest USING (iata_airport_code)
    UNION ALL
    SELECT iata_airport_code_skey, latest.* FROM members JOIN latest USING (iata_airport_code)
    UNION ALL
    SELECT ((SELECT count(*) FROM members) + row_number() OVER (ORDER BY iata_airport_code))::INT, *
    FROM latest ANTI JOIN members USING (iata_airport_code)
"""
