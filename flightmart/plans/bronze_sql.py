"""DuckDB reference queries for the jobs in `bronze`."""

from flightmart.schemas import FLIGHT_RECORD

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# Each field's 1-based position, name and SQL type.
_FIELDS = [
    (position, field.name, field.dataType.simpleString())
    for position, field in enumerate(FLIGHT_RECORD, start=1)
]


def is_integer(value: str, sql_type: str) -> str:
    """Build a SQL check that `value` is an optionally signed digit string that fits `sql_type`."""
    matches_pattern = f"regexp_full_match({value}, '[+-]?[0-9]+')"
    return f"({matches_pattern} AND try_cast({value} AS {sql_type}) IS NOT NULL)"


# Split non-blank, non-header lines into fields. `fields` is null if the quoting is malformed.
SPLIT_LINES = f"""
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        ) END AS fields
    FROM flight_csv_lines
    WHERE line_no <> 1 AND NOT regexp_full_match(line_text, ' *')
"""

_TYPE_MISMATCH_CASES = " ".join(
    f"WHEN fields[{pos}] IS NOT NULL AND NOT {is_integer(f'fields[{pos}]', sql_type)} THEN '{name}'"
    for pos, name, sql_type in _FIELDS
    if sql_type != "string"
)

VALIDATED_LINES = f"""
    SELECT *,
        CASE WHEN len(fields) = 27 THEN CASE {_TYPE_MISMATCH_CASES} END END AS bad_column,
        CASE WHEN fields IS NULL THEN 'quoting'
             WHEN len(fields) <> 27 THEN 'field_count'
             WHEN bad_column IS NOT NULL THEN 'type' END AS reason
    FROM ({SPLIT_LINES})
"""

TYPED_FIELDS = ", ".join(
    f'try_cast(fields[{pos}] AS {sql_type}) AS "{name}"'
    for pos, name, sql_type in _FIELDS
)

RECORDS_WITH_LINEAGE = f"""
    SELECT file_name, line_no, {TYPED_FIELDS} FROM ({VALIDATED_LINES}) WHERE reason IS NULL
"""

BRONZE_FLIGHTS = f"SELECT * EXCLUDE (file_name, line_no) FROM ({RECORDS_WITH_LINEAGE})"

BRONZE_AIRLINES = """
    SELECT nullif(iata_code, '') AS iata_code, nullif(airline, '') AS airline FROM airlines
"""

BRONZE_AIRPORTS = """
    SELECT nullif(iata_code, '') AS iata_code, nullif(airport, '') AS airport,
        nullif(city, '') AS city, nullif(state, '') AS state, nullif(country, '') AS country,
        latitude, longitude
    FROM airports
"""

CSV_FLIGHTS_BY_MONTH = f"""
    SELECT month, count(*) AS row_count, sum(arrival_delay)::BIGINT AS arrival_delay_sum
    FROM ({BRONZE_FLIGHTS}) GROUP BY month
"""

EVOLVED_SCHEMA_VERSIONS_BY_MONTH = f"""
    WITH loaded AS ({BRONZE_FLIGHTS}),
    widened AS (SELECT * FROM loaded UNION ALL BY NAME SELECT * FROM flights)
    SELECT 0 AS version, month, count(*) AS row_count, 0::BIGINT AS stamped_rows, 27 AS column_count
    FROM loaded GROUP BY month
    UNION ALL
    SELECT 1, month, count(*), count(received_at), 28 FROM widened GROUP BY month
"""
