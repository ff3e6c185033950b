"""DuckDB reference query for the job in `integrity`."""

# A refresh must leave no orphaned or duplicate keys. Duplicate codes originate in bronze.
EXPECTED_INTEGRITY_RESULTS = """
    SELECT 'flights_fact' AS table_name, check_name, 0::BIGINT AS offending_rows
    FROM unnest(['orphaned_origin', 'orphaned_destination', 'orphaned_airline']) t(check_name)
    UNION ALL SELECT 'airlines_dim', 'repeated_key', 0
    UNION ALL SELECT 'airports_dim', 'repeated_key', 0
    UNION ALL SELECT 'airlines_dim', 'code_open_twice', count(*) FROM airlines a
              WHERE (SELECT count(*) FROM airlines b WHERE b.iata_code = a.iata_code) > 1
    UNION ALL SELECT 'airports_dim', 'code_open_twice', count(*) FROM airports a
              WHERE (SELECT count(*) FROM airports b WHERE b.iata_code = a.iata_code) > 1
"""
