"""Read the raw Parquet tables, stored in a single directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from flightmart import schemas

RAW_TABLES = {
    "flights": schemas.FLIGHTS,
    "flight_csv_lines": schemas.FLIGHT_CSV_LINES,
    "flight_csv_mends": schemas.FLIGHT_CSV_FIXES,
    "flight_corrections": schemas.FLIGHT_CORRECTIONS,
    "flight_withdrawals": schemas.FLIGHT_WITHDRAWALS,
    "airlines": schemas.AIRLINES,
    "airports": schemas.AIRPORTS,
    "airport_updates": schemas.AIRPORT_UPDATES,
}


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table (a single file or a directory of files) with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(raw_path(data_dir, name))
