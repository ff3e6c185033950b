"""Read and write well-formed CSV files with headers. For untrusted input, see `csv_intake`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightmart.functions.csv_text import CSV_DIALECT

# Multiline CSV files are not splittable (one task per file), so cap the size of exported files.
RECORDS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with headers. With `schema`, malformed records fail the read.

    Otherwise the schema is inferred, which takes a second pass, and parsing is permissive.
    `multiline` allows line breaks in quoted values, but limits parallelism to one task per file.
    """
    reader = spark.read.options(
        **CSV_DIALECT, header=True, multiLine=multiline, recursiveFileLookup=True
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.schema(schema).csv(path, mode="FAILFAST")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with headers to a new directory. Nulls and empty strings become empty fields."""
    writer = df.write.options(
        **CSV_DIALECT, header=True, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)
