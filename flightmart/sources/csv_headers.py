"""Read directories of CSV files with differing headers and merge their schemas.

Spark applies one header to all files in a read. Files are therefore grouped by header line, each
group is read as strings with its own column names, and types are inferred across all groups.
"""

import csv
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flightmart.sources.csv_files import read_csv
from flightmart.sources.csv_intake import read_text
from flightmart.storage import read_first_lines

_INTEGER_PATTERN = "(0|-?[1-9][0-9]*)"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Regex for each type, narrowest first. A column stays a string if casting would lose information,
# such as the leading zero of a code or the last digits of a very large number.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"-?(0|[1-9][0-9]{0,14})(\.[0-9]+([eE][+-]?[0-9]+)?)?",
    "boolean": "true|false",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}

_GLOB_ESCAPES = str.maketrans({character: f"\\{character}" for character in "\\*?[]{}"})


def read_csv_by_headers(spark: SparkSession, directory: str) -> DataFrame:
    """Read all CSV files under `directory` and union them by lowercased column name.

    Columns missing from a file are filled with nulls, and all-null columns stay strings. A record
    whose field count differs from its header fails the read.
    """
    groups = _group_files_by_header(spark, directory)
    if not groups:
        raise ValueError(f"{directory} holds no CSV file with a header")
    dfs = [
        read_csv(spark, paths, _build_string_schema(header), multiline=True)
        for header, paths in groups
    ]
    raw_df = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

    columns = {
        name: F.col("`" + name.replace("`", "``") + "`") for name in raw_df.columns
    }
    # A single type check over the exploded values is much faster than one check per column.
    cells = raw_df.select(
        F.posexplode(F.array(*columns.values())).alias("place", "value")
    )
    cell_masks = cells.select(
        "place", _compatible_types_mask(F.col("value")).alias("fits")
    )
    column_masks = dict(cell_masks.groupBy("place").agg(F.bit_and("fits")).collect())
    typed_cols = [
        col.cast(_get_narrowest_type(column_masks.get(i)))
        for i, col in enumerate(columns.values())
    ]
    return raw_df.select(*typed_cols).toDF(*columns)


def _group_files_by_header(
    spark: SparkSession, directory: str
) -> list[tuple[str, list[str]]]:
    """Return each distinct header line with the glob-escaped paths of the files that use it."""
    paths = sorted(map(unquote, read_text(spark.read, directory).inputFiles()))
    paths_by_header = defaultdict(list)
    for path, first_line in zip(paths, read_first_lines(spark, paths)):
        if line := first_line.decode("utf-8-sig", "replace"):
            header = line.removesuffix("\n").removesuffix("\r")
            paths_by_header[header].append(path.translate(_GLOB_ESCAPES))
    return sorted(paths_by_header.items())


def _build_string_schema(header: str) -> StructType:
    (names,) = csv.reader([header.removeprefix("\ufeff").encode().lower().decode()])
    if not names or not all(names) or len(set(names)) < len(names):
        raise ValueError(f"a header must name each of its columns, once: {header!r}")
    return StructType([StructField(name, StringType()) for name in names])


def _compatible_types_mask(value: Column) -> Column:
    """Return a bitmask of the types that can represent `value`, or null if `value` is null."""
    bits = [
        F.when(value.rlike(rf"\A({pattern})\z") & _is_in_range(value, name), 1 << bit)
        for bit, (name, pattern) in enumerate(_TYPE_PATTERNS.items())
    ]
    # Fast path: most values are small integers, which always fit int, bigint and double.
    is_small_int = value.rlike(r"\A(0|-?[1-9][0-9]{0,8})\z")
    return F.when(is_small_int, 0b111).when(
        ~is_small_int, sum(bit.otherwise(0) for bit in bits)
    )


def _is_in_range(value: Column, type_name: str) -> Column:
    # Failed casts throw inside Spark, so casting long IDs to int would cost an exception per row.
    if type_name == "int":
        return value.try_cast("bigint").between(-(2**31), 2**31 - 1)
    return value.try_cast(type_name).isNotNull()


def _get_narrowest_type(mask: int | None) -> str:
    compatible_types = (
        name for bit, name in enumerate(_TYPE_PATTERNS) if (mask or 0) >> bit & 1
    )
    return next(compatible_types, "string")
