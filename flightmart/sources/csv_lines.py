"""Parse and write CSV text stored as (file_name, line_no, line_text) rows, one record per line.

Line 1 of a file is its header. Apart from headers and blank lines, every line is returned by either
`get_valid_records` or `get_rejected_lines`. Both also support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.functions import csv_text

LINES_PER_CHUNK = 1_000_000


def _is_data_line() -> Column:
    return F.col("line_no") != 1


def parse_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns and the typed fields of each row with a valid line_text."""
    line = F.col("line_text")
    return (
        lines.where(csv_text.is_valid_record(line, schema))
        .select(*keep, csv_text.parse_record(line, schema).alias("record"))
        .select(*keep, "record.*")
    )


def get_valid_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the typed records, each with its file_name and line_no."""
    return parse_lines(
        lines.where(_is_data_line()), schema, keep=["file_name", "line_no"]
    )


def get_rejected_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return malformed lines with the reject reason and, for type errors, the first bad column."""
    line = F.col("line_text")
    raw_values = csv_text.parse_record(line, csv_text.to_string_schema(schema))
    lineage_columns = [name for name in lines.columns if name != "line_text"]
    return (
        lines.where(
            _is_data_line()
            & ~csv_text.is_valid_record(line, schema)
            & ~csv_text.is_blank(line)
        )
        .withColumn("reason", csv_text.reject_reason(line, schema))
        .withColumn("values", F.when(F.col("reason") == "type", raw_values))
        .withColumn("bad_column", csv_text.first_invalid_field(F.col("values"), schema))
        .select(*lineage_columns, "reason", "bad_column", "line_text")
    )


def infer_field_types(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the narrowest type fitting all values, and their count, per file and field position.

    Only the schema's field count matters: lines with a different field count are skipped.
    """
    line, value = F.col("line_text"), F.col("value")
    string_schema = csv_text.to_string_schema(schema)
    type_names = [
        data_type.simpleString() for data_type in csv_text.NUMBER_PATTERNS
    ] + ["string"]
    string_rank = F.lit(len(type_names) - 1)
    type_rank = F.coalesce(
        *[
            F.when(csv_text.matches_type(value, data_type), rank)
            for rank, data_type in enumerate(csv_text.NUMBER_PATTERNS)
        ],
        string_rank,
    )
    # Skipped lines still emit their field positions, so every file appears in the result.
    is_parsable = _is_data_line() & csv_text.is_valid_record(line, string_schema)
    values = F.array(*[f"record.`{name}`" for name in schema.names])
    return (
        lines.withColumn(
            "record", F.when(is_parsable, csv_text.parse_record(line, string_schema))
        )
        .select("file_name", values.alias("values"))
        .select("file_name", F.posexplode_outer("values").alias("index", "value"))
        .groupBy("file_name", "index")
        .agg(
            F.max(F.when(value.isNotNull(), type_rank)).alias("width"),
            F.count(value).alias("count"),
        )
        .select(
            "file_name",
            (F.col("index") + 1).alias("field_position"),
            F.get(F.lit(type_names), F.coalesce("width", string_rank)).alias(
                "inferred_type"
            ),
            F.col("count").alias("value_count"),
        )
    )


def land_lines(
    lines: DataFrame,
    folder: str,
    schema: StructType,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Rebuild the source CSV files from `lines` and append them to `folder`.

    Each file becomes a `file_name=<name>` partition. Large files are split into chunks, each with
    a header, so they can be written in parallel. A chunk's `lines_before` partition value is the
    number of lines that precede it in the file, excluding the header.
    """
    chunk_index = F.greatest(
        F.floor((F.col("line_no") - 2) / lines_per_piece), F.lit(0)
    )
    chunked_df = lines.withColumn("lines_before", chunk_index * lines_per_piece)
    header = F.lit(",".join(schema.names).upper()).alias("line_text")
    headers_df = chunked_df.groupBy("file_name", "lines_before").agg(header)
    (
        headers_df.unionByName(
            chunked_df.where(_is_data_line()), allowMissingColumns=True
        )
        .repartition("file_name", "lines_before")
        .sortWithinPartitions("file_name", "lines_before", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name", "lines_before")
        .text(folder, lineSep="\r\n")
    )
