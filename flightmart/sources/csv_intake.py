"""Ingest directories of CSV files that have headers and may contain malformed lines.

Files are read as text in input splits, so a large file is spread over many tasks. One pass parses
the records; another finds the malformed lines and their line numbers. Neither shuffles valid lines.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flightmart.functions import csv_text
from flightmart.sources.csv_lines import parse_lines, get_rejected_lines
from flightmart.storage import NULL_PARTITION
from flightmart.workspace import checkpoint_eagerly

REJECTS_SCHEMA = (
    "file_name string, path string, line_no bigint, reason string, bad_column string, "
    "line_text string"
)
CHUNK_METRICS_SCHEMA = (
    "file_name string, lines_before bigint, rows_loaded bigint, rows_rejected bigint"
)

# Uniquely identifies a file chunk. A regular file is a single chunk.
CHUNK_KEY = ("file_name", "lines_before")

_SPLIT_KEY = ("path", "split_start")


def read_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the lines of all files under `folder`, each with its file path and split offset.

    Lines end with LF or CRLF; a CR anywhere else is treated as data.
    """
    line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        stripped_line.alias("line_text"),
    )


class CsvIngestion:
    """Extracts records, rejected lines and per-file metrics from the output of `read_text`.

    Headers are filtered out because column names fail numeric validation, so the schema needs at
    least one numeric field. Files therefore need not be read in order, and a file without a header
    loses no records. If `only` is given, ingestion is limited to the files in its `path` column.
    """

    def __init__(
        self, text: DataFrame, schema: StructType, only: DataFrame | None = None
    ):
        if not any(field.dataType in csv_text.NUMBER_PATTERNS for field in schema):
            raise ValueError(
                "a header can't be told from a record without a numeric field"
            )
        self._text = text
        self._schema = schema
        self._only = only

    def records(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the typed records, preceded by the `keep` columns (`file_name` and/or `path`)."""
        lines = self._taken(self._text).withColumn("file_name", _file_name())
        return parse_lines(lines, self._schema, keep)

    def rejects(self) -> DataFrame:
        """Return rejected lines with their reasons. line_no is continuous across a file's chunks."""
        lines = self._outline.select("file_name", "path", "line_no", "line_text")
        return get_rejected_lines(lines.where("line_text IS NOT NULL"), self._schema)

    def piece_figures(self) -> DataFrame:
        """Return the loaded and rejected row counts for each file chunk."""
        line = F.col("line_text")
        return self._outline.groupBy(*CHUNK_KEY).agg(
            F.sum(F.when(line.isNull(), F.col("lines")).otherwise(0)).alias(
                "rows_loaded"
            ),
            F.count_if(~csv_text.is_blank(line) & (F.col("line_no") > 1)).alias(
                "rows_rejected"
            ),
        )

    @cached_property
    def _outline(self) -> DataFrame:
        """One numbered row per invalid line, plus one summary row per split for its valid records.

        Summary rows have a null line_text, the record count in `lines`, and the first record's
        line number in `line_no`.
        """
        line, row_id = F.col("line_text"), F.col("serial")
        # Row IDs are consecutive within a split but not stable across scans, so checkpoint them.
        summary_df = checkpoint_eagerly(
            self._text.select(
                *_SPLIT_KEY,
                F.monotonically_increasing_id().alias("serial"),
                F.when(~csv_text.is_valid_record(line, self._schema), line).alias(
                    "line_text"
                ),
            )
            .groupBy(
                *_SPLIT_KEY,
                "line_text",
                F.when(line.isNotNull(), row_id).alias("own_serial"),
            )
            .agg(F.min(row_id).alias("serial"), F.count("*").alias("lines"))
        )
        cumulative_window = Window.partitionBy("path").orderBy("split_start")
        lines_before_split = F.sum("lines").over(cumulative_window) - F.col("lines")
        offsets_df = (
            summary_df.groupBy(*_SPLIT_KEY)
            .agg(F.min(row_id).alias("serial"), F.sum("lines").alias("lines"))
            .select(*_SPLIT_KEY, (lines_before_split + 1 - row_id).alias("shift"))
        )
        chunk_line_no = row_id + F.col("shift")
        line_no = F.when(chunk_line_no == 1, 1).otherwise(
            chunk_line_no + F.col("lines_before")
        )
        keyed_df = with_chunk_key(
            self._taken(summary_df).join(offsets_df, list(_SPLIT_KEY))
        )
        return keyed_df.withColumn("line_no", line_no)

    def _taken(self, df: DataFrame) -> DataFrame:
        return df if self._only is None else df.join(self._only, "path", "left_semi")


def with_chunk_key(df: DataFrame) -> DataFrame:
    """Add the `CHUNK_KEY` columns, derived from `path`.

    Files under `file_name=<name>/lines_before=<n>` are chunks of one file written by `land_lines`.
    """
    line_offset = F.regexp_extract(
        "path", r"/file_name=[^/]*/lines_before=(\d+)/[^/]*$", 1
    )
    lines_before = F.coalesce(line_offset.try_cast("bigint"), F.lit(0))
    return df.withColumns({"file_name": _file_name(), "lines_before": lines_before})


def _file_name() -> Column:
    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    path = F.col("path")
    grandparent_dir = F.substring_index(F.substring_index(path, "/", -3), "/", 1)
    # Partition directory names are encoded twice: once by the writer and again as part of a URI.
    partition_value = percent_decode(
        percent_decode(F.substring_index(grandparent_dir, "=", -1))
    )
    return (
        F.when(grandparent_dir == f"file_name={NULL_PARTITION}", "")
        .when(grandparent_dir.startswith("file_name="), partition_value)
        .otherwise(percent_decode(F.substring_index(path, "/", -1)))
    )
