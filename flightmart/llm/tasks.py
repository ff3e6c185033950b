"""Spark helpers for text operators: small-batch Python tasks and materialised intermediates."""

import io
import zipfile
from collections.abc import Callable, Sequence
from importlib import resources
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmart.session import session_defaults, set_defaults
from flightmart.storage import unique_name
from flightmart.workspace import new_owned_work_folder, stage_as_parquet

# A task's arrays use roughly 20 times as much memory as its input batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to executors and set a small Arrow batch size unless one is configured."""
    set_defaults(spark, _ARROW_BATCH_CONF)
    if spark.sparkContext not in _PREPARED_CONTEXTS:
        folder = new_owned_work_folder(spark, "code")
        zip_name = f"{unique_name('flightmart-')}.zip"
        folder.publish_bytes(zip_name, _package_archive())
        folder.remove_at_exit()
        spark.sparkContext.addPyFile(f"{folder.qualified_path}/{zip_name}")
        _PREPARED_CONTEXTS.add(spark.sparkContext)


def materialise_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as Parquet in the shared folder and clean up its shuffle files."""
    with session_defaults(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return stage_as_parquet(df, label)


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert lists, NumPy arrays or Arrow arrays to a record batch with the given `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `compute_fn` to each batch of `input_col`.

    Only `input_col` is serialised to Python. Existing columns with the same names are replaced.
    """
    prepare_tasks(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def compute_batch(values: pa.Array) -> pa.Array:
        return to_record_batch(compute_fn(values), schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't inline it into a later filter and run it again.
    udf = F.arrow_udf(
        compute_batch, StructType.fromDDL(schema_ddl)
    ).asNondeterministic()
    result_col = unique_name("_result_")
    new_columns = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, udf(input_col))
        .withColumns(new_columns)
        .drop(result_col)
    )


def hash_sample(df: DataFrame, key: Column, size: int, total_rows: int) -> DataFrame:
    """Sample at most `size` of the `total_rows` rows deterministically by hashing `key`.

    Rows are deduplicated by key, so duplicates can't inflate the sample.
    """
    hash_col = unique_name("_draw_")
    hashed = df.withColumn(hash_col, F.xxhash64(key, F.lit("sample")))
    sampled = hashed.where(F.pmod(hash_col, max(1, total_rows)) < size).dropDuplicates(
        [hash_col]
    )
    return sampled.orderBy(hash_col).limit(size).drop(hash_col)


def _package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("flightmart", resources.files("flightmart"))]
        while pending:
            path, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{path}/{child.name}", child) for child in entry.iterdir()
                ]
            elif path.endswith(".py"):
                archive.writestr(path, entry.read_bytes())
    return buffer.getvalue()
