"""Directory listings as DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightmart.sources.literals import create_literal_df
from flightmart.storage import Folder

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def list_files(
    spark: SparkSession,
    folder: str,
    partition_schema: StructType | None = None,
    include_paths: Sequence[str] | None = None,
) -> DataFrame:
    """List the path, size and modification time of data files under `folder` without opening them.

    Marker, checksum and empty files are skipped. With `partition_schema`, each file also gets the
    partition values from its `column=value` directories. `include_paths` limits the listing to the
    given subdirectories.
    """
    partitions = partition_schema or StructType()
    schema = StructType(StructType.fromDDL(_FILE_COLUMNS).fields + partitions.fields)
    read_options = (
        {"basePath": folder} if partitions.names else {"recursiveFileLookup": True}
    )
    if include_paths is not None:
        paths = list(include_paths)
    elif partitions.names and not any(
        "=" in name for name in Folder(spark, folder).names()
    ):
        paths = []
    else:
        paths = [folder]
    # Without a partition directory, Spark can't distinguish partition columns from data columns.
    if paths:
        files_df = spark.read.load(paths, "binaryFile", schema, **read_options)
    else:
        files_df = create_literal_df(spark, [], schema)
    return files_df.selectExpr(
        "path", "length AS bytes", "modificationTime AS modified_at", *partitions.names
    )
