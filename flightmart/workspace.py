"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Whatever a job must read again lives there and not on an executor, so it outlasts the loss of one.
"""

import hashlib
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightmart.storage import ManagedFolder, unique_name

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temp folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightmart-"))
        root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_get_work_root(spark)}/{unique_name(f'{label}-')}"


def get_stable_folder(spark: SparkSession, label: str, key: str) -> str:
    """Return a deterministic path in the shared folder for `label` and `key`."""
    return f"{_get_work_root(spark)}/{label}/{hashlib.sha256(key.encode()).hexdigest()[:16]}"


def new_owned_work_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Like `new_work_folder`, but return a managed folder for this run to clean up."""
    return ManagedFolder(spark, _get_work_root(spark), f"{label}-")


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Materialize `df` immediately and truncate its lineage."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet and read it back.

    Unlike a checkpoint, the result has size statistics that Spark uses to choose join strategies.
    The files are kept until the application exits, since downstream DataFrames may still read them.
    """
    folder = new_owned_work_folder(df.sparkSession, label)
    try:
        return _write_and_read_back(df, folder.path)
    finally:
        folder.remove_at_exit()


@contextmanager
def scratch_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Like `stage_as_parquet`, but delete the files when the `with` block exits."""
    folder = new_owned_work_folder(df.sparkSession, "scratch")
    try:
        yield _write_and_read_back(df, folder.path)
    finally:
        folder.remove()


def _get_work_root(spark: SparkSession) -> str:
    return f"{get_shared_root(spark)}/flightmart"


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
