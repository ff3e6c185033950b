"""Registry of end-to-end jobs that run on a directory of raw tables.

An entry point takes `(spark, data_dir)` and returns a DataFrame. It only handles orchestration:
any tables it writes go to the shared workspace, and the logic lives in the functions above it in
its module, which accept caller-supplied DataFrames and tables.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

EntryPoint = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "reports", "streaming", "models")
_REGISTRY: dict[str, EntryPoint] = {}


def entry_point(job: EntryPoint) -> EntryPoint:
    """Register a job with `flightmart run` under its function name."""
    _REGISTRY[job.__name__] = job
    return job


def get_entry_points() -> dict[str, EntryPoint]:
    """Import the job modules and return all registered entry points, keyed by name."""
    for name in _PACKAGES:
        package = importlib.import_module(f"flightmart.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_REGISTRY.items()))
