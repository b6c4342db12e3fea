"""Discovers named queries: public functions that take a Spark session and a Parquet warehouse directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siftgate import audits, models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function whose required parameters are exactly `spark` and `data_dir`, keyed by name."""
    queries = {}
    for package in (plans, audits, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in vars(module).items():
                if (
                    not name.startswith("_")
                    and _is_query(function)
                    and function.__module__ == module.__name__
                ):
                    queries[name] = function
    return queries


def _is_query(candidate: object) -> bool:
    if not inspect.isfunction(candidate):
        return False
    parameters = inspect.signature(candidate).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
