"""Load source tables by name and validate their schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate.concurrency import run_in_parallel
from siftgate.errors import SchemaError
from siftgate.functions import coercion
from siftgate.functions.periods import VERSION_TIME
from siftgate.operators.conform import lowercase_columns
from siftgate.sources.catalog import scan_rule_reference
from siftgate.sources.schemas import (
    CONVERTED_TYPES,
    REQUIRED_COLUMNS,
    VERSIONED_TABLES,
    WIDER_TYPES,
)


class Warehouse:
    """Access to source tables by name, e.g. `warehouse["project_history"]`. Each table is loaded once."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create a warehouse over tables stored as `<data_dir>/<name>.parquet` files or folders."""
        return cls(spark, lambda name: spark.read.parquet(parquet_path(data_dir, name)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Warehouse:
        """Create a warehouse over a database in the session catalog, such as a Hive metastore."""
        return cls(spark, lambda name: spark.table(f"{namespace}.{name}"))

    def as_of(self, cutoff: datetime) -> Warehouse:
        """Return a point-in-time view without versions at or after `cutoff` (local time). Undated versions are kept."""
        predicate = (
            f"({VERSION_TIME} < TIMESTAMP_NTZ '{cutoff.isoformat()}') IS NOT FALSE"
        )
        return Warehouse(
            self.spark,
            lambda name: self[name].filter(
                predicate if name in VERSIONED_TABLES else "true"
            ),
        )

    def open(self, names: Iterable[str]) -> None:
        """Load tables in parallel, so that a job fails fast if one is missing or has an invalid schema."""
        run_in_parallel(
            self.spark,
            *(
                partial(self.__getitem__, name)
                for name in set(names) - self._tables.keys()
            ),
        )

    @cached_property
    def rule_reference(self) -> DataFrame:
        """Rule metadata, ready to be joined to rule results."""
        return scan_rule_reference(self["ref_rule"], self._described_rules)

    @property
    def has_rule_reference(self) -> bool:
        """Whether the rule reference table has any rows."""
        return self._described_rules > 0

    @cached_property
    def _described_rules(self) -> int:
        return self["ref_rule"].count()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = check_schema(self._open_table(name), name)
        return self._tables[name]


def parquet_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a Parquet warehouse."""
    return f"{data_dir}/{name}.parquet"


def scan_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a Parquet warehouse."""
    return Warehouse.from_parquet(spark, data_dir)[name]


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Lowercase column names and cast compatible types. Raise if a required column is missing or incompatible."""
    df = lowercase_columns(df)
    source_types = {column: dtype.partition("(")[0] for column, dtype in df.dtypes}
    mismatched = {
        column: dtype
        for column, dtype in REQUIRED_COLUMNS.get(name, {}).items()
        if source_types.get(column) not in (dtype, WIDER_TYPES.get(dtype, dtype))
    }
    errors = [
        f"{column} must be {dtype} but is {source_types.get(column, 'missing')}"
        for column, dtype in mismatched.items()
        if source_types.get(column) not in CONVERTED_TYPES.get(dtype, ())
    ]
    if errors:
        raise SchemaError(f"table {name}: " + "; ".join(errors))
    casts = {
        column: F.expr(_cast_expr(column, source_types[column], dtype))
        for column, dtype in mismatched.items()
    }
    return df.withColumns(casts) if casts else df


def _cast_expr(column: str, source_type: str, dtype: str) -> str:
    if source_type == "timestamp":
        return coercion.to_local_timestamp(column)
    converters = {
        "int": coercion.to_int,
        "bigint": coercion.to_bigint,
        "boolean": coercion.to_boolean,
    }
    return (
        converters[dtype](column, source_type)
        if dtype in converters
        else f"CAST({column} AS {dtype})"
    )
