"""Runs DuckDB queries against a warehouse directory and compares the results with Spark's."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from siftgate.sources.schemas import REQUIRED_COLUMNS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in REQUIRED_COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def diff_tables(actual: pa.Table, expected: pa.Table) -> str:
    """Describe the first mismatch, or return an empty string. Ignores row order and floating-point rounding error."""
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns {schemas[0]} are not {schemas[1]}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if not all(map(_values_match, actual_row, expected_row)):
            return f"row {actual_row} is not {expected_row}; {actual.num_rows} rows against {expected.num_rows}"
    return (
        ""
        if actual.num_rows == expected.num_rows
        else f"{actual.num_rows} rows against {expected.num_rows}"
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
