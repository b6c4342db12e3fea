"""Brings a table to its declared types in one projection."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from siftgate.errors import SchemaError
from siftgate.functions import coercion
from siftgate.functions.geometry import source_point
from siftgate.functions.sqltext import quoted

COERCERS: dict[str, Callable[[str, str], str]] = {
    "string": coercion.to_text,
    "int": coercion.to_int,
    "bigint": coercion.to_bigint,
    "float": coercion.to_money,
    "timestamp": coercion.to_timestamp,
    "boolean": coercion.to_boolean,
    "geometry": lambda value, stored: source_point(
        f"hex({value})" if stored == "binary" else value
    ),
}

# The declared type that a stored type stands for, unless the column is declared otherwise.
_IMPLIED_TYPES = {
    "string": "string",
    "tinyint": "int",
    "smallint": "int",
    "int": "int",
    "bigint": "bigint",
    "float": "float",
    "double": "float",
    "decimal": "float",
    "date": "timestamp",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp",
    "boolean": "boolean",
}


def lowercase_columns(table: DataFrame) -> DataFrame:
    """The table with lower-case column names."""
    names = [name.lower() for name in table.columns]
    if len(set(names)) < len(names):
        repeated = sorted({name for name in names if names.count(name) > 1})
        raise SchemaError(f"columns differ only in letter case: {', '.join(repeated)}")
    return table if names == table.columns else table.toDF(*names)


def declared_types(table: DataFrame, exceptions: Mapping[str, str]) -> dict[str, str]:
    """Every column's declared type: the one that its stored type implies, unless it is among the exceptions."""
    implied = {
        name.lower(): _IMPLIED_TYPES.get(stored.partition("(")[0])
        for name, stored in table.dtypes
    }
    return {
        **{name: kind for name, kind in implied.items() if kind},
        **_normalize_types(exceptions),
    }


def conform_schema(
    table: DataFrame, types: Mapping[str, str], extra: Iterable[str] = ()
) -> DataFrame:
    """Coerce each declared column, turning what cannot be read into null.

    Names and types match in any letter case. Declared columns that are absent are skipped, and undeclared
    ones pass through. `extra` expressions are appended and see the values as they were stored.
    """
    table = lowercase_columns(table)
    types = _normalize_types(types)
    projection = []
    for name, stored in table.dtypes:
        if name not in types:
            projection.append(quoted(name))
        elif types[name] in COERCERS:
            projection.append(
                f"{COERCERS[types[name]](quoted(name), stored)} AS {quoted(name)}"
            )
        else:
            raise SchemaError(
                f"column {name} has the unknown type {types[name]!r}; use {', '.join(COERCERS)}"
            )
    return table.selectExpr(*projection, *extra)


def clean_strings(table: DataFrame) -> DataFrame:
    """Trim every text column and turn blanks into nulls."""
    return conform_schema(
        table, {name: "string" for name, stored in table.dtypes if stored == "string"}
    )


def _normalize_types(types: Mapping[str, str]) -> dict[str, str]:
    return {name.lower(): kind.lower() for name, kind in types.items()}
