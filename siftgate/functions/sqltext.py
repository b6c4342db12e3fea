"""Quoting, binding and hashing helpers for SQL expression strings."""

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape a string or regular expression as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the expressions."""
    return f"array({', '.join(expressions)})"


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return sql_array(map(literal, values))


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`.

    Spark does not eliminate common subexpressions across CASE branches, so an expensive expression
    would otherwise be recomputed at each reference.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def nest_bindings(bindings: Mapping[str, str]) -> str:
    """Nest named expressions into one that returns the last value. Each may reference earlier bindings.

    Use this for tables too wide for whole-stage code generation. Otherwise, see `frames.with_chained_expressions`.
    """
    *preceding, (_, body) = bindings.items()
    for name, value in reversed(preceding):
        body = let(name, value, body)
    return body


def fingerprint(columns: Iterable[str], seed: int = 0) -> str:
    """Compute a 64-bit hash of the column values. Different seeds give independent hashes.

    Spark's hashes skip nulls, so each value is prefixed with a null flag to keep (null, 1) and (1, null) distinct.
    """
    return f"xxhash64({seed}, {', '.join(f'isnull({name}), {name}' for name in map(quoted, columns))})"
