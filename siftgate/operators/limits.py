"""Detects values that overflow their declared type or exceed their length limit."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from siftgate.functions import coercion
from siftgate.functions.sqltext import quoted, sql_array, string_array_literal
from siftgate.functions.text import trim_whitespace

VIOLATIONS_COLUMN = "_breaches"

_EMPTY_VIOLATIONS = "CAST(array() AS ARRAY<STRUCT<column_name: STRING, violation: STRING, text_length: INT>>)"
_MONEY_LIMIT = "1e16"


def limit_violations_expr(
    df: DataFrame, types: Mapping[str, str], text_limits: Mapping[str, int]
) -> str:
    """Build a SQL expression listing the violations in a row's raw values. Null and unparseable values are ignored."""
    column_groups = defaultdict(list)
    for name, dtype in df.dtypes:
        declared_type = types.get(name)
        needs_check = {
            "string": name in text_limits,
            "int": dtype != "int",
            "float": True,
        }.get(declared_type)
        if needs_check:
            column_groups[declared_type, dtype, text_limits.get(name)].append(name)

    prechecks = ["false"]
    violation_arrays = [_EMPTY_VIOLATIONS]
    for (declared_type, dtype, limit), names in column_groups.items():
        values = list(map(quoted, names))
        violation, condition, length = _violation_spec("v", declared_type, dtype, limit)
        struct_expr = f"struct({string_array_literal(names)}[i] AS column_name, '{violation}' AS violation, {length} AS text_length)"
        prechecks.append(_violation_precheck(values, declared_type, dtype, limit))
        violation_arrays.append(
            f"transform({sql_array(values)}, (v, i) -> IF({condition}, {struct_expr}, NULL))"
        )
    return f"IF({' OR '.join(prechecks)}, array_compact(concat({', '.join(violation_arrays)})), {_EMPTY_VIOLATIONS})"


def list_violations(df: DataFrame, key: str) -> DataFrame:
    """Explode `VIOLATIONS_COLUMN`, built by `limit_violations_expr`, into one row per record and violating column."""
    return df.selectExpr(f"{quoted(key)} AS uid", f"inline({VIOLATIONS_COLUMN})")


def _violation_precheck(
    values: Sequence[str], declared_type: str, dtype: str, limit: int | None
) -> str:
    """Build a cheap predicate over a column group that lets almost all rows skip the exact check."""
    if declared_type == "string":
        return f"greatest(0, {', '.join(f'octet_length({value})' for value in values)}) > {limit}"
    if declared_type == "float" and dtype == "double":
        return f"greatest(0D, {', '.join(f'abs({value})' for value in values)}) >= {_MONEY_LIMIT}"
    # A number that overflows has at least ten digits or an exponent.
    return f"concat_ws(' ', {', '.join(f'CAST({value} AS STRING)' for value in values)}) RLIKE '[0-9]{{10}}|[eE]'"


def _violation_spec(
    value: str, declared_type: str, dtype: str, limit: int | None
) -> tuple[str, str, str]:
    """Return the violation type that applies to a value, its SQL condition, and the length expression to report."""
    if declared_type == "string":
        length = f"length({trim_whitespace(value)})"
        return "too_long", f"{length} > {limit}", length
    if declared_type == "int":
        return (
            "int_overflow",
            f"abs({coercion.to_integral_double(value, dtype)} + 0.5D) > {2**31}",
            "int(NULL)",
        )
    magnitude = f"abs({coercion.to_double(value, dtype)})"
    return (
        "decimal_overflow",
        f"{magnitude} >= {_MONEY_LIMIT} AND {magnitude} < double('Infinity')",
        "int(NULL)",
    )
