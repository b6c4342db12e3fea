"""Coerces values to their declared types. Invalid values become null instead of raising an error.

Each converter takes a SQL expression and the name of its stored Spark type. Values that already have a
compatible type are only range-checked; all others are parsed from their string representation.
"""

from siftgate.functions.periods import LOCAL_ZONE
from siftgate.functions.sqltext import let, literal
from siftgate.functions.text import trim_to_null, trim_whitespace

MONEY = "DECIMAL(18,2)"
INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")

# Stricter than Spark's casts, which also accept values such as 'NaN', '1d' and '2025-3'.
_NUMBER = literal(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
_TIMESTAMP = literal(
    r"\A[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
)

# Full days within the nanosecond timestamp range. Values outside it are placeholders or use another calendar era.
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '1677-09-22 00:00:00'"
_MAX_TIMESTAMP_EXCLUSIVE = "TIMESTAMP_NTZ '2262-04-11 00:00:00'"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN abs({number}) < double('Infinity') THEN {number} END"


def to_local_timestamp(instant: str) -> str:
    """Convert an instant to a TIMESTAMP_NTZ in `LOCAL_ZONE`. A plain cast would use the session time zone."""
    utc_timestamp = f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"convert_timezone('UTC', '{LOCAL_ZONE}', {utc_timestamp})"


def to_text(value: str, stored: str) -> str:
    """Convert to a trimmed string, replacing blanks with null."""
    return trim_to_null(_as_string(value, stored))


def to_double(value: str, stored: str) -> str:
    """Convert to a double. Numeric strings that overflow become infinite."""
    if stored == "double":
        return value
    return _with_trimmed_text(
        value, stored, f"CASE WHEN t RLIKE {_NUMBER} THEN try_cast(t AS DOUBLE) END"
    )


def to_money(value: str, stored: str) -> str:
    """Round the number's shortest decimal representation to cents, with ties away from zero."""
    is_exact = stored.startswith("decimal") or stored in INTEGRAL_TYPES
    return f"try_cast({value if is_exact else to_double(value, stored)} AS {MONEY})"


def to_integral_double(value: str, stored: str) -> str:
    """Convert an integer of any size to a double, exact up to 2^53. Fractional or invalid values become null."""
    return _with_trimmed_text(
        value, stored, f"CASE WHEN {_is_integral('t')} THEN try_cast(t AS DOUBLE) END"
    )


def to_int(value: str, stored: str) -> str:
    """Convert to a 32-bit integer, accepting integral values such as '1.0' and '1e3'."""
    number = value if stored in INTEGRAL_TYPES else to_integral_double(value, stored)
    return number if stored == "int" else f"try_cast({number} AS INT)"


def to_bigint(value: str, stored: str) -> str:
    """Convert an integral value to a 64-bit integer."""
    if stored in INTEGRAL_TYPES:
        return f"CAST({value} AS BIGINT)"
    exact_cast = "IF(try_cast(t AS DOUBLE) = 0, 0, try_cast(try_cast(t AS DECIMAL(38,0)) AS BIGINT))"
    return _with_trimmed_text(
        value, stored, f"CASE WHEN {_is_integral('t')} THEN {exact_cast} END"
    )


def to_timestamp(value: str, stored: str) -> str:
    """Convert to a local timestamp (midnight for dates). Strings are yyyy-MM-dd or yyyy/MM/dd with optional time."""
    range_check = f"CASE WHEN {{0}} >= {_MIN_TIMESTAMP} AND {{0}} < {_MAX_TIMESTAMP_EXCLUSIVE} THEN {{0}} END"
    if stored == "timestamp_ntz":
        return range_check.format(value)
    if stored in ("timestamp", "date"):
        return range_check.format(
            to_local_timestamp(value)
            if stored == "timestamp"
            else f"CAST({value} AS TIMESTAMP_NTZ)"
        )
    parse_expr = f"CASE WHEN t RLIKE {_TIMESTAMP} THEN try_cast(replace(t, '/', '-') AS TIMESTAMP_NTZ) END"
    return let(
        "parsed",
        _with_trimmed_text(value, stored, parse_expr),
        range_check.format("parsed"),
    )


def to_boolean(value: str, stored: str) -> str:
    """Convert to a boolean, accepting the strings true, false, 1 and 0 (case-insensitive)."""
    if stored == "boolean":
        return value
    when_clauses = "WHEN 'true' THEN true WHEN '1' THEN true WHEN 'false' THEN false WHEN '0' THEN false"
    return _with_trimmed_text(value, stored, f"CASE lower(t) {when_clauses} END")


def _as_string(value: str, stored: str) -> str:
    return value if stored == "string" else f"CAST({value} AS STRING)"


def _with_trimmed_text(value: str, stored: str, body: str) -> str:
    """Evaluate `body` with `t` bound to the value as a trimmed string."""
    return let("t", trim_whitespace(_as_string(value, stored)), body)


def _is_integral(text: str) -> str:
    """Check whether a string represents an integer, inspecting its digits to avoid precision loss."""
    integer_part = f"regexp_extract({text}, '^[+-]?([0-9]*)')"
    fractional_part = f"regexp_extract({text}, '[.]([0-9]*)')"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)') AS DOUBLE), 0)"
    last_nonzero = (
        f"length(trim(TRAILING '0' FROM concat({integer_part}, {fractional_part})))"
    )
    no_fraction = (
        f"{last_nonzero} = 0 OR {last_nonzero} <= length({integer_part}) + {exponent}"
    )
    return f"({text} RLIKE {_NUMBER} AND ({text} NOT RLIKE '[.eE]' OR {no_fraction}))"
