"""Shared SQL fragments for the DuckDB reference implementations of the named queries.

The reference queries favour clarity over speed and share no code with the Spark jobs that are tested against them.
"""

_SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def trim(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def clean(text: str) -> str:
    """Trim a string, replacing blanks with null."""
    return f"nullif({trim(text)}, '')"


def number(text: str) -> str:
    """Parse a numeric string as a double."""
    return (
        f"TRY_CAST(nullif(regexp_extract({trim(text)}, '^{_NUMBER}$'), '') AS DOUBLE)"
    )


def to_integer(text: str) -> str:
    """Parse a numeric string as a 32-bit integer. Fractional values become null."""
    return f"CASE WHEN {number(text)} = trunc({number(text)}) THEN TRY_CAST({number(text)} AS INT) END"


def round_to_cents(value: str) -> str:
    """Round a double's shortest decimal representation to cents."""
    return f"TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(18,2))"


def timestamp_in_range_or_null(timestamp_expr: str) -> str:
    """Replace timestamps outside the supported range with null."""
    return f"CASE WHEN CAST({timestamp_expr} AS DATE) BETWEEN '1677-09-22' AND '2262-04-10' THEN {timestamp_expr} END"


def timestamp(text: str) -> str:
    """Parse a date or datetime string as a timestamp."""
    pattern = r"^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$"
    return timestamp_in_range_or_null(
        f"TRY_CAST(regexp_extract({trim(text)}, '{pattern}') AS TIMESTAMP)"
    )


def boolean(text: str) -> str:
    """Parse a string as a boolean."""
    return f"MAP {{'true': true, '1': true, 'false': false, '0': false}}[lower({trim(text)})]"


def changed_between(start_date: str, end_date: str) -> str:
    """Check whether a row was created or updated in the inclusive date range, using three-valued logic."""
    date_range = f"BETWEEN {start_date} AND {end_date}"
    return f"(CAST(createddate AS DATE) {date_range} OR CAST(updateddate AS DATE) {date_range})"


def decode_big_endian_double(digits: str) -> str:
    """Decode 16 big-endian hex digits as a double. NaN and infinite values become null."""
    sign_exp = f"CAST('0x' || left({digits}, 3) AS INT)"
    fraction = f"CAST('0x' || right({digits}, 13) AS BIGINT)"
    magnitude = f"CASE {sign_exp} % 2048 WHEN 2047 THEN NULL WHEN 0 THEN {fraction} * pow(2, -1074)"
    return f"IF({sign_exp} >= 2048, -1, 1) * {magnitude} ELSE (1 + {fraction} / pow(2, 52)) * pow(2, {sign_exp} % 2048 - 1023) END"


def swap_bytes(digits: str) -> str:
    """Reverse the byte order of 16 hex digits."""
    return rf"regexp_replace({digits}, '{'(..)' * 8}', '\8\7\6\5\4\3\2\1')"


def with_coordinates(relation: str, column: str) -> str:
    """Add `lat`, `lon` and `ewkb` from a source-format point, plus an `is_point` flag for valid coordinates."""
    return f"""(
        SELECT *, {decode_big_endian_double(swap_bytes("digits[13:28]"))} AS lat,
               {decode_big_endian_double(swap_bytes("digits[29:44]"))} AS lon,
               '0101000020e6100000' || digits[29:44] || digits[13:28] AS ewkb,
               coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS is_point
        FROM (SELECT *, nullif(regexp_extract(replace(lower({trim(column)}), '0x', ''),
                                              '^e6100000010c[0-9a-f]{{32}}$'), '') AS digits FROM {relation}))"""


def with_version_order(table: str) -> str:
    """Add `version_time` and a `tie` column that breaks ties by ordering on all columns."""
    return f"""(
        SELECT *, coalesce(updateddate, createddate) AS version_time, row_number() OVER () AS tie
        FROM (FROM {table} ORDER BY ALL NULLS FIRST))"""


def latest_per_key(table: str, *keys: str) -> str:
    """Deduplicate to the latest row per non-null key, adding the key's `duplicatedcount`."""
    return f"""(
        SELECT * EXCLUDE (tie), coalesce(nullif(count(*) OVER same_key, 1), 0) AS duplicatedcount
        FROM {with_version_order(table)} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
        WINDOW same_key AS (PARTITION BY {", ".join(keys)})
        QUALIFY row_number() OVER (same_key ORDER BY version_time DESC NULLS LAST, tie DESC) = 1)"""


PROJECTS = latest_per_key("project_history", "projectid")
REQUESTS = latest_per_key("request_history", "budgetrequestid")
PAYMENTS = latest_per_key("monthly_payments", "paymentid")
LATEST_REQUEST_PER_PROJECT = latest_per_key("request_history", "projectid")

PAYMENT_CHAINS = f"""(
    SELECT payment.projectid AS payment_projectid, payment.paymentid AS payment_paymentid,
           line.paymentid AS source_paymentid, line.gscodedetailid AS source_gscodedetailid,
           code.gscodedetailid AS code_gscodedetailid, code.amount
    FROM {latest_per_key("monthly_payments", "projectid")} payment
    LEFT JOIN {latest_per_key("payment_sources", "paymentid")} line ON line.paymentid = payment.paymentid
    LEFT JOIN (SELECT gscodedetailid, max(amount) AS amount FROM code_details GROUP BY ALL) code
           ON code.gscodedetailid = line.gscodedetailid)"""
