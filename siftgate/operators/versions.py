"""Deduplicates a history table to the latest version of each record.

The latest row has the greatest version time. Ties are broken by taking the greatest row, comparing columns in table
order with nulls lowest, so the result is deterministic regardless of arrival order or partitioning.

This uses an aggregate rather than a ranking window: with map-side partial aggregation, even a heavily skewed key
shuffles only one row per task. The same aggregate is used for streaming.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftgate.functions.periods import CREATED, UPDATED, VERSION_TIME
from siftgate.functions.sqltext import fingerprint, quoted
from siftgate.operators.frames import prefilter_by_keys
from siftgate.sources.files import materialize

# Row count for a duplicated key, or 0 for a unique key.
DUPLICATE_COUNT = "IF(count(*) > 1, count(*), 0L)"

# Number of leading columns used as tie-breakers; enough to resolve nearly all ties between versions.
_DECIDING_COLUMNS = 16


def drop_null_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any key column is null."""
    return rows.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the key column."""
    return drop_null_keys(rows.select(key), key).distinct()


def leading_columns(history: DataFrame, required_columns: Iterable[str]) -> list[str]:
    """Return the table's columns through the last required one. Later ones cannot affect the selected values."""
    columns = history.columns
    return columns[
        : max((columns.index(name) + 1 for name in required_columns), default=0)
    ]


def version_rank(
    history: DataFrame, key: str, columns: Sequence[str] | None = None
) -> str:
    """Build a SQL struct that sorts highest for a key's latest row and includes non-key `columns` (default: all)."""
    sort_columns = (
        history.columns if columns is None else leading_columns(history, columns)
    )
    fields = [
        f"{VERSION_TIME} AS _version_time",
        *(quoted(name) for name in sort_columns if name != key),
    ]
    return f"struct({', '.join(fields)})"


def latest_per_key(
    history: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    *,
    count_duplicates: bool = False,
) -> DataFrame:
    """Return the latest row for each non-null key, with the given `columns` (default: all).

    With `count_duplicates`, add `duplicatedcount`: the key's row count over the full history, or 0 if it is unique.
    """
    return unpack_version(
        latest_packed(history, key, columns, count_duplicates=count_duplicates),
        key,
        columns,
    )


def latest_packed(
    history: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    *,
    count_duplicates: bool = False,
) -> DataFrame:
    """Like `latest_per_key`, but leave the row packed in the `version` struct, which joins copy as one block."""
    count_aggs = (
        [F.expr(f"{DUPLICATE_COUNT} AS duplicatedcount")] if count_duplicates else []
    )
    return (
        drop_null_keys(history, key)
        .groupBy(key)
        .agg(_latest_version_agg(history, key, columns), *count_aggs)
    )


def pack_versions(history: DataFrame, key: str) -> DataFrame:
    """Select the key, the created and updated times, and a `version` struct that later steps copy as one block."""
    return history.selectExpr(
        quoted(key), CREATED, UPDATED, f"{version_rank(history, key)} AS version"
    )


def latest_of_packed(versions: DataFrame, key: str) -> DataFrame:
    """Return the latest `version` struct for each non-null key in the output of `pack_versions`."""
    return (
        drop_null_keys(versions, key)
        .groupBy(key)
        .agg(F.max("version").alias("version"))
    )


def unpack_version(
    rows: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Flatten `version`, returning the key, the struct's `columns` (default: all), then the remaining columns."""
    if columns is None:
        columns = rows.schema["version"].dataType.names[1:]
    fields = [name for name in columns if name != key]
    other_columns = [
        name for name in rows.columns if name not in (key, "version", *fields)
    ]
    return rows.selectExpr(
        quoted(key),
        *(f"version.{quoted(name)}" for name in fields),
        *map(quoted, other_columns),
    )


def latest_derived(
    history: DataFrame, key: str, derived: Mapping[str, str]
) -> DataFrame:
    """Return each key with the `derived` expressions of its latest row. Suits small values computed from many columns.

    The expressions are evaluated before the shuffle, so only their values and the tie-breaker columns are shuffled.
    Full rows are compared only for keys whose latest rows tie on those columns but have different derived values.
    Derived arrays must not contain nulls, because Spark's hash functions skip them.
    """
    derived_exprs = [f"{expr} AS {name}" for name, expr in derived.items()]
    rank_expr = version_rank(history, key, history.columns[:_DECIDING_COLUMNS])
    projected_df = drop_null_keys(history, key).selectExpr(
        quoted(key), f"{rank_expr} AS _rank", *derived_exprs
    )
    # Compute the max and min hash of the derived values among the top-ranked rows. A mismatch means an unresolved tie.
    agg_df = (
        projected_df.withColumn("_hash", F.expr(fingerprint(derived)))
        .groupBy(key)
        .agg(
            F.max(F.struct("_rank", "_hash", *derived)).alias("top"),
            F.expr("~max(struct(_rank, ~_hash AS inverse)).inverse AS least"),
        )
    )
    latest_df = agg_df.selectExpr(
        quoted(key),
        *(f"top.{name}" for name in derived),
        "top._hash <> least AS contested",
    )
    latest_df = materialize(latest_df, "latest-values")

    untied_df = latest_df.filter("NOT contested").drop("contested")
    tied_keys = latest_df.filter("contested").select(key)
    if tied_keys.isEmpty():
        return untied_df
    tiebreak_df = latest_per_key(prefilter_by_keys(history, tied_keys), key).selectExpr(
        quoted(key), *derived_exprs
    )
    return untied_df.union(
        materialize(tiebreak_df.join(tied_keys, key), "latest-values")
    )


def distinct_versions(
    history: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by non-null key and `version_time`, packing the greatest row's `columns` into a `version` struct."""
    df = drop_null_keys(history, key).filter(f"{VERSION_TIME} IS NOT NULL")
    return df.groupBy(key, F.expr(f"{VERSION_TIME} AS version_time")).agg(
        _latest_version_agg(history, key, columns)
    )


def _latest_version_agg(
    history: DataFrame, key: str, columns: Sequence[str] | None
) -> Column:
    return F.expr(f"max({version_rank(history, key, columns)}) AS version")
