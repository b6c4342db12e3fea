"""Small helpers for combining DataFrames at scale."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.functions.sqltext import quoted

# A hash table of this many 64-bit keys, or of this many narrow rows, takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_ROWS = 1_000_000

# Larger key sets are broadcast as a Bloom filter of at most this many blocks, which uses about as much memory.
BLOOM_BLOCKS = 1 << 20
_BLOOM_WORDS = 8

# A shuffle is worthwhile only if it increases the number of non-empty tasks by at least this factor.
_IDLE_FACTOR = 4


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union by name, filling missing columns with null if `pad` is set. A balanced tree keeps plan analysis fast."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    middle = len(dfs) // 2
    left_df = union_all(dfs[:middle], pad=pad)
    right_df = union_all(dfs[middle:], pad=pad)
    return left_df.unionByName(right_df, allowMissingColumns=pad)


def with_chained_expressions(
    rows: DataFrame, name: str, steps: Mapping[str, str]
) -> DataFrame:
    """Add the last step's result as `name`. Each step is its own projection, so it uses codegen and runs once."""
    for alias, expr in steps.items():
        rows = rows.selectExpr("*", f"{expr} AS {alias}")
    return rows.withColumnRenamed(alias, name).drop(*steps)


def hint_sort_merge(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a join between growing tables.

    Spark uses Parquet's compressed size as its estimate, which for a few key columns can be 1% of the in-memory size.
    """
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Hint a broadcast join for a narrow, materialized table if its row count allows, otherwise a sort-merge join."""
    count = rows.count() if count is None else count
    return F.broadcast(rows) if count <= MAX_BROADCAST_ROWS else hint_sort_merge(rows)


def join_many_to_one(
    df: DataFrame, lookup_df: DataFrame, on: str, key: str, how: str = "left"
) -> DataFrame:
    """Join `df.on` to `lookup_df.key`, tolerating key skew in `df`. The two column names must differ.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle. `lookup_df`
    is usually aggregated by `key`, and Spark would reuse that partitioning, preventing the split.
    Joining on an expression equivalent to the key forces a separate shuffle of the lookup side. That also
    gives Spark its runtime size, so it can be broadcast if it is small.
    """
    return df.join(
        lookup_df, F.expr(f"{quoted(on)} = greatest({quoted(key)}, {quoted(key)})"), how
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, or_where: str = "false"
) -> DataFrame:
    """Filter to rows that match one of the keys or satisfy `or_where`, without shuffling `rows`.

    `keys_df` is a single materialized column of distinct values, with the same name and type as in `rows`. If it
    is too large to broadcast, a Bloom filter is broadcast instead, so a few false positives may remain.
    """
    return make_key_filter(keys_df)(rows, or_where)


def make_key_filter(keys_df: DataFrame) -> Callable[..., DataFrame]:
    """Build a `prefilter_by_keys` function to reuse across tables, counting the keys only once."""
    key = quoted(keys_df.columns[0])
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        filter_df, slot, is_match = keys_df.toDF("_slot"), key, "_slot IS NOT NULL"
    else:
        # Split-block Bloom filter: each key sets one bit in every word of its block.
        slot = f"pmod(xxhash64(1, {key}), {BLOOM_BLOCKS})"
        masks = {
            f"_word{n}": f"(1L << int((xxhash64({key}) >> {6 * n}) & 63))"
            for n in range(_BLOOM_WORDS)
        }
        word_aggs = [
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()
        ]
        filter_df = keys_df.groupBy(F.expr(f"{slot} AS _slot")).agg(*word_aggs)
        is_match = " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in masks.items()
        )

    def apply_filter(rows: DataFrame, or_where: str = "false") -> DataFrame:
        joined_df = rows.join(F.broadcast(filter_df), F.expr(f"{slot} = _slot"), "left")
        return joined_df.filter(f"({is_match}) OR {or_where}").drop(*filter_df.columns)

    return apply_filter


def repartition_if_needed(table: DataFrame, *columns: str) -> DataFrame:
    """Repartition a file-backed table by `columns` if it has too few partitions to use the available cores."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    partition_ids_df = table.select(F.spark_partition_id())
    # A file with a single row group is split into several tasks, of which only one gets any rows.
    if (
        len(table.inputFiles()) >= parallelism
        or partition_ids_df.distinct().count() * _IDLE_FACTOR > parallelism
    ):
        return table
    return table.repartition(parallelism, *columns)
