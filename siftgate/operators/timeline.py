"""Skew-tolerant running totals and lag/lead values per key.

A regular window processes all rows of a key in one task. Here, each hot key is range-partitioned into slices using
boundaries from a small sample. The window runs within each slice, and one summary row per slice propagates totals
and first/last values across slices. Sampling only affects load balancing: any boundaries give the same result.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.functions.sqltext import literal

MIN_ROWS_TO_SLICE = 50_000
MAX_ROWS_PER_TASK = 2_000_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16


class _RangeBoundaries(NamedTuple):
    """Sorted slice boundaries as a constant SQL array, their count, and a predicate that matches hot keys."""

    array: str
    size: int
    is_hot: str


class Timeline:
    """A window partitioned by `key` and ordered by the `order_by` columns, which must be non-null and have no ties.

    Args:
        shape: A DataFrame with those columns and the same distribution as the rows to scan. Boundaries are
            computed from a sample of it.
    """

    def __init__(self, shape: DataFrame, key: str, order_by: Sequence[str]) -> None:
        self.key = key
        self.order = ", ".join(order_by)
        self._cuts = self._find_cuts(shape.select(key, *order_by))

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`: the number of boundaries at or before the row, by binary search. Null unless the key is hot."""
        if self._cuts is None:
            return rows.selectExpr("*", "int(NULL) AS _slice")
        steps = ", ".join(
            str(2**power) for power in reversed(range(self._cuts.size.bit_length()))
        )
        boundary_reached = f"get({self._cuts.array}, place + step - 1) <= struct({self.key}, {self.order})"
        search_expr = f"aggregate(array({steps}), 0, (place, step) -> IF({boundary_reached}, place + step, place))"
        return rows.selectExpr(
            "*", f"IF({self._cuts.is_hot}, {search_expr}, NULL) AS _slice"
        )

    def scan(
        self,
        rows: DataFrame,
        *,
        totals: Mapping[str, str] | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add window columns, given as mappings from output column name to row-level SQL expression.

        Args:
            totals: Running sum of the expression, including the current row. The expression must not be null.
            previous: Last non-null value of the expression before the current row.
            following: First non-null value of the expression after the current row.
        """
        totals, previous, following = totals or {}, previous or {}, following or {}
        partition_by = self.key if self._cuts is None else f"{self.key}, _slice"
        window = f"PARTITION BY {partition_by} ORDER BY {self.order}"
        window_exprs = [
            *(
                f"sum({expr}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
                for name, expr in totals.items()
            ),
            *(
                f"lag({expr}) IGNORE NULLS OVER ({window}) AS {name}"
                for name, expr in previous.items()
            ),
            *(
                f"lead({expr}) IGNORE NULLS OVER ({window}) AS {name}"
                for name, expr in following.items()
            ),
        ]
        if self._cuts is None:
            return rows.selectExpr("*", *window_exprs)

        windowed_df = self.with_slices(rows).selectExpr("*", *window_exprs)
        hot_key_df = self.with_slices(rows.filter(self._cuts.is_hot))
        # Safe to broadcast: there is one carry row per slice, and the slice count is bounded by the sample size.
        carry_df = F.broadcast(self._carry(hot_key_df, totals, previous, following))
        added_columns = [*totals, *previous, *following]
        return windowed_df.join(carry_df, [self.key, "_slice"], "left").selectExpr(
            f"* EXCEPT (_slice, _carry, {', '.join(added_columns)})",
            *(f"{name} + coalesce(_carry.{name}, 0) AS {name}" for name in totals),
            *(
                f"coalesce({name}, _carry.{name}) AS {name}"
                for name in [*previous, *following]
            ),
        )

    def _carry(
        self,
        sliced_df: DataFrame,
        totals: Mapping[str, str],
        previous: Mapping[str, str],
        following: Mapping[str, str],
    ) -> DataFrame:
        """Compute each slice's running-total offsets and lag/lead fallbacks from the key's other slices."""

        def build_edge_agg(agg_func: str, expr: str) -> str:
            return f"{agg_func}({expr}, struct({self.order})) FILTER (WHERE ({expr}) IS NOT NULL)"

        slice_summaries = sliced_df.groupBy(self.key, "_slice").agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()),
            *(
                F.expr(f"{build_edge_agg('max_by', expr)} AS {name}")
                for name, expr in previous.items()
            ),
            *(
                F.expr(f"{build_edge_agg('min_by', expr)} AS {name}")
                for name, expr in following.items()
            ),
        )
        window = f"PARTITION BY {self.key} ORDER BY _slice"
        carry_exprs = [
            *(f"sum({name}) OVER ({window}) - {name} AS {name}" for name in totals),
            *(
                f"lag({name}) IGNORE NULLS OVER ({window}) AS {name}"
                for name in previous
            ),
            *(
                f"lead({name}) IGNORE NULLS OVER ({window}) AS {name}"
                for name in following
            ),
        ]
        return slice_summaries.selectExpr(
            self.key, "_slice", f"struct({', '.join(carry_exprs)}) AS _carry"
        )

    def _find_cuts(self, df: DataFrame) -> _RangeBoundaries | None:
        """Sample evenly spaced range boundaries for each key that is too large for one shuffle partition or task."""
        row_count = df.count()
        if row_count < MIN_ROWS_TO_SLICE:
            return None
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = max(shuffle_partitions, row_count // MAX_ROWS_PER_TASK)
        sample_size = min(
            num_partitions * SLICES_PER_PARTITION * SAMPLES_PER_SLICE, row_count
        )
        sample_df = df.sample(sample_size / row_count, seed=0).dropna()
        ranked_df = sample_df.selectExpr(
            f"struct({self.key}, {self.order}) AS cut",
            f"count(*) OVER (PARTITION BY {self.key}) AS samples",
            f"row_number() OVER (PARTITION BY {self.key} ORDER BY {self.order}) DIV {SAMPLES_PER_SLICE} AS slice",
        )
        slices = ranked_df.filter(
            f"samples * {num_partitions} > {sample_size}"
        ).groupBy(f"cut.{self.key}", "slice")
        boundaries = slices.agg(F.min("cut").alias("cut"))
        boundary_count, boundaries_json, keys = boundaries.selectExpr(
            "count(*)", "to_json(collect_list(cut))", f"collect_set(string({self.key}))"
        ).first()
        if not boundary_count:
            return None
        array_expr = f"sort_array(from_json({literal(boundaries_json)}, 'array<{df.schema.simpleString()}>'))"
        hot_keys = ", ".join(
            f"CAST({literal(key)} AS {df.dtypes[0][1]})" for key in keys
        )
        return _RangeBoundaries(
            array_expr, boundary_count, f"{self.key} IN ({hot_keys})"
        )
