"""Enriches a DataFrame with columns from related tables without adding or dropping rows.

Each related table is deduplicated to one row per key before the join, so duplicate keys cannot cause fan-out.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.functions.sqltext import quoted
from siftgate.operators.frames import join_many_to_one, hint_sort_merge
from siftgate.operators.versions import distinct_keys, drop_null_keys, latest_per_key


class TableProvider(Protocol):
    """An object that provides tables by name, such as a warehouse or a dictionary."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class LookupJoin(ABC):
    """A left join that adds a related table's key and `columns` as `<prefix>_<name>`, null for unmatched rows.

    Attributes:
        prefix: Prefix of the added columns.
        table: Name of the related table.
        key: Join key of the related table.
        columns: Additional columns to select from it.
        on: Left-side join key, if its name differs from `key`. It may come from an earlier lookup.
    """

    prefix: str
    table: str
    key: str
    columns: tuple[str, ...] = ()
    on: str | None = None

    @property
    def matched_column(self) -> str:
        """The left-side join key that is matched against `key`."""
        return self.on or self.key

    @abstractmethod
    def one_per_key(self, lookup_df: DataFrame) -> DataFrame:
        """Deduplicate the related table to one row per key, keeping the key and `columns`."""


class LatestChild(LookupJoin):
    """Joins the latest row per key of a versioned table, regardless of its date, with no fallback to older rows."""

    def one_per_key(self, lookup_df: DataFrame) -> DataFrame:
        return latest_per_key(lookup_df, self.key, self.columns)


class Lookup(LookupJoin):
    """Joins a lookup table, resolving duplicate keys to the maximum of each column."""

    def one_per_key(self, lookup_df: DataFrame) -> DataFrame:
        max_aggs = [F.max(name).alias(name) for name in self.columns]
        return drop_null_keys(lookup_df, self.key).groupBy(self.key).agg(*max_aggs)


class ParentProbe(LookupJoin):
    """Checks that the parent exists by joining only its key, which is null for orphan rows."""

    def one_per_key(self, lookup_df: DataFrame) -> DataFrame:
        return distinct_keys(lookup_df, self.key)


class DeduplicatedTable(LookupJoin):
    """Joins a table that already has one row per key, such as another lookup's materialized `one_per_key` result."""

    def one_per_key(self, lookup_df: DataFrame) -> DataFrame:
        return lookup_df


def project_prefixed(df: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    """Select the given columns, renamed to `<prefix>_<name>`."""
    return df.selectExpr(
        *(f"{quoted(name)} AS {quoted(f'{prefix}_{name}')}" for name in columns)
    )


def join_lookups(
    df: DataFrame, key: str, lookups: Iterable[LookupJoin], tables: TableProvider
) -> DataFrame:
    """Apply the lookup joins in order to a DataFrame that is unique on `key`."""
    for lookup in lookups:
        lookup_df = project_prefixed(
            lookup.one_per_key(tables[lookup.table]),
            [lookup.key, *lookup.columns],
            lookup.prefix,
        )
        lookup_key = f"{lookup.prefix}_{lookup.key}"
        if lookup.matched_column == key:
            # Both sides were aggregated by this key, so a sort-merge join needs no extra shuffle or sort.
            df = df.join(
                hint_sort_merge(lookup_df), F.col(key) == F.col(lookup_key), "left"
            )
        else:
            df = join_many_to_one(df, lookup_df, lookup.matched_column, lookup_key)
    return df
