"""Builds a report of rule failures over raw rows, which may contain duplicate keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftgate.functions.periods import UPDATED

REPORT_KEY = (
    "businessrule",
    "datasetcode",
    "table_name",
    "businessrulename",
    "uid",
    "errorfield",
)


class ReportRule(NamedTuple):
    """A rule's display fields and the aggregate expression that counts failing rows per key.

    If the message is a Column, its most frequent value per key is reported, with ties going to the smallest.
    """

    name: str
    field: str
    message: str | Column
    recordcount: Column


def rule_report(df: DataFrame, key: str, rules: Sequence[ReportRule]) -> DataFrame:
    """Return one row per key and rule, pass or fail, with the key's first and last update. Null keys form one group."""
    findings = [
        F.struct(
            F.lit(rule.name).alias("businessrulename"),
            F.lit(rule.field).alias("errorfield"),
            _most_frequent(rule.message).alias("errordescription"),
            rule.recordcount.cast("bigint").alias("recordcount"),
        )
        for rule in rules
    ]
    timestamp_aggs = [
        F.min(UPDATED).alias("createddate"),
        F.max(UPDATED).alias("updateddate"),
    ]
    per_key_df = df.groupBy(F.col(key).alias("uid")).agg(
        F.array(*findings).alias("findings"), *timestamp_aggs
    )
    return per_key_df.select("uid", F.inline("findings"), "createddate", "updateddate")


def sort_rule_report(report_df: DataFrame) -> DataFrame:
    """Move the report's key columns to the front and sort by them, with nulls last."""
    non_key_cols = [name for name in report_df.columns if name not in REPORT_KEY]
    return report_df.select(*REPORT_KEY, *non_key_cols).orderBy(
        *map(F.asc_nulls_last, REPORT_KEY)
    )


def _most_frequent(message: str | Column) -> Column:
    return (
        F.lit(message)
        if isinstance(message, str)
        else F.mode(message, deterministic=True)
    )
