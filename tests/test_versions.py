"""Check latest-row-per-key deduplication against a brute-force reference implementation."""

import itertools
import math
import random
from collections import defaultdict

import pytest

from siftgate.functions.sqltext import fingerprint
from siftgate.operators import frames, versions
from siftgate.operators.versions import latest_derived, latest_per_key
from tests.comparison import collect_tuples

SCHEMA = "id long, createddate int, updateddate int, amount double, note string, done boolean"
DOMAINS = [
    [None, *range(60)],
    [None, 1, 2],
    [None, 1, 2],
    [None, 0.5, math.nan],
    [None, "", "z", chr(0xFFFF), "😀"],
    [None, False, True],
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    return [tuple(map(rng.choice, DOMAINS)) for _ in range(2_000)] + [
        (99, None, None, None, None, None)
    ]


def group_by_key(rows):
    def sort_key(row):
        values = (row[1] if row[2] is None else row[2], *row)
        return [
            (0,) if value is None else (2,) if value != value else (1, value)
            for value in values
        ]

    groups = defaultdict(list)
    for row in sorted((row for row in rows if row[0] is not None), key=sort_key):
        groups[row[0]].append(row)
    return sorted(groups.items())


@pytest.mark.parametrize("partitions", [1, 7])
def test_tie_break_selects_greatest_row_regardless_of_partitioning(
    spark, rows, partitions
):
    history_df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    expected = [
        (key, *group[-1][4:], len(group) if len(group) > 1 else 0)
        for key, group in group_by_key(rows)
    ]
    latest_df = latest_per_key(history_df, "id", count_duplicates=True)
    assert (
        collect_tuples(latest_df, "id", "note", "done", "duplicatedcount") == expected
    )
    assert collect_tuples(latest_per_key(history_df, "id", ["note"])) == [
        row[:2] for row in expected
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_derived_values_match_latest_row_when_leading_columns_tie(
    spark, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(versions, "_DECIDING_COLUMNS", 3)
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_limit)
    derived_df = latest_derived(
        spark.createDataFrame(rows, SCHEMA),
        "id",
        {"no_note": "note IS NULL", "state": "done"},
    )
    assert collect_tuples(derived_df) == [
        (key, group[-1][4] is None, group[-1][5]) for key, group in group_by_key(rows)
    ]


def test_fingerprint_distinguishes_rows_by_null_position(spark):
    values = [None, 0, 1, 2]
    df = spark.createDataFrame(
        list(itertools.product(values, repeat=4)), "a int, b int, c int, d int"
    )
    assert df.selectExpr(fingerprint(df.columns)).distinct().count() == len(values) ** 4
