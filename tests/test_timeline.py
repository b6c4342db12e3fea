"""Check that ordered scans return the same values whether or not a hot key is split into slices."""

import pytest
from pyspark.sql import functions as F

from siftgate.audits import duckdb_sql, history
from siftgate.operators import timeline
from siftgate.operators.timeline import Timeline
from tests.comparison import diff_tables, run_sql, collect_tuples


@pytest.fixture(autouse=True)
def slice_small_tables(monkeypatch):
    monkeypatch.setattr(timeline, "MIN_ROWS_TO_SLICE", 1)


def test_scan_matches_python_reference_when_most_slices_are_all_null(spark):
    rows = [
        (0 if ts % 3 else ts % 40, ts, ts if ts % 499 == 5 else None)
        for ts in range(3_000)
    ]
    df = spark.createDataFrame(rows, "id long, at long, mark long")
    scanned_df = Timeline(df, "id", ["at"]).scan(
        df, totals={"n": "1"}, previous={"was": "mark"}, following={"next": "mark"}
    )

    expected = []
    for key in range(40):
        key_rows = [row for row in rows if row[0] == key]
        marks = [mark for _, _, mark in key_rows if mark is not None]
        for row_number, (_, ts, mark) in enumerate(key_rows, 1):
            preceding = [value for value in marks if value < ts]
            following = [value for value in marks if value > ts]
            expected.append(
                (
                    key,
                    ts,
                    mark,
                    row_number,
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )
    assert collect_tuples(scanned_df) == expected


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id < 20000, 7, id) AS owner", "TIMESTAMP_NTZ '2026-01-01' AS at", "id"
    )
    sliced_df = Timeline(df, "owner", ["at", "id"]).with_slices(df)
    assert (
        sliced_df.groupBy("owner", "_slice").count().agg(F.max("count")).first()[0]
        < 3_000
    )


def test_key_exceeding_task_row_limit_is_sliced_regardless_of_row_share(
    spark, monkeypatch
):
    monkeypatch.setattr(timeline, "MAX_ROWS_PER_TASK", 100)
    df = spark.range(30_000).selectExpr("IF(id < 300, 7, id) AS owner", "id")
    sliced_df = Timeline(df, "owner", ["id"]).with_slices(df)
    assert (
        sliced_df.groupBy("owner", "_slice").count().agg(F.max("count")).first()[0]
        < 100
    )


@pytest.mark.parametrize(
    "name",
    [
        "version_validity_intervals",
        "column_change_log",
        "defect_repair_times",
        "payment_period_check",
    ],
)
def test_history_reports_are_unchanged_by_slicing(spark, awkward_dir, name):
    report_df = getattr(history, name)(spark, awkward_dir)
    assert "_carry" in report_df._jdf.queryExecution().analyzed().toString()
    assert not diff_tables(
        report_df.toArrow(), run_sql(getattr(duckdb_sql, name.upper()), awkward_dir)
    )
