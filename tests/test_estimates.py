"""Check that approximate aggregates are within their error bounds of exact values computed in Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from siftgate import PROJECT, REQUEST
from siftgate.audits import estimates
from siftgate.functions.duckdb_sql import REQUESTS
from siftgate.functions.periods import month_start
from tests.comparison import run_sql, collect_tuples


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_column_cardinality(spark, data_dir):
    history = pq.read_table(f"{data_dir}/request_history.parquet")
    rows = collect_tuples(estimates.approx_column_cardinality(spark, data_dir))
    assert [name for name, _, _ in rows] == sorted(history.column_names)
    for name, non_null_count, estimate in rows:
        assert (
            non_null_count == pc.count(history[name]).as_py()
            and estimate <= non_null_count
        )
        assert is_close(estimate, pc.count_distinct(history[name]).as_py())


def test_amount_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for row in run_sql(
        f"SELECT activitytypeid, budgetrequested FROM {REQUESTS} ORDER BY 2", data_dir
    ).to_pylist():
        if row["budgetrequested"] is not None and math.isfinite(row["budgetrequested"]):
            amounts[row["activitytypeid"]].append(row["budgetrequested"])
    rows = collect_tuples(estimates.approx_amount_quantiles(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (activity_type, percentile)
        for activity_type in amounts
        for percentile in (1, 25, 50, 75, 99)
    }
    for activity_type, percentile, count, estimate in rows:
        ranks = range(
            bisect_left(amounts[activity_type], estimate) + 1,
            bisect_right(amounts[activity_type], estimate) + 1,
        )
        assert count == len(amounts[activity_type])
        assert any(
            abs(rank - count * percentile / 100) <= 0.005 * count + 1 for rank in ranks
        )


def test_hot_keys(spark, data_dir):
    expected = []
    for source in estimates.KEY_COLUMNS:
        table, column = source.split(".")
        counts = Counter(
            pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[0]
            .drop_null()
            .to_pylist()
        )
        non_null_count = counts.total()
        expected += [
            (source, key, non_null_count, count)
            for key, count in counts.items()
            if count * 100 >= non_null_count
        ]
    assert collect_tuples(estimates.approx_hot_keys(spark, data_dir)) == sorted(
        expected
    )


def test_changed_keys(spark, data_dir):
    changed_keys = {}
    for entity in (PROJECT, REQUEST):
        for timestamp_col in ("createddate", "updateddate"):
            history = pq.read_table(
                f"{data_dir}/{entity.source}.parquet",
                columns=[entity.key, timestamp_col],
            )
            for row in history.drop_null().to_pylist():
                changed_keys.setdefault(
                    (entity.name, month_start(row[timestamp_col])), set()
                ).add(row[entity.key])
    rows = collect_tuples(estimates.approx_changed_keys(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(changed_keys)
    for name, month, monthly_estimate, rolling_estimate in rows:
        rolling_keys = set().union(
            *(
                changed_keys.get((name, month_start(month, -lag)), ())
                for lag in range(3)
            )
        )
        assert is_close(monthly_estimate, len(changed_keys[name, month])) and is_close(
            rolling_estimate, len(rolling_keys)
        )
