"""Check that every query expressible in SQL returns the same rows as its DuckDB reference query."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from siftgate.audits import duckdb_sql as audits_sql
from siftgate.plans import duckdb_sql as plans_sql
from siftgate.registry import discover_queries
from siftgate.streaming import duckdb_sql as streaming_sql
from tests.comparison import diff_tables, run_sql

QUERIES = discover_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (plans_sql, streaming_sql, audits_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward_dir):
    """Run the selected cases concurrently, since query planning dominates runtime on tables this small."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    dataframe_cls = type(spark.range(0))
    writes_by_session = defaultdict(list)
    original_write = dataframe_cls.write.fget

    def record_write(df):
        writes_by_session[df.sparkSession].append(df)
        return original_write(df)

    def run_case(name, tables):
        """Return the diff against DuckDB and the physical plans of the result and all intermediate writes."""
        session = spark.newSession()
        result_df = QUERIES[name](session, data_dirs[tables])
        plan = "".join(
            df._jdf.queryExecution().sparkPlan().toString()
            for df in [*writes_by_session.pop(session, []), result_df]
        )
        return (
            diff_tables(
                result_df.toArrow(), run_sql(STATEMENTS[name], data_dirs[tables])
            ),
            plan,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(record_write))
        yield {
            (case["name"], case["tables"]): pool.submit(run_case, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_duckdb_reference(outcomes, name, tables):
    diff, plan = outcomes[name, tables].result()
    assert not diff
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
