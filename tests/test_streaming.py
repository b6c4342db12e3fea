"""Tests for streaming job state across micro-batches and for crash recovery."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from siftgate import Warehouse
from siftgate.sources.keyed_table import KeyedTable
from siftgate.streaming import duckdb_sql, jobs
from siftgate.streaming.replay import replay, stream_table
from tests.builders import arrow_table, catalog_page, rule_sql
from tests.comparison import diff_tables, run_sql, collect_tuples


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to each source, runs a new job instance until idle, and returns its result."""
    file_counter = itertools.count()

    def run_job(job_type, warehouse, *source_batches):
        streams = []
        for name, rows in zip(job_type.sources, source_batches, strict=True):
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(name, rows),
                tmp_path / name / f"{next(file_counter)}.parquet",
            )
            streams.append(stream_table(spark, str(tmp_path / name), name))
        job = job_type(spark, str(tmp_path / "job"), warehouse)
        job.start(*streams).awaitTermination()
        return job.result()

    return run_job


def request(key, updated, **extra_columns):
    return {"budgetrequestid": key, "updateddate": updated, **extra_columns}


def test_late_arriving_version_is_counted_but_does_not_reopen_failure(
    deliver, warehouse_of
):
    def ingest_and_collect_ledger(updated, planday):
        version = {"projectid": 1, "updateddate": updated, "planday": planday}
        return collect_tuples(deliver(jobs.ProjectLedger, warehouse_of(), [version]))

    assert ingest_and_collect_ledger("2026-01-01", None) == [(1, "P02", 1)]
    assert ingest_and_collect_ledger("2030-01-01", 5) == [(1, "P01", 2)]
    assert ingest_and_collect_ledger("2001-01-01", -1) == [(1, "P01", 3)]


def test_projects_without_failures_write_no_ledger_rows(
    spark, deliver, warehouse_of, tmp_path
):
    deliver(
        jobs.ProjectLedger,
        warehouse_of(),
        [{"projectid": key, "planday": key - 1} for key in range(50)],
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "job/ledger/changes-*")), "uid", "rule_id"
    ) == [(0, "P03")]


def test_orphans_are_resolved_by_project_arrival_or_request_update(
    deliver, warehouse_of
):
    orphans = [request(key, "2026-01-01", projectid=key * 10) for key in (1, 2, 3)]
    assert collect_tuples(
        deliver(jobs.OrphanRequests, warehouse_of(), orphans, []), "projectid"
    ) == [(10,), (20,), (30,)]
    updates = [request(2, "2026-01-02"), request(3, "2025-01-01", projectid=10)]
    assert collect_tuples(
        deliver(jobs.OrphanRequests, warehouse_of(), updates, [{"projectid": 10}]),
        "projectid",
    ) == [(30,)]


def test_cross_row_rule_reroutes_records_from_earlier_batches(deliver, warehouse_of):
    shared_parent_sql = rule_sql(
        "R1", "count(*) OVER (PARTITION BY projectid) > 1", "request", "budgetrequestid"
    )
    warehouse = warehouse_of(
        rule_catalog=[catalog_page([shared_parent_sql], "request")],
        ref_rule=[{"rule_id": "R1"}],
    )

    def ingest_and_collect_routes(version):
        return collect_tuples(
            deliver(jobs.RequestQuality, warehouse, [version]),
            "budgetrequestid",
            "routed_to",
        )

    assert ingest_and_collect_routes(request(1, "2026-01-01", projectid=7)) == [
        (1, "good")
    ]
    assert ingest_and_collect_routes(request(2, "2026-01-01", projectid=7)) == [
        (1, "bad"),
        (2, "bad"),
    ]
    assert ingest_and_collect_routes(request(2, "2026-01-02", projectid=8)) == [
        (1, "good"),
        (2, "good"),
    ]


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (jobs.MonthlyDefectCounts, duckdb_sql.STREAM_MONTHLY_DEFECT_COUNTS),
        (jobs.OrphanRequests, duckdb_sql.STREAM_ORPHAN_REQUESTS),
        (jobs.PaymentChain, duckdb_sql.STREAM_PAYMENT_CHAIN),
        (jobs.RequestQuality, duckdb_sql.STREAM_REQUEST_QUALITY),
    ],
    ids=["counts", "orphans", "chain", "quality"],
)
def test_recovery_from_partial_batch_write_is_exactly_once(
    spark, deliver, awkward_dir, monkeypatch, job_type, statement
):
    warehouse = Warehouse.from_parquet(spark, awkward_dir)
    histories = [
        pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in job_type.sources
    ]
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise ConnectionError

    deliver(job_type, warehouse, *(rows[200:] for rows in histories))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        deliver(job_type, warehouse, *(rows[:100] for rows in histories))
    result_df = deliver(job_type, warehouse, *(rows[100:200] for rows in histories))

    expected = run_sql(statement, awkward_dir)
    assert not diff_tables(result_df.select(*expected.column_names).toArrow(), expected)


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/project_history.parquet").repartition(
        6
    ).write.parquet(str(tmp_path / "project_history.parquet"))
    original_conf = spark.conf.getAll
    job = replay(spark, str(tmp_path), jobs.ProjectLedger)
    assert not diff_tables(
        job.result().toArrow(), run_sql(duckdb_sql.STREAM_RULE_LEDGER, awkward_dir)
    )
    assert (
        job.root.children() == ["checkpoint", "ledger"]
        and len((job.root / "ledger").children()) == 3
    )
    assert spark.conf.getAll == original_conf
