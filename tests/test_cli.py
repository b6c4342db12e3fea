"""End-to-end CLI tests, from state import to table export."""

import json
import shutil

import pytest

from siftgate.cli import main
from siftgate.plans import duckdb_sql
from siftgate.streaming.duckdb_sql import STREAM_RULE_LEDGER
from tests.comparison import diff_tables, run_sql, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def state(tmp_path):
    return ["--state", str(tmp_path / "state")]


def test_backfill_runs_on_imported_state(spark, awkward_dir, tmp_path, state):
    source_args = ["--data-dir", awkward_dir]
    window_args = ["--start-date", "2025-03-01", "--end-date", "2025-05-31"]
    assert main(["import-state", *source_args, *state]) == 0
    assert (
        main(
            [
                "run",
                "request",
                "--at",
                "2026-02-05T09:30",
                "--reprocess",
                *window_args,
                *source_args,
                *state,
            ]
        )
        == 0
    )
    assert main(["show", "summary", "--output", str(tmp_path / "export"), *state]) == 0

    summary = spark.read.parquet(str(tmp_path / "export")).filter(
        "trigger_id = 'request_20260205093000000'"
    )
    assert not diff_tables(
        summary.toArrow(), run_sql(duckdb_sql.REQUEST_BACKFILL_RUN, awkward_dir)
    )


def test_stream_processes_landing_directory(
    spark, awkward_dir, tmp_path, state, capsys
):
    landing_dir = tmp_path / "landing" / "project_history.parquet"
    landing_dir.mkdir(parents=True)
    shutil.copy(f"{awkward_dir}/project_history.parquet", landing_dir)
    assert (
        main(
            [
                "stream",
                "project-ledger",
                "--landing",
                str(landing_dir.parent),
                "--data-dir",
                awkward_dir,
                *state,
            ]
        )
        == 0
    )
    assert (
        main(["superseded", "--stream", "project-ledger", *state]) == 0
        and not capsys.readouterr().out
    )
    assert (
        main(
            [
                "show",
                "ledger",
                "--stream",
                "project-ledger",
                "--output",
                str(tmp_path / "export"),
                *state,
            ]
        )
        == 0
    )

    ledger = spark.read.parquet(str(tmp_path / "export"))
    assert not diff_tables(ledger.toArrow(), run_sql(STREAM_RULE_LEDGER, awkward_dir))


def test_missing_rule_error_is_reported_without_traceback(empty_dir, state, capsys):
    assert (
        main(["run", "payment", "--at", "2026-02-05", "--data-dir", empty_dir, *state])
        == 1
    )
    assert "no usable rule for dq.main.staging.payment" in capsys.readouterr().err


def test_query_command_prints_results(awkward_dir, capsys):
    assert main(["query", "latest_manual_windows", "--data-dir", awkward_dir]) == 0
    assert "2025-04-10" in capsys.readouterr().out
