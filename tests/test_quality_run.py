"""Tests for the quality job across successive runs, using small project datasets."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from siftgate import (
    PROJECT,
    REQUEST,
    Run,
    StateStore,
    Warehouse,
    apply_decisions,
    catch_up,
    expire_state,
    exported_state,
    run_quality_job,
)
from siftgate.errors import KeyViolationError, RuleError, StateError
from siftgate.operators import frames
from siftgate.plans import quality_run
from siftgate.plans.quality_run import QualityRun
from siftgate.plans.tables import stored_keys
from siftgate.sources.files import Folder
from tests.builders import catalog_page, rule_sql, source_hex, summary_row
from tests.comparison import collect_tuples

PROJECT_WITHOUT_LOOKUPS = replace(PROJECT, links=())
FEBRUARY_RUN = Run(datetime(2026, 2, 5, 1))
MARCH_RUN = Run(datetime(2026, 3, 5, 1))
RULES = {
    "rule_catalog": [
        catalog_page([rule_sql("P1", "planday IS NULL") + " WHERE projectid <> 404"])
    ],
    "ref_rule": [
        {
            "rule_id": "P1",
            "dataset_id": "D",
            "business_rule_id": "B",
            "invalid_condition": "no duration",
        }
    ],
}
TOTALS = ("goodcount", "badcount", "reprocess_goodcount", "reprocess_badcount")


def project(key, planday, created, updated=None, **extra_columns):
    return {
        "projectid": key,
        "planday": planday,
        "createddate": created,
        "updateddate": updated,
        **extra_columns,
    }


def routed(key, routed_to, created=None, updated=None):
    timestamps = {"createddate": created, "updateddate": updated}
    return {
        "uid": key,
        "table_name": "project",
        "routed_to": routed_to,
        "flag": routed_to == "good",
        **timestamps,
    }


def keys(store, table):
    return [
        key
        for (key,) in collect_tuples(
            store.read(table), "uid" if table == "ledger" else "projectid"
        )
    ]


def collect_all_tables(store):
    snapshot = store.snapshot()
    return {table: collect_tuples(snapshot.read(table)) for table in snapshot.tables}


@pytest.fixture
def store(spark, tmp_path):
    return StateStore(spark, str(tmp_path / "state"))


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_updated_records_are_rerouted_between_good_and_bad(
    warehouse_of, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_limit)
    january_rows = [
        project(1, None, "2026-01-01"),
        project(
            2,
            5,
            "2026-01-31 23:59:59.999999",
            pipelength="1.005",
            sitelocation=source_hex(13.75, 100.5),
        ),
        project(3, None, "2026-01-10"),
        project(404, None, "2026-01-10"),
        project(5, 5, "2025-01-01", "2026-01-10"),
        project(5, 5, "2025-01-01", "2026-03-01"),
    ]
    run_quality_job(
        warehouse_of(project_history=january_rows, **RULES),
        store,
        [PROJECT_WITHOUT_LOOKUPS],
        FEBRUARY_RUN,
    )
    assert keys(store, "staging_project") == [1, 2, 3, 404]
    good_df = store.read("good_project")
    assert collect_tuples(good_df, "projectid", "pipelength", "sitelocation.lon") == [
        (2, Decimal("1.01"), 100.5)
    ]
    assert keys(store, "bad_project") == keys(store, "ledger") == [1, 3]

    updates = [
        project(1, 9, "2026-01-01"),
        project(2, None, "2026-01-31", "2026-02-02"),
    ]
    updated_warehouse = warehouse_of(project_history=january_rows + updates, **RULES)
    run_quality_job(
        updated_warehouse,
        store,
        [PROJECT_WITHOUT_LOOKUPS],
        replace(MARCH_RUN, reprocess=True),
    )
    good_df = store.read("good_project")
    bad_df = store.read("bad_project")
    assert collect_tuples(
        good_df, "projectid", "recordstatus", "errordescriptions"
    ) == [(1, "RE", "")]
    assert collect_tuples(bad_df, "projectid", "recordstatus", "pipelength") == [
        (2, "DM", None),
        (3, "RE", None),
    ]
    assert keys(store, "ledger") == [2, 3]
    assert collect_tuples(store.read("summary"), "ingest_month", *TOTALS) == [
        (1, 1, 2, 0, 0),
        (2, 0, 1, 1, 1),
    ]


def test_interrupted_run_is_atomic_blocks_other_runs_and_resumes(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(
        project_history=[
            project(1, 5, "2020-01-01"),
            project(2, None, "2026-01-05"),
            project(3, 5, "2020-01-01", "2020-01-02"),
        ],
        routed_records=[routed(1, "bad"), routed(3, "bad"), routed(9, "bad")],
        **RULES,
    )
    run = replace(FEBRUARY_RUN, reprocess=True)
    baseline, interrupted = (
        StateStore(spark, str(tmp_path / name), exported_state(warehouse))
        for name in ("whole", "broken")
    )
    run_quality_job(warehouse, baseline, [PROJECT_WITHOUT_LOOKUPS], run)

    initial_tables = collect_all_tables(interrupted)
    QualityRun.begin(warehouse, interrupted, PROJECT_WITHOUT_LOOKUPS, run).route()
    assert collect_all_tables(interrupted) == initial_tables
    with pytest.raises(StateError, match="has not finished"):
        run_quality_job(warehouse, interrupted, [PROJECT_WITHOUT_LOOKUPS], MARCH_RUN)

    # The sources have changed, but the retry reuses the data staged by the first attempt.
    for _ in range(2):
        run_quality_job(
            warehouse_of(**RULES), interrupted, [PROJECT_WITHOUT_LOOKUPS], run
        )
        assert collect_all_tables(interrupted) == collect_all_tables(baseline)
    assert collect_tuples(interrupted.read("summary"), *TOTALS) == [(0, 1, 2, 0)]
    assert (keys(interrupted, "good_project"), keys(interrupted, "bad_project")) == (
        [1],
        [2, 9],
    )
    assert keys(interrupted, "staging_project") == [1, 2]


def test_backfill_expires_staging_rows_without_rewrite(warehouse_of, store, written):
    update_dates = {1: "2025-03-02", 2: "2026-01-05", 3: None, 4: "2568-01-01"}
    history = [
        project(key, 5, "2025-03-01", updated) for key, updated in update_dates.items()
    ]
    backfill = Run(FEBRUARY_RUN.at, "2025-03-01", "2025-03-31", "manual")
    run_quality_job(
        warehouse_of(project_history=history, **RULES),
        store,
        [PROJECT_WITHOUT_LOOKUPS],
        backfill,
    )
    assert (
        len(
            [
                df
                for df in written
                if "planday" in df.columns and "flag" not in df.columns
            ]
        )
        == 1
    )

    store.purge()
    assert (keys(store, "staging_project"), keys(store, "good_project")) == (
        [2, 3, 4],
        [1, 2, 3, 4],
    )
    assert not store.superseded_folders()


def test_failure_between_staging_folder_commits_loses_no_rows(
    warehouse_of, store, monkeypatch
):
    history = [
        project(1, 5, "2025-03-01", "2025-03-02"),
        project(2, 5, "2025-03-01", "2026-01-05"),
    ]
    backfill = Run(FEBRUARY_RUN.at, "2025-03-01", "2025-03-31", "manual")
    original_take = Folder._take

    def fail_on_expiring_folder(folder, temp_folder):
        if folder.path.endswith("-expiring"):
            raise ConnectionError
        original_take(folder, temp_folder)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "_take", fail_on_expiring_folder)
        run_quality_job(
            warehouse_of(project_history=history, **RULES),
            store,
            [PROJECT_WITHOUT_LOOKUPS],
            backfill,
        )
    run_quality_job(warehouse_of(**RULES), store, [PROJECT_WITHOUT_LOOKUPS], backfill)
    assert (keys(store, "staging_project"), keys(store, "good_project")) == (
        [2],
        [1, 2],
    )


def test_rejected_run_leaves_state_unchanged_and_can_be_retried(warehouse_of, store):
    history = [project(1, None, "2026-01-05")]
    invalid_warehouse = warehouse_of(
        project_history=history, rule_catalog=[catalog_page([rule_sql("P1", "absent")])]
    )
    with pytest.raises(RuleError):
        run_quality_job(
            invalid_warehouse, store, [PROJECT_WITHOUT_LOOKUPS], FEBRUARY_RUN
        )
    assert store.snapshot().tables == []

    run_quality_job(
        warehouse_of(project_history=history, **RULES),
        store,
        [PROJECT_WITHOUT_LOOKUPS],
        FEBRUARY_RUN,
    )
    assert keys(store, "bad_project") == [1]


def test_empty_rule_reference_populates_ledger_but_routes_no_records(
    warehouse_of, store
):
    warehouse = warehouse_of(
        project_history=[project(1, None, "2026-01-05")],
        rule_catalog=RULES["rule_catalog"],
    )
    run_quality_job(warehouse, store, [PROJECT_WITHOUT_LOOKUPS], FEBRUARY_RUN)
    assert (
        keys(store, "ledger"),
        keys(store, "good_project"),
        keys(store, "bad_project"),
    ) == ([1], [], [])
    assert collect_tuples(
        store.read("summary"), "business_rule_id", "failcount", *TOTALS
    ) == [(None, 0, 0, 0, 0, 0)]


def test_retention_keeps_recent_backfilled_and_null_timestamp_rows_and_is_idempotent(
    spark, warehouse_of, tmp_path
):
    timestamps_by_key = {
        1: ("2025-11-01", "2025-11-01"),
        2: ("2025-03-31 23:59:59", "2025-04-01"),
        3: ("2020-01-01", None),
        4: ("2025-10-31 23:59:59", "2025-10-31 23:59:59"),
        5: ("2020-01-01", "2026-02-02"),
        6: ("2024-06-10", "2024-06-10"),
    }
    warehouse = warehouse_of(
        routed_records=[
            routed(key, "good", *timestamps)
            for key, timestamps in timestamps_by_key.items()
        ],
        run_summary=[
            summary_row("project", "2025-06-01", "2024-06-01", "2024-06-30", "manual"),
            summary_row("project", "2025-07-01", "2025-03-01", "2025-03-31", "manual"),
        ],
    )
    store = StateStore(spark, str(tmp_path), exported_state(warehouse))
    expire_state(store, datetime(2026, 2, 5))
    keys_after_first_expiry = collect_tuples(stored_keys(store.snapshot()))
    expire_state(store, datetime(2026, 2, 6))
    assert collect_tuples(stored_keys(store.snapshot())) == keys_after_first_expiry
    assert keys(store, "good_project") == [1, 2, 3]

    expire_state(store, datetime(2026, 2, 7), retain_months=2)
    assert keys(store, "good_project") == [2, 3]


def test_flagged_row_is_removed_from_quarantine_on_next_expiry(
    spark, warehouse_of, store
):
    def submit_decisions(day, *rows):
        decisions_df = spark.createDataFrame(
            list(rows), "table_name string, uid long, flag boolean"
        )
        apply_decisions(store, decisions_df, datetime(2026, 2, day))

    history = [project(key, None, "2026-01-05") for key in (1, 2)]
    run_quality_job(
        warehouse_of(project_history=history, **RULES),
        store,
        [PROJECT_WITHOUT_LOOKUPS],
        FEBRUARY_RUN,
    )
    with pytest.raises(KeyViolationError):
        submit_decisions(6, ("project", 1, True), ("project", 1, False))
    submit_decisions(
        7,
        ("project", 1, True),
        ("project", 1, True),
        ("project", 99, True),
        ("request", 2, True),
    )
    assert collect_tuples(store.read("bad_project"), "projectid", "flag") == [
        (1, True),
        (2, False),
    ]

    expire_state(store, datetime(2026, 2, 8))
    assert (
        keys(store, "bad_project"),
        keys(store, "good_project"),
        keys(store, "ledger"),
    ) == ([2], [], [1, 2])


def test_cross_entity_rules_read_staging_from_same_run(warehouse_of, store):
    unfunded_sql = rule_sql(
        "P1", "projectid NOT IN (SELECT projectid FROM staging_request)"
    )
    parent_join = "LEFT JOIN (SELECT projectid, planday AS days FROM staging_project) USING (projectid)"
    missing_duration_sql = (
        f"{rule_sql('R1', 'days IS NULL', 'request', 'budgetrequestid')} {parent_join}"
    )
    warehouse = warehouse_of(
        project_history=[
            project(1, 5, "2026-01-05"),
            project(2, 5, "2026-01-05"),
            project(3, 5, "2025-01-05"),
        ],
        request_history=[
            {"budgetrequestid": key, "projectid": key, "createddate": "2026-01-09"}
            for key in (1, 3)
        ],
        rule_catalog=[
            catalog_page([unfunded_sql]),
            catalog_page([missing_duration_sql], "request", page_id=2),
        ],
        ref_rule=RULES["ref_rule"],
    )
    run_quality_job(warehouse, store, [REQUEST, PROJECT_WITHOUT_LOOKUPS], FEBRUARY_RUN)
    assert collect_tuples(store.read("ledger"), "rule_id", "uid") == [
        ("P1", 2),
        ("R1", 3),
    ]


def test_catch_up_resumes_from_first_incomplete_month(
    spark, warehouse_of, tmp_path, monkeypatch
):
    warehouse = warehouse_of(
        project_history=[
            project(1, None, "2025-10-31", "2025-12-01"),
            project(2, 5, "2025-11-05"),
        ],
        run_summary=[summary_row("project", "2025-12-05", "2025-11-01", "2025-11-30")],
        **RULES,
    )
    store = StateStore(spark, str(tmp_path), exported_state(warehouse))
    args = (
        warehouse,
        store,
        PROJECT_WITHOUT_LOOKUPS,
        date(2025, 10, 20),
        datetime(2026, 2, 5, 10),
    )
    original_stage_run = quality_run.stage_run
    staged_months = []

    def fail_on_second_call(warehouse, attempt, entity, run):
        staged_months.append(run.window.first.month)
        if len(staged_months) == 2:
            raise ConnectionError
        return original_stage_run(warehouse, attempt, entity, run)

    monkeypatch.setattr(quality_run, "stage_run", fail_on_second_call)
    with pytest.raises(ConnectionError):
        catch_up(*args)
    catch_up(*args)

    assert staged_months == [10, 12, 12]
    backfills_df = store.read("summary").filter("trigger_type = 'manual'")
    assert collect_tuples(
        backfills_df, "trigger_id", "ingest_end_date", "badcount"
    ) == [
        ("project_20260205100000000", date(2025, 10, 31), 1),
        ("project_20260205100100000", date(2025, 12, 31), 1),
    ]


def test_stored_tables_include_all_columns(spark, sample_dir, tmp_path):
    warehouse = Warehouse.from_parquet(spark, sample_dir)
    store = StateStore(spark, str(tmp_path), exported_state(warehouse))
    run_quality_job(warehouse, store, [REQUEST, PROJECT], FEBRUARY_RUN)
    for entity, column_count in ((PROJECT, 238), (REQUEST, 258)):
        staging_columns = store.read(entity.table("staging")).columns
        assert len(staging_columns) == column_count
        for kind in ("good", "bad"):
            assert store.read(entity.table(kind)).columns == [
                *staging_columns,
                "flag",
                "errordescriptions",
            ]
