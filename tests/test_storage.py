"""Tests for write-once folders, the state store and keyed tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException

from siftgate import StateStore
from siftgate.errors import KeyViolationError, StateError
from siftgate.sources.files import Folder, materialize
from siftgate.sources.keyed_table import KeyedTable
from tests.comparison import executed_plan, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    return StateStore(spark, str(tmp_path))


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, value string").coalesce(1)


def test_materialize_truncates_lineage_using_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_first_writer_wins_on_concurrent_write(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "table"))
    fast_df = make_key_value_df(spark, (1, "quick"))
    slow_df = make_key_value_df(spark, (2, "slow"))
    stored_df = folder.write_table(slow_df, check=lambda _: folder.write_table(fast_df))
    assert collect_tuples(stored_df) == [(1, "quick")]


def test_only_one_concurrent_run_acquires_lock(store):
    with ThreadPoolExecutor(8) as pool:
        futures = [pool.submit(store.begin, f"run {index}") for index in range(8)]
    assert (
        sorted(type(future.exception()).__name__ for future in futures)
        == ["NoneType"] + ["StateError"] * 7
    )


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    with store.begin("first") as attempt:
        attempt.replace("a", [make_key_value_df(spark, (1, "old"))])
    with pytest.raises(PySparkException), store.begin("second") as attempt:
        attempt.replace("a", [make_key_value_df(spark, (1, "new"))])
        attempt.replace(
            "b",
            [spark.range(4).selectExpr("IF(id = 3, raise_error('lost'), id) AS id")],
        )
    assert store.snapshot().tables == ["a"] and collect_tuples(store.read("a")) == [
        (1, "old")
    ]

    assert (store.abandon(), store.abandon()) == ("second", None)
    with pytest.raises(StateError, match="closed by someone else"):
        attempt.publish()
    with store.begin("third") as attempt:
        attempt.replace("a", [make_key_value_df(spark)])
    assert store.read("a").columns == ["id", "value"] and store.read("a").isEmpty()
    assert collect_tuples(store.snapshot_after("first").read("a")) == [(1, "old")]
    assert [
        path.removeprefix(store.root.path) for path in store.superseded_folders()
    ] == [
        "/run-000001/a-0",
        "/run-000002/a-0",
    ]


def test_purge_deletes_only_superseded_folders_written_by_same_instance(
    spark, store, tmp_path
):
    def commit_run(state_store, run_id):
        with state_store.begin(run_id) as attempt:
            attempt.replace("a", [make_key_value_df(spark, (1, run_id))])

    commit_run(StateStore(spark, str(tmp_path)), "foreign")
    commit_run(store, "old")
    commit_run(store, "current")
    (tmp_path / "run-000002" / "notes.txt").write_text("someone else's")
    store.begin("unfinished")
    assert store.purge() == 0

    store.abandon()
    assert store.purge() > 0 and store.purge() == 0
    assert sorted(path.parent.name for path in tmp_path.glob("run-*/a-0")) == [
        "run-000001",
        "run-000003",
    ]
    assert (tmp_path / "run-000002" / "notes.txt").exists() and collect_tuples(
        store.read("a")
    ) == [(1, "current")]


def test_run_id_cannot_be_reused_with_different_settings(store):
    attempt = store.begin("run", "one month")
    with pytest.raises(StateError, match="has not finished"):
        store.begin("run", "two months")
    attempt.publish()
    assert store.begin("run", "one month") is None
    with pytest.raises(StateError, match="already finished"):
        store.begin("run", "two months")


def test_schema_evolution_fills_missing_columns_with_null(spark, store):
    with store.begin("run") as attempt:
        attempt.replace("a", [spark.range(1), make_key_value_df(spark, (1, "x"))])
    assert collect_tuples(store.read("a")) == [(0, None), (1, "x")]


def test_keyed_table_upserts_whole_rows_and_rejects_duplicate_or_null_keys(
    spark, tmp_path
):
    table = KeyedTable(Folder(spark, str(tmp_path)), ["id"])
    table.upsert(0, make_key_value_df(spark, (1, "a"), (2, "b")))
    for invalid_rows in ([(3, "x"), (3, "x")], [(None, "x")]):
        with pytest.raises(KeyViolationError):
            table.upsert(1, make_key_value_df(spark, *invalid_rows))
    table.upsert(1, make_key_value_df(spark, (2, None), (3, "c")))
    table.upsert(1, make_key_value_df(spark, (1, "a replay is ignored")))
    table.upsert(2, make_key_value_df(spark))
    assert collect_tuples(table.read()) == [(1, "a"), (2, None), (3, "c")]
    assert collect_tuples(table.read(through=0)) == [(1, "a"), (2, "b")]
    assert collect_tuples(table.read(near=spark.range(3))) == [(1, "a"), (2, None)]
    assert "Window" not in executed_plan(table.read(through=1))


def test_keyed_table_matches_reference_dict_across_deletes_and_compactions(
    spark, tmp_path
):
    table, expected = (
        KeyedTable(Folder(spark, str(tmp_path)), ["id"], compact_every=2),
        {},
    )
    for batch_id in range(6):
        changes = {
            (batch_id * 2) % 5: "gone",
            (batch_id * 2 + 1) % 5: f"set in {batch_id}",
            10 + batch_id: "new",
        }
        table.upsert(
            batch_id,
            make_key_value_df(spark, *changes.items()),
            delete_where="value = 'gone'",
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert dict(collect_tuples(table.read())) == expected
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 2

    active_files = table.read().inputFiles() + table.read(through=4).inputFiles()
    superseded = table.superseded_folders()
    assert len(superseded) == 5 and not any(
        folder in file for folder in superseded for file in active_files
    )
