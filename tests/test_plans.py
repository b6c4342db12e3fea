"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from siftgate import PROJECT, REQUEST, StateStore, Warehouse, defaults, run_quality_job
from siftgate.audits.references import budget_reconciliation
from siftgate.operators import frames
from siftgate.operators.enrich import Lookup, join_lookups
from siftgate.operators.frames import prefilter_by_keys, repartition_if_needed
from siftgate.operators.rules import run_sql_rules
from siftgate.operators.versions import latest_per_key
from siftgate.plans.run_queries import retention_run
from siftgate.plans.staging import select_records
from siftgate.session import scoped_settings
from siftgate.sources.catalog import SqlRule
from siftgate.streaming.queries import stream_rule_ledger
from tests.builders import rule_sql
from tests.comparison import executed_plan

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}
LOW_SKEW_THRESHOLD_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.shuffle.partitions": "32",
}


def shuffle_column_counts(df):
    """Return the number of input columns for each shuffle in the physical plan."""
    plan = df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=df
    ).first()[0]
    return [int(width) for width in re.findall(r"\) Exchange\nInput \[(\d+)", plan)]


def test_second_run_shuffles_staging_once_and_never_shuffles_stored_rows(
    spark, sample_dir, tmp_path, monkeypatch, written
):
    warehouse = Warehouse.from_parquet(spark, sample_dir)
    store = StateStore(spark, str(tmp_path))
    run_quality_job(warehouse, store, [REQUEST], defaults.REBUILD_RUN)
    written.clear()
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", warehouse["ref_rule"].count())
    with scoped_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "11"}
    ):
        run_quality_job(warehouse, store, [REQUEST], defaults.MONTHLY_RUN)
        [rule_results_df] = [df for df in written if "results" in df.columns]
        [routed_df] = [df for df in written if "routed_to" in df.columns]
        stored_dfs = [
            df for df in written if "flag" in df.columns and len(df.columns) == 260
        ]
        assert shuffle_column_counts(rule_results_df) == [5]
        assert sorted(shuffle_column_counts(routed_df)) == [3, 258]
        assert [shuffle_column_counts(df) for df in stored_dfs] == [[1], [1]]
    assert not spark.catalog.listTables(pattern="siftgate*")


@pytest.mark.parametrize(
    ("query", "width"), [(stream_rule_ledger, 224), (retention_run, 224)]
)
def test_feeds_and_staging_tables_keep_all_columns(
    spark, sample_dir, written, query, width
):
    query(spark, sample_dir)
    assert len(written[0].columns) >= width


def test_prefilter_uses_bloom_filter_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(frames, "BLOOM_BLOCKS", 250)
    df = spark.range(-100_000, 100_000).selectExpr(
        "id", *(f"id + {n} AS payload{n}" for n in range(20))
    )
    filtered_df = prefilter_by_keys(df, spark.range(-100_000, 100_000, 20), "id = 1")
    assert filtered_df.filter("id % 20 = 0 OR id = 1").count() == 10_001
    assert filtered_df.count() < 11_000 and max(shuffle_column_counts(filtered_df)) < 10


def test_latest_per_key_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    history = Warehouse.from_parquet(spark, sample_dir)[PROJECT.source]
    plan = executed_plan(
        latest_per_key(history, PROJECT.key, ["planday"], count_duplicates=True)
    )
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan.partition("Exchange")[2]
    )
    assert "Window" not in plan


def test_budget_reconciliation_prunes_unused_columns(spark, sample_dir):
    with scoped_settings(spark, NO_BROADCAST_CONF):
        schemas = re.findall(
            r"ReadSchema: struct<(.*)>",
            executed_plan(budget_reconciliation(spark, sample_dir)),
        )
    assert [schema.count(":") for schema in schemas] == [8, 8]


def test_select_records_pushes_down_filter_and_shuffles_wide_rows_once(
    spark, sample_dir
):
    with scoped_settings(spark, NO_BROADCAST_CONF):
        records = select_records(
            REQUEST, Warehouse.from_parquet(spark, sample_dir), defaults.MONTHLY_RUN
        )
        plan_sections = (
            spark.sql("EXPLAIN FORMATTED SELECT * FROM {records}", records=records)
            .first()[0]
            .split("\n\n")
        )
    [wide_scan] = [
        section
        for section in plan_sections
        if "ReadSchema" in section and "sapunitid" in section
    ]
    assert "GreaterThanOrEqual(createddate,2026-01-01" in wide_scan

    scan_id = wide_scan.strip().partition(" ")[0]
    plan_above_scan = plan_sections[0].partition(f"parquet  {scan_id}")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_wide_rows_stay_packed_through_all_joins_and_sorts(spark, warehouse_of):
    warehouse = warehouse_of(
        request_history=[{"budgetrequestid": 1, "createddate": "2026-01-05"}]
    )
    records = select_records(
        REQUEST, warehouse, defaults.REPROCESS_RUN, spark.range(3).toDF(REQUEST.key)
    )
    plan = spark.sql(
        "EXPLAIN FORMATTED SELECT * FROM {records}", records=records
    ).first()[0]
    inputs = re.findall(r"\) (\w+).*\n(?:Output.*\n)?Input \[(\d+)", plan)
    full_width = len(warehouse[REQUEST.source].columns)
    assert [operator for operator, width in inputs if int(width) >= full_width] == [
        "Filter",
        "Project",
    ]


def test_lookup_on_hot_key_uses_skew_join(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 7, id) AS parent", "md5(string(id)) AS note"
    )
    parents_df = spark.range(90_000).selectExpr("id AS parent", "id AS amount")
    with scoped_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        enriched_df = join_lookups(
            df,
            "id",
            [Lookup("owner", "parents", "parent", ("amount",))],
            {"parents": parents_df},
        )
        assert "skew=true" in executed_plan(enriched_df)


def test_uniqueness_rule_uses_skew_join_for_placeholder_code(spark):
    code_expr = "IF(id % 3 = 0, 'TBD', string(id)) AS code"
    staging_df = spark.range(0, 180_000, 1, 8).selectExpr(
        "xxhash64(id) AS projectid", code_expr, "'DM' AS recordstatus"
    )
    rule = SqlRule("unique", rule_sql("P1", "COUNT(*) OVER (PARTITION BY code) > 1"))
    with scoped_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        plan = executed_plan(run_sql_rules({"staging_project": staging_df}, [rule]))
    assert "skew=true" in plan and "Window" not in plan


def test_repartitions_only_when_partition_count_is_too_low(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    assert (
        repartition_if_needed(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == 8
    )
    assert "Exchange" not in executed_plan(
        repartition_if_needed(spark.range(100, numPartitions=6), "id")
    )
