"""Tests for loading rules from the catalog, running them, and aggregating their results per record."""

import json
import logging

import pytest
from pyspark.sql import functions as F

from siftgate.audits.rules import history_rule_report, sandbox_rule_trial
from siftgate.errors import KeyViolationError, RuleError
from siftgate.operators import column_rules, rules
from siftgate.operators.report import ReportRule, rule_report
from siftgate.operators.summary import business_rule_failcounts
from siftgate.operators.verdicts import (
    join_rule_metadata,
    aggregate_record_verdicts,
    require_sound_results,
)
from siftgate.sources.catalog import SqlRule, load_rules
from siftgate.sources.files import materialize
from tests.builders import catalog_page, rule_sql, write_warehouse
from tests.comparison import executed_plan, collect_tuples


@pytest.fixture(scope="module")
def staged(spark):
    rows = [(1, None, "A", "DM"), (2, -1, "B", "RE"), (3, 5, "A", "NA")]
    schema = "projectid long, planday int, code string, recordstatus string"
    return materialize(spark.createDataFrame(rows, schema), "test")


def run_rules(staged_df, *queries):
    sql_rules = [SqlRule(f"case_{index}", sql) for index, sql in enumerate(queries)]
    return rules.run_sql_rules({"staging_project": staged_df}, sql_rules)


def test_loads_rules_from_all_matching_pages_in_order(warehouse_of):
    pages = [
        catalog_page([rule_sql("P3", "true")], page_id=9),
        catalog_page([rule_sql("X1", "true")], "project_old", page_id=5),
        catalog_page([rule_sql("P2", "true"), rule_sql("P1", "true")], page_id=2),
    ]
    loaded_rules = load_rules(
        warehouse_of(rule_catalog=pages)["rule_catalog"], "project"
    )
    assert [rule.rule_id for rule in loaded_rules] == ["P2", "P1", "P3"]


@pytest.mark.parametrize(
    ("ids", "message"), [([], "no usable rule"), (["P1", "P1"], "share the id P1")]
)
def test_rejects_catalog_with_no_rules_or_duplicate_ids(warehouse_of, ids, message):
    pages_df = warehouse_of(
        rule_catalog=[catalog_page(rule_sql(rule_id, "true") for rule_id in ids)]
    )["rule_catalog"]
    with pytest.raises(RuleError, match=message):
        load_rules(pages_df, "project")


def test_context_rows_are_visible_to_rules_but_excluded_from_results(staged):
    results_df = rules.drop_context_results(
        run_rules(staged, rule_sql("P1", "count(*) OVER (PARTITION BY code) > 1"))
    )
    assert collect_tuples(results_df, "uid", "recordcount") == [(1, 1), (2, 0)]


@pytest.mark.parametrize(
    ("query", "restated"),
    [
        ("SELECT id, COUNT(*) OVER (PARTITION BY code) FROM codes", True),
        (
            "select id, 'a' as b, count( * ) over (partition by code , amount) > 1\nfrom codes",
            True,
        ),
        ("SELECT id, COUNT(*) OVER (PARTITION BY code) FROM codes WHERE id > 1", False),
        ("SELECT id, COUNT(*) OVER (PARTITION BY code ORDER BY id) FROM codes", False),
        ("SELECT *, COUNT(*) OVER (PARTITION BY code) FROM codes", False),
        ("SELECT id, 'COUNT(*) OVER (PARTITION BY code)' FROM codes", False),
        (
            "SELECT id, COUNT(*) OVER (PARTITION BY code) FROM codes WHERE id > 1 UNION SELECT 0, 0 FROM codes",
            False,
        ),
    ],
)
def test_window_count_is_rewritten_as_join_only_when_equivalent(spark, query, restated):
    rows = [
        (1, None, 0.0),
        (2, None, -0.0),
        (3, "A", None),
        (4, "A", None),
        (5, "A", 1.0),
        (6, "B", 1.0),
    ]
    spark.createDataFrame(
        rows, "id long, code string, amount double"
    ).createOrReplaceTempView("codes")
    rewritten_query = rules.rewrite_window_count_as_join(query, "codes")
    assert (rewritten_query != query) is restated
    assert collect_tuples(spark.sql(rewritten_query)) == collect_tuples(
        spark.sql(query)
    )


def test_rules_support_arbitrary_query_syntax(staged):
    query = """WITH all_rows AS (SELECT * FROM staging_project)
               SELECT recordstatus, 'P1' AS RULE_ID, int(code RLIKE 'A{1}') AS recordcount, projectid AS UID, 0 AS extra
               FROM all_rows -- a closing comment"""
    assert collect_tuples(run_rules(staged, query), "uid", "recordcount") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


@pytest.mark.parametrize(
    "query",
    [
        "DROP VIEW staging_project",
        "SELECT projectid AS uid FROM staging_project",
        rule_sql("P2", "absent"),
        "",
    ],
)
def test_invalid_query_raises_error_with_rule_name(staged, query):
    with pytest.raises(RuleError, match="rule case_1 must be a query"):
        run_rules(staged, rule_sql("P1", "true"), query)


def test_rejects_duplicate_computed_ids_and_invalid_result_keys(staged, warehouse_of):
    def run_and_validate(*queries):
        require_sound_results(
            aggregate_record_verdicts(
                run_rules(staged, *queries), warehouse_of().rule_reference
            )
        )

    computed_id_sql = rule_sql("P1", "true").replace("'P1'", "concat('P', 1)")
    with pytest.raises(RuleError, match="share the id P1"):
        run_and_validate(
            f"{computed_id_sql} WHERE code = 'A'", f"{computed_id_sql} WHERE code = 'B'"
        )
    with pytest.raises(KeyViolationError):
        run_and_validate(f"{computed_id_sql} UNION ALL {computed_id_sql}")
    with pytest.raises(KeyViolationError):
        run_and_validate(rule_sql("P1", "true", key="planday"))


def test_loads_large_catalog_and_runs_rules_in_batches(
    staged, warehouse_of, monkeypatch
):
    page_without_sql = {
        **catalog_page([], page_id=2),
        "page_json": json.dumps({"data": [{"name": "idea"}] * 6_000}),
    }
    pages = [
        catalog_page(rule_sql(f"P{index}", "true") for index in range(5)),
        page_without_sql,
    ]
    loaded_rules = load_rules(
        warehouse_of(rule_catalog=pages)["rule_catalog"], "project"
    )
    monkeypatch.setattr(rules, "RULES_PER_PLAN", 2)
    results_df = rules.run_sql_rules({"staging_project": staged}, loaded_rules).filter(
        "uid = 1"
    )
    assert collect_tuples(results_df, "rule_id", "position") == [
        (f"P{index}", index) for index in range(5)
    ]


def test_unoptimized_window_logs_warning_with_rule_name(staged, caplog):
    conditions = [
        "count(*) OVER (PARTITION BY code) > 1",
        "count(1) OVER (PARTITION BY upper(code)) > 1",
    ]
    with caplog.at_level(logging.WARNING, "siftgate"):
        run_rules(staged, *(rule_sql("P1", condition) for condition in conditions))
    assert [
        record.args[0]
        for record in caplog.records
        if record.name.startswith("siftgate")
    ] == ["case_1"]


@pytest.mark.parametrize(
    ("condition", "row_by_row"),
    [
        ("planday < 0", True),
        ("count(*) OVER (PARTITION BY code) > 1", False),
        ("planday < (SELECT avg(planday) FROM staging_project)", False),
        ("planday IN (SELECT projectid FROM staging_project)", False),
    ],
)
def test_detects_cross_row_rules(staged, condition, row_by_row):
    assert (
        rules.is_row_level(
            run_rules(staged, rule_sql("P1", "true"), rule_sql("P2", condition))
        )
        is row_by_row
    )


def test_column_rules_match_sql_rules_in_single_scan(staged):
    checks = {
        "P1": column_rules.rule_not_null("planday"),
        "P2": column_rules.rule_non_negative("planday"),
    }
    column_results_df = column_rules.run_column_rules(staged, "projectid", checks)
    sql_results_df = run_rules(
        staged, rule_sql("P1", "planday IS NULL"), rule_sql("P2", "planday < 0")
    )
    assert collect_tuples(column_results_df) == collect_tuples(
        sql_results_df, *column_results_df.columns
    )
    assert executed_plan(column_results_df).count("FileScan") == 1


def test_verdicts_and_business_rule_counts(spark):
    reference_df = spark.createDataFrame(
        [
            ("A", "D", "B1", "b"),
            ("B", "D", "B1", "a, too"),
            ("C", "D", "B2", "b"),
            ("D", "D", "B3", None),
        ],
        "rule_id string, dataset_id string, business_rule_id string, invalid_condition string",
    )
    counts_by_uid = {
        1: [1, 2, 1, 0, 0],
        2: [0, 0, 0, 1, 1],
        3: [None] * 5,
        4: [0, 0, 0, 0, None],
    }
    results_df = spark.createDataFrame(
        [
            (uid, rule_id, count, "RE" if uid == 2 else "DM", position)
            for uid, rule_counts in counts_by_uid.items()
            for position, (rule_id, count) in enumerate(zip("ABCDX", rule_counts))
        ],
        "uid long, rule_id string, recordcount long, recordstatus string, position int",
    )
    assert collect_tuples(
        aggregate_record_verdicts(results_df, reference_df),
        "uid",
        "flag",
        "recordstatus",
        "errordescriptions",
    ) == [
        (1, False, "DM", "b, a, too"),
        (2, False, "RE", "D, X"),
        (3, True, "DM", ""),
        (4, True, "DM", ""),
    ]
    assert collect_tuples(
        business_rule_failcounts(join_rule_metadata(results_df, reference_df))
    ) == [
        (None, None, 0, 1),
        ("D", "B1", 1, 0),
        ("D", "B2", 1, 0),
        ("D", "B3", 0, 1),
    ]


def test_sandbox_trial_evaluates_stricter_draft_of_live_rule(spark, tmp_path):
    live_page = catalog_page([rule_sql("P1", "planday < 0")])
    draft_page = {
        **catalog_page([rule_sql("P1", "planday < 10")], page_id=2),
        "table_fqn": "dq.main.sandbox.project",
    }
    history = [
        {"projectid": days, "planday": days, "createddate": "2026-01-10"}
        for days in (-1, 5, 20)
    ]
    with_draft_dir = write_warehouse(
        tmp_path / "a", project_history=history, rule_catalog=[live_page, draft_page]
    )
    assert collect_tuples(sandbox_rule_trial(spark, with_draft_dir)) == [
        ("P1", 3, 2, 1)
    ]
    live_only_dir = write_warehouse(
        tmp_path / "b", project_history=history, rule_catalog=[live_page]
    )
    assert sandbox_rule_trial(spark, live_only_dir).isEmpty()


def test_history_report_counts_raw_rows_and_is_ordered(spark, tmp_path):
    rows = [(None, 1), (8, None), (8, 30), (8, 30), (2, -4), (None, 1)]
    data_dir = write_warehouse(
        tmp_path,
        project_history=[{"projectid": key, "planday": days} for key, days in rows],
    )
    report = [
        (row.uid, row.recordcount)
        for row in history_rule_report(spark, data_dir).collect()
    ]
    assert report == [
        (2, 0),
        (8, 3),
        (None, 2),
        (2, 0),
        (8, 1),
        (None, 0),
        (2, 1),
        (8, 0),
        (None, 0),
    ]


def test_history_report_matches_six_row_example(spark, tmp_path):
    days_and_minutes = [
        (1, None, 1),
        (1, 240, 2),
        (3, None, 3),
        (4, 240, 4),
        (1, 240, 5),
        (5, -2, None),
    ]
    history = [
        {
            "projectid": key,
            "planday": days,
            "updateddate": minute and f"2026-01-02 22:0{minute}",
        }
        for key, days, minute in days_and_minutes
    ]
    report_df = history_rule_report(
        spark, write_warehouse(tmp_path, project_history=history)
    )
    assert [row.recordcount for row in report_df.collect()] == [3, 0, 0, 0] + [
        1,
        1,
        0,
        0,
    ] + [0, 0, 0, 1]
    update_minutes_df = report_df.selectExpr(
        "uid", "minute(createddate)", "minute(updateddate)"
    ).distinct()
    assert collect_tuples(update_minutes_df) == [
        (1, 1, 5),
        (3, 3, 3),
        (4, 4, 4),
        (5, None, None),
    ]


def test_report_selects_most_frequent_message_and_smallest_on_tie(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "b"), (1, "a"), (2, "z"), (2, "y")], "id long, text string"
    )
    rule = ReportRule("rule", "field", F.col("text"), F.count("*"))
    report_df = rule_report(df.withColumn("updateddate", F.lit(0)), "id", [rule])
    assert collect_tuples(report_df, "uid", "errordescription", "recordcount") == [
        (1, "b", 3),
        (2, "y", 2),
    ]
