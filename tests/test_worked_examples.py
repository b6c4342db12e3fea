"""Test lookup joins and reports on a small synthetic dataset against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from siftgate import PROJECT, Warehouse
from siftgate.operators.enrich import ParentProbe, join_lookups
from siftgate.operators.versions import latest_per_key
from siftgate.registry import discover_queries
from tests.builders import (
    catalog_page,
    rule_sql,
    source_hex,
    summary_row,
    write_warehouse,
)
from tests.comparison import collect_tuples

QUERIES = discover_queries()
JAN_5 = datetime(2026, 1, 5)
JAN_9 = datetime(2026, 1, 9)
MARCH_1 = datetime(2026, 3, 1)
MARCH_4 = datetime(2026, 3, 4)
JUNE = datetime(2025, 6, 15)
OCTOBER = datetime(2025, 10, 15)
SITE = source_hex(13.75, 100.5)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def monthly_run(run_at, month, good, bad, failed):
    counts = {"goodcount": good, "badcount": bad, "failcount": failed}
    return summary_row(
        "project",
        run_at,
        f"{month}-01",
        f"{month}-30",
        dataset_id="D",
        business_rule_id="B",
        **counts,
    )


TABLES = {
    "project_history": table(
        """projectid createddate updateddate planday progressreportstatusid projectstartdate investbudgetamount
        responsibleunitid responsibleprovinceid projectcode sitelocation startyear""",
        (1, JUNE, None, None, 1, None, 5.0, 10, 1, "old", None, "n/a"),
        (1, JUNE, JAN_5, 30, 1, MARCH_1, 100.0, 10, 1, " a-1", None, "2568.0"),
        (2, JAN_5, None, -1, 9, None, 50.0, 20, 1, "A-1", SITE, " n/a "),
        (3, OCTOBER, None, None, None, MARCH_1, None, 20, 1, "", SITE, "1.5"),
        (4, None, None, 10, None, None, 7.0, None, None, None, None, ""),
    ),
    "request_history": table(
        "budgetrequestid createddate updateddate projectid budgetrequested isdeleted projectstartdate createdby",
        (11, JUNE, None, 1, 60.0, False, MARCH_1, " Ann"),
        (11, JUNE, None, 1, 60.0, False, MARCH_1, " Ann"),
        (12, JAN_9, None, 1, 40.005, None, MARCH_4, "ann"),
        (13, JAN_5, None, 2, 999.0, True, None, "Bo"),
        (14, JAN_5, None, 77, 1.0, False, None, None),
        (14, JAN_5, None, 77, 2.0, False, None, None),
    ),
    "monthly_payments": table(
        "paymentid projectid createddate",
        (1, 1, JUNE),
        (2, 2, JUNE),
        (3, 2, JAN_5),
        (4, 3, JUNE),
    ),
    "payment_sources": table(
        "paymentid gscodedetailid createddate",
        (1, 8, JUNE),
        (1, 5, JAN_5),
        (2, 5, JUNE),
        (4, 8, OCTOBER),
    ),
    "code_details": table("gscodedetailid amount", (5, 10.0), (5, 20.0), (5, 20.0)),
    "progress_statuses": table(
        "progressreportstatusid statusname", (1, "building"), (1, "planned")
    ),
    "rule_catalog": [
        catalog_page(
            [rule_sql("P1", "planday IS NULL"), rule_sql("P2", "planday < 0")]
        ),
        catalog_page(
            [rule_sql("R1", "project_projectid IS NULL", "request", "budgetrequestid")],
            "request",
            2,
        ),
    ],
    "ref_rule": table(
        "rule_id dataset_id business_rule_id invalid_condition",
        ("P1", "D", "B", "no duration"),
        ("P9", "D", "B", "retired"),
        ("R1", "E", "C", "orphan"),
    ),
    "routed_records": table(
        "uid table_name routed_to createddate updateddate flag",
        (1, "project", "bad", JUNE, None, False),
        (3, "project", "bad", OCTOBER, None, None),
        (3, "project", "good", OCTOBER, OCTOBER, True),
        (8, "project", "bad", None, None, False),
        (9, "project", "good", JUNE, None, True),
        (11, "request", "good", JUNE, JUNE, True),
    ),
    "rule_ledger": table(
        "uid rule_id recordcount",
        *[(1, "P1", 1), (1, "P9", 2), (3, "P1", 1), (2, "P1", 0), (2, "X1", None)],
        *[(11, "R1", 1), (12, "R1", 1), (13, "R1", 1)],
    ),
    "run_summary": [
        monthly_run("2025-11-05", "2025-10", good=9, bad=1, failed=1),
        monthly_run("2025-12-05", "2025-11", good=0, bad=9, failed=9),
        monthly_run("2025-12-06", "2025-11", good=3, bad=1, failed=1),
        summary_row("request", "2025-07-01", "2025-06-01", "2025-06-15", "manual"),
    ],
    "run_triggers": table(
        "run_id triggered_utc table_name trigger_type start_date end_date reprocess",
        (1, "2026-01-31 17:00", "project", "scheduled", "", "junk", "TRUE"),
        (2, "2026-02-05 02:00", "request", "manual", "2025-06-01", "2025-06-15", None),
        (
            3,
            "2026-02-05 02:00",
            "project",
            "manual",
            "2025-02-30",
            "2025-03-01",
            " true",
        ),
    ),
}

# Maps each query name to (filter condition, expected rows).
EXPECTED = {
    "standard_rule_results": (
        "recordcount > 0",
        [
            (1, "key_unique", 2),
            (1, "start_as_requested", 1),
            (2, "planday_not_negative", 1),
            (2, "status_known", 1),
        ]
        + [(3, "funding_code_known", 1), (3, "planday_filled", 1)],
    ),
    "payment_chain_breaks": (
        "true",
        [
            (1, 1, 5, 20.0, "complete"),
            (2, 3, None, None, "no_source"),
            (3, 4, 8, None, "unknown_code"),
        ]
        + [(4, None, None, None, "no_payment")],
    ),
    "orphan_references": (
        "true",
        [
            ("payment_sources.gscodedetailid", 8, 2, OCTOBER),
            ("project_history.progressreportstatusid", 9, 1, JAN_5),
        ]
        + [("request_history.projectid", 77, 2, JAN_5)],
    ),
    "project_request_date_mismatch": (
        "true",
        [(1, "projectstartdate", 12, MARCH_1, MARCH_4, 3)],
    ),
    "budget_reconciliation": (
        "projectid < 4",
        [
            (1, 100, 2, Decimal("100.01"), "over"),
            (2, 50, 0, 0, "no_requests"),
            (3, None, 0, 0, "no_requests"),
        ],
    ),
    "lookup_fanout_audit": (
        "true",
        [("code_details", 5, 3, 2, 2, 4), ("progress_statuses", 1, 2, 2, 2, 2)],
    ),
    "duplicate_key_audit": (
        "true",
        [("project", 1, 2, 2, 2, 1, "versions"), ("request", 11, 2, 1, 1, 1, "copies")]
        + [("request", 14, 2, 2, 1, 2, "conflict")],
    ),
    "duplicate_project_codes": ("true", [(1, "A-1", 2, 1), (2, "A-1", 2, 1)]),
    "duplicate_project_clusters": ("true", [(1, 1, 3), (2, 1, 3), (3, 1, 3)]),
    "column_profile": (
        "column_name IN ('planday', 'projectcode', 'isdeleted')",
        [
            ("project", "planday", 5, 2, None, None, -1.0, 30.0, None, None, None),
            ("project", "projectcode", 5, 1, 1, 4, None, None, None, None, None),
            ("request", "isdeleted", 6, 1, None, None, None, None, None, None, 1),
        ],
    ),
    "coercion_loss_report": (
        "column_name IN ('startyear', 'score')",
        [
            ("project", "startyear", 1, 1, 3, "n/a", 2),
            ("request", "score", 6, 0, 0, None, 0),
        ],
    ),
    "completeness_drift": (
        "column_name = 'planday'",
        [
            (date(2025, 6, 1), "planday", 1, 0.0, None, False),
            (date(2025, 10, 1), "planday", 1, 1.0, None, False),
        ]
        + [(date(2026, 1, 1), "planday", 1, 0.0, 1.0, False)],
    ),
    "quarantine_aging": (
        "true",
        [
            ("project", None, "gone", 1),
            ("project", 4, "unchanged", 1),
            ("project", 8, "edited", 1),
        ],
    ),
    "state_reconciliation": (
        "uid <> 13",
        [
            ("project", 3, "good_with_failure", 1),
            ("project", 3, "in_both", 1),
            ("project", 3, "wrong_flag", 1),
        ]
        + [
            ("project", 8, "bad_without_failure", 0),
            ("request", 11, "good_with_failure", 1),
        ]
        + [("request", 12, "failure_not_routed", 1)],
    ),
    "unit_quality_scorecard": (
        "responsibleprovinceid = 1 OR grain = 'total'",
        [
            ("province", 1, None, 3, 2, 2 / 3, 150.0, 100.0),
            ("total", None, None, 4, 2, 0.5, 157.0, 100.0),
        ]
        + [
            ("unit", 1, 10, 1, 1, 1.0, 100.0, 100.0),
            ("unit", 1, 20, 2, 1, 0.5, 50.0, 0.0),
        ],
    ),
    "top_failing_editors": (
        "true",
        [("R1", 1, "ann", 2, 2 / 3), ("R1", 2, "bo", 1, 1 / 3)],
    ),
    "quality_trend": (
        "true",
        [
            (
                "project",
                date(2025, 10, 1),
                "project_20251105000000000",
                1,
                9,
                1,
                0.9,
                None,
            ),
            (
                "project",
                date(2025, 11, 1),
                "project_20251206000000000",
                2,
                3,
                1,
                0.75,
                0.9,
            ),
        ],
    ),
    "business_rule_regressions": (
        "true",
        [
            ("project", date(2025, 10, 1), "D", "B", 1, 10, 0.1, None, False),
            ("project", date(2025, 11, 1), "D", "B", 1, 4, 0.25, 0.1, True),
        ],
    ),
    "ledger_transitions": (
        "true",
        [("P1", 0, 1, 1, 0), ("P2", 1, 0, 0, 0), ("P9", 0, 0, 0, 1)],
    ),
    "business_rule_verdicts": (
        "uid > 12",
        [("E", "C", 13, False, "DM"), ("E", "C", 14, True, "DM")],
    ),
    "rule_coverage_audit": (
        "rule_id <> 'R1'",
        [
            ("P1", True, True, 3, 2, "ok"),
            ("P2", True, False, 0, 0, "unlisted"),
            ("P9", False, True, 1, 1, "retired"),
        ]
        + [("X1", False, False, 1, 0, "unknown")],
    ),
    "rule_cofailure": ("true", [("P1", "P9", 1, 2, 1, 0.5)]),
    "rule_retirement_impact": (
        "true",
        [
            ("project", "P1", "no duration", 2, 1, 1),
            ("project", "P9", "retired", 1, 0, 2),
        ],
    ),
    "resolve_run_headers": (
        "run_id <> 2",
        [
            (
                1,
                "project_20260201000000000",
                datetime(2026, 2, 1),
                True,
                True,
                date(2026, 1, 1),
                date(2026, 1, 31),
            )
            + (datetime(2026, 2, 1), 2026, 1),
            (
                3,
                "project_20260205090000000",
                datetime(2026, 2, 5, 9),
                False,
                False,
                None,
                None,
                None,
                None,
                None,
            ),
        ],
    ),
    "backfill_preview": ("true", [(1, "project", 2, 1, 0), (2, "request", 1, 0, 3)]),
    "latest_manual_windows": (
        "table_name <> 'payment'",
        [
            ("project", date(1980, 1, 1), date(1980, 1, 1), 0),
            ("request", date(2025, 6, 1), date(2025, 6, 15), 1),
        ],
    ),
    "changes_never_checked": ("true", [("project", 4, None, "no_time")]),
    "retention_preview": (
        "retain_months IN (3, 8)",
        [
            ("project", 3, 0, 1, 1),
            ("project", 8, 2, 0, 0),
            ("request", 3, 1, 0, 0),
            ("request", 8, 1, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, data_dir, name):
    condition, expected = EXPECTED[name]
    assert collect_tuples(QUERIES[name](spark, data_dir).filter(condition)) == expected


def test_join_lookups_selects_latest_child_and_max_lookup_value_without_fallback(
    spark, data_dir
):
    warehouse = Warehouse.from_parquet(spark, data_dir)
    joined = join_lookups(
        latest_per_key(warehouse[PROJECT.source], PROJECT.key),
        PROJECT.key,
        PROJECT.links,
        warehouse,
    )
    columns = [
        "request_projectstartdate",
        "status_statusname",
        "payment_paymentid",
        "source_paymentid",
        "code_amount",
    ]
    assert collect_tuples(joined, PROJECT.key, *columns) == [
        (1, MARCH_4, "planned", 1, 1, 20.0),
        (2, None, None, 3, None, None),
        (3, None, None, 4, 4, None),
        (4, None, None, None, None, None),
    ]


def test_parent_probe_detects_orphans_without_duplicating_rows(spark, data_dir):
    warehouse = Warehouse.from_parquet(spark, data_dir)
    requests = latest_per_key(warehouse["request_history"], "budgetrequestid")
    joined = join_lookups(
        requests,
        "budgetrequestid",
        [ParentProbe("project", PROJECT.source, PROJECT.key)],
        warehouse,
    )
    assert collect_tuples(joined, "budgetrequestid", "project_projectid") == [
        (11, 1),
        (12, 1),
        (13, 2),
        (14, None),
    ]
