"""Tests for record selection, source schema validation and limit enforcement. The invalid values are synthetic."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from siftgate import PAYMENT, REQUEST, Run, StateStore, Warehouse
from siftgate.errors import SchemaError
from siftgate.operators import frames
from siftgate.operators.limits import list_violations
from siftgate.plans.staging import (
    conform_records,
    load_staging_strictly,
    select_records,
    stage_entity,
)
from siftgate.sources.warehouse import check_schema
from tests.comparison import collect_tuples

BACKFILL = Run(
    datetime(2026, 2, 5), "2025-03-01", "2025-03-31", "manual", reprocess=True
)


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_record_status_depends_only_on_latest_version(
    spark, warehouse_of, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_limit)
    versions = [
        (1, "2025-03-01", None),
        (2, "2025-04-01", None),
        (3, "2020-01-01", "2025-03-10"),
        (3, "2020-01-01", "2025-05-01"),
        (4, None, None),
        (5, "2026-01-10", None),
        (6, "2020-01-01", "2025-03-10"),
        (6, "2020-01-01", "2025-06-01"),
        (None, "2025-03-10", None),
    ]
    columns = ("paymentid", "createddate", "updateddate")
    warehouse = warehouse_of(
        monthly_payments=[dict(zip(columns, row)) for row in versions]
    )
    quarantine_df = spark.createDataFrame([(1,), (4,), (6,), (99,)], "paymentid long")
    selected_df = select_records(PAYMENT, warehouse, BACKFILL, quarantine_df)
    assert collect_tuples(
        selected_df, "paymentid", "recordstatus", "duplicatedcount", "updateddate"
    ) == [
        (1, "DM", 0, None),
        (4, "RE", 0, None),
        (5, "NA", 0, None),
        (6, "RE", 2, datetime(2025, 6, 1)),
    ]


def test_sources_are_validated_against_their_schemas(spark):
    widened_df = check_schema(
        spark.sql("SELECT 1 AS GsCodeDetailId, 2F AS Amount, 'x' AS Note"),
        "code_details",
    )
    assert widened_df.dtypes == [
        ("gscodedetailid", "bigint"),
        ("amount", "double"),
        ("note", "string"),
    ]
    with pytest.raises(
        SchemaError,
        match="gscodedetailid must be bigint but is string; amount .* missing",
    ):
        check_schema(spark.sql("SELECT '1' AS gscodedetailid"), "code_details")


def test_common_warehouse_types_are_cast_to_declared_types(spark, warehouse_of):
    base_warehouse = warehouse_of(request_history=[{"budgetrequestid": 1}])
    cast_cases = {
        "CREATEDDATE": ("TIMESTAMP '2025-02-28 17:00:00Z'", datetime(2025, 3, 1)),
        "REFERENCEDATE": (
            "TIMESTAMP '2025-03-08 19:30:00.5Z'",
            datetime(2025, 3, 9, 2, 30, 0, 500_000),
        ),
        "USELANDDATE": ("DATE '2025-03-09'", datetime(2025, 3, 9)),
        "BUDGETREQUESTED": ("-1234567890123456.7850", Decimal("-1234567890123456.79")),
        "ISDELETED": ("1Y", True),
        "HASNEWLAND": ("0Y", False),
        "COSTCENTERID": ("7L", 7),
        "ACTIVITYTYPEID": ("3000000000L", None),
    }
    source_df = base_warehouse[REQUEST.source].withColumns(
        {name: F.expr(sql) for name, (sql, _) in cast_cases.items()}
    )
    warehouse = Warehouse(
        spark,
        lambda name: source_df if name == REQUEST.source else base_warehouse[name],
    )
    staged_df = conform_records(
        REQUEST, select_records(REQUEST, warehouse, BACKFILL), note_breaches=True
    )
    assert collect_tuples(staged_df, *cast_cases) == [
        tuple(expected for _, expected in cast_cases.values())
    ]
    assert set(staged_df.dtypes) >= {
        ("isdeleted", "boolean"),
        ("hasnewland", "boolean"),
        ("costcenterid", "int"),
    }
    assert collect_tuples(list_violations(staged_df, REQUEST.key)) == [
        (1, "activitytypeid", "int_overflow", None)
    ]


def test_reads_sources_from_catalog(spark):
    spark.sql("CREATE DATABASE lake")
    spark.sql("SELECT 1L AS gscodedetailid, 2D AS amount").write.saveAsTable(
        "lake.code_details"
    )
    assert collect_tuples(Warehouse.from_catalog(spark, "lake")["code_details"]) == [
        (1, 2.0)
    ]


def test_strict_load_rejects_violations_that_default_load_only_reports(
    spark, warehouse_of, tmp_path
):
    store = StateStore(spark, str(tmp_path))
    valid_row = {"budgetrequestid": 1, "projectid": 7, "createddate": "2025-03-05"}
    valid_warehouse = warehouse_of(
        request_history=[valid_row], project_history=[{"projectid": 7}]
    )
    overflow_warehouse = warehouse_of(
        request_history=[
            valid_row,
            {**valid_row, "budgetrequestid": 2, "score": "1e20"},
        ]
    )

    with store.begin("first") as attempt:
        assert load_staging_strictly(attempt, REQUEST, valid_warehouse)
    with store.begin("second") as attempt:
        assert not load_staging_strictly(attempt, REQUEST, overflow_warehouse)
    assert collect_tuples(
        store.read("staging_request"), "budgetrequestid", "project_projectid"
    ) == [(1, 7)]

    staged_df = stage_entity(overflow_warehouse, store, REQUEST, BACKFILL)
    assert collect_tuples(staged_df, "budgetrequestid", "score") == [
        (1, None),
        (2, None),
    ]
    assert collect_tuples(store.read("violations_request")) == [
        (2, "score", "decimal_overflow", None)
    ]
