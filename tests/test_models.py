"""Check that models beat a constant baseline on held-out data, avoid target leakage and handle edge cases."""

import math
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from siftgate.functions.duckdb_sql import PROJECTS
from siftgate.models.additive import predict_probability, predict_positive
from siftgate.models.predictions import (
    predict_quarantine_risk,
    suggest_plan_days,
    unusual_budget_amounts,
)
from siftgate.operators.rules import run_sql_rules
from tests.builders import COLUMNS, write_warehouse
from tests.comparison import run_sql, collect_tuples

OUTPUTS = {
    predict_quarantine_risk: "risk",
    suggest_plan_days: "suggested_days",
    unusual_budget_amounts: "expected_amount",
}


def training_median(column, data_dir):
    query = f"SELECT median({column}) FROM {PROJECTS} WHERE createddate < '2025-10-01' AND {column} > 0"
    return run_sql(query, data_dir)[0][0].as_py()


def predictions(spark, model, data_dir):
    df = model(spark, data_dir)
    return dict(collect_tuples(df, df.columns[0], OUTPUTS[model]))


def test_quarantine_risk_auc_meets_threshold(spark, large_sample_dir):
    rows = (
        predict_quarantine_risk(spark, large_sample_dir)
        .filter("was_quarantined IS NOT NULL")
        .collect()
    )
    positive_scores, negative_scores = (
        np.array([row.risk for row in rows if row.was_quarantined is label])
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.75


def test_suggested_days_beat_median_baseline(spark, large_sample_dir):
    held_out_df = suggest_plan_days(spark, large_sample_dir).filter("planday > 0")
    actual, suggested = np.array(
        collect_tuples(held_out_df, "planday", "suggested_days")
    ).T
    baseline = training_median("planday", large_sample_dir)
    assert np.abs(suggested - actual).mean() < 0.5 * np.abs(baseline - actual).mean()


def test_expected_amounts_beat_median_baseline_and_flag_outliers(
    spark, large_sample_dir
):
    _, actual, expected, is_outlier = np.array(
        collect_tuples(unusual_budget_amounts(spark, large_sample_dir))
    ).T
    errors = np.abs(np.log(expected / actual))
    baseline = training_median("investbudgetamount", large_sample_dir)
    assert np.median(errors) < 0.5 * np.median(np.abs(np.log(baseline / actual)))
    assert is_outlier.any() and (is_outlier == (errors > math.log(30))).all()


@pytest.mark.parametrize("model", OUTPUTS)
def test_held_out_targets_do_not_affect_predictions(
    spark, awkward_dir, tmp_path, model
):
    before = predictions(spark, model, awkward_dir)
    assert before and all(0 < value < math.inf for value in before.values())

    tables = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in COLUMNS
    }
    held_out_fields = {"createddate": datetime(2025, 10, 1), "activitytypeid": 1}
    for key in range(1_000, 1_200):
        tables["project_history"].append(
            {
                "projectid": key,
                "planday": 9_999,
                "investbudgetamount": 1e12,
                **held_out_fields,
            }
        )
        tables["request_history"].append({"budgetrequestid": key, **held_out_fields})
        tables["routed_records"].append(
            {"uid": key, "table_name": "request", "routed_to": "bad"}
        )
    after = predictions(spark, model, write_warehouse(tmp_path, **tables))
    assert len(after) == len(before) + 200
    assert {key: after[key] for key in before} == pytest.approx(before)


@pytest.mark.parametrize("model", OUTPUTS)
@pytest.mark.parametrize("training_rows", [0, 1])
def test_predicts_with_zero_or_one_training_row(spark, tmp_path, model, training_rows):
    created_dates = dict(enumerate([None, *["2025-01-01"] * training_rows]))
    targets = {"planday": 9, "investbudgetamount": 9.0}
    data_dir = write_warehouse(
        tmp_path,
        project_history=[
            {"projectid": key, "createddate": day, **targets}
            for key, day in created_dates.items()
        ],
        request_history=[
            {"budgetrequestid": key, "createddate": day}
            for key, day in created_dates.items()
        ],
        routed_records=[{"uid": 1, "table_name": "request", "routed_to": "good"}],
    )
    assert 0 < predictions(spark, model, data_dir)[0] < 10


def test_learns_high_cardinality_categorical_feature(spark):
    df = spark.range(0, 55_000, 1, 2).selectExpr(
        "id % 5000 AS unit", "id % 2 = 0 AS risky", "id >= 5000 AS known"
    )
    probabilities = predict_probability(
        df, "risky", ["unit"], "known", "chance"
    ).collect()
    assert len(probabilities) == 5_000 and all(
        row.chance > 0.6 if row.risky else row.chance < 0.4 for row in probabilities
    )
    amounts = predict_positive(
        df, "IF(risky, 100, 1)", ["unit"], "known", "amount"
    ).collect()
    assert all(row.amount > 50 if row.risky else row.amount < 2 for row in amounts)
