"""Predictions for recent records, from models trained only on records created before a cutoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siftgate import defaults
from siftgate.audits.common import current, get_previous_verdicts
from siftgate.entities import PROJECT, REQUEST
from siftgate.functions.coercion import finite_or_null, to_timestamp
from siftgate.functions.periods import CREATED, date_literal
from siftgate.models.additive import predict_probability, predict_positive
from siftgate.operators.frames import hint_sort_merge
from siftgate.sources.warehouse import Warehouse

OUTLIER_FACTOR = 30

_RISK_COLUMNS = (
    "budgetrequested",
    "approvedbudgetamount",
    "budgetrequeststatusid",
    "projectstartdate",
    "projectenddate",
    "requesterunit",
    "updatedby",
    "approveddate",
)
_RISK_FEATURES = (
    "requesterunit",
    "(budgetrequeststatusid, updatedby IS NULL)",
    "sign(budgetrequested)",
    "approvedbudgetamount > budgetrequested",
    "projectenddate < projectstartdate",
    f"approvedbudgetamount > 0 AND {to_timestamp('approveddate', 'string')} IS NULL",
)


def predict_quarantine_risk(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recent request's quarantine probability, so that data stewards can review the riskiest first."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    is_train = _created_before(cutoff)
    requests_df = current(warehouse, REQUEST, [CREATED, *_RISK_COLUMNS])
    requests_df = requests_df.join(
        hint_sort_merge(get_previous_verdicts(warehouse, REQUEST)), REQUEST.key, "left"
    )
    eligible_df = requests_df.filter(f"NOT {is_train} OR was_quarantined IS NOT NULL")
    return predict_probability(
        eligible_df, "was_quarantined", _RISK_FEATURES, is_train, "risk"
    ).select(REQUEST.key, "was_quarantined", "risk")


def suggest_plan_days(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Predict a planned duration from activity type and budget for recent projects and those without a valid one."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    projects_df = current(
        warehouse, PROJECT, [CREATED, "planday", "investbudgetamount", "activitytypeid"]
    )
    features = [
        "activitytypeid",
        f"(activitytypeid, {_log_bucket('investbudgetamount', 2)})",
    ]
    is_train = f"{_created_before(cutoff)} AND planday > 0"
    return predict_positive(
        projects_df, "planday", features, is_train, "suggested_days"
    ).selectExpr(
        PROJECT.key,
        "planday",
        "planday IS NULL OR planday < 0 AS needs_repair",
        "suggested_days",
    )


def unusual_budget_amounts(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recent project's budget and flag outliers extreme enough to suggest a unit error."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    categorical_cols = ["activitytypeid", "responsibleunitid", "responsibleprovinceid"]
    projects_df = current(
        warehouse,
        PROJECT,
        [CREATED, "planday", "investbudgetamount", *categorical_cols],
    )
    funded_df = projects_df.filter(f"{finite_or_null('investbudgetamount')} > 0")
    features = [*categorical_cols, f"(activitytypeid, {_log_bucket('planday', 4)})"]
    scored_df = predict_positive(
        funded_df,
        "investbudgetamount",
        features,
        _created_before(cutoff),
        "expected_amount",
    )
    amount_cols = "investbudgetamount, expected_amount"
    return scored_df.selectExpr(
        PROJECT.key,
        "investbudgetamount",
        "expected_amount",
        f"greatest({amount_cols}) > {OUTLIER_FACTOR} * least({amount_cols}) AS is_unusual",
    )


def _created_before(cutoff: date) -> str:
    return f"(({CREATED} < {date_literal(cutoff)}) IS TRUE)"


def _log_bucket(amount: str, buckets_per_log_unit: int) -> str:
    """Build a SQL expression for the amount's log-scale bucket, which is null unless the amount is positive."""
    return f"rint({buckets_per_log_unit} * ln({amount}))"
