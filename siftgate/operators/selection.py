"""Selects the records to stage for a run and assigns their `recordstatus`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.functions.periods import changed_in
from siftgate.operators.frames import prefilter_by_keys
from siftgate.runs import Run

# Values of `recordstatus`: changed in the run's window, reprocessed from quarantine, or staged only as
# last month's context for the rules.
CHANGED = "DM"
REPROCESSED = "RE"
CONTEXT = "NA"


def flag_reprocess(
    df: DataFrame, key: str, reprocess_keys: DataFrame | None
) -> DataFrame:
    """Add a `_reprocess` column that is true for rows matching `reprocess_keys`. The keys must be distinct."""
    if reprocess_keys is None:
        return df.withColumn("_reprocess", F.lit(False))
    return df.join(reprocess_keys.withColumn("_reprocess", F.lit(True)), key, "left")


def select_incremental(
    latest_df: DataFrame, key: str, run: Run, reprocess_keys: DataFrame | None = None
) -> DataFrame:
    """Filter the latest rows to those the run stages and add `recordstatus`. Null timestamps match no period."""
    status_expr = (
        f"CASE WHEN {changed_in(run.window)} THEN '{CHANGED}' WHEN _reprocess THEN '{REPROCESSED}'"
        f" WHEN {changed_in(run.last_month)} THEN '{CONTEXT}' END"
    )
    flagged_df = flag_reprocess(latest_df, key, reprocess_keys).withColumn(
        "recordstatus", F.expr(status_expr)
    )
    return flagged_df.filter("recordstatus IS NOT NULL").drop("_reprocess")


def filter_candidate_versions(
    history: DataFrame, run: Run, reprocess_keys: DataFrame | None = None
) -> DataFrame:
    """Drop versions the run would not stage even if they were the latest, leaving a superset of the selected rows."""
    in_periods = " OR ".join(
        changed_in(period) for period in dict.fromkeys([run.window, run.last_month])
    )
    return (
        history.filter(in_periods)
        if reprocess_keys is None
        else prefilter_by_keys(history, reprocess_keys, in_periods)
    )
