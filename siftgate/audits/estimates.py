"""Approximate statistics for sizing and threshold tuning. Tasks shuffle compact summaries instead of raw values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftgate.audits.common import ROUTED_ENTITIES, current, with_entity_label
from siftgate.entities import REQUEST
from siftgate.functions.coercion import finite_or_null
from siftgate.functions.periods import CREATED, UPDATED, month_of
from siftgate.operators.columns import summarise_columns
from siftgate.operators.frames import union_all
from siftgate.operators.versions import drop_null_keys
from siftgate.sources.warehouse import Warehouse, scan_source

# HyperLogLog (HLL) sketches with 2^14 registers have a standard error under 1%.
SKETCH_BITS = 14
PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

KEY_COLUMNS = (
    "project_history.projectid",
    "request_history.projectid",
    "monthly_payments.projectid",
    "payment_sources.gscodedetailid",
)
HOT_KEY_PERCENT = 1
_HASH_BUCKETS = 4_096


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each request column, to find constant columns and candidate keys."""
    history_df = scan_source(spark, data_dir, REQUEST.source)
    # HLL sketches support few input types and ignore empty strings, so hash each value first.
    estimate_expr = f"least(hll_sketch_estimate(hll_sketch_agg(hash, {SKETCH_BITS})), count(hash)) AS distinct_estimate"
    return summarise_columns(
        history_df, lambda dtype: ["xxhash64(value) AS hash"], [F.expr(estimate_expr)]
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the requested amount per activity type, using each request's latest version."""
    requests_df = current(
        Warehouse.from_parquet(spark, data_dir),
        REQUEST,
        ["budgetrequested", "activitytypeid"],
    )
    quantiles = F.percentile_approx(
        "budgetrequested", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        requests_df.filter(f"{finite_or_null('budgetrequested')} IS NOT NULL")
        .groupBy("activitytypeid")
        .agg(
            F.count("*").alias("requests"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("estimates"),
        )
        .selectExpr("*", "explode(estimates) AS (percentile_no, amount_estimate)")
        .select("activitytypeid", "percentile_no", "requests", "amount_estimate")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that make up at least 1% of a column's non-null values, such as placeholder ids and mass duplicates.

    The first pass counts rows by hash bucket. A hot key always falls in a hot bucket, so the second pass counts only
    the keys in those few buckets. The counts are exact, and very few keys are shuffled.
    """
    warehouse = Warehouse.from_parquet(spark, data_dir)
    keys_df = union_all(
        warehouse[table].selectExpr(
            f"{column_index} AS place", f"{column} AS key_value"
        )
        for column_index, (table, column) in enumerate(
            name.split(".") for name in KEY_COLUMNS
        )
    )
    keys_df = drop_null_keys(keys_df, "key_value").withColumn(
        "bucket", F.pmod(F.hash("key_value"), F.lit(_HASH_BUCKETS))
    )
    is_hot = f"count * 100 >= filled * {HOT_KEY_PERCENT}"
    bucket_counts_df = keys_df.groupBy("place", "bucket").count()
    bucket_counts_df = bucket_counts_df.withColumn(
        "filled", F.sum("count").over(Window.partitionBy("place"))
    )
    # Safe to broadcast: at most 100 buckets per column can reach the 1% threshold.
    hot_buckets_df = F.broadcast(bucket_counts_df.filter(is_hot).drop("count"))
    return (
        keys_df.join(hot_buckets_df, ["place", "bucket"])
        .groupBy("place", "key_value", "filled")
        .count()
        .filter(is_hot)
        .select(
            F.get(F.lit(list(KEY_COLUMNS)), "place").alias("source_column"),
            "key_value",
            "filled",
            F.col("count").alias("rows_estimate"),
        )
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys created or updated per month and over a rolling three-month window."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    months_expr = f"explode(array({month_of(CREATED)}, {month_of(UPDATED)})) AS month"
    changes_df = union_all(
        with_entity_label(
            warehouse[entity.source].selectExpr(entity.key, months_expr), entity
        )
        for entity in ROUTED_ENTITIES
    )
    sketches_df = (
        changes_df.dropna()
        .groupBy("table_name", "month")
        .agg(F.hll_sketch_agg("uid", SKETCH_BITS).alias("keys"))
    )
    # The rolling counts merge the monthly sketches, so the source rows are scanned only once.
    return (
        sketches_df.selectExpr("*", "explode(array(0, 1, 2)) AS age")
        .groupBy("table_name", F.add_months("month", "age").alias("month_start"))
        .agg(
            F.expr("max(IF(age = 0, hll_sketch_estimate(keys), NULL)) AS month_keys"),
            F.expr("hll_sketch_estimate(hll_union_agg(keys)) AS three_month_keys"),
        )
        .filter("month_keys IS NOT NULL")
    )
