"""Audits for duplicate keys and project codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate.audits.common import current, with_entity_label
from siftgate.entities import PAYMENT, PROJECT, REQUEST, Entity
from siftgate.functions.geometry import source_point
from siftgate.functions.periods import CREATED, VERSION_TIME
from siftgate.functions.sqltext import fingerprint, let
from siftgate.functions.text import ascii_upper, trim_to_null
from siftgate.operators.frames import join_many_to_one, hint_sort_merge, union_all
from siftgate.operators.graph import connected_components
from siftgate.operators.versions import drop_null_keys
from siftgate.sources.files import materialize
from siftgate.sources.warehouse import Warehouse

PLACEHOLDER_CODE = "TBD"

_PROJECT_CODE = ascii_upper(trim_to_null("projectcode"))

# (lookup table, key column, value column, referencing table)
_LOOKUPS = (
    ("progress_statuses", "progressreportstatusid", "statusname", "project_history"),
    ("code_details", "gscodedetailid", "amount", "payment_sources"),
)


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys and count the extra rows each would add through join fan-out."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    reports = []
    for lookup_table, key, value_column, referencing_table in _LOOKUPS:
        value_counts = (
            drop_null_keys(warehouse[lookup_table], key)
            .groupBy(key, value_column)
            .count()
        )
        key_counts = value_counts.groupBy(key).agg(
            F.sum("count").alias("lookup_rows"), F.count("*").alias("distinct_values")
        )
        reports.append(
            key_counts.filter("lookup_rows > 1")
            .join(
                hint_sort_merge(warehouse[referencing_table].groupBy(key).count()),
                key,
                "left",
            )
            .selectExpr(
                f"'{lookup_table}' AS lookup_table",
                f"{key} AS lookup_key",
                "lookup_rows",
                "distinct_values",
                "coalesce(count, 0) AS using_rows",
                "coalesce(count, 0) * (lookup_rows - 1) AS extra_rows",
            )
        )
    return union_all(reports)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate keys as exact 'copies', normal 'versions', or a 'conflict' (distinct rows tied for latest)."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    return union_all(
        _find_duplicate_keys(warehouse[entity.source], entity)
        for entity in (PROJECT, REQUEST, PAYMENT)
    )


def duplicate_project_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current projects with duplicate codes and identify the earliest created project for each code."""
    projects = current(
        Warehouse.from_parquet(spark, data_dir), PROJECT, [CREATED, "projectcode"]
    )
    project_codes = materialize(
        projects.selectExpr("projectid", CREATED, f"{_PROJECT_CODE} AS code"),
        "project-codes",
    )
    groups = project_codes.groupBy(F.col("code").alias("shared_code")).agg(
        F.count("*").alias("group_size"),
        F.expr(
            f"min(struct({CREATED} IS NULL, {CREATED}, projectid)).projectid AS first_projectid"
        ),
    )
    duplicates = join_many_to_one(
        project_codes, groups.filter("group_size > 1"), "code", "shared_code", "inner"
    )
    return duplicates.select("projectid", "code", "group_size", "first_projectid")


def duplicate_project_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate projects using connected components over matching codes or site coordinates.

    The placeholder code and the coordinates (0, 0) are excluded from matching.
    """
    code = f"nullif({_PROJECT_CODE}, '{PLACEHOLDER_CODE}')"
    site = let(
        "site",
        source_point("sitelocation"),
        "IF(site.lat <> 0 OR site.lon <> 0, (site.lat, site.lon), NULL)",
    )
    projects = current(
        Warehouse.from_parquet(spark, data_dir),
        PROJECT,
        ["projectcode", "sitelocation"],
    )
    attributes = materialize(
        projects.selectExpr("projectid", f"{code} AS code", f"{site} AS site"),
        "project-traits",
    )

    non_root_nodes = connected_components(
        _build_edges_by_attribute(attributes, "code").unionByName(
            _build_edges_by_attribute(attributes, "site")
        )
    )
    clusters = non_root_nodes.groupBy(F.col("component").alias("cluster_id")).agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = join_many_to_one(
        non_root_nodes, clusters, "component", "cluster_id", "inner"
    )
    return members.selectExpr(
        "node AS projectid", "cluster_id", "cluster_size"
    ).unionByName(clusters.withColumn("projectid", F.col("cluster_id")))


def _build_edges_by_attribute(projects: DataFrame, attribute: str) -> DataFrame:
    """Link each project to the lowest project ID with the same attribute value: one edge per project, not per pair."""
    nodes = projects.filter(f"{attribute} IS NOT NULL").withColumnRenamed(
        "projectid", "a"
    )
    groups = nodes.groupBy(F.col(attribute).alias("shared")).agg(
        F.min("a").alias("b"), F.count("*").alias("holders")
    )
    return join_many_to_one(
        nodes, groups.filter("holders > 1"), attribute, "shared", "inner"
    ).select("a", "b")


def _find_duplicate_keys(history: DataFrame, entity: Entity) -> DataFrame:
    # Compare rows by a 128-bit hash to shuffle four numeric values instead of a wide row.
    hashed_rows = drop_null_keys(history, entity.key).selectExpr(
        entity.key,
        f"{VERSION_TIME} AS version_time",
        *(f"{fingerprint(history.columns, seed)} AS half_{seed}" for seed in (1, 2)),
    )
    version_counts = (
        hashed_rows.groupBy(*hashed_rows.columns)
        .count()
        .groupBy(entity.key, "version_time")
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
    )
    key_counts = version_counts.groupBy(entity.key).agg(
        F.sum("copies").alias("row_count"),
        F.sum("variants").alias("distinct_rows"),
        F.count("version_time").alias("version_times"),
        F.expr("max(struct(version_time, variants)).variants AS tied_latest"),
    )
    finding = "CASE WHEN distinct_rows = 1 THEN 'copies' WHEN tied_latest > 1 THEN 'conflict' ELSE 'versions' END"
    return with_entity_label(
        key_counts.filter("row_count > 1").withColumn("finding", F.expr(finding)),
        entity,
    )
