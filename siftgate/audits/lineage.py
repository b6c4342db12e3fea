"""Project lineage audits based on predecessor relationships."""

from pyspark.sql import DataFrame, SparkSession

from siftgate.audits.common import current, read_quarantine
from siftgate.entities import PROJECT, REQUEST
from siftgate.operators.frames import join_many_to_one, hint_sort_merge
from siftgate.operators.graph import follow_chains
from siftgate.operators.versions import distinct_keys, latest_per_key
from siftgate.sources.warehouse import Warehouse


def project_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root of each project's predecessor chain, flagging unknown roots and cycles."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    projects = distinct_keys(warehouse[PROJECT.source], PROJECT.key)
    chains = follow_chains(_get_predecessor_edges(warehouse))
    project_roots = projects.join(
        hint_sort_merge(chains), projects.projectid == chains.node, "left"
    ).selectExpr(
        "projectid",
        "IF(node IS NULL, projectid, root) AS root_projectid",
        "IF(node IS NULL, 0L, hops) AS hops",
    )
    return join_many_to_one(
        project_roots, projects.toDF("known"), "root_projectid", "known"
    ).selectExpr(
        "projectid",
        "root_projectid",
        "hops",
        "IF(root_projectid IS NULL, NULL, known IS NOT NULL) AS root_known",
        "root_projectid IS NULL AS cyclic",
    )


def inherited_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find budget requests whose project or any of its predecessors is quarantined, reporting the nearest one."""
    warehouse = Warehouse.from_parquet(spark, data_dir)
    quarantined = read_quarantine(warehouse, PROJECT).select("uid")
    # Drop the outgoing edges of quarantined projects so that traversal stops at the first one it reaches.
    edges = _get_predecessor_edges(warehouse)
    flagged_edges = edges.join(
        hint_sort_merge(quarantined), edges.node == quarantined.uid, "left"
    )
    chains = follow_chains(flagged_edges.filter("uid IS NULL"))
    affected_projects = (
        join_many_to_one(chains, quarantined, "root", "uid", "inner")
        .select("node", "root", "hops")
        .union(quarantined.selectExpr("uid", "uid", "0L"))
    )
    requests = join_many_to_one(
        current(warehouse, REQUEST, ["projectid"]),
        affected_projects,
        "projectid",
        "node",
        "inner",
    )
    return requests.selectExpr(
        REQUEST.key, "projectid", "root AS quarantined_projectid", "hops"
    )


def _get_predecessor_edges(warehouse: Warehouse) -> DataFrame:
    """Return edges from each project to the predecessor referenced by its latest request."""
    latest_requests = latest_per_key(
        warehouse[REQUEST.source], "projectid", ["pastprojectid"]
    )
    return latest_requests.filter("pastprojectid IS NOT NULL").toDF("node", "target")
