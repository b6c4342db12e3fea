"""Chain traversal and connected components, with iteration counts logarithmic in the path length.

Each iteration is materialized to shared storage, so losing an executor recomputes at most the current one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.operators.frames import join_many_to_one, union_all
from siftgate.sources.files import materialize

# Each iteration multiplies the distance traversed by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3


def follow_chains(edges_df: DataFrame) -> DataFrame:
    """Follow each `node` along its single outgoing edge, `target`, until reaching a node that has none.

    Returns `node`, its `root` and the number of `hops` to it; the last two are null if the path enters a cycle.
    Uses pointer jumping, and only unresolved paths are rewritten in each iteration.
    """
    active_df = materialize(
        edges_df.selectExpr("node", "target", "1L AS hops", "false AS ended"),
        "chain-walks",
    )
    resolved_dfs: list[DataFrame] = []
    previous_count = None
    active_count = active_df.count()
    # Each iteration resolves the path closest to its root, so if none is resolved, only cycles remain.
    while active_count and active_count != previous_count:
        pointers_df = union_all([active_df, *resolved_dfs]).toDF(
            "via", "via_target", "via_hops", "via_ended"
        )
        for _ in range(JUMPS_PER_PASS):
            active_df = join_many_to_one(
                active_df, pointers_df, "target", "via"
            ).selectExpr(
                "node",
                "coalesce(via_target, target) AS target",
                "hops + coalesce(via_hops, 0) AS hops",
                "coalesce(via_ended, true) AS ended",
            )
        paths_df = materialize(active_df, "chain-walks")
        resolved_dfs.append(paths_df.filter("ended"))
        active_df = paths_df.filter("NOT ended")
        previous_count = active_count
        active_count = active_df.count()
    return union_all([active_df, *resolved_dfs]).selectExpr(
        "node", "IF(ended, target, NULL) AS root", "IF(ended, hops, NULL) AS hops"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node of its `component`, given undirected edges between `a` and `b`.

    The smallest node itself is omitted. The algorithm alternates large-star and small-star steps (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014), each as an aggregation and a join, so that a
    node's neighbours are never collected in a single task.
    """
    edges_df = edges_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges_df = materialize(edges_df.distinct(), "cluster-edges")
    while not _are_stars(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "cluster-edges")
    return edges_df.toDF("node", "component")


def _lowest_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood, including itself."""
    joined_df = join_many_to_one(edges_df, _lowest_neighbours(edges_df), "low", "node")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    joined_df = join_many_to_one(edges_df, _lowest_neighbours(edges_df), "high", "node")
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _are_stars(edges_df: DataFrame) -> bool:
    """Check for convergence: every node that has a lower neighbour has no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS loose")
    )
    return nodes_df.filter("loose").count() == 0
