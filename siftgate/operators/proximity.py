"""Exact neighbour counts and nearest distances for geographic points, avoiding all-pairs joins in dense areas.

Identical points are deduplicated into one site. Sites are indexed in an earth-centred 3D grid, which has no
discontinuity at the poles or the antimeridian, and each site probes only the cells within its search radius.

Sparse cells are compared site by site. A dense cell is tested by its bounding box: it is counted in full if it
lies entirely within the radius, and pruned if it lies entirely outside. It is refined on a finer grid only if
it crosses the search boundary or may contain the nearest neighbour.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.functions.geometry import EARTH_RADIUS_METRES, great_circle_metres
from siftgate.operators.frames import join_many_to_one, union_all
from siftgate.sources.files import materialize

MAX_SITES_PER_CELL = 64

# Floating-point tolerance for bounding box tests. Borderline cases fall back to the exact distance.
_MARGIN_METRES = 1e-6
_AXES = ("x", "y", "z")
_SITE = ("site", "lat", "lon", *_AXES)


def neighbours_within(points_df: DataFrame, radius_metres: float) -> DataFrame:
    """Summarize each point's neighbours within a great-circle distance, given a unique `id`, `lat` and `lon`.

    Returns `id`, the number of `neighbours`, the smallest id among them as `first_neighbour`, and
    `nearest_metres`. Points without a neighbour are omitted.
    """
    points_df = materialize(
        points_df.selectExpr("id", "struct(lat, lon) AS place"), "points"
    )
    sites_df = materialize(_aggregate_sites(points_df), "sites")
    site_stats_df = (
        _find_neighbour_candidates(sites_df, radius_metres)
        .groupBy("site")
        .agg(
            F.expr("sum(points) - 1 AS neighbours"),
            F.min("other_site").alias("other_site"),
            F.min("distance").alias("distance"),
        )
    )
    site_lookup_df = sites_df.selectExpr(
        "struct(lat, lon) AS site_place", "site AS own_site", "points"
    )
    point_sites_df = join_many_to_one(
        points_df, site_lookup_df, "place", "site_place", "inner"
    )
    # A site is identified by its smallest point id, so the point with that id needs the second smallest.
    second_ids_df = (
        point_sites_df.filter("id <> own_site")
        .groupBy("own_site")
        .min("id")
        .toDF("site", "second")
    )
    site_stats_df = site_stats_df.filter("neighbours > 0").join(
        second_ids_df, "site", "left"
    )
    return join_many_to_one(
        point_sites_df, site_stats_df, "own_site", "site", "inner"
    ).selectExpr(
        "id",
        "neighbours",
        "least(other_site, IF(id = site, second, site)) AS first_neighbour",
        "IF(points > 1, 0D, distance) AS nearest_metres",
    )


def _aggregate_sites(points_df: DataFrame) -> DataFrame:
    earth_radius = f"{EARTH_RADIUS_METRES}D"
    return (
        points_df.groupBy("place.lat", "place.lon")
        .agg(F.min("id").alias("site"), F.count("*").alias("points"))
        .selectExpr(
            "*",
            f"{earth_radius} * cos(radians(lat)) * cos(radians(lon)) AS x",
            f"{earth_radius} * cos(radians(lat)) * sin(radians(lon)) AS y",
            f"{earth_radius} * sin(radians(lat)) AS z",
        )
    )


def _find_neighbour_candidates(sites_df: DataFrame, radius_metres: float) -> DataFrame:
    """Return in-range `points` counts per `site`, including its own, and candidates for `other_site` and `distance`."""
    chord = (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(radius_metres / EARTH_RADIUS_METRES, math.pi) / 2)
    )
    max_chord = chord + _MARGIN_METRES
    cell_size = 2.0 ** math.ceil(math.log2(2 * max_chord))
    bounds = [
        f"{axis} {sign} {max_chord}D AS {bound}_{axis}"
        for axis in _AXES
        for sign, bound in (("-", "min"), ("+", "max"))
    ]
    queries_df = sites_df.selectExpr(*_SITE, "false AS counted", *bounds)
    grid_df, candidate_dfs = sites_df, []
    while True:
        cell_expr = f"struct({', '.join(f'floor({axis} / {cell_size}D) AS {axis}' for axis in _AXES)}) AS cell"
        grid_df = grid_df.selectExpr(*_SITE, "points", cell_expr)
        probes_df = _explode_probe_cells(queries_df, cell_size)
        dense_df = materialize(_find_dense_cells(grid_df), "crowded-cells")
        max_width = dense_df.agg(F.max("width")).first()[0]
        if max_width is None:
            return union_all(
                [
                    *candidate_dfs,
                    _compute_pair_distances(
                        probes_df, grid_df, radius_metres, max_chord
                    ),
                ],
                pad=True,
            )

        matches_df = materialize(
            _match_dense_cells(probes_df, dense_df, chord), "crowd-visits"
        )
        candidate_dfs.append(
            _compute_pair_distances(
                probes_df,
                grid_df.join(dense_df, "cell", "left_anti"),
                radius_metres,
                max_chord,
            )
        )
        candidate_dfs.append(
            matches_df.filter("whole AND NOT counted").select(
                "site", "points", "other_site"
            )
        )
        queries_df = matches_df.filter("near <= radius").selectExpr(
            *_SITE,
            "whole OR counted AS counted",
            *(
                f"greatest(min_{axis}, least({axis} - radius, max_{axis})) AS min_{axis}"
                for axis in _AXES
            ),
            *(
                f"least(max_{axis}, greatest({axis} + radius, min_{axis})) AS max_{axis}"
                for axis in _AXES
            ),
        )
        grid_df = materialize(
            grid_df.join(dense_df, "cell", "left_semi"), "crowd-members"
        )
        # Cell sizes are powers of two, so that each finer cell lies within exactly one coarser cell.
        cell_size = 2.0 ** (math.ceil(math.log2(max_width)) - 1)


def _explode_probe_cells(queries_df: DataFrame, cell_size: float) -> DataFrame:
    """Explode each range query into one row per `cell` that overlaps its bounding box."""
    for axis in _AXES:
        cell_range = f"sequence(floor(min_{axis} / {cell_size}D), floor(max_{axis} / {cell_size}D))"
        queries_df = queries_df.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
    return queries_df.selectExpr(
        *_SITE, "counted", "struct(cell_x AS x, cell_y AS y, cell_z AS z) AS cell"
    )


def _find_dense_cells(grid_df: DataFrame) -> DataFrame:
    """Return dense cells that can still be subdivided, with their counts, bounding box and lowest-id site."""
    bounds = [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in _AXES
        for bound in ("min", "max")
    ]
    min_site = [
        F.min("site").alias("other_site"),
        *(F.min_by(axis, "site").alias(f"other_{axis}") for axis in _AXES),
    ]
    return (
        grid_df.groupBy("cell")
        .agg(
            F.count("*").alias("sites"),
            F.sum("points").alias("points"),
            *min_site,
            *bounds,
        )
        .withColumn(
            "width", F.expr("greatest(max_x - min_x, max_y - min_y, max_z - min_z)")
        )
        .filter(f"sites > {MAX_SITES_PER_CELL} AND width > {_MARGIN_METRES / 10}")
    )


def _match_dense_cells(
    probes_df: DataFrame, dense_df: DataFrame, chord: float
) -> DataFrame:
    """Join each site to the dense cells within its search radius.

    `whole` flags cells that are entirely in range, and `radius` is the remaining search radius within the cell.
    """
    min_distance = _vector_norm("greatest(min_{0} - {0}, {0} - max_{0}, 0D)")
    max_distance = _vector_norm("greatest({0} - min_{0}, max_{0} - {0})")
    # The nearest neighbour is no farther than any cell's lowest-id site or, if that is this site, its far corner.
    upper_bound = f"min(IF(other_site = site, far, {_vector_norm('{0} - other_{0}')})) OVER (PARTITION BY site)"
    return (
        probes_df.join(dense_df, "cell")
        .selectExpr(
            "*", f"{min_distance} AS near", f"{max_distance} + {_MARGIN_METRES} AS far"
        )
        .filter(f"near <= {chord + _MARGIN_METRES}D")
        # A cell's lowest-id site must still search that cell for the next lowest id.
        .selectExpr(
            "*",
            f"far <= {chord}D AND other_site <> site AS whole",
            f"{upper_bound} AS bound",
        )
        .selectExpr(
            "*", f"IF(whole OR counted, bound, {chord}D) + {_MARGIN_METRES} AS radius"
        )
    )


def _vector_norm(component: str) -> str:
    """Build a SQL expression for the Euclidean norm from a component template, where `{0}` is the axis."""
    return f"sqrt({' + '.join(f'({component}) * ({component})'.format(axis) for axis in _AXES)})"


def _compute_pair_distances(
    probes_df: DataFrame, grid_df: DataFrame, radius_metres: float, max_chord: float
) -> DataFrame:
    """Compute the distance from each probing site to the in-range sites of the sparse cell it probes."""
    other_sites_df = grid_df.selectExpr(
        "cell", "points", *(f"{name} AS other_{name}" for name in _SITE)
    )
    distance = great_circle_metres("lat", "lon", "other_lat", "other_lon")
    return (
        probes_df.join(other_sites_df, "cell")
        .filter(
            f"{_vector_norm('{0} - other_{0}')} <= {max_chord}D AND {distance} <= {radius_metres}D"
        )
        .selectExpr(
            "site",
            "IF(counted, 0L, points) AS points",
            "IF(other_site = site, NULL, other_site) AS other_site",
            f"IF(other_site = site, NULL, {distance}) AS distance",
        )
    )
