"""Compare neighbour search with brute-force pairwise distances."""

import numpy as np
import pytest

from siftgate.operators import proximity
from siftgate.operators.proximity import neighbours_within
from tests.comparison import collect_tuples


def brute_force_neighbours(points, radius_metres):
    lat, lon = points[:, 0], points[:, 1]
    cos_lat = np.cos(np.radians(lat))
    lon_term = (
        np.outer(cos_lat, cos_lat) * np.sin(np.radians(lon[:, None] - lon) / 2) ** 2
    )
    haversine = np.sin(np.radians(lat[:, None] - lat) / 2) ** 2 + lon_term
    distances = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(max=1)))
    np.fill_diagonal(distances, np.inf)
    neighbours = [np.flatnonzero(row <= radius_metres) for row in distances]
    return [
        (i, len(ids), ids[0], pytest.approx(distances[i].min()))
        for i, ids in enumerate(neighbours)
        if len(ids)
    ]


def search(spark, points, radius_metres):
    rows = [(i, float(lat), float(lon)) for i, (lat, lon) in enumerate(points)]
    return collect_tuples(
        neighbours_within(
            spark.createDataFrame(rows, "id long, lat double, lon double"),
            radius_metres,
        )
    )


def test_handles_poles_antimeridian_and_duplicate_coordinates(spark):
    points = [
        (1, 179.9998),
        (1, -179.9998),
        (89.9997, 0),
        (89.9997, 180),
        (-90, 10),
        (-89.9995, -70),
        (40, 40),
    ]
    points = np.array(
        [
            *points,
            *[(13.75, 100.5)] * 200,
            (13.75089, 100.5),
            (13.7491, 100.5),
            (0.0, 5),
            (-0.0, 5),
        ]
    )
    assert search(spark, points, 100) == brute_force_neighbours(points, 100)


def test_neighbour_counts_are_exact_in_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(proximity, "MAX_SITES_PER_CELL", 16)
    rng = np.random.default_rng(5)
    centre = np.array([13.75, 100.5])
    clusters = [
        centre + rng.normal(0, stddev, (400, 2)) for stddev in (1e-7, 4e-4, 3e-3)
    ]
    points = rng.permutation(np.concatenate([*clusters, clusters[1][:50]]))
    assert search(spark, points, 100) == brute_force_neighbours(points, 100)


def test_dense_cluster_avoids_all_pairs_comparison(spark):
    points = spark.range(5_000).selectExpr(
        "id", "13.75 + rand(1) / 1e4 AS lat", "100.5 + rand(2) / 1e4 AS lon"
    )
    sites = proximity._aggregate_sites(
        points.selectExpr("id", "struct(lat, lon) AS place")
    )
    assert proximity._find_neighbour_candidates(sites, 100).count() < 5_000**2 / 5
