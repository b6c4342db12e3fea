"""Compare chain resolution and connected components with pure Python reference implementations."""

import random
from itertools import pairwise

from siftgate.operators.graph import connected_components, follow_chains
from tests.comparison import collect_tuples


def test_follow_chains_resolves_roots_and_returns_null_for_cycles(spark):
    rng = random.Random(3)
    edges = {node: node + 1 for node in range(700)}
    edges |= {1_000: 1_000, 1_001: 1_002, 1_002: 1_003, 1_003: 1_001, 1_004: 1_001}
    edges |= {node: rng.randrange(2_000, 2_330) for node in range(2_000, 2_300)}
    edges |= dict.fromkeys(range(3_000, 3_500), 350)

    def find_root(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    chains = follow_chains(
        spark.createDataFrame(list(edges.items()), "node long, target long")
    )
    assert collect_tuples(chains) == [
        (node, *find_root(node)) for node in sorted(edges)
    ]


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(1_999, leaf) for leaf in range(1_000, 1_400)] + [
        (5_000, 5_000),
        (1_001, 1_999),
    ]
    edges += [
        (rng.randrange(3_000, 3_200), rng.randrange(3_000, 3_200)) for _ in range(120)
    ]

    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))

    expected = sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
    assert (
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert follow_chains(spark.createDataFrame([], "node long, target long")).isEmpty()
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
