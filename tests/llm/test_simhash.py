import random
import re

import pytest
from xxhash import xxh64_intdigest

from siftgate.llm.corpus import WORD
from siftgate.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_components,
)
from tests.llm.texts import documents, prose, sorted_tuples, with_edge_case_rows


def fingerprint(text):
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force(fingerprints):
    edges = (
        (a, b)
        for a, x in fingerprints
        for b, y in fingerprints
        if ((x ^ y) % 2**64).bit_count() <= 4
    )
    return components([node for node, _ in fingerprints], edges)


@pytest.mark.parametrize(
    "key_bytes, tile_side", [(1, 1_024), (2, 7), (3, 1_024), (4, 20)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, key_bytes, tile_side
):
    rng = random.Random(key_bytes)
    values = [0, 2**64 - 1]
    for _ in range(500):
        changed_bytes = rng.sample(range(8), rng.choice([1, 4, 4, 5]))
        flip_mask = sum(1 << 8 * byte + rng.randrange(8) for byte in changed_bytes)
        values.append(
            rng.choice(
                [
                    rng.getrandbits(64),
                    values[0] ^ flip_mask,
                    rng.choice(values) ^ flip_mask,
                ]
            )
        )
    fingerprints = list(enumerate({value - 2**63 for value in values}))
    fingerprints_df = spark.createDataFrame(fingerprints, "node long, fingerprint long")
    edges = build_fingerprint_edges(
        fingerprints_df, 4, key_bytes=key_bytes, tile_side=tile_side
    ).collect()
    assert components(range(len(fingerprints)), edges) == brute_force(fingerprints)


def test_assigns_fingerprint_and_min_doc_id_as_component_id(spark):
    near_duplicates = [
        prose(seed % 5, 400) + " " + prose(seed, seed % 7) for seed in range(40)
    ]
    rows = with_edge_case_rows(
        [
            *near_duplicates,
            near_duplicates[0].upper(),
            prose(50, 70_000),
            "another text under the same id",
        ]
    )
    component_ids = brute_force(
        [(doc_id, fingerprint(text)) for doc_id, text in rows if doc_id is not None]
    )
    result = simhash_components(documents(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, fingerprint(text), component_ids.get(doc_id)) for doc_id, text in rows
    )
    assert len(set(component_ids.values())) < 25


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs = documents(
        spark,
        [
            (3, "a b"),
            (2, "A  B"),
            (2, "A  B"),
            (4, "c"),
            (5, None),
            (6, ""),
            (None, "c"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_tuples(deduplicated_df.select("doc_id").collect()) == sorted_tuples(
        [(2,), (4,), (5,), (None,)]
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []
