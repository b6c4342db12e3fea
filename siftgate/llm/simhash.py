"""SimHash near-duplicate detection with a byte-position inverted index and count filtering.

Fingerprints within Hamming distance `d` agree in at least `8 - d` of their eight bytes. Fingerprints are indexed by
(position, byte). For each pair in a posting list, the matching bytes are counted, and pairs that reach the minimum
count are verified by Hamming distance.

A single-byte posting list holds 1/256 of the corpus. However, a pair with `8 - d` matching bytes has at least `r` of
them in the first `d + r` positions, so larger corpora intersect `r` lists before counting, with no loss of recall.
Identical fingerprints are indexed once, oversized lists are split into tiles, and each task emits a spanning forest
instead of every edge.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from siftgate.llm.arrays import run_start_mask
from siftgate.llm.corpus import (
    column,
    store,
    get_shuffle_partitions,
    sanitize_text_column,
    temp_column_name,
)
from siftgate.operators.frames import (
    broadcast_if_small,
    join_many_to_one,
    hint_sort_merge,
    repartition_if_needed,
)
from siftgate.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TILE_SIDE = 1_024

_TYPICAL_POSTING_LIST_LENGTH = 16
_HASHES_PER_STEP = 1 << 16


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash fingerprint, setting each bit that is set in over half of its shingle hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than `shingle_words` forms a
    single shingle. Null and blank texts have a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = (_fingerprint(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return compute_fingerprints(text.cast("binary"))


def simhash_components(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its near-duplicate component).

    Rows with the same id are treated as one document and share a connected component. Rows with a null id add no edges
    and get a null component. Other columns are ignored, and empty input produces empty output.
    """
    texts = repartition_if_needed(
        docs.select(
            column(id_col).cast("long").alias("doc_id"),
            sanitize_text_column(text_col).alias("text"),
        ),
        "doc_id",
    )
    hashed = store(
        texts.select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    nodes = (
        hashed.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    nodes = store(nodes, "distinct-fingerprints")
    hashed = hashed.join(hint_sort_merge(nodes), "fingerprint", "left")

    node_ranges = hashed.groupBy(F.col("doc_id").alias("id")).agg(
        F.min("node").alias("a"), F.max("node").alias("z")
    )
    duplicate_id_rows = join_many_to_one(
        hashed, node_ranges.filter("a <> z"), "doc_id", "id", "inner"
    )
    edges = build_fingerprint_edges(nodes, max_distance).unionByName(
        duplicate_id_rows.selectExpr("a", "node AS b")
    )
    return hashed.join(
        hint_sort_merge(connected_components(edges)), "node", "left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "IF(doc_id IS NULL, NULL, coalesce(component, node)) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first row of each component, ordered by id and then text, plus all rows with a null id."""
    components = simhash_components(
        docs,
        id_col=id_col,
        text_col=text_col,
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    dup_id_col = temp_column_name("later")
    row_num_col = temp_column_name("copy")
    dups = store(
        components.filter("doc_id <> component_id").select(
            F.col("doc_id").alias(dup_id_col)
        ),
        "near-copies",
    )
    docs_with_id = docs.filter(column(id_col).isNotNull())
    canonical_docs = docs_with_id.join(
        broadcast_if_small(dups), column(id_col) == F.col(dup_id_col), "left_anti"
    )
    id_window = Window.partitionBy(column(id_col)).orderBy(column(text_col))
    ranked = canonical_docs.withColumn(row_num_col, F.row_number().over(id_window))
    return (
        ranked.filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
        .union(docs.filter(column(id_col).isNull()))
    )


def build_fingerprint_edges(
    nodes: DataFrame,
    max_distance: int,
    *,
    key_bytes: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full set of near-duplicate pairs.

    `nodes` is a materialized table of distinct `fingerprint` values and their `node` ids. `key_bytes` is the number of
    posting lists to intersect; by default it is chosen to keep the typical list short.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("a shared byte is guaranteed only for distances from 0 to 7")
    if key_bytes is None:
        n_nodes, key_bytes = nodes.count(), 1
        while (
            key_bytes < 8 - max_distance
            and n_nodes > _TYPICAL_POSTING_LIST_LENGTH * 256**key_bytes
        ):
            key_bytes += 1
    byte_subsets = combinations(range(max_distance + key_bytes), key_bytes)
    masks = np.array(
        [sum(0xFF << 8 * position for position in subset) for subset in byte_subsets],
        np.uint64,
    )
    postings = nodes.withColumn(
        "mask", F.explode(F.lit(masks.view(np.int64).tolist()).cast("array<long>"))
    )
    postings = postings.selectExpr(
        "xxhash64(mask, fingerprint & mask) AS list", "fingerprint", "node"
    )

    list_sizes = postings.groupBy("list").agg(
        F.ceil(F.count("*") / tile_side).alias("blocks")
    )
    postings = postings.join(
        broadcast_if_small(store(list_sizes.filter("blocks > 1"), "crowded-lists")),
        "list",
        "left",
    )
    postings = postings.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS own",
        "explode(sequence(0, coalesce(blocks, 1) - 1)) AS other",
    )
    tile_key = "xxhash64(list, least(own, other), greatest(own, other)) AS tile"
    return (
        postings.selectExpr(tile_key, "fingerprint", "node")
        .repartition(get_shuffle_partitions(nodes.sparkSession), "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            lambda batches: (
                _find_edges_in_tiles(batch, max_distance)
                for batch in _align_batches_to_tiles(batches)
            ),
            "a long, b long",
        )
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted records so that no tile is split across batches."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        buffered = [batch[last_tile_start:]]
        yield batch[:last_tile_start]
    yield from buffered


def _find_edges_in_tiles(postings: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Count-filter and verify the pairs in each tile at increasing offsets, returning a spanning forest of matches."""
    fingerprints = postings["fingerprint"].to_numpy().view(np.uint64)
    nodes = postings["node"].to_numpy()
    tile_ids = np.append(np.cumsum(run_start_mask(postings["tile"].to_numpy())), 0)
    parents = np.arange(len(nodes))
    left, offset = np.arange(len(nodes)), 1
    while len(left := left[tile_ids[left + offset] == tile_ids[left]]):
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        _union(parents, matches, matches + offset)
        offset += 1
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"a": nodes[non_roots], "b": nodes[_find(parents, non_roots)]}
    )


def _find(parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    roots = parents[members]
    while not np.array_equal(ancestors := parents[roots], roots):
        roots = ancestors
    parents[members] = roots
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
