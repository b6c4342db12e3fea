"""Exact substring deduplication using logarithmic families of suffix arrays.

A corpus-wide suffix array is too large for one task, so suffixes are sharded by content as `fragments` of text:
suffixes with the same first `min_length` bytes go to the same shard. Each shard adds its fragments to a `SuffixFamily`
in batches, ordered by document id, to find duplicates in two phases. The first compares only the first suffix of each
fragment, up to the end of the fragment, since such a match also holds for every suffix within it. The second compares
every suffix of the remaining fragments.

Two measures reduce shard skew. Duplicate fragments that a task processes together are resolved before the shuffle,
and the windows of a hot seed are partitioned individually by their full content.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.llm.arrays import (
    binary_array,
    bounded_slices,
    byte_view,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    text_slices,
)
from siftgate.llm.corpus import (
    column,
    store,
    get_shuffle_partitions,
    sanitize_text_column,
)
from siftgate.llm.fragments import (
    WINDOWS_PER_STEP,
    Fragmenter,
    content_as_uint64,
    settle_copies,
    hash_partition_ids,
    find_shared_seed_indices,
)
from siftgate.llm.suffix_index import SuffixFamily
from siftgate.operators.frames import hint_sort_merge, repartition_if_needed, union_all

MIN_LENGTH = 50
SHARD_BYTES = 1 << 21
BATCH_SUFFIXES = 1 << 16
PASSES = 3

_MAX_COMMON_SEEDS = 1 << 20
_COMMON_SEED_SAMPLE_COUNT = 32
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("stop", "<i4")]
)
_SPANS_TYPE = "array<struct<start int, stop int>>"


def remove_repeated_strings(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    batch_suffixes: int = BATCH_SUFFIXES,
    passes: int = PASSES,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller id.

    Returns each row's `doc_id`, `n_bytes`, maximal removed `spans` (`start`, `stop`) and `kept` bytes, which may end
    mid-character. Matches are found in the original input, and repeats within one id are retained. Null text is treated
    as empty. Rows with a null id are left intact and do not affect other rows; duplicate rows get identical results.
    Other columns are ignored. Shards are processed in `passes`, which reduces disk usage without changing the result.
    """
    if not 8 <= min_length <= 256:
        raise ValueError("min_length must be from 8 to 256")
    docs = repartition_if_needed(
        docs.select(
            column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text")
        ),
        "doc_id",
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())

    corpus_bytes = (
        docs_with_id.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0]
        or 0
    )
    num_shards = max(
        corpus_bytes // (shard_bytes * passes),
        4 * get_shuffle_partitions(docs.sparkSession),
    )
    common_seeds_bc = _find_common_seeds(
        docs_with_id, Fragmenter(min_length), corpus_bytes // (num_shards * passes)
    )
    fragmenters = (
        Fragmenter(min_length, passes, pass_index) for pass_index in range(passes)
    )
    spans = (
        _find_repeated_spans(
            _prepare_texts(docs_with_id),
            fragmenter,
            num_shards,
            common_seeds_bc,
            batch_suffixes,
        )
        for fragmenter in fragmenters
    )
    spans = union_all(store(pass_spans, "repeated-spans") for pass_spans in spans)
    return _remove_spans(_prepare_texts(docs), _spans_by_text(spans, num_shards))


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        "doc_id", sanitize_text_column("text").cast("binary").alias("text")
    )
    return texts.select("doc_id", F.hash("text").alias("variant"), "text")


def _find_common_seeds(
    docs: DataFrame, fragmenter: Fragmenter, shard_bytes: int
) -> Broadcast:
    """Broadcast the hot seeds estimated to fill over a quarter of a shard. Sampling affects only the partitioning."""

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in fragmenter.fragments(batches):
            seeds, counts = np.unique(fragments["seed"], return_counts=True)
            yield pa.record_batch({"seed": seeds.view(np.int64), "n": counts})

    fragments_per_shard = max(
        2 * shard_bytes / (fragmenter.seeds_per_window + 1), 4_096
    )
    sample = _prepare_texts(
        docs.sample(4 * _COMMON_SEED_SAMPLE_COUNT / fragments_per_shard, seed=0)
    )
    counts = (
        sample.mapInArrow(count_seeds, "seed long, n long")
        .groupBy("seed")
        .agg(F.sum("n").alias("n"))
    )
    common_seeds = (
        counts.filter(F.col("n") >= _COMMON_SEED_SAMPLE_COUNT)
        .orderBy(F.desc("n"))
        .limit(_MAX_COMMON_SEEDS)
    )
    return docs.sparkSession.sparkContext.broadcast(
        common_seeds.toArrow()["seed"].to_numpy().view(np.uint64)
    )


def _find_repeated_spans(
    texts: DataFrame,
    fragmenter: Fragmenter,
    num_shards: int,
    common_seeds_bc: Broadcast,
    batch_suffixes: int,
) -> DataFrame:
    def pack_by_shard(fragments: np.ndarray) -> pa.RecordBatch:
        sort_keys = np.sort(
            hash_partition_ids(fragments["seed"], num_shards) << 32
            | np.arange(len(fragments))
        )
        shard_ids = (sort_keys >> 32).astype(np.int32)
        order = sort_keys & 0xFFFFFFFF
        starts = np.flatnonzero(run_start_mask(shard_ids))
        blocks = binary_array(
            fragments.take(order), np.append(starts, len(order))
        ).cast(pa.binary())
        return pa.record_batch({"shard": shard_ids[starts], "fragments": blocks})

    def partition_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fragments in map(settle_copies, fragmenter.fragments(batches)):
            is_common = np.isin(fragments["seed"].copy(), common_seeds_bc.value) & (
                fragments["settled"] == 0
            )
            skewed_fragments = fragments.compress(is_common)
            yield pack_by_shard(
                fragments.compress(~is_common) if len(skewed_fragments) else fragments
            )
            for rows in bounded_slices(skewed_fragments["windows"], WINDOWS_PER_STEP):
                yield pack_by_shard(
                    settle_copies(fragmenter.single_windows(skewed_fragments[rows]))
                )

    def scan_shard(blocks: pa.Table) -> pa.Table:
        fragments = fragmenter.concatenate(
            [byte_view(chunk)[0] for chunk in blocks["fragments"].chunks]
        )
        spans = _merge_spans(
            np.concatenate(
                [
                    *_iter_shard_repeated_spans(
                        fragments, fragmenter.window, batch_suffixes
                    )
                ]
            )
        )
        return pa.table({name: spans[name].copy() for name in _SPAN_DTYPE.names})

    sharded_fragments = texts.mapInArrow(
        partition_fragments, "shard int, fragments binary"
    ).repartition(get_shuffle_partitions(texts.sparkSession), "shard")
    return sharded_fragments.groupBy("shard").applyInArrow(
        scan_shard, "doc_id long, variant int, start int, stop int"
    )


def _iter_shard_repeated_spans(
    fragments: np.ndarray, window_size: int, batch_suffixes: int
) -> Iterator[np.ndarray]:
    """Yield batches of the spans covered by a shard's duplicate windows."""
    is_known_duplicate = fragments["settled"] == 1
    yield _get_covered_spans(fragments.compress(is_known_duplicate), window_size)

    candidate_indices = find_shared_seed_indices(fragments["seed"])
    candidate_indices = np.sort(
        candidate_indices[~is_known_duplicate[candidate_indices]]
    )
    fragments = fragments.take(
        candidate_indices[np.argsort(fragments["doc_id"][candidate_indices])]
    )
    suffix_index = SuffixFamily(
        fragments.view(np.uint8), 8 * content_as_uint64(fragments).shape[1]
    )
    is_duplicate = np.zeros(len(fragments), dtype=bool)
    for batch_start in range(0, len(fragments), batch_suffixes):
        rows = np.arange(batch_start, min(batch_start + batch_suffixes, len(fragments)))
        is_duplicate[rows] = suffix_index.add(
            rows * fragments.itemsize, fragments["doc_id"][rows]
        )
    yield _get_covered_spans(fragments.compress(is_duplicate), window_size)

    # Duplicates can be dropped: anything that matches one also matches its original, which has a smaller id.
    original_indices = np.flatnonzero(~is_duplicate)
    fragments = fragments.take(
        original_indices[
            np.sort(find_shared_seed_indices(fragments["seed"][original_indices]))
        ]
    )
    suffix_index = SuffixFamily(fragments.view(np.uint8), window_size)
    for batch in bounded_slices(fragments["windows"], batch_suffixes):
        counts = fragments["windows"][batch].astype(np.int64)
        positions = concat_ranges(
            np.arange(batch.start, batch.stop) * fragments.itemsize, counts
        )
        duplicate_positions = positions[
            suffix_index.add(positions, np.repeat(fragments["doc_id"][batch], counts))
        ]
        run_starts = np.flatnonzero(
            run_start_mask(duplicate_positions - np.arange(len(duplicate_positions)))
        )
        rows, offsets = np.divmod(duplicate_positions[run_starts], fragments.itemsize)
        runs = fragments.take(rows)
        runs["start"], runs["windows"] = runs["start"] + offsets, np.diff(
            run_starts, append=len(duplicate_positions)
        )
        yield _get_covered_spans(runs, window_size)


def _get_covered_spans(fragments: np.ndarray, window_size: int) -> np.ndarray:
    spans = np.empty(len(fragments), _SPAN_DTYPE)
    spans["doc_id"], spans["variant"], spans["start"] = (
        fragments["doc_id"],
        fragments["variant"],
        fragments["start"],
    )
    spans["stop"] = fragments["start"] + fragments["windows"] + window_size - 1
    return spans


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort the spans and merge those that are adjacent or overlapping within the same text."""
    spans = spans.take(np.lexsort((spans["start"], spans["variant"], spans["doc_id"])))
    text_offsets = np.cumsum(run_start_mask(spans["doc_id"], spans["variant"])) << 32
    running_max_stop = np.maximum.accumulate(text_offsets + spans["stop"])
    is_first = text_offsets + spans["start"] > np.append(0, running_max_stop)[:-1]
    spans = spans.compress(is_first)
    spans["stop"] = (running_max_stop - text_offsets)[np.roll(is_first, -1)]
    return spans


def _spans_by_text(spans: DataFrame, num_buckets: int) -> DataFrame:
    """Collect the merged spans of each text, batching texts into `num_buckets` hash buckets of similar size."""

    def collect_spans(rows: pa.Table) -> pa.Table:
        merged = _merge_spans(
            np.rec.fromarrays(
                [rows[name].to_numpy() for name in _SPAN_DTYPE.names], _SPAN_DTYPE
            )
        )
        run_starts = np.flatnonzero(run_start_mask(merged["doc_id"], merged["variant"]))
        bounds = pa.record_batch(
            {name: merged[name].copy() for name in ("start", "stop")}
        ).to_struct_array()
        span_lists = list_array(bounds, np.append(run_starts, len(merged)))
        return pa.table(
            {
                "doc_id": merged["doc_id"][run_starts],
                "variant": merged["variant"][run_starts],
                "spans": span_lists,
            }
        )

    grouped = spans.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "variant"), F.lit(num_buckets))
    ).groupBy("group")
    return store(
        grouped.applyInArrow(
            collect_spans, f"doc_id long, variant int, spans {_SPANS_TYPE}"
        ),
        "spans-by-text",
    )


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        ):
            lengths = np.diff(byte_view(chunk["text"])[1])
            deduplicated = _remove_spans_arrow(chunk["text"], chunk["spans"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": lengths,
                    "spans": chunk["spans"],
                    "kept": deduplicated,
                }
            )

    joined = texts.join(hint_sort_merge(spans), ["doc_id", "variant"], "left")
    joined = joined.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )
    return joined.mapInArrow(
        remove_from_batches,
        f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary",
    )


def _remove_spans_arrow(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    data, offsets = byte_view(texts)
    counts = spans.value_lengths().to_numpy()
    starts, stops = (
        bounds.to_numpy() + np.repeat(offsets[:-1], counts)
        for bounds in spans.flatten().flatten()
    )
    # Segments alternate between retained (even indices) and removed (odd indices).
    segments = binary_array(
        data,
        np.concatenate([[0], np.stack([starts, stops], axis=1).ravel(), [len(data)]]),
    )
    retained_bytes = byte_view(segments.take(np.arange(0, len(segments), 2)))[0]
    return binary_array(
        retained_bytes,
        offsets - lengths_to_offsets(stops - starts)[lengths_to_offsets(counts)],
    ).cast(pa.binary())
