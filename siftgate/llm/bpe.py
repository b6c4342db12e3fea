"""Distributed BPE encoding using a tree merge, and BPE decoding.

Long texts are recursively halved into short leaves, ignoring word boundaries. The leaves are distributed across the
cluster and encoded in parallel, then their token ids are merged pairwise up the tree. A split can change nearby
tokens, so each merge re-encodes a window around the boundary, doubling it until both ends match the existing tokens.
A sequence is the BPE encoding of its text if and only if every adjacent token pair is, and pre-tokenization needs only
a few characters of context, so the merged result is identical to encoding the whole text at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.llm.arrays import (
    token_id_array,
    list_array,
    release_free_memory,
    text_slices,
)
from siftgate.llm.corpus import column, get_shuffle_partitions, sanitize_text_column
from siftgate.llm.vocabulary import (
    Vocabulary,
    broadcast_vocabulary,
    load_tokenizer,
    decode_token_ids,
    get_token_bytes,
    get_worker_vocabulary,
)
from siftgate.operators.frames import repartition_if_needed

LEAF_CHARS = 32_768

# Initial window in tokens. Half of it spans more text than the pre-tokenizer's context or any special token.
_FIRST_WINDOW = 128
_SLICE_BYTES = 1 << 19


def bpe_encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_chars: int = LEAF_CHARS,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize documents, returning `doc_id` and `ids` for every input row, including duplicates and null ids.

    If `packed`, token ids are returned as a binary of little-endian uint32 values. If `decoded`, the decoded text is
    added too, which avoids the second Python worker that `bpe_decode` would need.

    Null or empty text produces no tokens. Special tokens are not added, but are recognised if present in the text.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    shared = broadcast_vocabulary(spark, tokenizer_path)
    output = _OutputFormat(packed, decoded)
    texts = repartition_if_needed(
        docs.select(
            column(id_col).cast("long").alias("doc_id"),
            sanitize_text_column(text_col).alias("text"),
        ),
        "doc_id",
    )
    is_long = F.octet_length("text") > leaf_chars
    leaf_schema = "doc_id long, digest string, leaves int, leaf int"

    leaves = texts.filter(is_long).select(
        "doc_id", F.sha2("text", 256).alias("digest"), "text"
    )
    leaves = leaves.mapInArrow(
        partial(_split_leaf_batches, leaf_chars), f"{leaf_schema}, text string"
    )
    leaves = leaves.repartition(
        get_shuffle_partitions(spark), "doc_id", "digest", "leaf"
    )
    leaves = leaves.mapInArrow(
        partial(_encode_texts, shared, _OutputFormat()),
        f"{leaf_schema}, {_OutputFormat().schema}",
    )
    sorted_leaves = leaves.repartition("doc_id", "digest").sortWithinPartitions(
        "doc_id", "digest", "leaf"
    )
    merged = sorted_leaves.mapInArrow(
        partial(_merge_leaves, shared, output), f"doc_id long, {output.schema}"
    )
    return (
        texts.filter(~is_long)
        .mapInArrow(partial(_encode_texts, shared, output), merged.schema)
        .unionByName(merged)
    )


def bpe_decode(
    encoded: DataFrame,
    tokenizer_path: str | None = None,
    *,
    ids_col: str = "ids",
    output_col: str = "text",
) -> DataFrame:
    """Decode each row's token ids into `output_col`, replacing any existing column of that name.

    Special tokens are kept in the text, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = encoded.sparkSession.sparkContext.broadcast(
        get_token_bytes(load_tokenizer(tokenizer_path))
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(token_bytes.value, id_lists)

    return encoded.withColumn(output_col, decode(column(ids_col)))


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split a text into leaves by repeatedly halving all pieces until none is longer than `leaf_chars`."""
    leaves = [text]
    while len(leaves[0]) > leaf_chars:
        leaves = [
            half
            for leaf in leaves
            for half in (leaf[: (len(leaf) + 1) // 2], leaf[(len(leaf) + 1) // 2 :])
        ]
    return leaves


def concatenate(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge two token id sequences into the encoding of their concatenated text by re-encoding the boundary."""
    radius = _FIRST_WINDOW
    while True:
        start = max(len(left) - radius, 0)
        stop = min(radius, len(right))
        while start > 0 and not vocabulary.starts_character[left[start]]:
            start -= 1
        while stop < len(right) and not vocabulary.starts_character[right[stop]]:
            stop += 1
        window = vocabulary.encode_bytes(
            decode_token_ids(
                vocabulary.spellings, np.concatenate([left[start:], right[:stop]])
            )
        )
        margin = radius // 2
        left_matches = start == 0 or np.array_equal(
            window[:margin], left[start : start + margin]
        )
        right_matches = stop == len(right) or np.array_equal(
            window[-margin:], right[stop - margin : stop]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window, right[stop:]])
        radius *= 2


@dataclass(frozen=True)
class _OutputFormat:
    packed: bool = False
    decoded: bool = False

    @property
    def schema(self) -> str:
        return f"ids {'binary' if self.packed else 'array<int>'}{', decoded string' if self.decoded else ''}"

    def rows(
        self,
        keys: pa.RecordBatch,
        ids: np.ndarray,
        offsets: np.ndarray,
        token_bytes: pa.Array,
    ) -> pa.RecordBatch:
        batch = keys.append_column("ids", token_id_array(ids, offsets, self.packed))
        return (
            batch.append_column(
                "decoded", _decode(token_bytes, list_array(ids, offsets))
            )
            if self.decoded
            else batch
        )


def _decode(token_bytes: pa.Array, id_lists: pa.Array) -> pa.Array:
    raw_texts = (
        (
            decode_token_ids(token_bytes, ids.values.drop_null().to_numpy())
            if ids.is_valid
            else b""
        )
        for ids in id_lists
    )
    return pa.array(
        (text.decode(errors="replace") for text in raw_texts),
        pa.string(),
        size=len(id_lists),
    )


def _split_leaf_batches(
    leaf_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in enumerate(batch["text"]):
            leaves = split_into_leaves(text.as_py(), leaf_chars)
            keys = batch.select(["doc_id", "digest"]).take([row] * len(leaves))
            leaf_cols = [
                np.full(len(leaves), len(leaves), np.int32),
                np.arange(len(leaves), dtype=np.int32),
            ]
            yield pa.record_batch(
                [*keys.columns, *leaf_cols, leaves],
                [*keys.column_names, "leaves", "leaf", "text"],
            )


def _encode_texts(
    shared: Broadcast, output: _OutputFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = get_worker_vocabulary(shared)
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], _SLICE_BYTES)
    ):
        yield output.rows(
            chunk.drop_columns("text"),
            *vocabulary.encode(chunk["text"]),
            vocabulary.spellings,
        )
    release_free_memory()


def _merge_leaves(
    shared: Broadcast, output: _OutputFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted leaves. Duplicates are merged once, and the result is emitted per input row."""
    vocabulary = get_worker_vocabulary(shared)
    rows = (row for batch in batches for row in zip(*batch.columns))
    for (doc_id, _, num_leaves), group in groupby(
        rows, key=lambda row: tuple(value.as_py() for value in row[:3])
    ):
        ids_by_leaf, num_rows = {}, 0
        for *_, leaf, ids in group:
            ids_by_leaf[leaf.as_py()] = ids.values.to_numpy()
            num_rows += 1
        level = list(ids_by_leaf.values())
        while len(level) > 1:
            level = [
                concatenate(vocabulary, left, right)
                for left, right in zip(level[::2], level[1::2])
            ]
        key, (ids,) = pa.record_batch({"doc_id": pa.array([doc_id], pa.int64())}), level
        yield from repeat(
            output.rows(key, ids, np.array([0, len(ids)]), vocabulary.spellings),
            num_rows // num_leaves,
        )
