"""Read and write a tokenised corpus as binary shards with random access to every token.

The output folder contains `shards/`, in the `addressable_codes` format, and a Parquet `manifest/` listing them in order.
Each task attempt writes shards under unique file names, and the manifest lists only those from the attempt that Spark
commits, so a lost executor leaves at worst a few orphan files.
"""

from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftgate.errors import StateError
from siftgate.llm.addressable_codes import CHUNK_BITS, Shard
from siftgate.llm.arrays import (
    bounded_slices,
    token_id_array,
    lengths_to_offsets,
    text_slices,
)
from siftgate.llm.corpus import (
    column,
    store,
    get_shuffle_partitions,
    sanitize_text_column,
)
from siftgate.llm.vocabulary import (
    SLICE_BYTES,
    broadcast_vocabulary,
    get_worker_vocabulary,
)
from siftgate.operators.frames import broadcast_if_small
from siftgate.sources.files import Folder

SHARD_TOKENS = 1 << 21

_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long, first_doc_id long, last_doc_id long"
_READ_BATCH_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
    chunk_bits: tuple[int, ...] = CHUNK_BITS,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and write the tokens to a new shared folder in ascending document id order.

    Returns the manifest. A shard rolls over soon after reaching `shard_tokens`, always at a document boundary. Null
    or empty text encodes to just `end_id`. Null ids sort first, rows with the same id are ordered by text, and duplicate
    rows are all written. Other columns are ignored, and empty input produces an empty manifest.
    """
    if not set(chunk_bits) <= {1, 2, 4, 8}:
        raise ValueError("chunks must have 1, 2, 4 or 8 bits")
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.children():
        raise StateError(f"{path} is not empty")
    vocabulary_bc = broadcast_vocabulary(spark, tokenizer_path)
    shard_dir = (folder / "shards").uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            Shard.build(*encoded, chunk_bits)
            for encoded in _encode_shards(batches, vocabulary_bc, end_id, shard_tokens)
        )
        return _write_shards(shards, shard_dir)

    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        sanitize_text_column(text_col).alias("text"),
    )
    # A text prefix lets rows with the same id span partitions while keeping the sampled range bounds small.
    partitioned_texts = texts.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id", F.left("text", F.lit(32))
    )
    sorted_texts = partitioned_texts.sortWithinPartitions("doc_id", "text")
    shard_metadata = store(
        sorted_texts.mapInArrow(write_partition, f"part long, {_MANIFEST_SCHEMA}"),
        "token-shards",
    )

    token_counts = dict(
        shard_metadata.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()
    )
    partition_offsets = {
        "part": np.array(list(token_counts), np.int64),
        "before": lengths_to_offsets(np.array(list(token_counts.values())))[:-1],
    }
    partition_offsets = spark.createDataFrame(pa.table(partition_offsets))
    manifest = shard_metadata.join(F.broadcast(partition_offsets), "part").withColumn(
        "start", F.col("start") + F.col("before")
    )
    return (folder / "manifest").write_table(manifest.drop("part", "before"))


def read_token_files(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start` and token `ids`. See `bpe_encode` for `packed`."""
    shard_dir = (Folder(spark, path) / "shards").uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = open_shard(f"{shard_dir}/{entry['file']}")
            for rows in bounded_slices(np.diff(shard.offsets), _READ_BATCH_TOKENS):
                offsets = shard.offsets[rows.start : rows.stop + 1]
                ids = shard.tokens_between(int(offsets[0]), int(offsets[-1])).view(
                    np.int32
                )
                starts = entry["start"] + offsets[:-1]
                id_lists = token_id_array(ids, offsets - offsets[0], packed)
                yield pa.record_batch(
                    {"doc_id": shard.doc_ids[rows], "start": starts, "ids": id_lists}
                )

    manifest = _read_manifest(spark, path).repartition(get_shuffle_partitions(spark))
    return manifest.mapInArrow(
        read_shards,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def read_tokens_at(
    positions: DataFrame, path: str, *, position_col: str = "position"
) -> DataFrame:
    """Read the `token` at each distinct `position` without decoding others. Out-of-range positions are dropped."""
    spark = positions.sparkSession
    shard_dir = (Folder(spark, path) / "shards").uri()

    def lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (file_name, start), rows in groupby(
                batch.to_pylist(), key=lambda row: (row["file"], row["start"])
            ):
                requested_positions = np.array([row["position"] for row in rows])
                tokens = open_shard(f"{shard_dir}/{file_name}").tokens_at(
                    requested_positions - start
                )
                yield pa.record_batch(
                    {"position": requested_positions, "token": tokens.view(np.int32)}
                )

    range_bucket_expr = f"explode(sequence(start DIV {SHARD_TOKENS}, (start + n_tokens - 1) DIV {SHARD_TOKENS})) AS stretch"
    shards = _read_manifest(spark, path).selectExpr(
        "file", "start", "n_tokens", range_bucket_expr
    )
    distinct_positions = positions.select(
        column(position_col).cast("long").alias("position")
    ).distinct()
    join_condition = F.expr(
        f"position DIV {SHARD_TOKENS} = stretch AND position >= start AND position < start + n_tokens"
    )
    matched = distinct_positions.join(
        broadcast_if_small(shards), join_condition
    ).select("file", "start", "position")
    return (
        matched.repartition("file")
        .sortWithinPartitions("position")
        .mapInArrow(lookup_tokens, "position long, token int")
    )


def open_shard(uri: str) -> Shard:
    """Open a shard on any file system. Local files are memory-mapped, and remote files are read into memory."""
    file_system, path = _resolve_uri(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        return Shard.from_buffer(pa.memory_map(path).read_buffer())
    with file_system.open_input_file(path) as source:
        return Shard.from_buffer(source.read_buffer())


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (Folder(spark, path) / "manifest").path
    )


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme == "file":
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    vocabulary_bc: Broadcast,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenise the batches and yield the document ids, token offsets and tokens of each shard."""
    vocabulary = get_worker_vocabulary(vocabulary_bc)
    doc_ids = []
    lengths = []
    tokens = []
    for batch in batches:
        for rows in text_slices(batch["text"], min(shard_tokens, SLICE_BYTES)):
            ids, offsets = vocabulary.encode(batch["text"][rows])
            doc_ids.append(pa.concat_arrays([batch["doc_id"][rows]]))
            lengths.append(np.diff(offsets) + 1)
            tokens.append(np.insert(ids, offsets[1:], end_id))
            if sum(map(len, tokens)) >= shard_tokens:
                yield pa.concat_arrays(doc_ids), lengths_to_offsets(
                    np.concatenate(lengths)
                ), np.concatenate(tokens)
                doc_ids, lengths, tokens = [], [], []
    if tokens:
        yield pa.concat_arrays(doc_ids), lengths_to_offsets(
            np.concatenate(lengths)
        ), np.concatenate(tokens)


def _write_shards(shards: Iterator[Shard], shard_dir: str) -> Iterator[pa.RecordBatch]:
    file_system, folder = _resolve_uri(shard_dir)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid4().hex[:12]
    start = 0
    for shard_index, shard in enumerate(shards):
        file_name = f"part-{partition_id:06d}-{shard_index:06d}-{attempt_id}.dac"
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{folder}/{file_name}") as sink:
            sink.write(shard.to_bytes())
        yield pa.record_batch(
            {
                "part": [partition_id],
                "file": [file_name],
                "start": [start],
                "n_tokens": shard.offsets[-1:],
                "n_documents": [len(shard.doc_ids)],
                "first_doc_id": shard.doc_ids[:1],
                "last_doc_id": shard.doc_ids[-1:],
            }
        )
        start += int(shard.offsets[-1])
