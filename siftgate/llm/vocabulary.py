"""Batch tokenisation with a public byte-level BPE vocabulary."""

import json
import os
import re
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from siftgate.llm.arrays import binary_array, byte_view

DEFAULT_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 1 << 21

_REMEMBERED_BYTES = 24 << 20
_HASH_PLACES = 1 << 21
_CHUNKS_PER_TEXT = 16
_PLAIN_ADDED_TOKEN = re.compile(r"[\w<>|/\[\]-]{1,32}", re.ASCII)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Defaults to the byte-level one in `TOKENIZER_DIR`.

    Raises `ValueError` if splitting a text at word boundaries could change the tokenizer's output.
    """
    config_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(config_json)):
        raise ValueError(
            "only byte-level BPE without normalisation, prefix space or dropout is supported"
        )
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer to the executors for use with `get_worker_vocabulary`."""
    return spark.sparkContext.broadcast({"tokenizer": load_tokenizer(path)})


def get_worker_vocabulary(vocabulary_bc: Broadcast) -> "Vocabulary":
    """Return this worker's vocabulary, stored on the broadcast value so that later tasks reuse its word cache."""
    if "vocabulary" not in vocabulary_bc.value:
        vocabulary_bc.value["vocabulary"] = Vocabulary(vocabulary_bc.value["tokenizer"])
    return vocabulary_bc.value["vocabulary"]


def get_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    byte_decoder = _unicode_to_bytes()
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return pa.array(
        [token.translate(byte_decoder).encode("latin-1") for token in tokens],
        pa.large_binary(),
    )


def decode_token_ids(token_bytes: pa.Array, ids: np.ndarray) -> bytes:
    """Decode a sequence of token ids to bytes, skipping out-of-vocabulary ids."""
    return byte_view(token_bytes.take(ids[(ids >= 0) & (ids < len(token_bytes))]))[
        0
    ].tobytes()


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (
            config["model"]["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
        )
        == ("BPE", "ByteLevel", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or config["model"].get("dropout")
        )
        and all(
            _PLAIN_ADDED_TOKEN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _unicode_to_bytes() -> dict[int, int]:
    """Map byte-level BPE code points to bytes. Printable bytes represent themselves; the rest use U+0100 onwards."""
    extra_code_points = count(0x100)
    return {
        (
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(extra_code_points)
        ): byte
        for byte in range(256)
    }


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets that no token spans: whitespace after non-whitespace, or `.` or `,` after a letter."""
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # Non-ASCII whitespace has the lead byte C2 or E1 to E3, so do not split after a character with such a lead byte.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Vocabulary:
    """A tokenizer wrapper with a bounded cache of recent words. Results match the tokenizers library exactly."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizer
        self.spellings = get_token_bytes(tokenizer)
        data, offsets = byte_view(self.spellings)
        self._byte_lengths = np.diff(offsets)
        self.starts_character = data[offsets[:-1]] & 0xC0 != 0x80
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = byte_view(texts)
        boundaries = _chunk_offsets(data, offsets)
        chunks = binary_array(data, boundaries).dictionary_encode()
        slots = self._slots_of(chunks.dictionary)[chunks.indices.to_numpy()]
        chunk_tokens = pa.LargeListArray.from_arrays(
            self._known_offsets, self._known_ids
        ).take(slots)
        return (
            chunk_tokens.values.to_numpy(),
            chunk_tokens.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def encode_bytes(self, text: bytes) -> np.ndarray:
        """Return the token ids of a single UTF-8 text."""
        return self.encode(pa.array([text], pa.large_binary()))[0]

    def _forget(self) -> None:
        # Reset the cache. Every hash bucket initially points to slot 0, the empty chunk.
        self._slots = np.zeros(_HASH_PLACES, np.int32)
        self._known_text, self._text_offsets = np.empty(0, np.uint8), np.zeros(
            2, np.int64
        )
        self._known_ids, self._known_offsets = np.empty(0, np.int32), np.zeros(
            2, np.int64
        )

    def _bytes_held(self) -> int:
        return sum(
            array.nbytes
            for array in (
                self._known_text,
                self._text_offsets,
                self._known_ids,
                self._known_offsets,
            )
        )

    def _slots_of(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Look up each chunk's cache slot by hash, encoding and caching the chunk on a miss or hash collision."""
        if self._bytes_held() > _REMEMBERED_BYTES:
            self._forget()
        hashes = np.fromiter(
            map(hash, distinct_chunks.to_numpy(zero_copy_only=False)),
            np.int64,
            len(distinct_chunks),
        )
        buckets = hashes % len(self._slots)
        slots = self._slots[buckets]
        misses = np.flatnonzero(
            pc.not_equal(self._chunks_in(slots), distinct_chunks).to_numpy(
                zero_copy_only=False
            )
        )
        self._slots[buckets[misses]] = slots[misses] = (
            len(self._text_offsets) - 1 + np.arange(len(misses))
        )
        if len(misses):
            self._learn(distinct_chunks.take(misses))
        return slots

    def _chunks_in(self, slots: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self._text_offsets),
            pa.py_buffer(self._known_text),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._text_offsets) - 1, buffers
        ).take(slots)

    def _learn(self, chunks: pa.Array) -> None:
        """Encode and cache new chunks, concatenating where safe since the library is fastest on a few words at once."""
        data, offsets = byte_view(chunks)
        is_boundary = ~np.isin(offsets, _chunk_offsets(data, offsets[:0]))
        is_boundary[::_CHUNKS_PER_TEXT] = True
        texts = (
            binary_array(data, offsets[is_boundary])
            .view(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([text])[0].ids for text in texts), np.int32
        )
        end_offsets = np.searchsorted(
            np.cumsum(self._byte_lengths[ids]), offsets[1:], "right"
        )
        self._known_offsets = np.concatenate(
            [self._known_offsets, len(self._known_ids) + end_offsets]
        )
        self._known_ids = np.concatenate([self._known_ids, ids])
        self._text_offsets = np.concatenate(
            [self._text_offsets, len(self._known_text) + offsets[1:]]
        )
        self._known_text = np.concatenate([self._known_text, data])
