"""Vectorized extraction of hashed word n-grams and skip-grams from batches of text."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from siftgate.llm.arrays import (
    at_every_byte,
    binary_array,
    byte_view,
    run_start_mask,
    mix64,
)

# Word pairs at distance 1 are bigrams; pairs at greater distances are skip-grams.
PAIR_DISTANCES = (1, 2, 3)
# Word prefixes act as a language-independent stemmer, so that unseen inflections are recognised.
STEM_LENGTHS = (4, 5, 7)

_MIN_SLOT_BITS, _MAX_SLOT_BITS = 18, 22
_WITHOUT_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_XXH64_STRIPE = 32
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def extract_hashed_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and 64-bit hash of every occurrence, per feature type. Ignores case and punctuation."""
    tokens = _TokenizedTexts(texts)
    for vocab_ids, hashes in tokens.single_features():
        yield tokens.occurrences(vocab_ids, hashes)
    for distance, hashes in tokens.pair_features():
        same_text = tokens.rows[:-distance] == tokens.rows[distance:]
        yield tokens.rows[distance:][same_text], hashes[same_text]


class FeatureIndex:
    """Index for matching texts against a sorted set of feature hashes, using each hash's high bits as its slot."""

    def __init__(self, hashes: np.ndarray) -> None:
        slot_bits = min(
            max(len(hashes).bit_length() + 5, _MIN_SLOT_BITS), _MAX_SLOT_BITS
        )
        self._hashes, self._shift = hashes, 64 - slot_bits
        slots, first_indices = np.unique(hashes >> self._shift, return_index=True)
        self._may_hold = np.zeros(1 << slot_bits, dtype=bool)
        self._firsts = np.zeros(1 << slot_bits, np.int32)
        self._may_hold[slots], self._firsts[slots] = True, first_indices

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, feature id) pairs found in the texts, sorted by row."""
        tokens, matches = _TokenizedTexts(texts), []
        for vocab_ids, hashes in tokens.single_features():
            positions, feature_ids = self._find(hashes)
            rows, feature_ids = tokens.occurrences(vocab_ids[positions], feature_ids)
            matches.append(rows << 32 | feature_ids)
        for distance, hashes in tokens.pair_features():
            positions, feature_ids = self._find(hashes)
            rows = tokens.rows[positions]
            matches.append(
                (rows << 32 | feature_ids)[rows == tokens.rows[positions + distance]]
            )
        pairs = np.sort(np.concatenate(matches))
        pairs = pairs.compress(run_start_mask(pairs))
        return pairs >> 32, pairs.astype(np.int32)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the input hashes that are in the index, and their feature ids."""
        slots = (hashes >> self._shift).view(np.int64)
        candidates = np.flatnonzero(self._may_hold.take(slots))
        queries = hashes[candidates]
        feature_ids = self._firsts.take(slots[candidates]).astype(np.int64)
        entries = self._hashes.take(feature_ids)
        collisions = np.flatnonzero(
            (entries < queries)
            & (self._hashes.take(feature_ids + 1, mode="clip") <= queries)
        )
        feature_ids[collisions] = np.searchsorted(
            self._hashes[:-1], queries[collisions]
        )
        entries[collisions] = self._hashes[feature_ids[collisions]]
        matches = np.flatnonzero(entries == queries)
        return candidates[matches], feature_ids[matches]


class _TokenizedTexts:
    """The flattened tokens of a batch of texts, stored as row indices (`rows`) and vocabulary ids."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = byte_view(pc.utf8_lower(texts))
        # Arrow reads one character past a trailing space, and keeps the space in the token if that one is invalid.
        data = np.frombuffer(
            data.tobytes().translate(_WITHOUT_PUNCTUATION) + b"\0", np.uint8
        )
        token_lists = pc.utf8_split_whitespace(
            binary_array(data, offsets).view(pa.large_string())
        )
        tokens = token_lists.flatten().dictionary_encode()
        self._spellings = pc.utf8_trim(tokens.dictionary, "¡¿«»‘’‚“”„…–—·")
        codes = tokens.indices.to_numpy()
        is_word = (pc.binary_length(self._spellings).to_numpy() > 0).take(codes)
        self.rows = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        self._codes = codes[is_word].astype(np.intp)
        data, self._offsets = byte_view(self._spellings)
        self._data = np.append(data, np.zeros(8, np.uint8))
        self._hashes = xxh64_of_slices(
            self._data, self._offsets[:-1], self._offsets[1:]
        )

    def single_features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the applicable vocabulary ids and their hashes for whole words, then for each stem length."""
        yield np.arange(len(self._hashes)), self._hashes
        char_offsets = np.flatnonzero(self._data & 0xC0 != 0x80)
        lengths = pc.utf8_length(self._spellings).to_numpy()
        word_starts = np.cumsum(lengths) - lengths
        for length in STEM_LENGTHS:
            ids = np.flatnonzero(lengths >= length)
            yield ids, ~xxh64_of_slices(
                self._data, self._offsets[ids], char_offsets[word_starts[ids] + length]
            )

    def pair_features(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each distance and the hashes of all token pairs at that distance. Pairs may cross text boundaries."""
        unigrams = self._hashes.take(self._codes)
        for distance in PAIR_DISTANCES:
            yield distance, mix64(
                unigrams[:-distance] + np.uint64(distance)
            ) ^ unigrams[distance:]

    def occurrences(
        self, vocab_ids: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and corresponding value of every token whose id is in `vocab_ids`."""
        is_selected = np.zeros(len(self._hashes), dtype=bool)
        value_by_id = np.empty(len(self._hashes), values.dtype)
        is_selected[vocab_ids], value_by_id[vocab_ids] = True, values
        positions = np.flatnonzero(is_selected.take(self._codes))
        return self.rows.take(positions), value_by_id.take(self._codes.take(positions))


def xxh64_of_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute XXH64 for slices of `data` (at least eight bytes). Vectorized for short slices, such as most words."""
    lengths = stops - starts
    hashes = lengths.astype(np.uint64) + _P5
    tail_lengths = lengths & 3
    for offset in range(0, _XXH64_STRIPE - 8, 8):
        rows = np.flatnonzero(lengths >= offset + 8)
        lanes = (
            _rotate_left(
                at_every_byte(data, "V8")[starts[rows] + offset].view("<u8") * _P2, 31
            )
            * _P1
        )
        hashes[rows] = _rotate_left(hashes[rows] ^ lanes, 27) * _P1 + _P4
    rows, tail_starts = np.flatnonzero(lengths & 4 > 0), stops - tail_lengths
    lanes = at_every_byte(data, "V4")[tail_starts[rows] - 4].view("<u4") * _P1
    hashes[rows] = _rotate_left(hashes[rows] ^ lanes, 23) * _P2 + _P3
    for offset in range(3):
        rows = np.flatnonzero(tail_lengths > offset)
        hashes[rows] = (
            _rotate_left(hashes[rows] ^ data[offset:].take(tail_starts[rows]) * _P5, 11)
            * _P1
        )
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    hashes ^= hashes >> 32
    rows, view = np.flatnonzero(lengths >= _XXH64_STRIPE), memoryview(data)
    long_slices = (
        view[start:stop]
        for start, stop in zip(starts[rows].tolist(), stops[rows].tolist())
    )
    hashes[rows] = np.fromiter(map(xxh64_intdigest, long_slices), np.uint64, len(rows))
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
