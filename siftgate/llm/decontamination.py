"""Benchmark contamination detection by approximate matching with the q-gram lemma (Jokinen and Ukkonen, 1991).

If a passage of m characters matches with at most k edits, the match shares at least m - q + 1 - kq of its q-grams,
all on k + 1 adjacent diagonals of the alignment matrix. The q-grams of whole benchmark items are therefore indexed, and
hits are counted in sliding windows along overlapping diagonal bands. When a window reaches this threshold, its first
q-gram seeds a banded alignment in both directions. The filter has no false negatives, regardless of where in an item a
match starts. The benchmark is broadcast in blocks of bounded size, and the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.llm.arrays import (
    bounded_slices,
    byte_view,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    release_free_memory,
    run_start_mask,
    text_slices,
)
from siftgate.llm.corpus import column, store, sanitize_text_column, temp_column_name

PASSAGE_CHARS = 50
ERROR_RATE = 0.1
MIN_ITEM_CHARS = 25
BLOCK_CHARS = 1 << 21

_MAX_GRAM_LENGTH = 12
_SLICE_BYTES = 1 << 20
_CHARS_PER_STEP = 1 << 16
_HITS_PER_STEP = 1 << 21
_SEEDS_PER_STEP = 1 << 12
_ROWS_PER_STEP = 16
_SEED_SPACING = 32
_MATCHES_TYPE = "array<struct<item_id: long, passage: int, edits: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    output_col: str = "matches",
    passage_chars: int = PASSAGE_CHARS,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a sorted array of the benchmark passages found in each row: `item_id`, `passage` and minimum `edits`.

    Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters to one space. A passage
    is any substring of an item with at least `passage_chars` characters, or the whole item if it is shorter. A match
    allows an edit distance (insertions, deletions and substitutions) of up to `error_rate` times the passage length.
    Overlapping matches within an item are deduplicated, keeping the earliest with the fewest edits; `passage` is its
    start offset in the normalized item.

    Null items never match, nor do items shorter than `min_item_chars`, which could appear in any text by chance.
    Duplicate items count once, and a null item id is reported as null. Null or empty text, or an empty benchmark, gives
    an empty array. Rows are processed independently and keep their columns, but an existing `output_col` is replaced.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("the error rate must be at least 0 and below 0.5")
    config = _SearchConfig(passage_chars, error_rate, max(min_item_chars, 1))
    items = benchmark.select(
        column(item_id_col).cast("long").alias("item_id"),
        sanitize_text_column(item_text_col).alias("text"),
    )
    num_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    items = items.distinct().withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    )
    items = store(items, "benchmark")
    sc = docs.sparkSession.sparkContext
    char_map = sc.broadcast(_build_normalization_table())
    matches_col = temp_column_name("matches")

    def search_block(df: DataFrame, block: int) -> DataFrame:
        broadcast_items = sc.broadcast(
            items.filter(F.col("block") == block).toArrow().combine_chunks()
        )

        @F.arrow_udf(_MATCHES_TYPE)
        def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = _BenchmarkIndex(broadcast_items.value, config, char_map.value)
            yield from map(index.matches, batches)
            release_free_memory()

        # Materialize between blocks so that each task holds only one benchmark block in memory.
        df = store(df, "searched") if block else df
        return df.withColumn(
            matches_col,
            F.concat(matches_col, find_matches(sanitize_text_column(text_col))),
        )

    result = reduce(
        search_block,
        range(num_blocks),
        docs.withColumn(matches_col, F.array().cast(_MATCHES_TYPE)),
    )
    return result.withColumn(output_col, F.sort_array(matches_col)).drop(matches_col)


@dataclass(frozen=True)
class _SearchConfig:
    passage_chars: int
    error_rate: float
    min_item_chars: int

    def budget(self, length: int) -> int:
        return int(self.error_rate * length + 1e-9)

    def gram_length(self, length: int) -> int:
        """Return the largest q for which the lemma's hit threshold is at least a tenth of the passage length."""
        return max(
            1,
            min(
                _MAX_GRAM_LENGTH,
                (length + 1 - max(1, length // 10)) // (self.budget(length) + 1),
            ),
        )

    def window_lengths(self, item_length: int) -> list[int]:
        """Return the window lengths needed to detect every matching passage of an item.

        At least one half of a passage has an error rate no higher than the whole, so lengths of twice the minimum or
        more can be skipped. Among lengths with the same edit budget, only the shortest is needed.
        """
        min_length = min(self.passage_chars, item_length)
        candidates = range(min_length + 1, min(2 * min_length, item_length + 1))
        return [
            min_length,
            *(
                length
                for length in candidates
                if self.budget(length) > self.budget(length - 1)
            ),
        ]


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and all others to a space."""
    characters = map(chr, range(0x110000))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else 0x20 for char in characters),
        np.uint32,
    )


def _normalize(texts: pa.Array, char_map: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts, collapsing repeated spaces, and return their concatenated code points and offsets."""
    chars = char_map.take(
        np.frombuffer(str(byte_view(texts)[0], "utf-8").encode("utf-32-le"), np.int32)
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_repeated_space = np.zeros(len(chars) + 1, dtype=bool)
    is_repeated_space[1:-1] = (chars[1:] == 0x20) & (chars[:-1] == 0x20)
    is_repeated_space[offsets] = False
    return chars[~is_repeated_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )


def _gram_hashes(chars: np.ndarray, q: int, bits: int) -> np.ndarray:
    hashes = np.zeros(max(len(chars) - q + 1, 0), np.uint32)
    for shift in range(q):
        hashes += chars[shift : shift + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return (hashes >> 32 - bits).astype(np.intp)


def _merge_overlaps(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches for each text. Each column is one match: text index, start, stop, edits, best start."""
    rows, starts, stops, edits, best_starts = matches[:, np.lexsort(matches[1::-1])]
    max_stops = np.maximum.accumulate((rows << 32) + stops)
    is_first = np.ones(len(rows), dtype=bool)
    is_first[1:] = ((rows << 32) + starts)[1:] >= max_stops[:-1]
    first_idx = np.flatnonzero(is_first)
    best = np.minimum.reduceat((edits << 32) + best_starts, first_idx)
    return np.stack(
        [
            rows[first_idx],
            starts[first_idx],
            np.maximum.reduceat(stops, first_idx),
            *np.divmod(best, 1 << 32),
        ]
    )


class _BenchmarkIndex:
    """Search index for one benchmark block. Item positions are offsets into the concatenated, normalized items."""

    def __init__(
        self, items: pa.Table, config: _SearchConfig, char_map: np.ndarray
    ) -> None:
        chars, offsets = _normalize(items["text"].combine_chunks(), char_map)
        texts = [
            np.trim_zeros(chars[start:stop] ^ 0x20) ^ 0x20
            for start, stop in zip(offsets, offsets[1:])
        ]
        lengths = np.array([len(text) for text in texts], np.int64)
        self._item_ids = items["item_id"].combine_chunks()
        self._offsets = lengths_to_offsets(lengths)
        self._folding = char_map
        # Items of similar length share a filter, which uses the largest q that is valid for all of them.
        is_eligible = lengths >= config.min_item_chars
        is_long = 2 * lengths > config.passage_chars
        groups = filter(
            len, map(np.flatnonzero, [is_eligible & is_long, is_eligible & ~is_long])
        )
        self._filters = [
            _QGramFilter(np.concatenate(texts), self._offsets, group, config)
            for group in groups
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        results = [np.empty((5, 0), np.int64)]
        for chunk in text_slices(texts, _SLICE_BYTES):
            chars, offsets = _normalize(texts[chunk], self._folding)
            for qgram_filter in self._filters:
                for matches in qgram_filter.occurrences(chars, offsets):
                    matches[0] += chunk.start
                    results.append(matches)
        rows, _, _, edits, item_pos = _merge_overlaps(np.concatenate(results, axis=1))
        item_idx = np.searchsorted(self._offsets, item_pos, "right") - 1
        passage_starts = (item_pos - self._offsets[item_idx]).astype(np.int32)
        fields = {
            "item_id": self._item_ids.take(item_idx),
            "passage": passage_starts,
            "edits": edits.astype(np.int32),
        }
        return list_array(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(rows, np.arange(len(texts) + 1)),
        )


@dataclass(frozen=True)
class _Flanks:
    """The left or right context of each seed, read outward to the boundary of its text or item."""

    chars: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    direction: int

    @classmethod
    def around(
        cls, chars: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple["_Flanks", "_Flanks"]:
        end_idx = np.searchsorted(offsets, seeds, "right")
        return cls(chars, seeds - 1, seeds - offsets[end_idx - 1], -1), cls(
            chars, seeds, offsets[end_idx] - seeds, 1
        )

    def read(self, seeds: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return context characters in `[start, stop)`, one column per seed, zero-padded past the end."""
        steps = np.arange(start, stop)[:, None]
        return self.chars.take(
            self.firsts[seeds] + self.direction * steps, mode="clip"
        ) * (steps < self.lengths[seeds])


class _QGramFilter:
    """A q-gram index over whole items. Diagonal bands overlap by the maximum edit budget, `self._slack`."""

    def __init__(
        self,
        chars: np.ndarray,
        offsets: np.ndarray,
        item_idx: np.ndarray,
        config: _SearchConfig,
    ) -> None:
        self._chars = chars
        self._offsets = offsets
        self._passage_chars = config.passage_chars
        lengths = np.diff(offsets)[item_idx]
        unique_lengths, inverse = np.unique(
            np.minimum(lengths, 2 * config.passage_chars), return_inverse=True
        )
        windows = [config.window_lengths(length) for length in unique_lengths.tolist()]
        windows = np.stack(
            [
                np.pad(row, (0, max(map(len, windows)) - len(row)), "edge")
                for row in windows
            ],
            axis=1,
        )
        self._longest = int(windows.max())
        self._slack = config.budget(self._longest)
        self._budgets = np.array(
            [config.budget(length) for length in range(self._longest + 1)]
        )
        self._q = min(map(config.gram_length, windows.ravel().tolist()))
        self._item_starts = offsets[item_idx]
        self._windows = windows[:, inverse]
        self._bounds = (
            self._windows - self._q + 1 - self._budgets[self._windows] * self._q
        )
        self._least_bound = int(self._bounds.min())
        self._band_bits = self._slack.bit_length() + 1
        self._place_bits = (len(chars) + self._longest).bit_length()

        item_pos = concat_ranges(offsets[item_idx], lengths - self._q + 1)
        self._bits = min(len(item_pos).bit_length() + 5, 23)
        hashes = _gram_hashes(chars, self._q, self._bits)[item_pos]
        self._places = item_pos[np.argsort(hashes)]
        self._starts = lengths_to_offsets(
            np.bincount(hashes, minlength=1 << self._bits)
        ).astype(np.int32)
        self._is_listed = np.diff(self._starts) > 0

    def occurrences(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield matches in the format `_merge_overlaps` expects, with starts and stops as item positions."""
        for seeds in self._seed_batches(chars, offsets):
            for chunk in bounded_slices(np.ones_like(seeds[0]), _SEEDS_PER_STEP):
                yield self._extend(chars, offsets, *seeds[:, chunk])

    def _seed_batches(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        pending = np.empty((2, 0), np.int64)
        for start in range(0, len(chars), _CHARS_PER_STEP):
            for text_pos, item_pos in self._seeds(chars, start, _CHARS_PER_STEP):
                seeds = self._thin_out(chars, offsets, text_pos, item_pos)
                if pending.shape[1] + seeds.shape[1] > _SEEDS_PER_STEP:
                    yield pending
                    pending = pending[:, :0]
                pending = np.concatenate([pending, seeds], axis=1)
        yield pending

    def _seeds(
        self, chars: np.ndarray, start: int, length: int
    ) -> Iterator[np.ndarray]:
        """Scan a range, yielding text and item positions of the first hit in each window that meets its threshold."""
        hashes = _gram_hashes(
            chars[start : start + length + self._longest + self._slack],
            self._q,
            self._bits,
        )
        text_pos = np.flatnonzero(self._is_listed.take(hashes))
        bucket_starts = self._starts.take(hashes[text_pos])
        counts = self._starts.take(hashes[text_pos] + 1) - bucket_starts
        if counts.sum() > _HITS_PER_STEP and length > self._longest:
            half = (length + 1) // 2
            yield from self._seeds(chars, start, half)
            yield from self._seeds(chars, start + half, half)
            return

        # Each hit is packed, from high to low bits, as: band | item position | lane (diagonal offset within the band).
        band_width = 1 << self._band_bits
        lane_bits = self._band_bits + 1
        band_shift = self._place_bits + lane_bits
        item_pos = self._places.take(concat_ranges(bucket_starts, counts))
        diagonals = np.repeat(text_pos + start, counts) - item_pos
        lanes = diagonals & band_width - 1
        hits = (
            (diagonals >> self._band_bits << band_shift)
            + (item_pos << lane_bits)
            + lanes
        )
        hits = np.concatenate(
            [
                hits,
                hits.compress(lanes < self._slack) + (band_width - (1 << band_shift)),
            ]
        )
        hits.sort()

        # A window has n hits if its nth hit is close enough to its first. The loosest threshold prunes most hits.
        keys = hits >> lane_bits
        nth_keys = keys[self._least_bound - 1 :]
        first_idx = np.flatnonzero(
            nth_keys - keys[: len(nth_keys)] <= self._longest - self._q
        )
        bands, item_pos = np.divmod(keys[first_idx], 1 << self._place_bits)
        item_idx = np.searchsorted(self._item_starts, item_pos, "right") - 1
        last_idx = first_idx + self._bounds[:, item_idx] - 1
        in_window = (
            keys.take(last_idx, mode="clip") - keys[first_idx]
            <= self._windows[:, item_idx] - self._q
        )
        text_pos = (
            item_pos + bands * band_width + (hits[first_idx] & 2 * band_width - 1)
        )
        yield np.stack([text_pos, item_pos])[
            :, (in_window & (last_idx < len(hits))).any(axis=0)
        ]

    def _thin_out(
        self,
        chars: np.ndarray,
        offsets: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
    ) -> np.ndarray:
        """Deduplicate seeds. Those in one exact-match run give the same alignments, so keep one per `_SEED_SPACING`."""
        order = np.lexsort([item_pos, text_pos - item_pos])
        text_pos = text_pos[order]
        item_pos = item_pos[order]
        continues_run = np.zeros(len(text_pos), dtype=bool)
        continues_run[1:] = (
            (np.diff(text_pos) == 1)
            & (np.diff(item_pos) == 1)
            & (chars[text_pos] == self._chars[item_pos])[:-1]
        )
        is_first = run_start_mask(
            np.searchsorted(offsets, text_pos, "right"),
            np.searchsorted(self._offsets, item_pos, "right"),
        )
        is_needed = is_first | ~continues_run | (item_pos % _SEED_SPACING == 0)
        return np.stack([text_pos, item_pos])[
            :, is_needed & run_start_mask(text_pos, item_pos)
        ]

    def _extend(
        self,
        chars: np.ndarray,
        offsets: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
    ) -> np.ndarray:
        """Extend seeds into matches, trying every split of the edit budget between the left and right sides."""
        item_flanks = _Flanks.around(self._chars, self._offsets, item_pos)
        left_lengths, right_lengths = map(
            self._reach, item_flanks, _Flanks.around(chars, offsets, text_pos)
        )
        min_lengths = np.minimum(
            item_flanks[0].lengths + item_flanks[1].lengths, self._passage_chars
        )
        seeds = np.flatnonzero(
            (left_lengths + right_lengths[::-1]).max(axis=0) >= min_lengths
        )
        left_lengths = left_lengths[:, seeds]
        right_lengths = right_lengths[:, seeds]
        min_lengths = min_lengths[seeds]
        item_pos = item_pos[seeds]
        rows = np.searchsorted(offsets, text_pos[seeds], "right") - 1
        matches = []
        for edits in range(self._slack + 1):
            left = left_lengths[: edits + 1]
            right = right_lengths[edits::-1]
            is_match = (left + right >= min_lengths) & (
                self._budgets.take(left + right, mode="clip") >= edits
            )
            starts = item_pos - (left * is_match).max(axis=0)
            stops = item_pos + (right * is_match).max(axis=0)
            matches.append(
                np.stack([rows, starts, stops, np.full_like(rows, edits), starts])[
                    :, is_match.any(axis=0)
                ]
            )
        return _merge_overlaps(np.concatenate(matches, axis=1))

    def _reach(self, items: _Flanks, texts: _Flanks) -> np.ndarray:
        """Return the aligned item length per edit count and seed, capped at the longest window plus `_SEED_SPACING`."""
        max_edits = self._slack
        depth = self._longest + _SEED_SPACING
        seeds = np.arange(len(items.firsts))
        lanes = np.arange(-max_edits, max_edits + 1)
        cost_type = np.min_scalar_type(depth + 2 * max_edits + 2)
        costs = np.repeat(
            np.where(lanes < 0, max_edits + 1, lanes).astype(cost_type)[:, None],
            len(seeds),
            axis=1,
        )
        budgets = np.arange(max_edits + 1, dtype=cost_type)[:, None]
        aligned_lengths = np.zeros((max_edits + 1, len(seeds)), cost_type)
        for start in range(0, depth, _ROWS_PER_STEP):
            stop = min(start + _ROWS_PER_STEP, depth)
            text_chars = texts.read(seeds, start - max_edits, stop + max_edits)
            increments = np.zeros_like(costs[: max_edits + 1])
            for row, item_chars in enumerate(items.read(seeds, start, stop)):
                costs, deletion_costs = (
                    costs + (text_chars[row : row + len(lanes)] != item_chars),
                    costs[1:] + 1,
                )
                np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
                for insertions in (1 << bit for bit in range(max_edits.bit_length())):
                    np.minimum(
                        costs[insertions:],
                        costs[:-insertions] + insertions,
                        out=costs[insertions:],
                    )
                increments += costs.min(axis=0) <= budgets
            aligned_lengths[:, seeds] += increments
            is_active = (costs.min(axis=0) <= max_edits) & (items.lengths[seeds] > stop)
            seeds = seeds[is_active]
            costs = costs.compress(is_active, axis=1)
            if not len(seeds):
                break
        return np.minimum(aligned_lengths, items.lengths)
