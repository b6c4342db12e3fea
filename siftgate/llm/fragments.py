"""Split texts into fragments so that identical byte windows end up in fragments with the same seed.

A window's seed is its minimizer: the substring with the smallest hash (Roberts et al., 2004).
Adjacent windows usually share a seed, and each such run forms one fragment, stored as a fixed-width record:

    text      the bytes covered by the windows, zero-padded
    windows   the number of windows
    settled   1 once all its windows are known to be duplicates, after which its text is not needed
    seed      the hash used as the shard key
    doc_id    the document id, followed by `variant`, a hash that distinguishes texts with the same id
    start     the byte offset of the first window in the text

The first three fields are the fragment's content, which is identical across duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from siftgate.llm.arrays import (
    at_every_byte,
    byte_view,
    concat_ranges,
    run_start_mask,
    mix64,
)

WINDOWS_PER_STEP = 1 << 16

_WINDOWS_PER_GROUP = 1 << 22
_POSITION_BITS = WINDOWS_PER_STEP.bit_length()
_POSITIONS = np.arange(1 << _POSITION_BITS, dtype=np.uint32)
_POSITION_MASK = _POSITIONS[-1]


@dataclass(frozen=True)
class Fragmenter:
    """Splits texts into fragments using a sliding window of `window` bytes.

    Seeds are hash-partitioned into `passes` equal partitions, and only the partition with index `turn` is kept.
    """

    window: int
    passes: int = 1
    turn: int = 0

    @property
    def seed_words(self) -> int:
        """The seed length in 8-byte words, about half a window."""
        return max(1, self.window // 16)

    @property
    def seeds_per_window(self) -> int:
        return self.window - 8 * self.seed_words + 1

    @cached_property
    def record(self) -> np.dtype:
        text_width = -(-(self.window + self.seeds_per_window + 3) // 8) * 8 - 4
        content_fields = [
            ("text", "u1", text_width),
            ("windows", "<i2"),
            ("settled", "<i2"),
        ]
        return np.dtype(
            [
                *content_fields,
                ("seed", "<u8"),
                ("doc_id", "<i8"),
                ("variant", "<i4"),
                ("start", "<i4"),
            ]
        )

    def fragments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield bounded-size arrays of fragments from batches with `doc_id`, `variant` and `text` columns."""
        for batch in batches:
            data, offsets = byte_view(batch["text"])
            num_windows, padded = len(data) - self.window + 1, np.pad(
                data, (0, self.record.itemsize)
            )
            for group_start in range(0, num_windows, _WINDOWS_PER_GROUP):
                step_starts = range(
                    group_start,
                    min(group_start + _WINDOWS_PER_GROUP, num_windows),
                    WINDOWS_PER_STEP,
                )
                yield self.concatenate(
                    [
                        self._cut(batch, padded, offsets, step_start)
                        for step_start in step_starts
                    ]
                )

    def concatenate(self, parts: list[np.ndarray]) -> np.ndarray:
        """Concatenate fragment arrays, or their raw bytes, into a single fragment array."""
        return np.concatenate([part.view(np.uint8) for part in parts]).view(self.record)

    def single_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Explode fragments into one fragment per window, using the hash of the whole window as its seed."""
        counts = fragments["windows"].astype(np.int64)
        exploded = np.repeat(fragments, counts)
        shifts = concat_ranges(np.zeros_like(counts), counts)
        starts = (
            np.repeat(np.arange(len(fragments)) * self.record.itemsize, counts) + shifts
        )
        exploded["text"] = 0
        exploded["text"][:, : self.window] = sliding_window_view(
            fragments.view(np.uint8), self.window
        )[starts]
        exploded["start"] += shifts
        exploded["windows"] = 1
        exploded["seed"] = _hashes(content_as_uint64(exploded))
        return exploded

    @cached_property
    def _text_masks(self) -> np.ndarray:
        """Bitmasks, indexed by window count, that select the covered text from a record's 64-bit words."""
        covered = np.tri(
            self.seeds_per_window + 1, self.record.itemsize, self.window - 2, np.uint8
        )
        return (covered * np.uint8(255)).view("<u8")

    def _cut(
        self,
        batch: pa.RecordBatch,
        data: np.ndarray,
        offsets: np.ndarray,
        step_start: int,
    ) -> np.ndarray:
        """Build the fragments for one step of windows, starting at byte `step_start` of the padded text buffer."""
        step_stop = min(step_start + WINDOWS_PER_STEP, offsets[-1] - self.window + 1)
        text_starts = offsets[slice(*offsets.searchsorted([step_start, step_stop]))]
        starts, window_counts, seeds = self._runs(
            data[step_start : step_stop + self.window - 1], text_starts - step_start
        )
        starts += step_start
        rows = offsets.searchsorted(starts, "right") - 1
        window_counts = np.minimum(
            window_counts, offsets[rows + 1] - self.window + 1 - starts
        )
        # Split runs that are too long for one record. This only happens with periodic text.
        record_counts = -(-np.maximum(window_counts, 0) // self.seeds_per_window)
        run_ids = np.arange(len(rows)).repeat(record_counts)
        shifts = self.seeds_per_window * concat_ranges(0 * record_counts, record_counts)
        rows = rows[run_ids]
        starts = starts[run_ids] + shifts
        window_counts = np.minimum(
            window_counts[run_ids] - shifts, self.seeds_per_window
        )

        words = at_every_byte(data, f"V{self.record.itemsize}")[starts].view("<u8")
        words &= self._text_masks.take(window_counts, axis=0).ravel()
        fragments = words.view(self.record)
        fragments["doc_id"], fragments["variant"] = (
            batch["doc_id"].to_numpy()[rows],
            batch["variant"].to_numpy()[rows],
        )
        fragments["start"], fragments["windows"], fragments["seed"] = (
            starts - offsets[rows],
            window_counts,
            seeds[run_ids],
        )
        return fragments

    def _runs(
        self, data: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and 64-bit seed hash of each run of same-seed windows in this partition."""
        minimizers = self._lowest_seeds(data)
        is_text_start = np.zeros(len(minimizers), dtype=bool)
        is_text_start[text_starts] = True
        starts = np.flatnonzero(run_start_mask(minimizers) | is_text_start)
        minimizers, stops = minimizers.take(starts), np.append(
            starts[1:], len(minimizers)
        )
        selected = np.flatnonzero(
            (minimizers >> _POSITION_BITS) % self.passes == self.turn
        )
        starts = starts.take(selected)
        stops = stops.take(selected)
        positions = minimizers.take(selected) & _POSITION_MASK
        words = at_every_byte(data, f"V{8 * self.seed_words}")[
            positions.astype(np.intp)
        ].view("<u8")
        seeds = _hashes(words.reshape(-1, self.seed_words))
        is_first = run_start_mask(seeds) | is_text_start.take(starts)
        is_first[1:] |= starts[1:] != stops[:-1]
        starts = starts[is_first]
        stops = np.append(stops[:-1][is_first[1:]], stops[-1:])
        return starts, stops - starts, seeds[is_first]

    def _lowest_seeds(self, data: np.ndarray) -> np.ndarray:
        """Return each window's leftmost minimizer, packed as a short hash (high bits) and a position (low bits)."""
        words = at_every_byte(data, "<u4").copy()
        words *= np.uint32(0x9E3779B1)
        minimizers = words[: 4 - 8 * self.seed_words] >> 7
        minimizers += words[8 * self.seed_words - 4 :]
        minimizers *= np.uint32(0x85EBCA6B)
        minimizers &= ~_POSITION_MASK
        minimizers |= _POSITIONS[: len(minimizers)]
        span, scratch = 1, words
        while step := min(span, self.seeds_per_window - span):
            minimizers, scratch = (
                np.minimum(
                    minimizers[:-step],
                    minimizers[step:],
                    out=scratch[: len(minimizers) - step],
                ),
                minimizers,
            )
            span += step
        return minimizers


def hash_partition_ids(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each hash to one of `num_partitions` equal partitions using its low 32 bits."""
    return ((hashes & 0xFFFFFFFF) * np.uint64(num_partitions) >> 32).view(np.int64)


def content_as_uint64(fragments: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of each fragment's content as a row of 64-bit words."""
    return fragments.view("<u8").reshape(-1, fragments.itemsize // 8)[
        :, : fragments.dtype.fields["seed"][1] // 8
    ]


def find_shared_seed_indices(seeds: np.ndarray) -> np.ndarray:
    """Return the indices of seeds that share their high bits with another seed. Only these fragments can match."""
    index_bits = len(seeds).bit_length()
    packed_keys = np.sort(
        seeds >> index_bits << index_bits | np.arange(len(seeds), dtype=np.uint64)
    )
    is_first = run_start_mask(packed_keys >> index_bits)
    return (
        packed_keys[~(is_first & np.roll(is_first, -1))] & (1 << index_bits) - 1
    ).view(np.int64)


def settle_copies(fragments: np.ndarray) -> np.ndarray:
    """Mark fragments that also occur in an earlier document as settled, and drop fragments from duplicate rows.

    A settled fragment has its text cleared and is reseeded by its location, which spreads duplicates across all shards.
    """
    indices = find_shared_seed_indices(fragments["seed"])
    candidates = fragments.take(indices)
    order = np.lexsort(
        (
            candidates["start"],
            candidates["doc_id"],
            _hashes(content_as_uint64(candidates)),
        )
    )
    indices = indices[order]
    candidates = candidates.take(order)
    is_first = run_start_mask(*content_as_uint64(candidates).T)
    duplicate_indices = indices[
        candidates["doc_id"] > candidates["doc_id"][is_first][np.cumsum(is_first) - 1]
    ]
    fragments["settled"][duplicate_indices], fragments["text"][duplicate_indices] = 1, 0
    locations = np.stack(
        [
            fragments["doc_id"][duplicate_indices],
            fragments["start"][duplicate_indices] >> 12,
        ],
        axis=1,
    )
    fragments["seed"][duplicate_indices] = _hashes(locations.view(np.uint64))
    is_duplicate_row = ~(
        is_first
        | run_start_mask(
            candidates["doc_id"], candidates["variant"], candidates["start"]
        )
    )
    return (
        np.delete(fragments, indices[is_duplicate_row])
        if is_duplicate_row.any()
        else fragments
    )


def _hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for word in rows.T:
        hashes = (hashes ^ hashes >> 29 ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return mix64(hashes)
