"""A logarithmic family of suffix arrays over a single text buffer (Bentley and Saxe, 1980).

Suffixes are compared on their first `depth` bytes, which is enough to detect a match of that length. Each batch gets
its own suffix array and is merge-scanned against the existing levels. Its unseen suffixes then form a new level.
Levels that cover the same number of batches are merged, so n batches need at most log2(n) + 1 levels.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siftgate.llm.arrays import at_every_byte, run_start_mask


@dataclass(frozen=True)
class Level:
    """Positions of distinct suffixes in sorted order, the first document containing each, and the batch count."""

    positions: np.ndarray
    owners: np.ndarray
    batches: int


@dataclass
class SuffixFamily:
    """An incremental suffix index over the byte array `text`. The comparison `depth` must be at least eight bytes."""

    text: np.ndarray
    depth: int
    levels: list[Level] = field(default_factory=list)

    def add(self, positions: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return a mask of those that also occur in a document with a smaller id.

        `doc_ids` must be non-decreasing, both within and across batches.
        """
        suffix_array = self._suffix_array(positions)
        prefixes = self._prefixes(positions[suffix_array])
        is_first = np.ones(len(prefixes), dtype=bool)
        is_first[1:] = ~_equal(prefixes[1:], prefixes[:-1])
        distinct_prefixes = prefixes.compress(is_first)
        first_doc_ids = doc_ids[suffix_array[is_first]]

        unmatched = np.arange(len(distinct_prefixes))
        for level in self.levels:
            level_prefixes = self._prefixes(level.positions)
            query_prefixes = distinct_prefixes[unmatched]
            # Both sides are sorted, so each search resumes where the previous one ended.
            indices = np.searchsorted(level_prefixes[:-1], query_prefixes)
            is_match = _equal(level_prefixes[indices], query_prefixes)
            first_doc_ids[unmatched[is_match]] = level.owners[indices[is_match]]
            unmatched = unmatched[~is_match]
        if len(unmatched):
            self._push(
                Level(
                    positions[suffix_array[is_first]][unmatched],
                    first_doc_ids[unmatched],
                    1,
                )
            )

        is_duplicate = np.empty(len(positions), dtype=bool)
        is_duplicate[suffix_array] = (
            first_doc_ids[np.cumsum(is_first) - 1] < doc_ids[suffix_array]
        )
        return is_duplicate

    def _suffix_array(self, positions: np.ndarray) -> np.ndarray:
        """Return a stable argsort of the suffixes, comparing leading bytes as integers and only ties as strings."""
        index_bits = len(positions).bit_length()
        prefix_keys = (
            at_every_byte(self.text, "V8")[positions].view(">u8")
            >> index_bits
            << index_bits
        )
        sort_keys = np.sort(prefix_keys | np.arange(len(positions), dtype=np.uint64))
        order = (sort_keys & (1 << index_bits) - 1).view(np.int64)
        is_first = run_start_mask(sort_keys >> index_bits)
        is_tied = ~(is_first & np.roll(is_first, -1))
        tied_indices = order[is_tied]
        order[is_tied] = tied_indices[
            pc.sort_indices(
                _as_arrow(self._prefixes(positions[tied_indices]))
            ).to_numpy()
        ]
        return order

    def _prefixes(self, positions: np.ndarray) -> np.ndarray:
        return at_every_byte(self.text, f"S{self.depth}")[positions]

    def _push(self, level: Level) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            previous = self.levels.pop()
            indices = np.searchsorted(
                self._prefixes(previous.positions), self._prefixes(level.positions)
            )
            positions = np.insert(previous.positions, indices, level.positions)
            level = Level(
                positions,
                np.insert(previous.owners, indices, level.owners),
                previous.batches + level.batches,
            )
        self.levels.append(level)


def _as_arrow(prefixes: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow view of the prefixes. Arrow compares many bytes at once; NumPy goes byte by byte."""
    return pa.Array.from_buffers(
        pa.binary(prefixes.itemsize), len(prefixes), [None, pa.py_buffer(prefixes)]
    )


def _equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pc.equal(_as_arrow(left), _as_arrow(right)).to_numpy(zero_copy_only=False)
