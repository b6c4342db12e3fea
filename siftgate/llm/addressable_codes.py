"""Directly addressable codes (DACs; Brisaboa, Ladra and Navarro, 2013) and the token shard file format.

Each token id is split into chunks of bits. Level 0 stores the lowest chunk of every id, level 1 the next chunk of the
ids that have one, and so on. Each level has a continuation bitmap, where the rank of a set bit is the id's position in
the next level. A rank directory makes this lookup constant time, allowing random access without decoding adjacent ids.

A shard is a sequence of little-endian sections, each padded to a multiple of 8 bytes:

    magic | document count, level count | (chunk bits, chunk count) per level | document ids | null mask | token offsets
    and per level: packed chunks | continuation bitmap | rank directory (set bits before each 512-bit block)
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from siftgate.llm.arrays import lengths_to_offsets

MAGIC = b"SIFTDAC1"
CHUNK_BITS = (8, 4, 4, 8, 8)

_BLOCK_WORDS = 8


@dataclass(frozen=True)
class Level:
    """One DAC level: bit-packed chunks, a continuation bitmap and its rank directory."""

    bits: int
    size: int
    packed: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @staticmethod
    def build(bits: int, chunks: np.ndarray, has_next: np.ndarray) -> "Level":
        per_byte = 8 // bits
        padded = np.pad(chunks, (0, -len(chunks) % per_byte))
        packed = np.bitwise_or.reduce(
            [padded[slot::per_byte] << (slot * bits) for slot in range(per_byte)]
        )
        flags = np.packbits(has_next, bitorder="little")
        bitmap = np.pad(
            flags, (0, 8 * _BLOCK_WORDS * _block_count(len(chunks)) - len(flags))
        ).view("<u8")
        directory = lengths_to_offsets(
            np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        )[:-1]
        return Level(bits, len(chunks), packed, bitmap, directory.astype("<u4"))

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.bits
        return (
            self.packed[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.bits) - 1
        ).astype(np.uint32)

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        return self.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position, reading one directory entry and at most one bitmap block."""
        word, bit = np.divmod(positions, 64)
        block, word_in_block = np.divmod(word, _BLOCK_WORDS)
        popcounts = np.bitwise_count(self.bitmap.reshape(-1, _BLOCK_WORDS)[block])
        in_earlier_words = (
            popcounts * (np.arange(_BLOCK_WORDS) < word_in_block[:, None])
        ).sum(axis=1, dtype=np.int64)
        in_current_word = np.bitwise_count(
            self.bitmap[word] & (np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1)
        )
        return self.directory[block] + in_earlier_words + in_current_word

    def run(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks and continuation flags for positions in `[start, stop)`."""
        per_byte = 8 // self.bits
        packed = self.packed[start // per_byte : -(-stop // per_byte)]
        slots = [
            packed >> (slot * self.bits) & (1 << self.bits) - 1
            for slot in range(per_byte)
        ]
        flags = np.unpackbits(
            self.bitmap.view(np.uint8)[start // 8 : -(-stop // 8)], bitorder="little"
        )
        chunks = np.stack(slots, axis=1).ravel()[start % per_byte :]
        return chunks[: stop - start].astype(np.uint32), flags[start % 8 :][
            : stop - start
        ].view(bool)


def _block_count(size: int) -> int:
    return size // (64 * _BLOCK_WORDS) + 1


@dataclass(frozen=True)
class Shard:
    """DAC-encoded token ids of consecutive documents. Document `i` spans positions `[offsets[i], offsets[i + 1])`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    levels: list[Level]

    @staticmethod
    def build(
        doc_ids: pa.Array,
        offsets: np.ndarray,
        ids: np.ndarray,
        chunk_bits: tuple[int, ...],
    ) -> "Shard":
        levels, remaining = [], ids.astype(np.uint32)
        for bits in chunk_bits:
            chunks = remaining.astype(np.uint8) & (1 << bits) - 1
            remaining = remaining >> bits
            has_next = remaining > 0
            levels.append(Level.build(bits, chunks, has_next))
            remaining = remaining[np.flatnonzero(has_next)]
            if not len(remaining):
                return Shard(doc_ids, offsets, levels)
        raise ValueError(f"an id needs more than {sum(chunk_bits)} bits")

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the token ids at arbitrary positions, using one rank query per level for each id."""
        ids = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            ids[pending] |= level.chunks_at(positions) << shift
            has_next = level.continues_at(positions)
            pending = pending[has_next]
            positions = level.rank(positions[has_next])
            shift = shift + level.bits
        return ids

    def tokens_between(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Decode the token ids in `[start, stop)`. Their chunks are contiguous on every level."""
        level = self.levels[depth]
        ids, has_next = level.run(start, stop)
        pending = np.flatnonzero(has_next)
        if len(pending):
            next_start = int(level.rank(np.array([start]))[0])
            ids[pending] |= (
                self.tokens_between(next_start, next_start + len(pending), depth + 1)
                << level.bits
            )
        return ids

    def to_bytes(self) -> bytes:
        sections = [
            np.array([len(self.doc_ids), len(self.levels)], "<i8"),
            np.array([(level.bits, level.size) for level in self.levels], "<i8"),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.offsets.astype("<i8"),
            *(
                section
                for level in self.levels
                for section in (level.packed, level.bitmap, level.directory)
            ),
        ]
        return MAGIC + b"".join(
            section.tobytes() + bytes(-section.nbytes % 8) for section in sections
        )

    @staticmethod
    def from_buffer(buffer: bytes | pa.Buffer) -> "Shard":
        """Load a shard without copying the buffer, so a memory-mapped file is paged in on demand."""
        if bytes(buffer[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a token shard")
        cursor = len(MAGIC)

        def read_array(dtype: str, length: int) -> np.ndarray:
            nonlocal cursor
            values = np.frombuffer(buffer, dtype, length, cursor)
            cursor += values.nbytes + -values.nbytes % 8
            return values

        num_docs, num_levels = read_array("<i8", 2).tolist()
        level_headers = read_array("<i8", 2 * num_levels).reshape(-1, 2).tolist()
        doc_ids = pa.array(read_array("<i8", num_docs), mask=read_array("?", num_docs))
        offsets, levels = read_array("<i8", num_docs + 1), []
        for bits, size in level_headers:
            packed, num_blocks = read_array("u1", -(-size * bits // 8)), _block_count(
                size
            )
            levels.append(
                Level(
                    bits,
                    size,
                    packed,
                    read_array("<u8", num_blocks * _BLOCK_WORDS),
                    read_array("<u4", num_blocks),
                )
            )
        return Shard(doc_ids, offsets, levels)
