"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, level 1 the second chunk of those that need one, and so on. A continuation bitmap marks
values with more chunks, and a bit's rank (the number of set bits before it) is the value's index in
the next level. A rank directory makes this a constant-time lookup, allowing random access without
decoding neighbouring values.

The layout is little-endian 64-bit words: the number of levels, then each level's chunk width and
count, then for each level its bit-packed chunks (as many per word as fit) and, except for the last
level, its bitmap and rank directory (the number of set bits before every eighth bitmap word).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.ragged import lengths_to_offsets

# Suited to token ids ordered by frequency, as in BPE merge order. The widths cover 32 bits.
CHUNK_WIDTHS = (9, 3, 4, 16)
WORD = np.dtype("<u8")

_BLOCK_WORDS = 8


class Level(NamedTuple):
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, places: np.ndarray) -> np.ndarray:
        return _unpack_fields_at(self.chunks, self.width, places)

    def goes_on(self, places: np.ndarray) -> np.ndarray:
        return _unpack_fields_at(self.bitmap, 1, places).astype(bool)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Count the set bits before each index using one directory entry and one bitmap block."""
        blocks, bit_offsets = np.divmod(places, 64 * _BLOCK_WORDS)
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks]
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        prefix_bits = np.where(
            prefix_lengths > 0, words << ((64 - prefix_lengths) % 64).astype(WORD), 0
        )
        return (
            self.directory[blocks] + np.bitwise_count(prefix_bits).sum(axis=1)
        ).astype(np.int64)


class DacSequence:
    """A read-only integer sequence backed by DAC-encoded words, which may be memory-mapped."""

    def __init__(self, words: np.ndarray) -> None:
        num_levels = int(words[0])
        offset = 1 + 2 * num_levels
        level_headers = words[1:offset].reshape(num_levels, 2).tolist()
        self._size, self.levels = level_headers[0][1], []
        for level_number, (width, count) in enumerate(level_headers, 1):
            num_blocks = 0 if level_number == num_levels else _block_count(count)
            section_offsets = offset + lengths_to_offsets(
                [-(-count // (64 // width)), num_blocks * _BLOCK_WORDS, num_blocks]
            )
            self.levels.append(Level(width, *np.split(words, section_offsets)[1:-1]))
            offset = section_offsets[-1]
        if offset != len(words):
            raise ValueError("the codes are not as long as their header says")

    def __len__(self) -> int:
        return self._size

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions, reading only a few words per level for each."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= self._size)).any():
            raise IndexError("a position lies outside the codes")
        values = np.zeros(len(indices), "<u4")
        pending = np.arange(len(indices))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self.levels[-1]:
                has_more = level.goes_on(indices)
                pending = pending[has_more]
                indices = level.rank(indices[has_more])
                shift += level.width
        return values

    def between(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Return the values in ``[start, stop)``, using only one rank query per level."""
        level = self.levels[depth]
        values = _unpack_field_range(level.chunks, level.width, start, stop)
        if level is not self.levels[-1]:
            bitmap_bytes = level.bitmap.view(np.uint8)[start // 8 : stop // 8 + 1]
            bits = np.unpackbits(bitmap_bytes, bitorder="little").view(bool)
            pending = np.flatnonzero(bits[start % 8 :][: stop - start])
            next_start = int(level.rank(np.array([start]))[0])
            values[pending] |= (
                self.between(next_start, next_start + len(pending), depth + 1)
                << level.width
            )
        return values


def encode(values: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> np.ndarray:
    """Encode unsigned 32-bit integers as DAC words, omitting unused levels."""
    remaining = values.astype(np.uint32)
    header = []
    sections = []
    for width in widths:
        header += [width, len(remaining)]
        sections.append(_pack_fields(remaining & ((1 << width) - 1), width))
        remaining >>= width
        has_more = remaining > 0
        if not has_more.any():
            return np.concatenate(
                [np.array([len(header) // 2, *header], WORD), *sections]
            )
        bitmap_bytes = np.packbits(has_more, bitorder="little")
        bitmap = np.pad(
            bitmap_bytes,
            (0, _block_count(len(remaining)) * _BLOCK_WORDS * 8 - len(bitmap_bytes)),
        ).view(WORD)
        block_popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1, dtype=np.int64)
        )
        sections += [bitmap, lengths_to_offsets(block_popcounts)[:-1].astype(WORD)]
        remaining = remaining.compress(has_more)
    raise ValueError(f"a number needs more than the {sum(widths)} bits of the levels")


def _block_count(num_bits: int) -> int:
    return num_bits // (64 * _BLOCK_WORDS) + 1


def _pack_fields(fields: np.ndarray, width: int) -> np.ndarray:
    fields_per_word = 64 // width
    words = np.zeros(-(-len(fields) // fields_per_word), WORD)
    for slot in range(fields_per_word):
        slot_values = fields[slot::fields_per_word].astype(WORD)
        words[: len(slot_values)] |= slot_values << (slot * width)
    return words


def _unpack_fields_at(words: np.ndarray, width: int, places: np.ndarray) -> np.ndarray:
    word_indices, slots = np.divmod(places, 64 // width)
    return (words[word_indices] >> (slots * width).astype(WORD)).astype("<u4") & (
        (1 << width) - 1
    )


def _unpack_field_range(
    words: np.ndarray, width: int, start: int, stop: int
) -> np.ndarray:
    fields_per_word = 64 // width
    shifts = (np.arange(fields_per_word) * width).astype(WORD)
    fields = (
        (words[start // fields_per_word : stop // fields_per_word + 1, None] >> shifts)
        .astype("<u4")
        .ravel()
    )
    return fields[start % fields_per_word :][: stop - start] & ((1 << width) - 1)
