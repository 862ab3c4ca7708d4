"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into one-byte chunks. Level 0 holds the least significant chunk of every value,
level 1 the second chunk of values that have one, and so on. Each level's bitmap stores continuation
bits, and a value's rank (the number of set bits before it) is its position in the next level.
A directory stores the rank of every 256th position, which allows constant-time random access
without decoding adjacent values.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fareline.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 256

# Row n has the first n bits of a block set.
_PREFIX_MASKS = np.packbits(
    np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
)


class Level(NamedTuple):
    """The chunks at one byte position. The last level's bitmap and directory are empty."""

    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned integers into levels. The input must have fewer than 2**32 elements."""
    levels = []
    while (has_next := values > 0xFF).any():
        bitmap = np.packbits(
            np.pad(has_next, (0, -len(has_next) % _BLOCK_BITS)), bitorder="little"
        )
        popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BITS // 8).sum(axis=1)
        levels.append(
            Level(
                values.astype(np.uint8),
                bitmap,
                lengths_to_offsets(popcounts)[:-1].astype("<u4"),
            )
        )
        values = values[has_next] >> 8
    return [
        *levels,
        Level(values.astype(np.uint8), np.zeros(0, np.uint8), np.zeros(0, "<u4")),
    ]


def decode_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode values at ``positions``, reading one chunk and bitmap block per position and level."""
    level, *higher_levels = levels
    values = level.chunks[positions].astype(np.uint32)
    if higher_levels:
        has_next = (level.bitmap[positions >> 3] >> (positions & 7) & 1).astype(bool)
        values[has_next] |= (
            decode_at(higher_levels, _rank(level, positions[has_next])) << 8
        )
    return values


def decode_range(levels: Sequence[Level], start: int, end: int) -> np.ndarray:
    """Decode ``[start, end)``. The chunks are contiguous, so each level needs one rank query."""
    level, *higher_levels = levels
    values = level.chunks[start:end].astype(np.uint32)
    if higher_levels and start < end:
        bits = np.unpackbits(
            level.bitmap[start >> 3 : (end + 7) >> 3], bitorder="little"
        )
        continued = np.flatnonzero(bits[start & 7 :][: end - start].view(bool))
        offset = int(_rank(level, np.array([start]))[0])
        values[continued] |= (
            decode_range(higher_levels, offset, offset + len(continued)) << 8
        )
    return values


def _rank(level: Level, positions: np.ndarray) -> np.ndarray:
    """Count the continuation bits set before each position."""
    blocks, offsets = np.divmod(positions, _BLOCK_BITS)
    prefix_bits = (
        level.bitmap.reshape(-1, _BLOCK_BITS // 8)[blocks] & _PREFIX_MASKS[offsets]
    )
    return level.directory[blocks] + np.bitwise_count(prefix_bits).sum(
        axis=1, dtype=np.int64
    )
