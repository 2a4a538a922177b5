"""Content-defined phrases of byte texts, and 64-bit names for pieces of them."""

from __future__ import annotations

import numpy as np

TRIGGER_BYTES = 8
_FACTOR, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
_POSITION_BITS = np.uint64(32)


def _byte_names() -> np.ndarray:
    return np.random.default_rng(8).integers(0, 1 << 64, 256, np.uint64)


def joined_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of strings made of two named parts."""
    out = left * _FACTOR
    out += right
    out ^= out >> _SHIFT
    return out


class BytePieces:
    """Names of the pieces of ``data``: equal pieces have equal names."""

    def __init__(self, data: np.ndarray):
        name = _byte_names()[data]
        for size in (1, 2, 4, 8, 16, 32):
            name = joined_names(name[:-size], name[size:]) if len(name) > size else name[:0]
            if size == TRIGGER_BYTES // 2:
                self.triggers = name
            elif size == 16:
                self.names32 = name
        self.names64 = name

    def names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Names of ``data[start:end]``, each 64 to 192 bytes long."""
        sizes = ends - starts
        name = joined_names(self.names64[starts], self.names64[starts + (sizes - 64) // 2])
        name = joined_names(name, self.names64[ends - 64])
        return joined_names(name, sizes.astype(np.uint64))

    def short_names(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Names of ``data[start:start + size]``, for a size of 32 to 64 bytes."""
        return joined_names(self.names32[starts], self.names32[starts + size - 32])


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, the place of the smallest of the next ``width`` values; the
    first of equal ones. Only the upper half of the bits of a value count."""
    keyed = (values >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(values), dtype=np.uint64)
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(values)] = keyed
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(ahead[:count], behind[width - 1:width - 1 + count])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
