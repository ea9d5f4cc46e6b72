"""Unsigned 32-bit numbers as compressed bytes, to send or store many of them in one value."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(x: np.ndarray) -> bytes:
    """Compressed byte by byte of equal weight, so small numbers take little room."""
    return zstandard.ZstdCompressor(level=1).compress(x.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(x: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(x), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def sorted_packed(x: np.ndarray) -> bytes:
    """Ascending numbers, kept as their differences."""
    return packed(np.diff(x, prepend=0))


def sorted_unpacked(x: bytes) -> np.ndarray:
    return np.cumsum(unpacked(x), dtype=np.uint64)
