"""Hashed character n-grams of whole texts, computed with numpy on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stratus.llm.words import text_buffer

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
#: Characters hashed at a time, so that the working arrays stay in the processor's cache.
PIECE = 1 << 16


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All characters of a string column as numbers, and each text's bounds in them."""
    data, offsets = text_buffer(column)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = data.tobytes().decode("utf-8")
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32), begins[offsets]


def lower_case(points: np.ndarray) -> np.ndarray:
    return np.where((points >= 65) & (points <= 90), points + 32, points)


def ngram_buckets(
    values: np.ndarray, sizes: range, buckets: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """(size, place, buckets of the n-grams from that place on), piece by piece.

    ``buckets`` is a power of two. The n-grams of one size start at every value
    that has enough values after it.
    """
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    for at in range(0, len(values), PIECE):
        part = values[at : at + PIECE + sizes[-1] - 1].astype(np.uint64)
        hashes = np.zeros(min(PIECE, len(part)), dtype=np.uint64)
        for size in range(1, sizes[-1] + 1):
            count = min(PIECE, len(part) - size + 1)
            if count <= 0:
                break
            hashes = hashes[:count] * _BASE + part[size - 1 : size - 1 + count]
            if size in sizes:
                mixed = (hashes ^ (hashes >> np.uint64(29))) * _SPREAD
                yield size, at, mixed >> shift
