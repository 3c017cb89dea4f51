"""Words of whole texts as 64-bit hashes, computed with numpy on Arrow buffers.

Scanning text word by word in Python dominates the cost of every operator that
looks at all words of a corpus. Here a batch's UTF-8 bytes are classified and
hashed in bulk: a polynomial over random values per byte gives every word's
hash from two running sums, in a few array operations per byte.

Two different words share a hash with a chance of about 2**-60, far below one
expected collision for the words that one document or one index holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that the working arrays stay in the processor's cache.
PIECE = 1 << 17
#: Text bytes of one slice of a batch; a longer single text is a slice of its own.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _lower(byte: int) -> int:
    return byte + 32 if 65 <= byte <= 90 else byte


def _is_alnum(byte: int) -> bool:
    """Digits, letters and every byte of a character beyond ASCII."""
    return 48 <= byte <= 57 or 65 <= byte <= 90 or 97 <= byte <= 122 or byte >= 128


def _is_not_space(byte: int) -> bool:
    return byte != 32 and not 9 <= byte <= 13


def _table(rule) -> np.ndarray:
    return np.array([rule(byte) for byte in range(256)], dtype=bool)


#: Word bytes for ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` after lower-casing A-Z.
ALNUM = _table(_is_alnum)
#: Word bytes for ``[^\x20\x09-\x0D]+``.
NOT_SPACE = _table(_is_not_space)

_BYTE_VALUES = np.random.default_rng(20011).integers(
    1, 1 << 63, size=256, dtype=np.uint64
) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES[[_lower(byte) for byte in range(256)]]


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


_POWERS = _powers(_BASE, PIECE + 1)
_INVERSES = _powers(_INVERSE, PIECE + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64)."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Word hashes of several texts, one after another.

    ``offsets[i]:offsets[i + 1]`` are the words of text ``i``.
    """

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's bounds in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets * 0
    start, end = int(offsets[0]), int(offsets[-1])
    return np.frombuffer(data, dtype=np.uint8)[start:end], offsets - start


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False
) -> np.ndarray:
    """Hashes of the bytes ``starts[i]:ends[i]``, ascending spans that don't overlap.

    With ``lower``, A-Z count as a-z.
    """
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(ends, begin + PIECE, side="right"))
        if last <= first:  # one span longer than a piece
            hashes[first] = _hash_long_span(data[begin : ends[first]], values)
            first += 1
            continue
        part = data[begin : ends[last - 1]]
        sums = np.empty(len(part) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(values[part] * _POWERS[: len(part)], out=sums[1:])
        own = starts[first:last] - begin
        hashes[first:last] = (sums[ends[first:last] - begin] - sums[own]) * _INVERSES[own]
        first = last
    return mix(hashes)


def _hash_long_span(data: np.ndarray, values: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(data), PIECE):
        part = data[at : at + PIECE]
        value = int((values[part] * _POWERS[: len(part)]).sum(dtype=np.uint64))
        total = (total + value * scale) % (1 << 64)
        scale = scale * pow(_BASE, PIECE, 1 << 64) % (1 << 64)
    return np.uint64(total)


def hash_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash every word of every text; ``word_bytes`` says which bytes form words."""
    data, offsets = text_buffer(column)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = word_bytes[data]
    cut = np.zeros(len(data) + 1, dtype=bool)  # a text begins here
    cut[offsets] = True
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1] | cut[1:-1]
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here) + 1
    return Words(hash_spans(data, starts, ends, lower=True), np.searchsorted(starts, offsets))


def window_hashes(words: Words, width: int) -> Words:
    """Hash every run of ``width`` words within a text.

    A text with fewer words, but not none, has one run of all its words.
    """
    counts = words.counts
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    whole = np.zeros(0, np.uint64)
    if len(words.hashes) >= width:
        size = len(words.hashes) - width + 1
        whole = words.hashes[:size].copy()
        for step in range(1, width):
            whole *= np.uint64(_BASE)
            whole += words.hashes[step : step + size]
    out = np.empty(offsets[-1], dtype=np.uint64)
    long = counts >= width
    starts = np.repeat(words.offsets[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    is_long = np.repeat(long, runs)
    out[is_long] = whole[starts[is_long]]
    for text in np.flatnonzero(~long & (counts > 0)):
        value = 0
        for word in words.hashes[words.offsets[text] : words.offsets[text + 1]].tolist():
            value = (value * _BASE + word) % (1 << 64)
        out[offsets[text]] = value + int(counts[text]) * 0x632BE59BD9B4E019 & (1 << 64) - 1
    return Words(mix(out), offsets)


def distinct_per_text(values: Words) -> Words:
    """Each text's distinct values, in ascending order."""
    hashes, offsets = values.hashes.copy(), values.offsets
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:end].sort()
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    begins = offsets[:-1]
    keep[begins[begins < len(hashes)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return Words(hashes[keep], kept[offsets])


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row slices of about ``most`` text bytes each."""
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end
