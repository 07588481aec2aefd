"""Words and their hashes for whole Arrow text columns, without a loop per row.

A text column is one run of UTF-8 bytes. A table of 256 flags says which bytes
belong to words, so word borders, 64-bit word hashes and hashes of word n-grams
come from a few numpy passes over blocks that fit the processor's cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = np.uint64(0xD1342543DE82EF95)
_SEED = 20240229


def byte_flags(*, separators: bytes = b"", word: bytes = b"", non_ascii: bool = True) -> np.ndarray:
    """Which of the 256 byte values belong to words: all but ``separators``, or only ``word``."""
    flags = np.zeros(256, bool) if word else np.ones(256, bool)
    flags[list(word)] = True
    flags[list(separators)] = False
    flags[128:] = non_ascii
    return flags


#: Words are runs without ASCII white space (space, tab, line ends, vertical tab, form feed).
SPACED = byte_flags(separators=b"\t\n\x0b\x0c\r ")
#: Words are runs of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC = byte_flags(word=b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def _letter_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(_SEED).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A column's bytes and the n + 1 borders of its rows; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, borders, data = column.buffers()
    borders = np.frombuffer(borders, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[borders[0]:borders[-1]], borders - borders[0]


class Words:
    """The words of a text column: byte spans, hashes and the row each belongs to.

    Row ``i`` has the words ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, flags: np.ndarray = SPACED, fold_case: bool = False):
        self.data, rows = flat_text(column)
        inside = flags[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(rows))
        opens[rows[filled]] = inside[rows[filled]]
        closes[rows[filled + 1] - 1] = inside[rows[filled + 1] - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, rows)
        self.fold_case = fold_case

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        values, out = _letter_values(self.fold_case), np.empty(len(self.starts), np.uint64)
        size = _BLOCK
        up, down = _powers(_BASE, size + 1), _powers(pow(_BASE, -1, 2**64), size + 1)
        at = 0
        while at < len(out):
            base = self.starts[at]
            end = max(at + 1, int(np.searchsorted(self.ends, base + _BLOCK, "right")))
            length = int(self.ends[end - 1] - base)
            if length > size:
                size = length
                up, down = _powers(_BASE, size + 1), _powers(pow(_BASE, -1, 2**64), size + 1)
            sums = np.zeros(length + 1, np.uint64)
            np.cumsum(values[self.data[base:base + length]] * up[:length], out=sums[1:])
            a, b = self.starts[at:end] - base, self.ends[at:end] - base
            out[at:end] = mix((sums[b] - sums[a]) * down[a])
            at = end
        return out


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words, over row borders too."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(size, np.uint64)
    for at in range(0, size, _BLOCK):
        end = min(size, at + _BLOCK)
        block = hashes[at:end].copy()
        for j in range(1, n):
            block *= _GRAM_BASE
            block += hashes[at + j:end + j]
        out[at:end] = mix(block)
    return out


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive values."""
    width, out = 1, values
    while 2 * width <= n:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = n - width
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def first_of_equals(values: np.ndarray) -> np.ndarray:
    """For every value the smallest position that holds the same value."""
    if not len(values):
        return np.empty(0, np.int64)
    order = np.argsort(values)
    ranked = values[order]
    begins = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    smallest = np.minimum.reduceat(order, begins)
    out = np.empty(len(values), np.int64)
    out[order] = np.repeat(smallest, np.diff(np.append(begins, len(values))))
    return out
