"""Word hashes of whole Arrow text columns, computed with numpy instead of a Python
loop over words.

A word is a maximal run of bytes of one class. Its 64-bit hash is a polynomial of its
bytes, read off one running sum per block of documents, so equal words have equal
hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GRAM_BASE = np.uint64(0xD1342543DE82EF95)
_GRAM_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))

_ALL = np.arange(256)
# Everything but the space and the control characters 0x09 to 0x0D.
NOT_SPACE = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
# ASCII letters and digits, and every byte of a non-ASCII character.
LETTERS = (_ALL >= 0x80) | np.isin(_ALL, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_LOWER = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype(np.uint8)


class Words(NamedTuple):
    """Words of documents ``first_doc`` up to ``first_doc + len(doc_start) - 1``.

    ``starts`` and ``ends`` are byte positions in ``data``; document ``i`` of the block
    holds words ``doc_start[i]`` to ``doc_start[i + 1]``."""

    first_doc: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    doc_start: np.ndarray
    doc_bytes: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of every word, or of all of a shorter one."""
        stops = np.minimum(self.ends, self.starts + size)
        return mix((self.sums[stops] - self.sums[self.starts])
                   * _INVERSES.upto(len(self.sums))[self.starts] + np.uint64(size))


class _Powers:
    """Powers of an odd number modulo 2**64, extended on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            size = max(n, 2 * len(self.values))
            factors = np.full(size, self.base, np.uint64)
            factors[0] = 1
            self.values = np.cumprod(factors)
        return self.values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_BASE_INVERSE)
_GRAM_POWERS, _GRAM_INVERSES = _Powers(_GRAM_BASE), _Powers(_GRAM_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), rows


def word_blocks(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE,
                lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Cut every text of the column into words, in blocks of whole documents of about
    ``block_bytes`` bytes, so memory stays level however many rows a batch has."""
    data, offsets = text_bytes(column)
    first, n = 0, len(column)
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(n, max(last, first + 1))
        yield _block(data, offsets, first, last, word_bytes, lower)
        first = last


def _block(data, offsets, first, last, word_bytes, lower) -> Words:
    bounds = offsets[first:last + 1] - offsets[first]
    part = data[offsets[first]:offsets[last]]
    if lower:
        part = _LOWER[part]
    inside = np.zeros(len(part) + 1, bool)
    inside[:-1] = word_bytes[part]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[:-1][inside[bounds[:-1]]]
    begins[cuts] = True
    starts = np.flatnonzero(begins)
    stops = np.zeros(len(part) + 1, bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    inner = bounds[1:][bounds[1:] > 0]
    stops[inner[inside[inner - 1]]] = True
    ends = np.flatnonzero(stops)
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _POWERS.upto(len(part)),
              out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _INVERSES.upto(len(part) + 1)[starts])
    return Words(first, part, starts, ends, hashes, np.searchsorted(starts, bounds), bounds, sums)


def runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of words from a start up to an end."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _GRAM_POWERS.upto(len(hashes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _GRAM_INVERSES.upto(len(hashes) + 1)[starts])


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; run ``i`` starts at word ``i``.
    Runs may cross documents: the caller keeps the starts that fit."""
    starts = np.arange(max(len(hashes) - size + 1, 0))
    return runs(hashes, starts, starts + size)
