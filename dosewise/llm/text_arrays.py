"""Words of many texts at once, as numpy arrays over Arrow string buffers.

An Arrow string column is one byte buffer plus offsets, so a batch of texts can be split
into words, and the words hashed, without making a Python string per text or per word.
Memory follows ``CHUNK_BYTES``: callers go through a batch in slices of about that many
text bytes (a longer text is a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# Words end at space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FACTORS = np.random.default_rng(20250101).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random 64-bit value per byte; A-Z share the values of a-z, which lower-cases for free.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n + 1:
            size = max(n + 1, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


@dataclass
class Texts:
    """A slice of texts: their bytes end to end, and each text's first byte (plus the end)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice in text order. ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about ``chunk_bytes``; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row])
        row = end


def split_words(texts: Texts, separators: np.ndarray = WHITESPACE) -> Words:
    """Maximal runs of bytes that aren't separators, never across two texts."""
    n = len(texts.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~separators[texts.data]
    first = np.zeros(n + 1, dtype=bool)
    first[texts.offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def hash_spans(texts: Texts, start: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans hash alike wherever they stand."""
    n = len(texts.data)
    up, down = _Powers.of(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[texts.data] * up[:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive entries (``len(hashes) - k + 1`` of them, at least 0)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(n, k, dtype=np.uint64)
    for i in range(k):
        total += hashes[i: i + n] * _FACTORS[i % 64]
    return mix(total)


def grams_by_text(hashes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every k-word run that lies within one text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    grams = gram_hashes(hashes, k)
    whole = text[: len(grams)] == text[len(text) - len(grams):]
    return text[: len(grams)][whole], grams[whole]
