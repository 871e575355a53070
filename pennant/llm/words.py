"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

Texts are read as UTF-8 bytes.  All word patterns used here separate words by
ASCII bytes only, which never occur inside a multi-byte character, so working
on bytes gives the same words as working on characters.  Letters A-Z count as
a-z; no other letter is folded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, which bounds the memory of the temporary arrays.
CHUNK = 1 << 18
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    with np.errstate(over="ignore"):
        x = x + _U(0x9E3779B97F4A7C15)
        x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
        return x ^ (x >> _U(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, 0x5851F42D4C957F2D, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


POWER = _powers(1 << 16)


class Pattern:
    """Which bytes belong to words."""

    def __init__(self, separators: bytes):
        self.word = np.ones(256, dtype=bool)
        self.word[list(separators)] = False
        self.value = mix(np.arange(256, dtype=_U))
        self.value[65:91] = self.value[97:123]
        self.value[~self.word] = 0


#: Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
BLANK_SEPARATED = Pattern(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = Pattern(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; a null counts as empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    at = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[at[0] : at[-1]]
    return data, at.astype(np.int64) - int(at[0])


def word_hashes(column: pa.Array, pattern: Pattern) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, and ``bounds``: text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""
    return words_of(*text_bytes(column), pattern)[:2]


def words_of(data: np.ndarray, at: np.ndarray, pattern: Pattern, stem: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes``, with the place of each word's first byte; ``stem`` hashes only that many bytes of a word."""
    inside = pattern.word[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = at[:-1][at[:-1] < at[1:]]
    start[first] = inside[first]
    begin = np.flatnonzero(start)
    out = np.empty(len(begin), dtype=_U)
    i = 0
    while i < len(begin):
        lo = int(begin[i])
        j = max(i + 1, int(np.searchsorted(begin, lo + CHUNK)))
        hi = int(begin[j]) if j < len(begin) else len(data)
        own = begin[i:j] - lo
        place = np.arange(hi - lo) - np.repeat(own, np.diff(own, append=hi - lo))
        with np.errstate(over="ignore"):
            value = pattern.value[data[lo:hi]] * POWER[place & 0xFFFF]
            if stem:
                value[place >= stem] = 0
            out[i:j] = np.add.reduceat(value, own)
        i = j
    return mix(out), np.searchsorted(begin, at), begin


def by_size(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, i = np.cumsum(size), 0
        while i < batch.num_rows:
            before = total[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(i, j - i)
            i = j
