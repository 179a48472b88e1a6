"""Vectorised word and shingle hashes over Arrow string arrays.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; A-Z
count as a-z.  Hashes are 64-bit and depend on the text alone, so they agree
between tasks, runs and machines.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Workers get these functions by value and need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5

_SLICE = 1 << 20  # bytes hashed at a time, to bound the helper arrays
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([pow(_BASE, k, 1 << 64) for k in range(2, 2 + SHINGLE_WORDS)], np.uint64)
_LETTERS = np.zeros(256, np.uint8)
for _code in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _LETTERS[_code] = _code
_LETTERS[65:91] = np.arange(97, 123)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each row; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def row_slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most `max_bytes` of text, or one longer row."""
    ends = text_bytes(column)[1][1:]
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield start, end
        start = end


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in text order, and the number of words of each row."""
    raw, at = text_bytes(column)
    letters = _LETTERS[raw]
    inside = np.zeros(len(raw) + 1, bool)
    np.not_equal(letters, 0, out=inside[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[at] = inside[at]
    after = ~inside
    after[at] = True
    after[1:] &= inside[:-1]
    after[0] = False
    starts, ends = np.flatnonzero(first), np.flatnonzero(after)
    hashes = np.empty(len(starts), np.uint64)
    size = max(min(_SLICE, len(raw)), int((ends - starts).max(initial=0))) + 1
    up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = int(np.searchsorted(ends, begin + size - 1, "right"))
        part = letters[begin:ends[upto - 1]].astype(np.uint64)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=total[1:])
        s, e = starts[done:upto] - begin, ends[done:upto] - begin
        hashes[done:upto] = mix((total[e] - total[s]) * down[s])
        done = upto
    return hashes, np.diff(np.searchsorted(starts, at))


def shingle_hashes(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words of each row, and how many each row has.

    A row of one to four words has one shingle, of all its words.
    """
    n, size = len(words), SHINGLE_WORDS
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(n)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += padded[k:n + k] * _STEPS[k]
    keep = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    for row in ends[short] - counts[short]:
        total[row] = (words[row:row + left[row]] * _STEPS[:left[row]]).sum(dtype=np.uint64)
    keep[ends[short] - counts[short]] = True
    return mix(total[keep]), np.where(counts < size, np.minimum(counts, 1), counts - size + 1)


def label_repeats(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Make hashes unique within their row: the n-th occurrence of a value gets its own value."""
    if not len(hashes):
        return hashes
    row = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(hashes, kind="stable")
    value, owner = hashes[order], row[order]
    index = np.arange(len(order))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    nth = index - np.maximum.accumulate(np.where(fresh, index, 0))
    again = np.flatnonzero(nth)
    out = hashes.copy()
    out[order[again]] = mix(value[again] + nth[again].astype(np.uint64) * np.uint64(_BASE))
    return out
