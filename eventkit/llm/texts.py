"""Text columns as numpy arrays, for operators that run inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are turned into arrays at a time: temporaries stay in the
# CPU's cache, and a batch of very long texts doesn't multiply in memory.
BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Space and the control characters from tab to carriage return end a word.
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of the 64-bit integers that scatters nearby values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values end to end, and the n + 1 offsets between
    them. A null counts as empty."""
    values = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1, values.offset * 8)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of the column whose texts take about ``limit`` bytes; a longer text
    has a slice of its own."""
    ends = utf8(column)[1]
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield column.slice(start, stop - start)
        start = stop


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, A-Z in lower case, and the
    n + 1 offsets that tell which words are whose."""
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = ends[:-1][np.diff(ends) > 0]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    # Each byte is weighted by its place in its word; blanks after it weigh nothing.
    place = np.zeros(len(data), np.int64)
    place[starts[0] :] = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    weights = mix(np.arange(1, int(place.max()) + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values = weights[place] * (_LOWER[data].astype(np.uint64) + np.uint64(1)) * inside
    return mix(np.add.reduceat(values, starts)), np.searchsorted(starts, ends)


def shingle_sets(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``words`` words of each text as sorted 64-bit
    hashes, end to end, and their n + 1 offsets. A text with fewer words has its
    whole word sequence as one shingle; one without words has none."""
    hashes, of = word_hashes(data, ends)
    counts = np.diff(of)
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(hashes)) - of[:-1][owner]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        # Words past the end of a short text count as nothing.
        total = mix(total + np.uint64(0x9E3779B97F4A7C15)) + np.where(at + k < counts[owner], padded[k : k + len(hashes)], np.uint64(0))
    whole = (at + words <= counts[owner]) | ((at == 0) & (counts[owner] < words))
    owner, shingles = owner[whole], mix(total[whole])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(ends)))
