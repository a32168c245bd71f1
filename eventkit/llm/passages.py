"""Removing word passages that earlier documents hold.

Every document is cut into blocks of half a passage that don't overlap, and the blocks
are indexed. Any passage of ``words`` words holds a whole block, wherever it
starts; so probing the index with a rolling window of a block's length, at every word of
every document, finds an anchor in each passage that two documents share. From its
anchors a match is extended word by word in both directions: the passages around an
anchor are compared with those around the indexed blocks, and the equal ones that
continue each other are one maximal repeat.

Documents are handled in parts of bounded size, and hashes in bins of bounded size. A part
names a hash once, however often its documents repeat it, so a passage that a third of
all documents hold costs one entry for each part.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.llm.texts import mix, utf8

# Parts and bins have at least so many words. With more words in all, both grow with
# the square root, so that a part has MESSAGE hashes for each bin on average.
LEAST_WORDS = 1 << 19
MESSAGE = 64
# A word and the blank after it, in bytes, about.
WORD_BYTES = 6

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
# The first k bytes of a little-endian number.
_FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
# Windows are hashed as polynomials over the hashes of their words.
_FACTOR, _INVERSE = (np.uint64(x) for x in (0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)))


class Words:
    """The words of some texts: where they start and end in ``data``, a hash of each, and
    ``of``, the n + 1 offsets that tell which words are whose."""

    def __init__(self, column: pa.Array):
        self.data, ends = utf8(column)
        inside = ~_BLANK[self.data]
        change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate([[0] if len(inside) and inside[0] else [], change, [len(inside)] if len(inside) and inside[-1] else []]).astype(np.int64)
        # A text's end also ends its last word: cut the words that go across one.
        inner = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(inside))]
        inner = np.unique(inner[inside[inner] & inside[inner - 1]])
        edges = np.sort(np.concatenate([edges, inner, inner]))
        self.starts, self.stops = edges[::2], edges[1::2]
        self.of = np.searchsorted(self.starts, ends)
        self.hashes = self._hashed()

    def _hashed(self) -> np.ndarray:
        sizes = self.stops - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        found = mix(sizes.astype(np.uint64) + np.uint64(1))
        rows = np.arange(len(sizes))
        for done in range(0, 64, 8):
            rows = rows[sizes[rows] > done]
            piece = eight[self.starts[rows] + done] & _FIRST[np.minimum(sizes[rows] - done, 8)]
            found[rows] = mix(found[rows] * _FACTOR ^ piece)
        for k in rows[sizes[rows] > 64]:
            found[k] = xxhash.xxh3_64_intdigest(self.data[self.starts[k] : self.stops[k]].tobytes())
        return found

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.of) - 1), np.diff(self.of))

    def windows(self, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each word on. Those that would go past the
        last word of all are left out; others may reach into the next text."""
        if len(self.hashes) < length:
            return np.zeros(0, np.uint64)
        powers = np.full(len(self.hashes) + 1, _FACTOR)
        powers[0] = 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.hashes * np.cumprod(powers)[:-1])])
        powers[1:] = _INVERSE
        return mix((sums[length:] - sums[:-length]) * np.cumprod(powers)[: len(sums) - length])

    def whole(self, length: int) -> np.ndarray:
        """Which of the windows lie in one text."""
        count = max(len(self.hashes) - length + 1, 0)
        return np.arange(count) + length <= self.of[1:][self.owners()[:count]]

    def without(self, gone: np.ndarray) -> pa.Array:
        """Each text's other words, joined by single blanks."""
        kept = np.flatnonzero(~gone)
        owner = self.owners()[kept]
        more = np.zeros(len(kept), np.int64)
        more[:-1] = owner[1:] == owner[:-1]  # the blank after a word takes part if a word follows
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.starts[kept]] += 1
        np.subtract.at(edges, self.stops[kept] + more, 1)
        data = self.data.copy()
        data[self.stops[kept[more > 0]]] = 0x20
        sizes = np.concatenate([[0], np.cumsum(self.stops[kept] - self.starts[kept] + more)])
        ends = sizes[np.searchsorted(owner, np.arange(len(self.of)))]
        taken = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
        return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(taken))


def _binned(hashes: np.ndarray, bins: int) -> np.ndarray:
    """The bin of each hash, by its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)


def _messages(part: int, bins: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row for each bin, from rows that are sorted by it; columns as bytes."""
    starts = np.append(np.flatnonzero(np.diff(bins, prepend=bins[:1] + 1)), len(bins))
    found = {"bin": pa.array(bins[starts[:-1]].astype(np.int64)), "part": pa.array(np.full(len(starts) - 1, part))}
    for name, values in columns.items():
        ends = (starts * values.itemsize).astype(np.int32)
        found[name] = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])
    return pa.table(found)


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _first_of_run(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _by_document(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The rows in order of their ``doc_id``, those ids, and which are known."""
    table = table.sort_by("doc_id").combine_chunks()
    ids = table.column("doc_id")
    return table, ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy()


def _block_hashes(block: int, bins: int):
    """From a part's documents, for each bin: the distinct hashes of all windows of
    ``block`` words, as 30 bits, whether one of them is an indexed block, and whether
    the part has several."""

    def hashes(key: tuple, table: pa.Table) -> pa.Table:
        words = Words(table.column("text").combine_chunks())
        whole = words.whole(block)
        place = np.arange(len(whole)) - words.of[:-1][words.owners()[: len(whole)]]
        found = words.windows(block)[whole]
        indexed = (place[whole] % block == 0).astype(np.uint64)
        entries = np.sort(_binned(found, bins) << np.uint64(32) | found << np.uint64(34) >> np.uint64(32) | indexed)
        first = _first_of_run(entries >> np.uint64(2))
        last = np.append(first[1:], len(entries))[: len(first)] - 1
        of = entries[last] | ((last > first).astype(np.uint64) << np.uint64(1))
        return _messages(key[0].as_py(), of >> np.uint64(32), hashes=of.astype(np.uint32))

    return hashes


def _anchors(table: pa.Table) -> pa.Table:
    """From all hashes of a bin: those that hit an indexed block elsewhere, for each part
    that has them. Two windows may share 30 bits by chance; that only costs time."""
    entries = _joined(table.column("hashes"), np.uint32)
    part = np.repeat(table.column("part").to_numpy(), [len(x) // 4 for x in table.column("hashes").to_pylist()])
    order = np.argsort(entries >> 2, kind="stable")
    entries, part = entries[order], part[order]
    first = _first_of_run(entries >> 2)
    flags = np.bitwise_or.reduceat(entries & 3, first) if len(first) else entries
    count = np.diff(first, append=len(entries))
    hit = np.repeat(((flags & 1) > 0) & ((count > 1) | (flags > 1)), count)
    return _answers(table, part[hit], (entries[hit] >> 2).astype(np.uint32))


def _answers(table: pa.Table, part: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row for each part, with its values as bytes."""
    order = np.argsort(part, kind="stable")
    found = _messages(0, part[order], values=values[order])
    bin_id = table.column("bin")[0].as_py()
    return pa.table({"part": found.column("bin"), "bin": pa.array(np.full(len(found), bin_id)), "found": found.column("values")})


def _passages(words_each: int, block: int, bins: int):
    """From a part's documents and the anchors in them, for each bin: the distinct
    passages around the anchors, each with the part's first document that has it."""

    def passages(key: tuple, table: pa.Table, anchors: pa.Table) -> pa.Table:
        table, ids, known = _by_document(table)
        words = Words(table.column("text").combine_chunks())
        size = [len(x) // 4 for x in anchors.column("found").to_pylist()]
        wanted = np.sort(np.repeat(anchors.column("bin").to_numpy().astype(np.uint64), size) << np.uint64(30) | _joined(anchors.column("found"), np.uint32))
        blocks = words.windows(block)
        code = _binned(blocks, bins) << np.uint64(30) | blocks << np.uint64(34) >> np.uint64(34)
        hit = _among(code, wanted) & words.whole(block)
        hits = np.concatenate([[0], np.cumsum(hit)])
        found = words.windows(words_each)
        # A passage has one block-long window for each place that a block may take in it.
        around = hits[words_each - block + 1 :][: len(found)] > hits[: len(found)]
        rows = np.flatnonzero(around & words.whole(words_each) & known[words.owners()[: len(found)]])
        order = np.argsort(found[rows], kind="stable")
        rows = rows[order]
        rows = rows[_first_of_run(found[rows])]
        return _messages(key[0].as_py(), _binned(found[rows], bins), passages=found[rows], ids=ids[words.owners()[rows]])

    return passages


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``wanted``."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _repeated(table: pa.Table) -> pa.Table:
    """From all passages of a bin: those that an earlier document of another part has,
    for each part that has them."""
    passages, ids = _joined(table.column("passages"), np.uint64), _joined(table.column("ids"), np.int64)
    part = np.repeat(table.column("part").to_numpy(), [len(x) // 8 for x in table.column("ids").to_pylist()])
    order = np.lexsort((ids, passages))
    passages, ids, part = passages[order], ids[order], part[order]
    first = _first_of_run(passages)
    later = ids > np.repeat(ids[first], np.diff(first, append=len(ids)))
    return _answers(table, part[later], passages[later])


def _cut(words_each: int):
    """A part's documents without the words of repeated passages."""

    def cut(table: pa.Table, repeated: pa.Table) -> pa.Table:
        table, ids, known = _by_document(table)
        words = Words(table.column("text").combine_chunks())
        found = words.windows(words_each)
        owner = words.owners()
        gone = _among(found, np.sort(_joined(repeated.column("found"), np.uint64)))
        usable = np.flatnonzero(words.whole(words_each) & known[owner[: len(found)]])
        rows = usable[np.argsort(found[usable], kind="stable")]
        first = _first_of_run(found[rows])
        gone[rows] |= ids[owner[rows]] > np.repeat(ids[owner[rows[first]]], np.diff(first, append=len(rows)))
        starts = usable[gone[usable]]
        edges = np.zeros(len(owner) + 1, np.int64)
        edges[starts] += 1
        np.subtract.at(edges, starts + words_each, 1)
        covered = np.cumsum(edges[:-1]) > 0
        removed = np.concatenate([[0], np.cumsum(covered)])
        columns = [table.column("doc_id"), pa.array(np.diff(words.of)), pa.array(np.diff(removed[words.of])), words.without(covered).cast(pa.string())]
        return pa.table(dict(zip(("doc_id", "n_words", "n_removed", "text"), columns)))

    return cut


def _part_of(parts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts))


def remove_repeated_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """One row for each of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the words that stay, joined by single blanks.

    A word goes if it lies in ``words`` consecutive words that also occur, in this
    order, in a document with a smaller ``doc_id``. Occurrences are looked for in the
    given texts, not in what is left of them. Words end at blanks and the control
    characters from tab to carriage return, and are compared unchanged. A null text
    counts as empty. Rows without a ``doc_id`` stay whole and are nobody's earlier
    document; rows that share one don't affect each other. Other columns are left out.
    """
    block = (words + 1) // 2
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // WORD_BYTES
    size = max(LEAST_WORDS, math.isqrt(MESSAGE * total))
    parts = bins = -(-total // size) or 1
    placed = texts.withColumn("part", _part_of(parts))
    answer = "part long, bin long, found binary"

    hashes = placed.groupBy("part").applyInArrow(_block_hashes(block, bins), "bin long, part long, hashes binary")
    anchors = hashes.groupBy("bin").applyInArrow(_anchors, answer)
    passages = placed.groupBy("part").cogroup(anchors.groupBy("part")).applyInArrow(_passages(words, block, bins), "bin long, part long, passages binary, ids binary")
    repeated = passages.groupBy("bin").applyInArrow(_repeated, answer)
    return placed.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(_cut(words), "doc_id long, n_words long, n_removed long, text string")
