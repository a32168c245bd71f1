"""Packing tokenised documents into training sequences of a fixed length.

Which lengths share a sequence is planned over the histogram of piece lengths
alone, which has at most ``SEQUENCE`` entries however large the corpus is. The
plan looks up single lengths, pairs and triples that exactly fill what is left of
a sequence and consumes them under their counts; what never fits exactly is put
where it leaves the smallest gap. Every piece then finds its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventkit.llm.texts import blocks

SEQUENCE = 2048
END_OF_TEXT = 0
# Pieces of one length are numbered in so many groups at a time.
RANK_GROUPS = 1024

_ID = np.dtype("<u4")
# Marks that stay by themselves after a letter. An apostrophe may begin an ending, and
# special tokens such as <|endoftext|> close with the other one left out.
_MARKS = "".join(c for c in string.punctuation if c not in "'>")
# Byte-level models write each byte as a character: printing ones of Latin-1 as
# themselves, the others as the characters from 256 on, in order.
_PRINTING = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTES = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _PRINTING)}


@lru_cache(maxsize=2)
def _loaded(path: str):
    """One tokenizer for each worker process and file."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordTokenizer(dict):
    """Token ids of whole texts, for a byte-level tokenizer that ignores case and never
    joins text across a space, or a letter and a mark after it. Holds the ids of words
    met lately: those of the last ``KEPT`` new words at least, twice as many at most."""

    KEPT = 400_000

    def __init__(self, path: str):
        self._tokenizer = _loaded(path)
        self._model = self._tokenizer.model
        self._earlier: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        found = self._earlier.get(word)
        if found is None:
            stem = word.rstrip(_MARKS)
            # Beyond Latin-1, lower case may depend on how the tokenizer normalises.
            lower = word.lower() if max(word, default="") < "\u0100" else word
            if lower != word:
                found = self[lower]
            elif len(stem) < len(word) and stem[-1:].isalpha() and stem[-1:] < "\u0100":
                found = self[stem] + self[word[len(stem) :]]
            elif word.isalpha() and max(word) < "\u0100":
                # Such a word is one piece that nothing before the model changes.
                piece = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)
                found = array("I", [token.id for token in self._model.tokenize(piece)]).tobytes()
            else:
                found = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= self.KEPT:
            self._earlier = dict(self)
            self.clear()
        self[word] = found
        return found


def pieces(docs: DataFrame, tokenizer_path: str, text: str = "text", length: int = SEQUENCE) -> DataFrame:
    """One row per piece of each document, with the other columns of ``docs``:
    ``piece`` from 0, ``start`` (ids before it), ``length`` and ``ids_crc32``.
    A document is its text's ids and a final id 0; a null text counts as empty.
    Only documents longer than ``length`` are cut."""

    def cut(column: pa.Array, words: WordTokenizer) -> pa.Array:
        per_row, found = [0], []
        end, step = np.array([END_OF_TEXT], _ID).tobytes(), length * _ID.itemsize
        for block in blocks(column):
            for value in block.to_pylist():
                ids = words.ids(value or "") + end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    found.append((k, k * length, len(part) // _ID.itemsize, zlib.crc32(part)))
                per_row.append(len(found))
        columns = np.array(found, np.int64).reshape(-1, 4).T
        names = ["piece", "start", "length", "ids_crc32"]
        values = pa.StructArray.from_arrays([pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])], names)
        return pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), values)

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut_all(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordTokenizer(tokenizer_path)  # its memory is free again after the task
        for column in columns:
            yield cut(column, words)

    others = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids_crc32")]
    return docs.select(*others, F.inline(cut_all(F.col(text))))


def plan(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """How to fill sequences of ``len(counts) - 1`` ids, given how many pieces
    there are of each length: (how many sequences, the lengths each one holds).

    Lengths are taken from the longest down. What a piece leaves is filled
    exactly by one, two or three pieces if there are such. Pieces that nothing
    completes are packed at the end, each time with the longest that still fits.
    """
    left, size = counts.astype(np.int64).copy(), len(counts) - 1
    found: list[tuple[int, tuple[int, ...]]] = []

    def use(lengths: tuple[int, ...]) -> None:
        """As many sequences of these lengths as the counts allow."""
        of, times = np.unique(lengths, return_counts=True)
        n = int((left[of] // times).min())
        left[of] -= n * times
        found.append((n, lengths))

    for longest in range(size, 0, -1):
        while left[longest]:
            left[longest] -= 1  # so that a complement of the same length is another piece
            rest = _exact(left, size - longest, longest)
            left[longest] += 1
            if rest is None:
                break
            use((longest, *rest))
    while left.any():
        lengths, gap = [], size
        while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
            lengths.append(int(fits[-1]))
            left[fits[-1]] -= 1
            gap -= lengths[-1]
        np.add.at(left, lengths, 1)
        use(tuple(lengths))
    return found


def _exact(left: np.ndarray, gap: int, most: int) -> tuple[int, ...] | None:
    """One, two or three available lengths of at most ``most`` that add up to
    ``gap``, the longest first; None if there are none."""
    if gap == 0:
        return ()
    if gap <= most and left[gap]:
        return (gap,)
    pair = _pair(left, gap, most)
    if pair:
        return pair
    for first in np.flatnonzero(left[: min(most, gap - 2) + 1])[::-1]:
        if 3 * first < gap:
            return None
        left[first] -= 1
        pair = _pair(left, gap - int(first), int(first))
        left[first] += 1
        if pair:
            return (int(first), *pair)
    return None


def _pair(left: np.ndarray, total: int, most: int) -> tuple[int, int] | None:
    """Two available lengths that add up to ``total``, the first the longer."""
    longer = np.arange(min(most, total - 1), (total - 1) // 2, -1)
    fits = (left[longer] > 0) & (left[total - longer] > np.where(longer * 2 == total, 1, 0))
    at = int(fits.argmax()) if fits.size else 0
    return (int(longer[at]), int(total - longer[at])) if fits.size and fits[at] else None


def pack(found: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``found`` (from :func:`pieces`, written or checkpointed, as it is read three
    times) with ``sequence_id`` and ``offset``. Repeated rows each get a place.

    Every piece is numbered among those of its length in ``RANK_GROUPS`` groups,
    so a length that most pieces have is spread over as many tasks.
    """
    group = F.pmod(F.xxhash64("ids_crc32", *[c for c in found.columns if c in ("doc_id", "piece")]), F.lit(RANK_GROUPS))
    grouped = found.withColumn("_group", group)
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    # At most length x RANK_GROUPS rows; the histogram has at most `length`.
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    histogram = sizes.groupBy("length").agg(F.sum("_n").alias("n")).toArrow()
    counts = np.zeros(length + 1, np.int64)
    counts[histogram.column("length").to_numpy()] = histogram.column("n").to_numpy()

    # A slot: from which rank on the pieces of a length go to which sequence and offset.
    taken, first_sequence, slots = np.zeros(length + 1, np.int64), 0, []
    for n, lengths in plan(counts):
        offset = 0
        for one in lengths:
            slots.append((one, int(taken[one]), first_sequence, offset))
            taken[one] += n
            offset += one
        first_sequence += n
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 4).T
    shared = found.sparkSession.sparkContext.broadcast((table[0] << 48 | table[1], *table[1:]))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        keys, starts, sequences, offsets = shared.value
        rank = ranks.to_numpy()
        slot = np.searchsorted(keys, lengths.to_numpy() << 48 | rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[slot] + rank - starts[slot]), pa.array(offsets[slot])], ["sequence_id", "offset"])

    within = Window.partitionBy("length", "_group").orderBy("ids_crc32")
    ranked = grouped.withColumn("_rank", F.row_number().over(within)).join(offsets, ["length", "_group"])
    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_rank") - 1))
    return placed.select(*found.columns, "_place.sequence_id", "_place.offset")
