"""Removing runs of lines that a corpus has had before.

A passage is the shortest run of lines, from a given line on or up to a given line,
that has at least ``WORDS`` words. Each passage is fingerprinted by the smallest hash
of its lines (winnowing), so any longer run that two documents share gives them a
fingerprint in common. Where a fingerprint occurs more than once, the passages around
it are compared, and all that occurred earlier are deleted. Every line of a longer run
lies in a passage that begins with it or, near the run's end, in the one that ends
with the run; so a shared run goes from its first line to its last.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.llm.texts import blocks
from eventkit.session import checkpoint_dir

# Shorter repeats are left alone: ordinary texts share headings and phrases.
WORDS = 50

_PRINTS = "array<struct<print: long, passages: array<struct<first: int, last: int, passage: long>>>>"


def _signed(value: int) -> int:
    return value - (1 << 63)


def fingerprints(text: str, words: int = WORDS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """The text's fingerprints, each with the passages it stands for: their first
    and last line and a hash of their lines. Lines are compared without the blanks
    around them, and empty ones don't count."""
    lines = [(k, line) for k, line in enumerate(map(str.strip, text.split("\n"))) if line]
    hashes = [xxhash.xxh3_64_intdigest(line) for _, line in lines]
    sizes = [len(line.split()) for _, line in lines]
    before = [0, *accumulate(sizes)]  # words before each line
    runs = set()
    for k in range(len(lines)):
        if before[-1] - before[k] >= words:
            runs.add((k, bisect_left(before, before[k] + words)))
        if before[k + 1] >= words:
            runs.add((bisect_right(before, before[k + 1] - words) - 1, k + 1))
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, end in sorted(runs):
        passage = hashes[start:end]
        content = xxhash.xxh3_64_intdigest(b"".join(h.to_bytes(8, "little") for h in passage))
        found.setdefault(_signed(min(passage)), []).append((lines[start][0], lines[end - 1][0], _signed(content)))
    return list(found.items())


def without_lines(text: str, runs: list[dict]) -> str:
    """The text without the lines of these runs (``first`` to ``last``)."""
    gone = set()
    for run in runs:
        gone.update(range(run["first"], run["last"] + 1))
    return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)


def remove_repeated_lines(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``lines_removed``.

    A line goes if it lies in any run of lines with ``words`` words or more that occurred
    earlier: in a document with a smaller ``doc_id``, or further up in the same one
    without overlap. So every line's first occurrence stays. Null and empty texts
    and all other columns stay as they are; documents that lose every line stay with
    an empty text. Repeated rows are treated alike; rows without a ``doc_id`` come
    first.
    """

    @F.arrow_udf(_PRINTS)
    def prints_of(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("print", pa.int64()), ("passages", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("passage", pa.int64())])))]))
        parts = [pa.array([], kind)]
        for block in blocks(texts):  # few rows exist as Python objects at a time
            found = [fingerprints(text or "", words) for text in block.to_pylist()]
            parts.append(pa.array([[{"print": p, "passages": [{"first": a, "last": b, "passage": h} for a, b, h in of]} for p, of in row] for row in found], kind))
        return pa.concat_arrays(parts)

    @F.arrow_udf("struct<text: string, removed: int>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept = [None if gone.as_py() is None else without_lines(text.as_py(), gone.as_py()) for text, gone in zip(texts, runs)]
        removed = [None if new is None else text.as_py().count("\n") + 1 - (new.count("\n") + 1 if new else 0) for text, new in zip(texts, kept)]
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])

    # A later filter on the new text would run a second copy of this function beside the first.
    cut = cut.asNondeterministic()
    checkpoint_dir(docs.sparkSession)
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("of"))
    occurrences = docs.select(key.alias("doc"), F.inline(prints_of("text"))).checkpoint()
    repeated = (
        occurrences.groupBy("print")
        .agg(F.count("*").alias("_n"), F.max(F.size("passages")).alias("_most"))
        .where("_n > 1 or _most > 1")
        .select("print")
        .checkpoint()
    )
    passages = occurrences.join(repeated, "print").select("doc", F.inline("passages")).checkpoint()
    place = F.struct("doc", "first", "last")
    earliest = passages.groupBy("passage").agg(F.min(place).alias("_from"), F.max(place).alias("_to")).where("_from < _to").select("passage", "_from").checkpoint()
    gone = (
        passages.join(earliest, "passage")
        .where((F.col("doc") > F.col("_from.doc")) | (F.col("first") > F.col("_from.last")))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("first", "last")).alias("_runs"))
        .checkpoint()
    )
    # Each row stays in one column, so its own columns may have any name.
    changed, text = F.col("_runs").isNotNull(), F.col("row.text")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    joined = rows.join(gone, F.col("row.doc_id").eqNullSafe(F.col("doc.id")) & (F.xxhash64(text) == F.col("doc.of")), "left")
    result = joined.select("row", changed.alias("changed"), cut(F.when(changed, text), F.col("_runs")).alias("cut"))
    others = {c: F.col("row").getField(c) for c in docs.columns if c != "lines_removed"} | {"text": F.when(F.col("changed"), F.col("cut.text")).otherwise(text)}
    return result.select(*[column.alias(c) for c, column in others.items()], F.coalesce("cut.removed", F.lit(0)).alias("lines_removed"))
