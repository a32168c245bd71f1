"""Document fingerprints that stay alike when a text is edited.

A fingerprint counts the text's byte triplets in hashed buckets and keeps, for
each bucket, only the quartile of the counts it falls in (two bits), after a byte
for the text's length. Two fingerprints are compared bucket by bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.llm.texts import blocks, utf8
from eventkit.session import shuffle_partitions

BUCKETS = 1024
# What buckets 0, 1, 2 and 3 quartiles apart add to the difference of two texts.
APART = np.array([0, 1, 2, 6])
# The difference that unrelated long texts have on average, and at most counted.
UNRELATED = 1.625 * BUCKETS
# What each step between the lengths adds, for so many steps at most.
LENGTH_STEP, LENGTH_STEPS = 16, 16
# Texts that are counted at a time.
_TEXTS = 512


def codes(column: pa.Array) -> np.ndarray:
    """One row for each text: its length on a logarithmic scale (eight steps each
    time it doubles), then the quartile 0 to 3 of every bucket. A text with fewer
    than three bytes has only zeros in its buckets."""
    found = [np.zeros((0, BUCKETS + 1), np.uint8)]
    for at in range(0, len(column), _TEXTS):
        data, ends = utf8(column.slice(at, _TEXTS))
        n = len(ends) - 1
        wide = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
        triplets = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(2654435761)
        buckets = (triplets ^ (triplets >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(22)
        owner = np.repeat(np.arange(n), np.diff(ends))
        whole = np.arange(len(data)) + 2 < ends[1:][owner]
        places = owner[whole] * BUCKETS + buckets[whole]
        counts = np.bincount(places, minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.int32)
        ordered = np.sort(counts, axis=1)
        code = np.zeros((n, BUCKETS + 1), np.uint8)
        code[:, 0] = np.minimum(255, np.round(8 * np.log2(1 + np.diff(ends))))
        for quarter in (1, 2, 3):
            code[:, 1:] += counts > ordered[:, quarter * BUCKETS // 4 - 1, None]
        found.append(code)
    return np.concatenate(found)


def encode(code: np.ndarray) -> str:
    """A row of :func:`codes` as hexadecimal text: two digits for the length, then
    one for every two buckets."""
    return (code[:1].tobytes() + (code[1:].reshape(-1, 4) @ np.array([64, 16, 4, 1])).astype(np.uint8).tobytes()).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal fingerprints, down to 0 for texts as different as unrelated
    ones; row by row over two results of :func:`codes`."""
    one, other = a[:, 1:].astype(np.int8), b[:, 1:].astype(np.int8)
    steps = np.abs(a[:, 0].astype(int) - b[:, 0])
    apart = APART[np.abs(one - other)].sum(axis=1) + LENGTH_STEP * np.minimum(steps, LENGTH_STEPS)
    # Short texts fill few buckets: their difference is held against those.
    most = np.minimum(UNRELATED, APART[np.maximum(one, other)].sum(axis=1) + LENGTH_STEP)
    return np.maximum(0.0, 1 - apart / most)


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How well fingerprints of ``docs`` (``doc_id``, ``text``) tell an edited text
    from another document.

    The edit replaces the last third of each text by the beginning of the next
    document in descending ``doc_id`` (after the last: of the first). Returns one
    row for each document: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of its fingerprint to
    the edited text's (``near_edited``) and the next document's (``near_next``).
    Null texts count as empty, null ids come last; rows that share an id follow one
    another by the hash of their text.

    The ids are cut into ranges of about equal size. Each range is sorted and read
    as a stream, followed by a copy of the document that begins the next range.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_key"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 8 * shuffle_partitions(spark)
    probabilities = [k / ranges for k in range(1, ranges)]
    cuts = np.unique(np.array(docs.approxQuantile("doc_id", probabilities, max(1e-5, 0.25 / ranges)), np.int64))

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, keys.to_numpy()).astype(np.int32))

    # One row for each range at most.
    firsts = rows.select("_key").groupBy(range_of("_key").alias("range")).agg(F.max("_key").alias("_first")).orderBy("range").collect()
    if not firsts:
        firsts = [(0, 0)]
    follows = [(first, after[0]) for (_, first), after in zip(firsts, firsts[1:] + firsts[:1])]
    edges = spark.createDataFrame(follows, "_first long, _follows int")
    places = F.array(F.struct(range_of("_key").alias("range"), F.lit(False).alias("copy")), F.struct(F.col("_follows").alias("range"), F.lit(True).alias("copy")))
    placed = (
        rows.join(F.broadcast(edges), F.col("_key") == F.col("_first"), "left")
        .select("doc_id", "_key", "text", F.explode(places).alias("_place"))
        .select("doc_id", "_key", "text", "_place.*")
        .where("range is not null")
        .repartition(shuffle_partitions(spark), "range")
        .sortWithinPartitions("range", "copy", F.desc("_key"), F.xxhash64("text"))
        .select("doc_id", "text", "range", "copy")
    )
    return placed.mapInArrow(
        _compare_with_next,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def _compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares every row that isn't a copy with the row after it."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    ids, texts, ranges, copies, code = [], [], [], [], codes(pa.array([], pa.string()))
    for batch in batches:
        at = 0
        for block in blocks(batch.column("text")):
            part = batch.slice(at, len(block))
            at += len(block)
            ids += part.column("doc_id").to_pylist()
            texts += block.to_pylist()
            ranges += part.column("range").to_pylist()
            copies += part.column("copy").to_pylist()
            code = np.concatenate([code, codes(block)])
            own = [k for k in range(len(ids) - 1) if not copies[k] and ranges[k] == ranges[k + 1]]
            edited = [texts[k][: len(texts[k]) - len(texts[k]) // 3] + texts[k + 1][: len(texts[k]) // 3] for k in own]
            changed, own = codes(pa.array(edited, pa.large_string())), np.array(own, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[k] for k in own], pa.int64()),
                    pa.array([len(texts[k]) for k in own], pa.int64()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                    pa.array([encode(code[k]) for k in own], pa.string()),
                    pa.array([encode(row) for row in changed], pa.string()),
                    pa.array(likeness(code[own], changed)),
                    pa.array(likeness(code[own], code[own + 1])),
                ],
                names,
            )
            # The last row waits for the one after it.
            ids, texts, ranges, copies, code = ids[-1:], texts[-1:], ranges[-1:], copies[-1:], code[-1:]
