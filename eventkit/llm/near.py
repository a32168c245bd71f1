"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

Two permutations of the 32-bit integers make all signature coordinates: the first
scatters the shingles, the second is applied after a circular shift that differs
for each coordinate. Documents that agree on a band of coordinates are candidates;
only those whose whole sets are similar enough are linked.

Equal sets count as one node. In each bucket, every node meets all others; the nodes
that such meetings hold together are a cluster, if their signatures agree well enough.
Inside a cluster all sets are compared exactly. Both go block by block, and only as
many links leave a block as it takes to connect its nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.llm.components import connected_components
from eventkit.llm.texts import blocks, mix, shingle_sets, utf8
from eventkit.session import checkpoint_dir, shuffle_partitions

# A pair at 0.8 shares a band with probability 1 - (1 - 0.8^5)^24 = 0.9999, one at
# 0.85 with 0.999999.
BANDS, ROWS = 24, 5
# Nodes whose signatures agree on a smaller share than this don't form a cluster.
LEAST_AGREEMENT = 0.5
# Nodes of a bucket in a block, about.
BUCKET_NODES = 500
# What the sets of a block take, about; a task holds two blocks.
BLOCK_BYTES = 1 << 19
# What a node counts for besides its set: a block has some thousand nodes at most.
NODE_BYTES = 1000
# Shingles that are compared at a time.
_COLUMNS = 4096


def signatures(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of ``BANDS * ROWS`` coordinates for each set; sets aren't empty."""
    first = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(ends) - 1, BANDS * ROWS), np.uint32)
    x, t = np.empty_like(first), np.empty_like(first)
    for k in range(BANDS * ROWS):
        np.add(first, np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF), out=x)  # the circular shift
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(x, np.uint32(shift), out=t)
            np.bitwise_xor(x, t, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        found[:, k] = np.minimum.reduceat(x, ends[:-1])
    return found


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, a digest of the set (``same``), one
    byte of each signature coordinate (``signature``) and a hash of each band
    (``bands``)."""

    @F.arrow_udf("struct<n_shingles: long, same: binary, signature: binary, bands: array<long>>")
    def profile(column: pa.Array) -> pa.Array:
        sizes, same, signature, bands = [], [], [], []
        for block in blocks(column):
            shingles, ends = shingle_sets(*utf8(block), words)
            full = np.flatnonzero(np.diff(ends))
            found = signatures(shingles, np.append(ends[full], ends[-1])) if len(full) else np.zeros((0, BANDS * ROWS), np.uint32)
            keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(full), axis=0)
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + found[:, row::ROWS] + np.uint64(1))
            of = dict(zip(full.tolist(), range(len(full))))
            for k in range(len(block)):
                sizes.append(int(ends[k + 1] - ends[k]))
                same.append(hashlib.blake2b(shingles[ends[k] : ends[k + 1]].tobytes(), digest_size=16).digest())
                signature.append(found[of[k]].astype(np.uint8).tobytes() if k in of else None)
                bands.append(keys[of[k]].astype(np.int64) if k in of else [])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(signature, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["n_shingles", "same", "signature", "bands"],
        )

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), profile("text").alias("_p")).select("doc_id", "text_hash", "_p.*")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``node`` (the ``doc_id``) and its ``shingles``."""

    @F.arrow_udf("array<long>")
    def shingles_of(column: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int64()))]
        for block in blocks(column):
            shingles, ends = shingle_sets(*utf8(block), words)
            parts.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(shingles.view(np.int64))))
        return pa.concat_arrays(parts)

    return docs.select(F.col("doc_id").alias("node"), shingles_of("text").alias("shingles"))


def alike(signatures: np.ndarray) -> np.ndarray:
    """For each signature (one byte for each coordinate), the first one that it is
    connected with by signatures that agree well enough."""
    first = np.arange(len(signatures))
    left, rest = first, np.ascontiguousarray(signatures.T)
    least = LEAST_AGREEMENT * signatures.shape[1]
    while len(left) > 1:
        start, reached = left[0], [signatures[left[0]]]
        left, rest = left[1:], rest[:, 1:]
        while reached and len(left):
            near = (rest == reached.pop()[:, None]).sum(axis=0, dtype=np.uint8) >= least
            if near.any():
                first[left[near]] = start
                reached += list(signatures[left[near]])
                left, rest = left[~near], rest[:, ~near]
    return first


def _held_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (``a``, ``b``) from rows of signatures sorted by group, side and node. As
    the smallest node is the one linked with, most buckets of a cluster agree on it."""

    def links(ends: np.ndarray) -> pa.RecordBatch:
        found = [np.zeros(0, np.int64)]
        for start, end in zip(ends, ends[1:]):
            first = alike(signatures[start:end])
            other = int(np.searchsorted(sides[start:end], 1))
            if other < end - start:
                # Each side's own meeting has linked its nodes: one of them is enough.
                within = np.concatenate([alike(signatures[start : start + other]), other + alike(signatures[start + other : end])])
                first = np.where(within == np.arange(end - start), first, np.arange(end - start))
            found.append(start + first)
        first = np.concatenate(found)
        own = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[first[own]]), pa.array(nodes[own])], ["a", "b"])

    groups, sides, nodes, signatures = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros((0, BANDS * ROWS), np.uint8)
    for batch in batches:
        groups, sides, nodes = (np.concatenate([old, batch.column(name).to_numpy()]) for old, name in ((groups, "group"), (sides, "side"), (nodes, "node")))
        signatures = np.concatenate([signatures, np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)])
        ends = np.append(0, np.flatnonzero(np.diff(groups)) + 1)
        yield links(ends)
        # The last group may go on in the next batch.
        groups, sides, nodes, signatures = (column[ends[-1] :] for column in (groups, sides, nodes, signatures))
    yield links(np.array([0, len(nodes)]))


def _meetings(key: str) -> Column:
    """Where a ``node`` meets the others of its ``key``, whose nodes are dealt to ``of``
    blocks: each block meets itself and every other block once."""
    own = F.pmod(F.xxhash64("node"), F.col("of")).cast("int")
    return F.transform(
        F.sequence(F.lit(0), F.col("of") - 1),
        lambda k: F.struct(F.xxhash64(key, F.least(own, k), F.greatest(own, k)).alias("group"), (k < own).cast("int").alias("side")),
    )


def links_within(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """For each of the sets, the first one that links connect it with. If the sets
    come from two sides, only links across them count."""
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle that only one set has is in no intersection.
    row, column = np.repeat(np.arange(len(sets)), sizes)[times[column] > 1], (np.cumsum(times > 1) - 1)[column[times[column] > 1]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[row[part], column[part] - start] = 1
        shared += has @ has.T
    shared = shared.astype(np.int64)  # whole numbers, exact up to 2^24
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    if sides.any():
        linked &= sides[:, None] != sides
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        least = np.where(linked, first, len(sets)).min(axis=1)
        least = least[least]
        if (least == first).all():
            return first
        first = least


def _compared(percent: int):
    """Links (``a``, ``b``) from rows of sets sorted by group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, sides, sets = None, [], [], []

        def links() -> pa.RecordBatch:
            first = links_within(sets, np.array(sides), percent)
            own = np.flatnonzero(first != np.arange(len(first)))
            of = np.array(nodes)
            return pa.RecordBatch.from_arrays([pa.array(of[first[own]]), pa.array(of[own])], ["a", "b"])

        for batch in batches:
            shingles = batch.column("shingles")
            ends, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
            for k, (of, node, side) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("group", "node", "side")))):
                if of != group and nodes:
                    yield links()
                    nodes, sides, sets = [], [], []
                group = of
                nodes.append(node)
                sides.append(side)
                sets.append(values[ends[k] : ends[k + 1]].copy())
        if nodes:
            yield links()

    return compare


def _links(clusters: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough links (``a``, ``b``) to connect what is linked within each cluster."""
    placed = clusters.join(nodes.select("node", "n_shingles"), "node").checkpoint()
    blocks_of = placed.groupBy("component").agg(F.ceil(F.sum(8 * F.col("n_shingles") + NODE_BYTES) / BLOCK_BYTES).cast("int").alias("of")).checkpoint()
    sets = _sets(docs.join(placed.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), words)
    return (
        placed.join(blocks_of, "component")
        .select("node", F.inline(_meetings("component")))
        .join(sets, "node")
        .repartition(shuffle_partitions(docs.sparkSession), "group")
        .sortWithinPartitions("group")
        .mapInArrow(_compared(percent), "a long, b long")
    )


def _fewer(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes: what a node is linked with is linked with the
    smallest of these instead, so nodes of one cluster share most links. A node has a
    few links for each block that it meets."""
    to = links.groupBy("b").agg(F.collect_set("a").alias("to")).select("b", "to", F.array_min("to").alias("a"))
    return to.select("a", F.explode(F.concat(F.array("b"), "to")).alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.

    A document's set holds its distinct shingles of ``words`` words (A-Z in lower
    case); a shorter text is one shingle; an empty or null text has an empty set and
    is linked with nothing. Documents are linked if their sets' intersection is at
    least ``percent`` hundredths of their union. ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` says that it is the document's
    own. A row without a ``doc_id`` is linked with nothing and kept. Repeated rows
    agree; texts that share a ``doc_id`` count as one document's.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    found = profiles(docs, words).checkpoint()
    nodes = (
        found.where("n_shingles > 0 and doc_id is not null")
        .groupBy("same")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    # Only buckets of several nodes matter from here on.
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1").select("bucket", F.ceil(F.col("_n") / BUCKET_NODES).cast("int").alias("of")).checkpoint()
    similar = (
        banded.join(crowded, "bucket")
        .select("node", F.inline(_meetings("bucket")))
        .join(nodes.select("node", "signature"), "node")
        .select("group", "side", "node", "signature")
        .repartition(shuffle_partitions(docs.sparkSession), "group")
        .sortWithinPartitions("group", "side", "node")
        .mapInArrow(_held_together, "a long, b long")
    )
    clusters = connected_components(_fewer(similar))
    components = connected_components(_fewer(_links(clusters, nodes, docs, words, percent)))
    classes = nodes.join(components, "node", "left").select("same", F.coalesce("component", "node").alias("component_id")).checkpoint()
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        found.select("doc_id", "text_hash", "n_shingles", "same")
        .join(classes, "same", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"), "text_hash")
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_duplicates`, and one of
    each set of rows that repeat an id and its text. Other columns are left alone."""
    found = near_duplicates(docs, words, percent).where("doc_id is not null").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_of"), "kept").checkpoint()
    gone = found.where("not kept").select("_id", "_of")
    repeated = found.where("kept").groupBy("_id", "_of").count().where("count > 1").select("_id", "_of").checkpoint()
    # Columns are taken from their table: those of docs may have any name.
    same_row = lambda found: (docs["doc_id"] == found["_id"]) & (F.xxhash64(docs["text"]) == found["_of"])
    left_out = gone.union(repeated)
    kept = docs.join(left_out, same_row(left_out), "left_anti")
    if repeated.isEmpty():
        return kept  # as it should be; else the texts are read and moved once more
    return kept.unionByName(docs.join(repeated, same_row(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
