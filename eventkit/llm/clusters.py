"""Centroid clustering of vectors of 64 whole numbers, with exact distances.

Each bit plane of a vector is packed into one 64-bit number: bit d of plane i is bit i
of component d. Where a plane of the vector and one of a centroid both have a bit, the
product of the two weights counts once; so an inner product is a weighted sum of the
bits set in the planes' intersections, and needs no multiplication of components.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.session import checkpoint_dir

COMPONENTS = 64
# Squared distances between vectors within this bound fit into 64 bits.
LARGEST = 1 << 27


def planes(values: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` bit planes of each row of 64 whole numbers. The last one is the
    sign: it weighs less than nothing (two's complement)."""
    found = np.empty((len(values), count), np.uint64)
    for k in range(count):
        bits = (values >> k & 1).astype(np.uint8)
        found[:, k] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return found


def weights(count: int) -> np.ndarray:
    found = np.int64(1) << np.arange(count, dtype=np.int64)
    found[-1] *= -1
    return found


def products(packed: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The inner product of each packed vector with one other."""
    weight = weights(packed.shape[1])
    found = np.zeros(len(packed), np.int64)
    for plane, heavy in zip(other, weight):
        found += heavy * (np.bitwise_count(packed & plane) @ weight)
    return found


def distances(packed: np.ndarray, norms: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, a row for each vector and a column for each centroid."""
    own = [products(centroids[k : k + 1], centroid)[0] for k, centroid in enumerate(centroids)]
    return np.stack([norms - 2 * products(packed, centroid) + norm for centroid, norm in zip(centroids, own)], axis=1)


def plane_sums(packed: np.ndarray) -> np.ndarray:
    """The sum of the packed vectors, component by component."""
    count = packed.shape[1]
    bits = np.unpackbits(packed.view(np.uint8).reshape(len(packed), count, 8), axis=2, bitorder="little")
    return weights(count) @ bits.sum(axis=0, dtype=np.int64)


def _columns(batch: pa.RecordBatch, count: int) -> tuple[np.ndarray, np.ndarray]:
    return batch.column("planes").flatten().to_numpy().view(np.uint64).reshape(-1, count), batch.column("norm").to_numpy()


def pack(vectors: DataFrame, others: Sequence[Sequence[int]]) -> tuple[DataFrame, int]:
    """``vec_id``, ``planes`` and ``norm`` (the squared length) of each row, and the
    number of planes that hold every component of theirs and of the ``others``."""
    ends = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    all_ends = [x for x in ends if x is not None] + [x for other in others for x in other]
    count = max((~x if x < 0 else x).bit_length() for x in all_ends) + 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(-1, COMPONENTS)
            found = planes(values, count)
            weight = weights(count)
            norms = sum((weight[k] * (np.bitwise_count(found & found[:, k : k + 1]) @ weight) for k in range(count)), np.zeros(len(found), np.int64))
            ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * count)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.ListArray.from_arrays(ends, pa.array(found.ravel().view(np.int64))), pa.array(norms)], ["vec_id", "planes", "norm"])

    return vectors.select("vec_id", "vector").mapInArrow(packed, "vec_id long, planes array<long>, norm long"), count


def _sums(packed: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """For each centroid that is nearest to any vector: their number and sum. Tasks add
    up their own vectors first, so each sends a few rows."""
    count = centroids.shape[1]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), COMPONENTS), np.int64)
        for batch in batches:
            vectors, norms = _columns(batch, count)
            cluster = distances(vectors, norms, centroids).argmin(axis=1)
            for k in np.unique(cluster):
                own = vectors[cluster == k]
                sizes[k] += len(own)
                sums[k] += plane_sums(own)
        for k in np.flatnonzero(sizes):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(COMPONENTS + 1, k)), pa.array(np.arange(COMPONENTS + 1)), pa.array(np.append(sums[k], sizes[k]))], ["cluster", "component", "value"])

    parts = packed.mapInArrow(nearest, "cluster long, component long, value long")
    found: dict[int, list[int]] = {}
    for cluster, component, value in parts.groupBy("cluster", "component").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():
        found.setdefault(cluster, [0] * (COMPONENTS + 1))[component] = int(value)
    return {k: (sums[-1], sums[:-1]) for k, sums in found.items()}


def cluster(vectors: DataFrame, centroids: Sequence[Sequence[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """Moves the given centroids to the middle of the vectors nearest to them, so many
    times. Returns ``vec_id``, ``cluster`` and ``distance`` (squared) for each vector, and
    the centroids.

    ``vectors`` has ``vec_id`` and ``vector``, 64 whole numbers of less than 2^27 in size.
    Vectors go to the centroid with the smaller number if two are as near. A middle is
    rounded down; a centroid without vectors stays. Without centroids no vector has a
    cluster, and the result is empty.
    """
    checkpoint_dir(vectors.sparkSession)
    centroids = [list(c) for c in centroids]
    if not centroids:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), []
    packed, count = pack(vectors, centroids)
    packed = packed.checkpoint()
    for _ in range(rounds):
        for k, (size, sums) in _sums(packed, planes(np.array(centroids, np.int64), count)).items():
            centroids[k] = [total // size for total in sums]
    last = planes(np.array(centroids, np.int64), count)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(*_columns(batch, count), last)
            nearest = found.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(found[np.arange(len(found)), nearest])], ["vec_id", "cluster", "distance"])

    return packed.mapInArrow(assigned, "vec_id long, cluster int, distance long"), centroids
