"""Exact search for the vectors with the largest inner products.

The vectors are dealt into shards of bounded size. Each shard is a KD-tree: split at
the median of its widest dimension until few vectors are left, with a tight box
around each leaf. No vector in a box can score more than the box's best corner, so
leaves are visited from the best bound down until the bound falls below the score
to beat. That score comes from a first search of one shard for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventkit.session import checkpoint_dir

SHARD_ROWS = 4096
LEAF_ROWS = 128
# Queries that meet a shard at a time.
QUERY_ROWS = 4096

# Whole numbers up to this size are exact as floating-point numbers, which multiply faster.
_EXACT = 1 << 53
_NONE = np.iinfo(np.int64).min
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def leaves(vectors: np.ndarray, most: int = LEAF_ROWS) -> list[np.ndarray]:
    """The rows of each leaf of the vectors' KD-tree."""
    found, open_nodes = [], [np.arange(len(vectors))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= most:
            found.append(rows)
            continue
        own = vectors[rows]
        widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        half = len(rows) // 2
        order = np.argpartition(own[:, widest], half)
        open_nodes += [rows[order[:half]], rows[order[half:]]]
    return found


def best_in_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, to_beat: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of the ``k`` best rows for each query, ties to the smaller
    id, without rows that have the query's own id or score less than ``to_beat``."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    tree = leaves(vectors)
    low = np.stack([vectors[rows].min(axis=0) for rows in tree])
    high = np.stack([vectors[rows].max(axis=0) for rows in tree])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    bounds += np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)).T * 1e-12  # more than rounding takes away
    visits = np.argsort(-bounds, axis=1)
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    if largest >= _EXACT:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    best, places = np.full((len(queries), k), _NONE), np.full((len(queries), k), len(ids))
    kth = to_beat.copy()
    for turn in range(len(tree)):
        next_leaf = visits[:, turn]
        active = bounds[np.arange(len(queries)), next_leaf] >= kth
        if not active.any():
            break
        for leaf in np.unique(next_leaf[active]):
            of, rows = np.flatnonzero(active & (next_leaf == leaf)), tree[leaf]
            scores = (queries[of] @ vectors[rows].T).astype(np.int64)
            scores[(ids[rows] == query_ids[of, None]) | (scores < kth[of, None])] = _NONE
            useful = (scores != _NONE).any(axis=1)
            of, scores = of[useful], np.concatenate([best[of[useful]], scores[useful]], axis=1)
            at = np.concatenate([places[of], np.broadcast_to(rows, (len(of), len(rows)))], axis=1)
            first = np.lexsort((at, ~scores), axis=1)[:, :k]  # rows are in the order of their ids
            best[of], places[of] = np.take_along_axis(scores, first, axis=1), np.take_along_axis(at, first, axis=1)
            kth[of] = np.maximum(kth[of], best[of, -1])
    query, place = np.nonzero(best != _NONE)
    return query, order[places[query, place]], best[query, place]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    found = np.zeros((len(column), width))
    ends = column.offsets.to_numpy()
    row = np.repeat(np.arange(len(column)), np.diff(ends))
    found[row, np.arange(ends[0], ends[-1]) - ends[:-1][row]] = column.values.to_numpy()[ends[0] : ends[-1]]
    return found


def whole_vectors(column: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number. Null for a
    vector that is null or holds a null, an infinite or an undefined component."""
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of
    ``queries``; both have ``vec_id`` and ``vector``, an array of whole numbers.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer than ``k``
    rows if there are no more, ties to the smaller ``vec_id``. Rows with a null id or
    vector take no part. Rows with the query's own id are no candidates; of queries
    that share an id, the one with the smallest vector is answered. Shorter vectors
    count as ending in zeros.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null").checkpoint()
    queries = queries.where("vec_id is not null and vector is not null").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector")).checkpoint()
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards, blocks, width = -(-count // SHARD_ROWS) or 1, -(-asked // QUERY_ROWS) or 1, max(width or 0, query_width or 0)
    block = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int")

    def shard_of(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(shards)).cast("int")

    def search(base: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(base) or not len(asked):
            return _FOUND.empty_table()
        of, to = base.column("vec_id").to_numpy(), asked.column("query_id").to_numpy()
        own, others = (_matrix(table.column("vector").combine_chunks(), width) for table in (base, asked))
        query, row, score = best_in_shard(of, own, to, others, asked.column("to_beat").to_numpy(), k)
        return pa.table([to[query], of[row], score], schema=_FOUND)

    def searched(asking: DataFrame) -> DataFrame:
        """The best rows in the shard and for the block that each query names."""
        base = vectors.select("vec_id", "vector", shard_of("vec_id").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        pairs = base.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block"))
        return pairs.applyInArrow(search, "query_id long, vec_id long, score long")

    first = searched(queries.select("query_id", "vector", shard_of("query_id").alias("shard"), block.alias("block"), F.lit(_NONE).alias("to_beat"))).checkpoint()
    # With k rows found, only rows as good as the last of them can still enter.
    known = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    rest = (
        queries.join(known, "query_id", "left")
        .select("query_id", "vector", shard_of("query_id").alias("_done"), block.alias("block"), F.coalesce("least", F.lit(_NONE)).alias("to_beat"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
        .where("shard != _done")
        .drop("_done")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.union(searched(rest)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
