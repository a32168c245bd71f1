import random

import numpy as np
import pytest

from eventkit.llm import search


def brute_force(rows, queries, k):
    width = max(len(v) for _, v in rows)
    pad = lambda v: np.array(v + [0] * (width - len(v)))
    asked = {}
    for vec_id, vector in queries:
        asked[vec_id] = min(asked.get(vec_id, vector), vector)
    found = set()
    for query, vector in asked.items():
        scores = sorted((-int(pad(vector) @ pad(other)), vec_id) for vec_id, other in rows if vec_id != query)
        found |= {(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize(("shard", "leaf", "block", "width"), [(4096, 128, 4096, 3), (50, 4, 7, 3), (50, 8, 100, 12)])
def test_results_equal_those_of_all_pairs(spark, monkeypatch, shard, leaf, block, width):
    for name, value in (("SHARD_ROWS", shard), ("LEAF_ROWS", leaf), ("QUERY_ROWS", block)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(shard + width)
    rows = [(k * 3, [rng.randrange(-4, 5) for _ in range(width)]) for k in range(400)]
    rows += [(5000 + k, rows[0][1]) for k in range(60)] + [(9, [1]), (9, [2, 1]), (7000, [])]
    queries = rows[::11] + rows[-3:]
    vectors, asked = (spark.createDataFrame(x + [(None, [1]), (8, None)], "vec_id long, vector array<long>") for x in (rows, queries))
    found = search.top_products(vectors, asked, 5).collect()
    assert {tuple(r) for r in found} == brute_force(rows, queries, 5)


@pytest.mark.parametrize("size", [700_000, 1 << 29])
def test_scores_of_large_components(spark, monkeypatch, size):
    for name, value in (("SHARD_ROWS", 40), ("LEAF_ROWS", 8)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(size)
    rows = [(k, [rng.randrange(-size, size) for _ in range(8)]) for k in range(150)]
    rows += [(1000 + k, rows[k][1]) for k in range(20)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = search.top_products(vectors, vectors.where("vec_id % 5 = 0"), 6).collect()
    assert {tuple(r) for r in found} == brute_force(rows, [r for r in rows if r[0] % 5 == 0], 6)


def test_few_rows(spark):
    one = spark.createDataFrame([(1, [3]), (2, [4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in search.top_products(one, one.where("vec_id = 1"), 5).collect()] == [(1, 1, 2, 12)]
    assert search.top_products(one.where("false"), one, 5).collect() == []
    assert search.top_products(one, one.where("false"), 5).collect() == []


def test_whole_vectors(spark):
    rows = [([0.5, -0.01],), ([0.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    found = spark.createDataFrame(rows, "x array<float>").select(search.whole_vectors("x", 64)).collect()
    assert [r[0] for r in found] == [[32, -1], None, None, None, None, []]
