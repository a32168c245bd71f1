import hashlib
import math
import random

import numpy as np
import pytest

from eventkit.llm import clusters, jobs


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(vector, centroids):
    return min(range(len(centroids)), key=lambda k: (squared(vector, centroids[k]), k))


def brute_force(rows, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in order[:8]]
    for _ in range(rounds):
        of = [nearest(v, centroids) for _, v in kept]
        for k in set(of):
            own = [v for (_, v), c in zip(kept, of) if c == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, c := nearest(v, centroids), squared(v, centroids[c])) for i, v in kept]
    total = sum(d for *_, d in found)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, sum(e for _, o, e in found if o == c), total, digest[c]) for i, c, d in found), key=repr)


@pytest.mark.parametrize(("count", "scale"), [(300, 1.0), (5, 0.01), (60, 100_000.0), (0, 1.0)])
def test_clusters_equal_those_of_plain_arithmetic(spark, tmp_path, count, scale):
    rng = random.Random(count)
    middles = [[rng.gauss(0, 0.3) for _ in range(64)] for _ in range(5)]
    vector = lambda: [float(np.float32(max(-1, min(1, rng.gauss(m, 0.1))) * scale)) for m in rng.choice(middles)]
    rows = [(k, vector()) for k in range(count)]
    if count > 50:
        rows += rows[:9] + [(None, rows[0][1]), (3, rows[7][1])]
        rows += [(1000, None), (1001, []), (1002, rows[0][1][:63]), (1003, [None] + rows[0][1][1:]), (1004, [float("nan")] * 64), (1005, [float("inf")] + rows[0][1][1:]), (1006, [0.0] * 64)]
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.clustered_vectors(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=repr) == brute_force(rows)


def test_planes_give_exact_products():
    rng = np.random.default_rng(1)
    values = rng.integers(-(1 << 27) + 1, 1 << 27, (50, 64))
    packed = clusters.planes(values, 28)
    assert (clusters.products(packed, packed[3]) == values @ values[3]).all()
    assert (clusters.plane_sums(packed) == values.sum(axis=0)).all()
