import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventkit.llm import near
from eventkit.llm.texts import shingle_sets, utf8


def brute_force(rows, words, percent):
    """(set size, smallest linked id) of each row with an id, from all pairs."""
    sets, parent = defaultdict(list), {}
    for doc_id, text in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(tokens[k : k + words]) for k in range(len(tokens) - words + 1)} or ({tuple(tokens)} if tokens else set())
        sets[doc_id].append(grams)
        parent[doc_id] = doc_id

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    flat = [(doc_id, grams) for doc_id, found in sets.items() for grams in found]
    for k, (a, one) in enumerate(flat):
        for b, other in flat[:k]:
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {(doc_id, len(grams), root(doc_id)) for doc_id, grams in flat}


def edited(rng, words, share):
    return " ".join(f"new{rng.random()}" if rng.random() < share else word for word in words)


def texts(rng):
    """Groups of copies with more and more edits, chains of edits, and odd texts."""
    found = [None, "", " \n\t", "one", "ONE", "one two", "Öne two", "a " * 300, "a " * 301]
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 300))]
        found += [edited(rng, words, rng.choice([0, 0.01, 0.03, 0.05, 0.1])) for _ in range(rng.randrange(1, 12))]
        for _ in range(6):
            words = edited(rng, words, 0.03).split()
            found.append(" ".join(words))
    return found


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, near.BLOCK_BYTES), (5, 80, 4000)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near, "BLOCK_BYTES", block)
    rng = random.Random(words)
    rows = list(enumerate(texts(rng)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(k * 3, text, "clash") for k, text in rows], "doc_id long, text string, node string")
    found = near.near_duplicates(docs, words, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == brute_force([(k * 3, text) for k, text in rows], words, percent)
    assert len(found) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_linked_texts_in_buckets_of_unlike_ones(spark):
    """Each bucket that the two linked texts share holds a text of the same passages
    that is unlike both, and comes first by id and by hash."""
    rng = np.random.default_rng(3)
    words = np.array([f"p{k}" for k in range(220)])
    shingles = np.array([shingle_sets(*utf8(pa.array([word])), 1)[0][0] for word in words])
    coordinates = near.signatures(shingles, np.arange(221))
    one, other = np.arange(210), np.arange(10, 220)
    least = [coordinates[of].argmin(axis=0) + of[0] for of in (one, other)]
    bands = [slice(at, at + near.ROWS) for at in range(0, near.BANDS * near.ROWS, near.ROWS)]
    shared = [least[0][band] for band in bands if (least[0] == least[1])[band].all()]
    assert shared
    unlike = [np.union1d(rng.choice(np.arange(10, 210), 50, replace=False), band) for band in shared]
    last = [r.id for r in spark.range(1000, 2000).orderBy(F.xxhash64("id").desc()).limit(2).collect()]
    rows = [*enumerate(unlike), *zip(last, (one, other))]
    docs = spark.createDataFrame([(k, " ".join(words[of])) for k, of in rows], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near.near_duplicates(docs, words=1, percent=80).collect()}
    assert found == {k: k for k in range(len(unlike))} | dict.fromkeys(last, min(last))


def test_signatures_in_blocks_connect_the_same_nodes(spark, monkeypatch):
    monkeypatch.setattr(near, "BUCKET_NODES", 3)
    words = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(words[:k] + ["new"] + words[k:])) for k in range(40)]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(5, text), (3, text), (3, text), (9, text + " end"), (None, text), (None, None), (4, None), (4, "other"), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, near.without_near_duplicates(docs).collect()), key=str)
    assert kept == sorted([(3, text), (None, text), (None, None), (4, None), (4, "other"), (7, "")], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near.near_duplicates(docs).collect() == [] and near.without_near_duplicates(docs).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    both = rng.integers(0, 2**63, 800).astype(np.uint64)
    one, other = (np.sort(np.concatenate([both, rng.integers(0, 2**63, 100).astype(np.uint64)])) for _ in range(2))
    a, b = near.signatures(np.concatenate([one, other]), np.array([0, 900, 1800]))
    assert abs((a == b).mean() - 0.8) < 0.12


def test_a_tie_of_large_sets_is_a_link():
    # 680,017 of 800,020 shingles are exactly 85 %.
    both, one = np.arange(680_017), np.arange(1_000_000, 1_120_003)
    assert list(near.links_within([both, np.concatenate([both, one])], np.zeros(2), 85)) == [0, 0]
    assert list(near.links_within([both[1:], np.concatenate([both, one])], np.zeros(2), 85)) == [0, 1]
