import random
import re

import pyarrow as pa
import pytest

from eventkit.llm import texts
from eventkit.llm.components import connected_components


def test_shingle_sets_equal_their_definition():
    rng = random.Random(1)
    alphabet = ["a", "B", "b", "é", "\n", " ", "  ", "\x0b", "\x1c", "zz" * 40]
    values = [None, "", " \t", "a b"] + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(300)]
    hashes = {}
    for block in texts.blocks(pa.array(values), limit=200):
        shingles, ends = texts.shingle_sets(*texts.utf8(block), 3)
        for k, value in enumerate(block.to_pylist()):
            words = re.findall(r"[^\x20\x09-\x0D]+", (value or "").replace("B", "b"))
            expected = frozenset(tuple(words[i : i + 3]) for i in range(len(words) - 2)) or frozenset([tuple(words)] if words else [])
            found = tuple(shingles[ends[k] : ends[k + 1]].tolist())
            assert len(found) == len(expected)
            assert hashes.setdefault(expected, found) == found
    assert len(set(hashes.values())) == len(hashes)


@pytest.mark.parametrize("seed", range(2))
def test_connected_components(spark, seed):
    rng = random.Random(seed)
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 600)] + [(7, 7)]
    links += [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    parent = {node: node for link in links for node in link}
    for _ in range(len(parent)):
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == parent and len(found) == len(parent)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
