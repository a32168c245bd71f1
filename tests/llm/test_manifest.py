import hashlib
import random
import zlib

import pytest

from eventkit.llm import jobs


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(leaves):
    """The root of a list of digests, and each one's siblings by level."""
    level, paths, of = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[k : k + 8] for k in range(0, len(level), 8)]
        for path, k in zip(paths, of):
            run = runs[k // 8]
            path.append((run[: k % 8], run[k % 8 + 1 :]))
        level, of = [sha(*run) for run in runs], [k // 8 for k in of]
    return level[0], paths


def brute_force(rows):
    """Rows are (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in order:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[lang] = climb([leaf_of(r) for r in groups[lang]])
    root, above = climb([trees[lang][0] for lang in order])
    found = []
    for lang, upper in zip(order, above):
        subroot, paths = trees[lang]
        for row, path in zip(groups[lang], paths):
            path = path + upper
            changed = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                changed = (*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            folded = leaf_of(changed)
            for left, right in path:
                folded = sha(*left, folded, *right)
            siblings = [x for left, right in path for x in left + right]
            found.append((row[0], leaf_of(row), subroot, root, sha(*siblings), folded, folded == root))
    return sorted(found, key=repr)


@pytest.mark.parametrize("sizes", [{"en": 600, "de": 65, "é": 8, None: 9, "fr": 1}, {"en": 70}, {"en": 1}, {f"l{k}": 1 + k % 3 for k in range(20)}, {}])
def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path, sizes):
    rng = random.Random(len(sizes))
    rows = [(rng.randrange(-500, 5000), rng.choice(["web", None, ""]), lang, rng.choice([None, 7]), rng.choice(["Äb Cd", "plain", "", None, "X" * 3000])) for lang, size in sizes.items() for _ in range(size)]
    if len(rows) > 100:
        rows += rows[:3] + [(None, None, "en", None, None), (None, "web", None, 1, "A")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    docs.selectExpr("*", "1 as number", "2 as tree").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_proofs(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=repr) == (brute_force(rows) if rows else [])
