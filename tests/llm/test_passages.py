import random
import re

import pyarrow as pa
import pytest

from eventkit.llm import passages


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, words):
    first = {}
    for doc_id, text in rows:
        found = words_of(text)
        for k in range(len(found) - words + 1) if doc_id is not None else ():
            window = tuple(found[k : k + words])
            first[window] = min(first.get(window, doc_id), doc_id)
    result = []
    for doc_id, text in rows:
        found, gone = words_of(text), set()
        for k in range(len(found) - words + 1) if doc_id is not None else ():
            if first[tuple(found[k : k + words])] < doc_id:
                gone.update(range(k, k + words))
        result.append((doc_id, len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)))
    return sorted(result, key=repr)


def made_up_rows(rng, vocabulary):
    """Texts that share passages of every length with texts before and after them."""
    word = lambda: rng.choice(vocabulary)
    shared = [[word() for _ in range(rng.randrange(1, 40))] for _ in range(12)]
    rows = []
    for doc_id in range(150):
        parts = []
        for _ in range(rng.randrange(6)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage))
            parts += passage[cut:] if rng.random() < 0.5 else passage[: cut + 1]
            parts += [word() for _ in range(rng.randrange(8))]
        rows.append((doc_id * 7 % 151 - 20, "".join(w + rng.choice([" ", "\n", "\t ", "\x0b"]) for w in parts)))
    odd = [(None, rows[3][1]), (None, None), (500, None), (501, ""), (502, " \n"), rows[5], (rows[5][0], rows[6][1]), (-(2**62), rows[7][1]), (2**62, rows[7][1])]
    return rows + odd + [(600, "x" * 5000 + " " + "é" * 70), (601, " ".join(["na"] * 60)), (602, " ".join(["na"] * 40))]


@pytest.mark.parametrize(("words", "part", "vocabulary"), [(13, 1 << 19, 50), (13, 40, 3), (4, 100, 12), (1, 30, 400)])
def test_result_equals_that_of_all_windows(spark, monkeypatch, words, part, vocabulary):
    monkeypatch.setattr(passages, "LEAST_WORDS", part)
    monkeypatch.setattr(passages, "MESSAGE", 1)
    rng = random.Random(words + part)
    rows = made_up_rows(rng, [rng.choice("abcABCé") * rng.randrange(1, 4) + str(k) for k in range(vocabulary)])
    docs = spark.createDataFrame([(doc_id, text, "mine") for doc_id, text in rows], "doc_id long, text string, part string")
    found = passages.remove_repeated_passages(docs, words).collect()
    assert sorted(map(tuple, found), key=repr) == brute_force(rows, words)


def test_no_rows(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_words():
    texts = ["ab", "cd ef", None, "", "g" * 70 + "\n" + "h" * 8, "ab " * 3, " ", "A\0 A"]
    words = passages.Words(pa.array(texts))
    found = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.stops)]
    assert found == [w for t in texts for w in words_of(t)]
    assert list(words.of) == [0, 1, 3, 3, 3, 5, 8, 8, 10]
    assert len(set(words.hashes.tolist())) == len(set(found))
    assert words.without(words.starts < 0).to_pylist() == [" ".join(words_of(t)) for t in texts]
