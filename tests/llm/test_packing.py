import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from eventkit.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Made-up texts with odd spacing, marks, special token strings and scripts.
ODD = [
    "Hello  World\n\nit's I'LL 12345 a\tb\x0bc\x1cd e f",
    "é ́x Ångstrom Å ﬁ ẛ̣ ΑΣ ΣΑΣ. İstanbul ǅ",
    "a<|endoftext|>b <|startoftext|> <|end of text|> c",
    "日本語 のテキスト 🙂🙂 👩‍👩‍👧 ​ x",
    "don 't don' t ' s 's  !!! ... a-b_c",
    "",
    " ",
    "\n",
]


@pytest.mark.parametrize("seed", range(3))
def test_ids_are_those_of_the_whole_text(seed):
    from tokenizers import Tokenizer

    whole, words = Tokenizer.from_file(PATH), packing.WordTokenizer(PATH)
    rng = random.Random(seed)
    texts = ODD + ["".join(rng.choice("".join(ODD)) for _ in range(rng.randint(1, 200))) for _ in range(400)]
    for text in texts:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_word_cache_is_bounded():
    words = packing.WordTokenizer(PATH)
    words.KEPT = 10
    texts = [" ".join(f"w{k}" for k in range(n, n + 8)) for n in range(50)]
    fresh = [packing.WordTokenizer(PATH).ids(text) for text in texts[::10]]
    assert [words.ids(text) for text in texts][::10] == fresh
    assert len(words) <= 10 and len(words._earlier) <= 10


@pytest.mark.parametrize("seed", range(30))
def test_plan_uses_every_piece_once_and_no_sequence_overflows(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.choice([4, 16, 64]))
    counts = np.concatenate([[0], rng.integers(0, rng.integers(1, 40) + 1, size)])
    used = np.zeros(size + 1, np.int64)
    for n, lengths in packing.plan(counts):
        assert n > 0 and sum(lengths) <= size
        np.add.at(used, list(lengths), n)
    assert (used == counts).all()


def test_plan_finds_exact_fills():
    counts = np.zeros(101, np.int64)
    # 60 + 40, 50 + 30 + 20, 70 + 10 + 10 + 10 and a full sequence, ten times each.
    for length in (60, 40, 50, 30, 20, 70, 10, 10, 10, 100):
        counts[length] += 10
    assert sum(n for n, _ in packing.plan(counts)) == 40


def rows_to_pack():
    rng = random.Random(5)
    texts = [None, "", "a", "a", "a", " "] + ["one " * rng.randint(0, 40) for _ in range(120)]
    return [(k // 2, text, "clash") for k, text in enumerate(texts)]  # every id twice


def test_documents_come_back_from_their_sequences(spark):
    from tokenizers import Tokenizer

    rows = rows_to_pack()
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    cut = packing.pieces(docs, PATH, length=16).cache()
    packed = packing.pack(cut, length=16).collect()
    whole = Tokenizer.from_file(PATH)
    expected = []
    for doc_id, text, _ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        for k in range(0, len(ids), 16):
            part = np.array(ids[k : k + 16], "<u4")
            expected.append((doc_id, k // 16, k, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == sorted(expected)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 16
    least = -(-sum(r.length for r in packed) // 16)
    assert len(sequences) <= least * 1.02 + 1


def test_empty_table(spark):
    cut = packing.pieces(spark.createDataFrame([], "doc_id long, text string"), PATH)
    assert packing.pack(cut).collect() == []
