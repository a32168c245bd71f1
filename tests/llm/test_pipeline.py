import random

import corpus_pipeline


def test_stages_take_each_others_tables(spark):
    rng = random.Random(1)
    words = "the of and to that with they have this from which would there about some more".split()
    text = lambda n: "\n".join(" ".join(rng.choice(words) + str(rng.randrange(900)) for _ in range(12)) for _ in range(n))
    clean = [(k, text(8), "en", f"s{k % 3}", 0) for k in range(60)]
    passage = text(6)
    odd = [
        (100, passage, "en", "s0", 0),
        (101, "own words first\n" + passage, "en", "s0", 0),
        (102, passage, "en", "s0", 0),
        (103, clean[0][1].replace("the", "THE", 1).replace("\n", " "), "en", "s0", 0),
        (104, None, "en", "s0", 0),
        (105, "123", None, None, None),
        (None, "a text without an id", "en", None, None),
        clean[1],
    ]
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in list(stages)[:3]:
        docs = stages[name](spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = [r.doc_id for r in docs.collect()]
    assert set(kept["language"]) == {*range(60), 100, 101, 102, 103, None}
    assert set(kept["lines"]) == {*range(60), 100, 101, 103, None}
    assert sorted(kept["near duplicates"], key=str) == sorted([*range(60), 100, 101, None], key=str)
    assert {r.text for r in docs.where("doc_id = 101").collect()} == {"own words first"}
    mixed = stages["mixing"](spark, docs, "").checkpoint()
    assert mixed.columns == docs.columns
    packed = stages["packing"](spark, mixed, "").collect()
    assert len(packed) == mixed.count() and all(r.offset + r.length <= 2048 for r in packed)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.isEmpty()
