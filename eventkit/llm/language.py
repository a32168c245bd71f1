"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every language where the texts lie and adds the
counts up in Spark; only the finished matrix (languages x buckets) reaches the
driver, which broadcasts it. Scoring gathers each text's n-grams from it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkit.llm.texts import blocks, utf8, word_hashes

BUCKETS = 1 << 15
GRAMS = (1, 2, 3)
# Labelled texts that a model is fitted on, about. More don't make it better.
TRAINING_ROWS = 20_000
# Words that stand for a language's vocabulary: its most frequent ones.
COMMON_WORDS = 4096
UNKNOWN = "und"
# Words that tell a language: letters alone, but for punctuation around them.
_PLAIN = re.compile(r"(?<!\S)[^\w\s]*[^\W\d_]+[^\w\s]*(?!\S)")


@dataclass
class LanguageModel:
    """``weights`` holds ln P(bucket | language) and, last, a zero for no n-gram."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def gram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram length, the bucket of the n-gram that begins at each
    character of the texts (lower-cased, a blank put before and after each), and
    where each text begins. N-grams that would reach into the next text have the
    bucket ``BUCKETS``."""
    padded = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(text) for text in padded])
    found, state = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        state[: len(codes) - n + 1] = (state[: len(codes) - n + 1] + codes[n - 1 :] + np.uint32(n)) * np.uint32(2654435761)
        if n in GRAMS:
            # The high bits of a multiplicative hash are its mixed ones.
            buckets = ((state ^ (state >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(17)).astype(np.int32)
            for back in range(1, n):
                buckets[ends - back] = BUCKETS
            found.append(buckets)
    return found, ends - [len(text) for text in padded]


def training_texts(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> tuple[DataFrame, dict[str, int]]:
    """``lang`` and ``text`` of the rows to learn from, and how many rows each language
    has in all. Every language may have an equal part of ``rows``; of those with more, a
    share is taken by the hash of the text. So rare languages lose none."""
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = dict(labelled.groupBy("lang").count().collect())  # one row for each language
    if sum(counts.values()) <= rows:
        return labelled, counts
    part = rows / len(counts)
    limits = [F.lit(value) for name, n in counts.items() for value in (name, int(min(1.0, part / n) * (1 << 20)))]
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.create_map(*limits)[F.col("lang")]), counts


@dataclass
class Vocabulary:
    """Sorted hashes of a language's most frequent words, and the ``share`` of all words
    in its texts that they make up."""

    words: np.ndarray
    share: float


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in small letters, and the n + 1 offsets that tell
    which are whose. Whatever isn't a letter parts words."""
    return word_hashes(*utf8(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " ")))


def vocabularies(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> dict[str, Vocabulary]:
    """The vocabulary of each language, from the texts that :func:`train` learns from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks(batch.column("text")):
                names = np.array(batch.column("lang").slice(at, len(block)).to_pylist(), object)
                at += len(block)
                hashes, of = _words(block)
                owner = np.repeat(names, np.diff(of))
                for name in set(names):
                    words, n = np.unique(hashes[owner == name], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(words), pa.string()), pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["lang", "word", "n"])

    sample = training_texts(labelled, text, lang, rows)[0]
    counted = sample.mapInArrow(count, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("lang")
    ranked = counted.select("lang", "word", "n", F.sum("n").over(own).alias("total"), F.row_number().over(own.orderBy(F.desc("n"), "word")).alias("rank"))
    table = ranked.where(F.col("rank") <= COMMON_WORDS).drop("rank").toPandas()
    return {name: Vocabulary(np.sort(rows["word"].to_numpy().view(np.uint64)), float(rows["n"].sum() / rows["total"].iloc[0])) for name, rows in table.groupby("lang")}


def familiarity(known: dict[str, Vocabulary], texts: pa.Array, languages: list[str]) -> np.ndarray:
    """Which part of each text's words is common in its language, against the part that is
    in the texts of that language: about 1 for an ordinary text. As few words say little,
    ``1 / sqrt(words)`` is added."""
    hashes, of = _words(texts)
    found = np.zeros(len(languages))
    for k, name in enumerate(languages):
        own = hashes[of[k] : of[k + 1]]
        if name in known and len(own):
            words = known[name].words
            common = words[np.minimum(np.searchsorted(words, own), len(words) - 1)] == own
            found[k] = common.mean() / known[name].share + 1 / np.sqrt(len(own))
    return found


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model of the languages named in ``lang``. Rows with a null text or
    language teach nothing. About ``rows`` rows at most are learned from, see
    :func:`training_texts`; how likely a language is beforehand follows from all."""
    sample, all_texts = training_texts(labelled, text, lang, rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            at = 0
            for block in blocks(batch.column("text")):
                langs = batch.column("lang").slice(at, len(block)).to_pylist()
                at += len(block)
                by_lang: dict[str, list[str]] = {}
                for name, value in zip(langs, block.to_pylist()):
                    by_lang.setdefault(name, []).append(value)
                for name, values in by_lang.items():
                    own = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                    for buckets in gram_buckets(values)[0]:
                        own += np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
        for name, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(own[used])], ["lang", "bucket", "n"])

    # At most languages x buckets rows, however many texts there are.
    table = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    totals = np.zeros((len(languages), BUCKETS))
    rank = {name: k for k, name in enumerate(languages)}
    totals[[rank[name] for name in table.column("lang").to_pylist()], table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    texts, grams = np.array([all_texts[name] for name in languages], float), totals + 0.5
    weights = np.zeros((len(languages), BUCKETS + 1), np.float32)
    weights[:, :BUCKETS] = np.log(grams / grams.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.log(texts / max(1, texts.sum())), weights)


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The most likely language of each text and its posterior probability;
    ``und`` and 0 for a text that is null or has no letter."""
    languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [k for k, text in enumerate(texts) if text and any(map(str.isalpha, text))]
    if not known or not model.languages:
        return languages, scores
    grams, starts = gram_buckets([texts[k] for k in known])
    sums = np.empty((len(model.languages), len(known)))
    for k, weights in enumerate(model.weights):
        sums[k] = model.priors[k] + sum(np.add.reduceat(weights[buckets], starts, dtype=np.float64) for buckets in grams)
    best = sums.argmax(axis=0)
    scores[known] = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
    for k, lang in zip(known, best):
        languages[k] = model.languages[lang]
    return languages, scores


def strangeness(model: LanguageModel, texts: list[str | None], languages: list[str]) -> np.ndarray:
    """How far the mean log-probability of each text's n-grams lies below that of the
    texts its language was learned from, in standard deviations of their n-grams. Only
    plain words count, if there are any: numbers and keys are in no language. As few
    n-grams say little, ``6 / sqrt(n-grams)`` is taken off. Infinite for ``und``."""
    found = np.full(len(texts), np.inf)
    for k, name in enumerate(model.languages):
        own = [at for at, of in enumerate(languages) if of == name]
        if not own:
            continue
        weights = model.weights[k].astype(np.float64)
        share = np.exp(weights[:BUCKETS])
        mean = share @ weights[:BUCKETS]
        spread = np.sqrt(share @ (weights[:BUCKETS] - mean) ** 2)
        grams, starts = gram_buckets([" ".join(_PLAIN.findall(texts[at])) or texts[at] for at in own])
        total = sum(np.add.reduceat(weights[buckets], starts) for buckets in grams)
        n = sum(np.add.reduceat((buckets < BUCKETS).astype(np.int64), starts) for buckets in grams)
        found[own] = (mean - total / n) / max(spread, 1e-9) - 6 / np.sqrt(n)
    return found


def in_known_language(
    docs: DataFrame, model: LanguageModel, least_score: float, most_strange: float, text: str = "text", known_words: dict[str, Vocabulary] | None = None, least_familiar: float = 0.5
) -> Column:
    """Whether a text is clearly in one of the model's languages: more likely than in
    the others, and not much stranger than the texts that the language was learned from.
    With ``known_words``, its words must be those of the language too: relatives of a
    language share its letters, but few of its words."""
    shared = docs.sparkSession.sparkContext.broadcast((model, known_words))

    @F.arrow_udf("boolean")
    def known(column: pa.Array) -> pa.Array:
        found = [np.zeros(0, bool)]
        for block in blocks(column):
            texts, (model, words) = block.to_pylist(), shared.value
            names, scores = score_texts(model, texts)
            fits = (scores >= least_score) & (strangeness(model, texts, names) <= most_strange)
            found.append(fits if words is None else fits & (familiarity(words, block, names) >= least_familiar))
        return pa.array(np.concatenate(found))

    return known(F.col(text))


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` for the whole of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        languages, scores = [], [np.zeros(0)]
        for block in blocks(column):
            names, values = score_texts(shared.value, block.to_pylist())
            languages += names
            scores.append(values)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return predict(F.col(text))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are
    replaced, all others kept. Repeated rows stay and agree."""
    return docs.withColumn("_language", language_of(docs, model, text)).withColumns(
        {"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}
    ).drop("_language")
