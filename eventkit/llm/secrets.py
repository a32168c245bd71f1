"""Secrets in texts: known forms by pattern, random strings by character models.

Two Markov models give the probability of each character after the two before
it: one learned from random strings, one from ordinary identifiers and words. A
token is reported when the first explains it far better than the second.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each kind's pattern and, of a match, the group and the length it must have.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
# What the models judge: unbroken strings, but for rulers of signs alone.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*[A-Za-z0-9])[A-Za-z0-9+/_=-]{16,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
ORDER = 2
# Texts that samples are taken from, about. More don't make the models better.
TRAINING_TEXTS = 2_000
# Least log-likelihood ratio, for each character of the token.
THRESHOLD = 0.5

_PLACE = np.full(128, len(ALPHABET), np.int64)
_PLACE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
_BASE = len(ALPHABET) + 1  # the last place stands for the token's beginning


def transitions(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The transitions of all tokens as numbers (two characters, then the next),
    and where each token's begin. Tokens are of ``ALPHABET`` and not empty."""
    starts = np.cumsum([0, *map(len, tokens)])[:-1]
    places = _PLACE[np.frombuffer("".join(tokens).encode("ascii"), np.uint8)]
    state = np.zeros(len(places), np.int64)
    for back in range(ORDER, 0, -1):
        before = np.concatenate([np.full(back, _BASE - 1), places[:-back]])[: len(places)]
        for k in range(back):
            at = starts + k
            before[at[at < np.append(starts[1:], len(places))]] = _BASE - 1
        state = state * _BASE + before
    return state * _BASE + places, starts


@dataclass
class RandomnessModel:
    """``ratio`` holds, for each transition, ln P(random) - ln P(ordinary)."""

    ratio: np.ndarray

    def scores(self, tokens: list[str]) -> np.ndarray:
        """Log-likelihood ratio of each token, for each of its characters."""
        if not tokens:
            return np.zeros(0)
        found, starts = transitions(tokens)
        return np.add.reduceat(self.ratio[found], starts) / np.array([len(token) for token in tokens])


def fit(random: dict[int, int], ordinary: dict[int, int]) -> RandomnessModel:
    """A model from how often each transition occurs in the samples of a class.
    Transitions not seen get the share that the next character has overall."""
    tables = []
    for counts in (random, ordinary):
        seen = np.zeros(_BASE ** (ORDER + 1))
        seen[list(counts)] = list(counts.values())
        seen = seen.reshape(-1, _BASE)
        overall = (seen.sum(axis=0) + 1) / (seen.sum() + _BASE)
        tables.append(np.log((seen + 4 * overall) / (seen.sum(axis=1, keepdims=True) + 4)).ravel())
    return RandomnessModel((tables[0] - tables[1]).astype(np.float32))


def train(samples: DataFrame) -> RandomnessModel:
    """A model from labelled samples: ``token`` and ``secret`` (boolean). Repeats, rows
    with a null, and tokens with characters outside ``ALPHABET`` teach nothing."""
    rows = samples.where(F.col("secret").isNotNull() & F.col("token").rlike(f"^[{re.escape(ALPHABET)}]+$")).select("secret", "token").distinct()

    @F.arrow_udf("array<int>")
    def steps(tokens: pa.Array) -> pa.Array:
        values = tokens.to_pylist()
        found, starts = transitions(values) if values else (np.zeros(0, np.int64), np.zeros(0))
        return pa.ListArray.from_arrays(pa.array([*starts, len(found)], pa.int32()), pa.array(found.astype(np.int32)))

    # At most one row for each class and possible transition.
    counts = rows.select("secret", F.explode(steps("token")).alias("step")).groupBy("secret", "step").agg(F.count("*").alias("n")).toArrow()
    of: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for secret, step, n in zip(*(column.to_pylist() for column in counts.columns)):
        of[secret][step] = n
    return fit(of[True], of[False])


def labelled_tokens(docs: DataFrame, text: str = "text", texts: int = TRAINING_TEXTS) -> DataFrame:
    """Samples for :func:`train` from the texts themselves. Words and identifiers of
    eight characters or more that no pattern touches are ordinary, and so are names and
    paths put together from neighbouring ones, as code has them. Secrets are the
    values that the patterns find and, as keys come in forms that no pattern knows,
    a random string (a digest in Base64) for each ordinary token. Of more than
    ``texts`` texts, an even share is taken by hash, so that about as many remain."""
    share = min(1.0, texts / max(1, docs.count()))
    docs = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) <= int(share * (1 << 20)))
    value = F.lower(F.col(text))
    assigned = F.regexp_extract_all(text, F.lit(r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_=-]{12,})"), 1)
    keys = F.regexp_extract_all(text, F.lit(r"\b(AKIA[A-Z0-9]{14,}|[0-9a-f]{24,})\b"), 1)
    plain = F.regexp_extract_all(value, F.lit(r"(?<![a-z0-9+/=:.-])([a-z][a-z_-]{7,})(?![a-z0-9+/=:.-])"), 1)
    random = F.transform(plain, lambda token: F.substring(F.base64(F.unhex(F.sha2(token, 256))), 1, 32))

    def name(pair: Column, k: Column) -> Column:
        one, other = pair["one"], pair["other"]
        camel = F.concat(one, F.initcap(other), F.initcap(one))
        return F.when(k % 4 == 0, camel).when(k % 4 == 1, F.concat(F.initcap(one), F.initcap(other))).when(k % 4 == 2, F.upper(F.concat_ws("_", one, other))).otherwise(F.concat_ws("/", one, other))

    following = F.concat(F.slice(plain, 2, 1 << 30), F.slice(plain, 1, 1))
    names = F.transform(F.arrays_zip(plain.alias("one"), following.alias("other")), name)
    secret = F.struct(F.lit(True).alias("secret"), F.concat(assigned, keys, random).alias("tokens"))
    ordinary = F.struct(F.lit(False).alias("secret"), F.concat(plain, names).alias("tokens"))
    return docs.where(F.col(text).isNotNull()).select(F.inline(F.array(secret, ordinary))).select("secret", F.explode("tokens").alias("token"))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each kind's matches, by start, then as in ``KINDS``."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame, model: RandomnessModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The other columns of ``docs`` with what was found in each whole text:
    ``n_assign``, ``n_access`` and ``n_hex`` (matches of each pattern),
    ``base_sha256`` (of these matches' spans) and ``spans``, all spans as
    ``kind:start:end`` in code points, joined by commas. Spans that only the model
    found have the kind ``random`` and never overlap a pattern's. Null texts count
    as empty; columns with these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    @F.arrow_udf("struct<n_assign: long, n_access: long, n_hex: long, base_sha256: string, spans: string>")
    def find(column: pa.Array) -> pa.Array:
        rows, candidates, of = [], [], []
        for row, value in enumerate(column):
            value = value.as_py() or ""
            base = pattern_spans(value)
            rows.append(base)
            at, reached = 0, 0  # matches that begin before the token's end, and the last place they cover
            for m in TOKEN.finditer(value):
                while at < len(base) and base[at][0] < m.end():
                    reached = max(reached, base[at][1])
                    at += 1
                if reached <= m.start():
                    candidates.append(m.group())
                    of.append((row, m.start(), m.end()))
        extra: dict[int, list[tuple[int, int, str]]] = {}
        for (row, start, end), score in zip(of, shared.value.scores(candidates)):
            if score >= threshold:
                extra.setdefault(row, []).append((start, end, "random"))
        counts = [pa.array([sum(kind == k for _, _, k in base) for base in rows], pa.int64()) for kind in KINDS]
        digests = pa.array([hashlib.sha256(joined(base).encode()).hexdigest() for base in rows], pa.string())
        spans = pa.array([joined(sorted(base + extra[row], key=lambda span: span[0]) if row in extra else base) for row, base in enumerate(rows)], pa.string())
        return pa.StructArray.from_arrays([*counts, digests, spans], names)

    others = [c for c in docs.columns if c not in (text, *names)]
    return docs.select(*others, find(F.col(text)).alias("_found")).select(*others, "_found.*")
