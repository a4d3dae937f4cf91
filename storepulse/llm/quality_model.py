"""A quality classifier that needs no labels: weak labellers, then a linear scorer.

Simple rules vote on each document: good, bad or no opinion. None is reliable,
but where they overlap their agreement shows how accurate each of them is:
expectation-maximisation finds the accuracies, and with them the probability
that a document with given votes is good. A linear model over hashed byte
trigrams and votes learns these probabilities and scores every document, also
those on which the rules say little.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
# Documents that the linear scorer is fitted on; the votes of all documents are counted.
FIT_ROWS = 6000
MIN_SCORE = 0.5
# Size of a vote beside all trigrams together.
VOTE_WEIGHT = 0.3
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = [ord(c) for c in ".!?"]
SPACE, LETTER, CAPITAL = 1, 2, 3
ROLL = np.uint64(0x9E3779B97F4A7C15)
LABELLERS = ("symbols", "capitals", "word_length", "short_words", "sentences", "letters", "doubling", "pairs", "phrases")


@cache
def character_kinds() -> np.ndarray:
    """SPACE, LETTER, CAPITAL or 0 for every code point."""
    every = np.arange(0x110000, dtype="<u4").view("<U1")
    tests = [np.strings.isupper(every) & np.strings.isalpha(every), np.strings.isalpha(every), np.strings.isspace(every)]
    return np.select(tests, [CAPITAL, LETTER, SPACE], 0).astype(np.uint8)


def distinct(codes: np.ndarray) -> int:
    """How many different codes there are."""
    codes = np.sort(codes)
    return int((codes[1:] != codes[:-1]).sum()) + 1


def votes(text: str | None) -> str:
    """One character per labeller: ``+`` good, ``-`` bad, ``0`` no opinion."""
    words = (text or "").split()
    if len(words) < 5:
        return "0" * len(LABELLERS)
    chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = character_kinds()[chars]
    spaces, alphabetic = kinds == SPACE, kinds >= LETTER
    starts = np.flatnonzero(~spaces & np.concatenate([[True], spaces[:-1]]))
    lasts = np.flatnonzero(~spaces & np.concatenate([spaces[1:], [True]]))
    spoken = np.logical_or.reduceat(alphabetic, starts)  # words with a letter
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64)
    next_but_one = codes[:-2] * ROLL + codes[2:]

    n, n_chars = len(words), int((lasts - starts).sum()) + len(words)
    symbols = sum(map(text.count, SYMBOLS)) / n_chars
    capitals = int((kinds == CAPITAL).sum()) / (int(alphabetic.sum()) or 1)
    short = int((spoken & (lasts - starts < 3)).sum()) / n
    ends = int(np.isin(chars[lasts], SENTENCE_ENDS).sum()) / n
    doubled = int((codes[1:] == codes[:-1]).sum()) / n
    pairs = distinct(codes[:-1] * ROLL + codes[1:]) / (n - 1)
    phrases = distinct(next_but_one[:-2] * ROLL + codes[4:]) / (n - 4)
    marks = [
        (symbols < 0.01, symbols > 0.05),
        (capitals < 0.15, capitals > 0.4),
        (3 <= n_chars / n <= 9, n_chars / n > 12 or n_chars / n < 2),
        (short > 0.2, short < 0.1),
        (0.02 < ends < 0.3, ends < 0.01 or ends > 0.5),
        (spoken.sum() > 0.95 * n, spoken.sum() < 0.8 * n),
        (doubled < 0.02, doubled > 0.1),
        (pairs > 0.75, pairs < 0.6),
        (phrases > 0.75, phrases < 0.6),
    ]
    return "".join("+" if good else "-" if bad else "0" for good, bad in marks)


def vote_patterns(text: Column) -> Column:
    """The votes of all labellers on each text."""

    @F.pandas_udf("string")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(t) for t in texts], dtype=object)

    return each(text)


def fit_labellers(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability that a document is good, for each vote pattern, from how often each pattern occurs.

    The labellers are taken to err independently. They start out as better
    than chance, which decides what of the two classes is called good.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    seen = np.array([counts[p] for p in patterns], float)
    # Pattern, labeller, vote; all 0 without an opinion, which then has no weight.
    cast = np.array([[(v == "-", v == "+") for v in p] for p in patterns], float)
    good = np.clip((cast[:, :, 1].sum(1) + 1) / (cast.sum((1, 2)) + 2), 0.05, 0.95)
    for _ in range(rounds):
        by_class = []
        for weight in (good * seen, (1 - good) * seen):
            table = np.einsum("p,plv->lv", weight, cast) + 1
            by_class.append(np.log(table / table.sum(1, keepdims=True)))
        prior = np.clip((good * seen).sum() / seen.sum(), 0.01, 0.99)
        score = np.log(prior / (1 - prior)) + np.einsum("plv,lv->p", cast, by_class[0] - by_class[1])
        good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return dict(zip(patterns, good.tolist(), strict=True))


def features(text: str | None) -> np.ndarray:
    """A text as hashed byte trigrams, damped and scaled to length 1, and the hashed votes on it."""
    b = np.frombuffer(b"  " + (text or "").encode(), np.uint8).astype(np.uint32)
    hashed = ((b[:-2] * np.uint32(0x1F123BB5) ^ b[1:-1] * np.uint32(0x9E3779B1)) + b[2:] * np.uint32(0x85EBCA6B)) >> np.uint32(20)
    found = np.log1p(np.bincount(hashed, minlength=BUCKETS)).astype(np.float32)
    found /= max(float(np.linalg.norm(found)), 1e-9)
    for name, vote in zip(LABELLERS, votes(text), strict=True):
        if vote != "0":
            found[crc32(f"{name}{vote}".encode()) % BUCKETS] += VOTE_WEIGHT
    return found


@dataclass
class QualityModel:
    """Weights of the linear scorer, and what the labellers' votes mean."""

    weights: np.ndarray
    bias: float
    posteriors: dict[str, float]

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is good; a null text is scored as an empty one."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def each(texts: pd.Series) -> pd.Series:
            return pd.Series([1 / (1 + np.exp(-float(features(t) @ weights) - bias)) for t in texts], dtype=float)

        return each(text)


def fit_quality_model(docs: DataFrame, fit_rows: int = FIT_ROWS, steps: int = 300) -> QualityModel:
    """Fit the labellers on all documents, and the scorer on ``fit_rows`` of them in order of a hash of their ids.

    An empty table gives a model that scores every text 0.5.
    """
    counts = docs.select(vote_patterns(F.col("text")).alias("votes")).groupBy("votes").count()
    found = {r["votes"]: r["count"] for r in counts.collect()}  # 3 ** 9 rows at most
    posteriors = fit_labellers(found)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.float16).tobytes() for t in texts], dtype=object)

    # Hashes are spread evenly, so the first rows in their order lie below this; only those are sorted.
    share = min((fit_rows + 10 * fit_rows**0.5) / max(sum(found.values()), 1), 1.0)
    place = F.xxhash64("doc_id")
    likely = docs.select("doc_id", "text").where(place <= F.lit(share * 2.0**64 - 2.0**63))
    sample = likely.orderBy(place, "doc_id").limit(fit_rows)
    rows = sample.select(vote_patterns(F.col("text")).alias("votes"), packed("text").alias("x")).collect()
    weights, bias = np.zeros(BUCKETS, np.float32), 0.0
    if rows:
        x = np.stack([np.frombuffer(r["x"], np.float16) for r in rows]).astype(np.float32)
        y = np.array([posteriors[r["votes"]] for r in rows], np.float32)
        speed, drift = np.zeros_like(weights), 0.0
        for _ in range(steps):
            error = y - 1 / (1 + np.exp(-(x @ weights) - bias))
            speed = 0.9 * speed + error @ x / len(y) - 1e-5 * weights
            drift = 0.9 * drift + float(error.mean())
            weights, bias = weights + 3 * speed, bias + 3 * drift
    return QualityModel(weights, bias, posteriors)
