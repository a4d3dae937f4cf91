"""The byte model against a plain one that keeps all contexts in one dictionary."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import byte_model


def word_list(seed: int) -> dict[bytes, int]:
    """Made-up words with counts, some of them never learned, some long."""
    rng = random.Random(seed)
    parts = [b"th", b"er", b"in", b"\xc3\xa9", b"a", b"q", b"\x00", b"."]
    found = {b"".join(rng.choice(parts) for _ in range(rng.randint(1, 6))): rng.choice([0, 1, 1, 2, 3, 50]) for _ in range(400)}
    return found | {b"\n": 90, b"x" * 24: 2, b"x" * 23: 1, b"x" * 40: 0, b"er" * 30: 1}


def plain_scores(counts: dict[bytes, int]) -> dict[bytes, float]:
    """log10 probabilities by the same rules, one byte after the other."""
    after: dict[bytes, Counter] = {}
    for word, n in counts.items():
        for k, symbol in enumerate((word + b" ")[: byte_model.DEPTH] if n else b""):
            after.setdefault(word[:k], Counter())[symbol] += n
    alike, short = Counter(), {n: {} for n in byte_model.SHORT}

    def code(n: int, kinds: int, depth: int) -> tuple:
        return (n if n < 16 else int(8 + 2 * math.log2(n)), kinds, depth)

    def place(context: bytes, length: int):
        recent = int.from_bytes((b"   " + context)[-3:], "big")
        return (recent * 0x9E3779B1 & 0xFFFFFFFF) >> 16 if length == 3 else recent & (1 << 8 * length) - 1

    for context, found in after.items():
        total = found.total()
        for symbol, n in found.items():
            if total > 1:
                alike[code(total - 1, len(found) - (n == 1), len(context)), n == 1] += n
            for length in byte_model.SHORT:
                short[length].setdefault(place(context, length), Counter())[symbol] += 1
    out = {}
    for word in counts:
        score = 0.0
        for k, symbol in enumerate(word + b" "):
            found, excluded = after.get(word[:k], Counter()) if k < byte_model.DEPTH else Counter(), set()
            if found:
                n, kinds = found.total(), len(found)
                new, old = alike[code(n, kinds, k), True], alike[code(n, kinds, k), False]
                escape = (new + 2 * kinds / (n + kinds)) / (new + old + 2)
                if symbol in found:
                    score += math.log10((1 - escape) * found[symbol] / n)
                    continue
                score += math.log10(escape)
                excluded = set(found)
            for length in byte_model.SHORT:
                left = {s: n for s, n in short[length].get(place(word[:k], length), {}).items() if s not in excluded}
                if left:
                    score += math.log10(left.get(symbol, len(left)) / (sum(left.values()) + len(left)))
                    excluded |= left.keys()
                if symbol in left:
                    break
            else:
                score -= math.log10(256 - len(excluded))
        out[word] = score
    return out


@pytest.mark.parametrize("range_words", [1000, 40])
def test_word_scores_equal_plain_ones(spark, monkeypatch, range_words):
    monkeypatch.setattr(byte_model, "RANGE_WORDS", range_words)  # one task, and several that share contexts
    counts = word_list(range_words)
    frame = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "word binary, n bigint")
    got = {bytes(r["word"]): r["score"] for r in byte_model.score_words(frame, len(counts)).collect()}
    want = plain_scores(counts)
    assert got.keys() == want.keys()
    assert max(abs(got[w] - want[w]) for w in want) < 1e-6
    assert sum(10**s for s in got.values()) <= 1


def test_short_contexts_are_a_distribution():
    rng = np.random.default_rng(1)
    recent = rng.integers(0, 1 << 24, 50, dtype=np.uint32)
    symbols = rng.integers(0, 9, 50).astype(np.uint64)
    model = byte_model.SharedModel({}, (byte_model.follower_codes(recent, symbols), np.ones(100, np.int64)))
    excluded = np.zeros((256, 256), dtype=bool)
    excluded[:, 3:5] = True
    chances = 10 ** model.short_contexts(np.full(256, recent[0]), np.arange(256).astype(np.uint8), excluded)
    assert abs(np.delete(chances, [3, 4]).sum() - 1) < 1e-9


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(n)
    return [" ".join(rng.choice(["The", "rain", "falls", "on", "grass", "é", f"w{rng.randint(0, 99)}"]) for _ in range(rng.randint(1, 80))) for _ in range(n)]


@pytest.mark.parametrize("common", [300_000, 5])
def test_texts_add_up_their_words(spark, monkeypatch, common):
    monkeypatch.setattr(byte_model, "COMMON", common)  # nearly all words looked up, or nearly all joined
    rows = [(k, t, k % 4 != 0) for k, t in enumerate(made_up_texts(200))]
    rows += [(None, "The rain", True), (3, "rain\x0b\tRAIN", False), (900, None, True), (901, "", False), (902, "x" * 90_000, False)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, known boolean, word string")
    got = byte_model.score_texts(docs, F.col("known")).collect()
    counts: Counter = Counter()
    for _, text, known in rows:
        if known:
            counts.update(byte_model.words((text or "").encode()))
    unit = counts.total() + 0.5 * (len(counts) + 1)
    want = []
    for doc_id, text, known in rows:
        own = byte_model.words((text or "").encode())
        base = sum(math.log10((counts[w] + 0.5) / unit) for w in own)
        want.append((doc_id, known, len(own), sum(w in counts for w in own), counts.total(), round(base, 6)))
    assert sorted([(*r[:5], round(r["base_score"], 6)) for r in got], key=str) == sorted(want, key=str)
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in got)
    new = [r for r in got if not r["learned"] and r["doc_id"] < 200 and r["n_tokens"] > 10]
    assert sum(r["score"] for r in new) / sum(r["n_tokens"] for r in new) > -1.5  # about eight words are common


def test_nothing_learned_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    row = byte_model.score_texts(docs, F.lit(False)).first()
    assert (row["n_known"], row["train_tokens"]) == (0, 0) and math.isfinite(row["score"])
    assert byte_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
