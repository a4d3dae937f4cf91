"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from storepulse.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    found = [(doc_id, TERM.findall((text or "").translate(LOWER))) for doc_id, text in docs]
    n_docs, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    holding = Counter(t for _, ts in found for t in set(ts))
    out = []
    for item_id, text in set(queries):
        scored = []
        for doc_id, ts in found:
            tf, m, score = Counter(ts), 100 - 25 + 25 * len(ts) * n_docs // max(total, 1), 0
            for term in TERM.findall((text or "").translate(LOWER)):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                score += weight * (1_000_000_000 * tf[term] // (1000 * tf[term] + 12 * m))
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0))
        out += [(item_id, k, d if some else None, -s) for k, (s, some, d) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("top", [1, 5, 400])
def test_ranking_equals_scoring_all_documents(spark, top, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 60)  # several blocks of queries
    rng = random.Random(top)
    words = [f"w{k}" for k in range(300)] + ["Été", "ÉTÉ", "梦", "a-b", "İ", "\x85x"]

    def text(n: int) -> str:
        return " ".join(words[int(len(words) * rng.random() ** 3)].upper() if rng.random() < 0.2 else words[int(len(words) * rng.random() ** 3)] for _ in range(n))

    docs = [(k, text(rng.randint(1, 60))) for k in range(300)]
    docs += [(k + 1000, docs[7][1]) for k in range(40)]  # copies, equal in score
    docs += [(None, text(30)), (5, text(30)), (5, docs[5][1]), (2000, None), (2001, ""), (2002, ".,;"), (2003, text(60_000))]
    queries = [(k, text(rng.randint(1, 25))) for k in range(12)] + [(20, None), (21, "..."), (22, docs[7][1]), (22, docs[7][1])]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id bigint, text string, query string").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id bigint, text string, rank int")
    got = sorted((tuple(r) for r in lexical_search.best_documents(frame, asked, top).collect()), key=str)
    assert got == plain_search(docs, queries, top)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "a word")], "item_id bigint, text string")
    assert lexical_search.best_documents(docs, queries).count() == 0
    assert lexical_search.best_documents(queries.withColumnRenamed("item_id", "doc_id"), queries.limit(0)).count() == 0
