"""Operators that compare or weigh documents with each other, against brute force on small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import groups, host_reputation, line_dedup, mixing, simhash

DOCS = "doc_id bigint, text string, source string, lang string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(text: str, times: int, rng: random.Random) -> str:
    out = list(text)
    for _ in range(times):
        at = rng.randrange(len(out) + 1)
        out[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
    return "".join(out)


def test_banded_distance_and_shared_segments():
    rng = random.Random(3)
    for _ in range(8000):
        most = rng.randint(1, 4)
        a = "".join(rng.choice("abc") for _ in range(rng.randint(0, 14)))
        b = changed(a, rng.randint(0, most + 2), rng)
        near = edits(a, b) <= most
        assert line_dedup.within_edits(a, b, most) == near
        if near and min(len(a), len(b)) > most:
            marks = [{(seed, x[i:j]) for seed, i, j in line_dedup.segment_places(len(x), most)} for x in (a, b)]
            assert marks[0] & marks[1]


@pytest.mark.parametrize("block", [groups.BLOCK, 3])
def test_repeated_lines_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(groups.in_cells, "__defaults__", (block,))
    rng = random.Random(block)
    seeds = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(8, 30))) for _ in range(12)]
    rows = [(k, "\n".join(changed(rng.choice(seeds), rng.randint(0, 3), rng) for _ in range(rng.randint(0, 6))), "s", "x") for k in range(60)]
    rows += [(100, None, None, None), (101, "", "s", "x"), (102, "é" * 40 + "\nshort\nshort", "s", "x"), (103, "é" * 39, "s", "x")]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS), chars_per_edit=6).collect()}
    seen: list[str] = []
    for doc_id, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip():
                kept.append(line)
            elif line not in seen:
                if len(line) < 6 or not any(edits(line, other) <= min(2, max(len(line), len(other)) // 6) for other in seen if len(other) >= 6):
                    kept.append(line)
                seen.append(line)
        assert got[doc_id].text == (None if text is None else "\n".join(kept))
    assert got[0].asDict().keys() == {"doc_id", "text", "source", "lang", "n_lines", "n_dropped"}


def test_short_lines_repeat_too(spark):
    rows = [(1, "All rights reserved.\n\nOK\n \t", "s", "x"), (2, "New.\nAll rights reserved.\n\nOK\nno\n \t\nAll right reserved", "s", "x")]
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("New.\n\nno\n \t", 3)}


def test_short_lines_that_repeat_nothing_stay(spark):
    text = "Page 12\nPrice: 10\n2019"
    rows = [(1, text, "s", "x"), (2, "Page 34\nPrice: 25\n2021\n2019", "s", "x")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: text, 2: "Page 34\nPrice: 25\n2021"}


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    texts = ["The first line is here.\nOne more line of text.", "The first line was here.\nNothing like it stands anywhere.", "The first line is here!\nAlone."]
    for doc_id in (7, None):
        rows = [(doc_id, t, "s", "x") for t in texts]
        got = [r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()]
        assert {"One more line of text.", "Nothing like it stands anywhere.", "Alone."} <= {line for t in got for line in t.split("\n")}
        assert sum("The first line" in t for t in got) in (1, 2)  # the second and third are three edits apart


def test_all_stages_on_shared_ids_and_clashing_columns(spark, scratch):
    """Made-up documents without ids or with shared ones, and with columns that the stages use inside."""
    import corpus_pipeline

    rng = random.Random(5)
    names = "new times text_hash key row at of hash stay doc line mark".split()
    rows = []
    for k in range(90):
        text = "\n".join(" ".join(f"w{rng.randint(0, 5000)}" for _ in range(12)) for _ in range(rng.randint(6, 20)))
        rows.append((rng.choice([None, 1, 2, k]), text, rng.choice(["a", "b", None]), *range(len(names))))
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, " + ", ".join(f"{n} int" for n in names))
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = docs
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == before.columns
        assert all(tuple(r)[3:] == tuple(range(len(names))) for r in docs.collect())
        if name != "source mix":
            assert docs.select("text").distinct().count() == 90
    targets = {r.source: r.target for r in mixing.mix_sources(before).select("source", "target").distinct().collect()}
    longest = max(len(r.text.split()) for r in before.collect())
    words = {s: sum(len(r.text.split()) for r in docs.collect() if r.source == s) for s in targets}
    assert all(abs(words[s] - targets[s]) <= longest for s in targets)


def test_every_near_fingerprint_shares_an_anchor(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(-(2**63), 2**63 - 1, 400)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in a]
    b = [int((int(x) ^ f) - (1 << 64) if (int(x) ^ f) >> 63 == 1 else int(x) ^ f) for x, f in zip(a, flips, strict=True)]
    b = [((x + (1 << 63)) % (1 << 64)) - (1 << 63) for x in b]
    rows = spark.createDataFrame([(int(x), int(y)) for x, y in zip(a, b, strict=True)], "a bigint, b bigint")
    shared = F.size(F.array_intersect(simhash.anchors(F.col("a")), simhash.anchors(F.col("b"))))
    assert rows.where(shared == 0).count() == 0
    assert rows.where(F.size(simhash.anchors(F.col("a"))) > 32).count() == 0


@pytest.mark.parametrize("block", [groups.BLOCK, 4])
def test_near_documents_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(groups.in_cells, "__defaults__", (block,))
    rng = random.Random(5)
    base = [[f"w{rng.randint(0, 999)}" for _ in range(60)] for _ in range(6)]
    rows = []
    for k in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(60)] = "Changed"
        rows.append((k, " ".join(words), "s", "x"))
    rows += [(500, None, "s", "x"), (499, "", "s", "x"), (498, " \n", "s", "x"), (3, rows[3][1], "s", "x"), (None, "one two", "s", "x")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    prints = [(r[0], simhash.simhash(r[1]) % (1 << 64)) for r in rows]
    label = list(range(len(rows)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    lowest = {x: min((d for (d, _), y in zip(prints, label, strict=True) if x == y and d is not None), default=None) for x in label}
    want = sorted((str(d), f"{p:016x}", str(lowest[x])) for (d, p), x in zip(prints, label, strict=True))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in found) == want


def test_one_document_of_each_group_stays(spark, scratch):
    import corpus_pipeline

    rng = random.Random(10)
    a, b, c, d, e = (" ".join(f"w{rng.randint(0, 10**6)}" for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (None, c), (7, c), (3, c), (5, d), (5, e), (5, e), (9, None), (None, "")]
    docs = spark.createDataFrame([(k, t, "s", "x") for k, t in rows], DOCS)
    kept = dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(str, [(r.doc_id, r.text) for r in kept.collect()])) == sorted(map(str, [(None, a), (None, b), (3, c), (5, d), (5, e), (9, None)]))


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 7)
    rng = random.Random(6)
    rows = [(k, "w " * rng.randint(0, 40), rng.choice(["a", "b", "b", "b", "é", None]), "x") for k in range(300)]
    rows += [(900, "w " * 5, "tiny", "x"), (901, None, "none", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix_sources(docs).toPandas()
    assert len(found) == len(rows)
    sizes: dict = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = [*sorted(s for s in sizes if s is not None), None]
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, full = {}, set()
    while True:  # share out by weight, and again what is above a source's limit
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / free for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s] + 1e-9}
        if not above:
            break
        full |= above
    for source, rows_of in found.groupby("source", dropna=False):
        own = None if source != source or source is None else source
        assert rows_of.target.iloc[0] == pytest.approx(target[own])
        assert rows_of.taken.sum() == round(target[own])
    assert (found.taken <= 3 * found["size"]).all()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert found.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_url_rules_and_reputation(spark):
    urls = [
        (1, "http://A.Example.org/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        (2, "https://example.org/en/12#t", "example.org", "/en/12", "example.org/en/1", "block"),
        (3, "https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        (4, "x://notexample.org", "notexample.org", "", None, "allow"),
        (5, "x://b.com/de/?://c.com/fr/", "b.com", "/de/", "com/de/", "block"),
        (6, None, "", "", None, "allow"),
        (7, "no scheme", "", "", None, "allow"),
        (8, "http://bad.net/1", "bad.net", "/1", None, "block"),
        (9, "http://few.net/1", "few.net", "/1", None, "allow"),
    ]
    pages = spark.createDataFrame([(u[0], u[1], "clash") for u in urls], "page_id bigint, url string, rule string")
    judged = [("bad.net", True)] * 200 + [("few.net", True)] + [(f"good{k}.net", False) for k in range(40) for _ in range(9)] + [(None, True)]
    reputations = host_reputation.host_reputations(spark.createDataFrame(judged, "host string, is_bad boolean"))
    got = {r.page_id: tuple(r)[1:5] for r in host_reputation.judge_urls(pages, reputations).collect()}
    assert got == {u[0]: u[2:] for u in urls}
    nothing = host_reputation.host_reputations(spark.createDataFrame([], "host string, is_bad boolean"))
    assert host_reputation.judge_urls(pages, nothing).count() == len(urls)


def test_pipeline_on_copies_and_empty_tables(spark, scratch):
    import corpus_pipeline

    rng = random.Random(8)
    texts = ["\n".join(" ".join(f"w{rng.randint(0, 10**6)}" for _ in range(30)) for _ in range(4)) for _ in range(12)]
    rows = [(k, texts[k % 12], f"s{k % 2}", "x") for k in range(30)]
    docs = spark.createDataFrame(rows, DOCS)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality rules"](spark, docs, scratch)
    assert kept.count() == 30
    lines = stages["line dedup"](spark, kept, scratch)
    assert {r.doc_id: r.text for r in lines.collect()} == dict(enumerate(texts))
    assert {r.doc_id for r in stages["near duplicates"](spark, docs, scratch).collect()} == set(range(12))
    docs.limit(0).write.parquet(scratch + "/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
