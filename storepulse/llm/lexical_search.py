"""Ranked search for terms in all documents, through bit-sliced Bloom signatures.

The index keeps a Bloom filter of each document's terms, 64 documents side by
side, so that one 64-bit word tells which of them may hold a term. Terms that a
document repeats are entered once more per level of repetition. Filters can only
report too much, so the sum over a query's terms is an upper bound of a
document's score. A query first scores the documents with the highest bounds;
their scores set a limit, and all documents whose bound reaches it are scored
exactly from their texts. Nothing else can be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heapreplace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storepulse.session import new_workspace

# Digits, letters with A-Z in lower case, and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
LANES = 64
# Bits of a filter for each of its entries, before rounding up to a power of two; wider filters are not built.
BITS_PER_ENTRY, MAX_WIDTH = 8, 1 << 20
# Fewest occurrences of a term for each level, and the most below the next one.
LEVEL_FROM = (1, 2, 3, 5, 9)
LEVEL_TO = (1, 2, 4, 8)
# Query terms that are looked up in one pass over the index.
BLOCK_TERMS = 100_000
# Documents whose ids may be sent to all tasks.
MAX_BROADCAST = 500_000
INDEX = "doc_ids array<bigint>, sizes array<int>, n_filled bigint, n_terms bigint, slices binary"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order; a null text has none."""
    return (text or b"").translate(TERM_BYTES).split()


def hashes(found) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, found), np.uint64)


def places(hashed: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The three bits of each term at a level of repetition."""
    mixed = (hashed + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return [(mixed >> np.uint64(shift)) & np.uint64(width - 1) for shift in (2, 23, 44)]


def sliced(found: list[Counter]) -> np.ndarray:
    """The filters of up to 64 documents: for each bit, one word with a bit per document."""
    most = max(sum(n >= least for n in c.values() for least in LEVEL_FROM) for c in found)
    width = min(1 << max(BITS_PER_ENTRY * most - 1, 63).bit_length(), MAX_WIDTH)
    bits = np.zeros((LANES, width), dtype=bool)
    for lane, counted in enumerate(found):
        hashed, n = hashes(counted), np.fromiter(counted.values(), np.int64)
        for level, least in enumerate(LEVEL_FROM):
            hashed, n = hashed[n >= least], n[n >= least]
            for at in places(hashed, level, width):
                bits[lane, at] = True
    return np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view("<u8").ravel()


def write_index(docs: DataFrame, path: str) -> None:
    """Write the signatures of all documents (``doc_id``, ``text``) to a new folder."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            found = [Counter(terms(t)) for t in batch["text"].to_pylist()]
            order = sorted(range(len(ids)), key=lambda k: len(found[k]))  # alike in size, as one width serves all
            rows = []
            for at in range(0, len(order), LANES):
                group = order[at : at + LANES]
                sizes = [found[k].total() for k in group]
                slices = sliced([found[k] for k in group]).tobytes()
                rows.append(([ids[k] for k in group], sizes, sum(n > 0 for n in sizes), sum(sizes), slices))
            types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["doc_ids", "sizes", "n_filled", "n_terms", "slices"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    texts.mapInArrow(sign, INDEX).write.parquet(path)


@dataclass
class Queries:
    """A block of queries: their terms by number, and each query's weight per term."""

    ids: list
    terms: list[bytes]
    query: np.ndarray  # of each entry, ascending
    term: np.ndarray
    repeats: np.ndarray
    weights: np.ndarray | None = None  # of each term
    n_filled: int = 0
    n_terms: int = 0

    def part(self, tf, size):
        """What a term of weight 1 adds to the score of a document of ``size`` terms that has it ``tf`` times."""
        m = 75 + 25 * size * self.n_filled // max(self.n_terms, 1)
        return 1_000_000_000 * tf // (1000 * tf + 12 * m)


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries (``item_id``, ``text``) in blocks of a bounded number of terms. Equal rows are one query."""
    ids, numbers, entries = [], {}, []
    for row in queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator():
        counted = Counter(terms(row["text"]))
        if ids and len(entries) + len(counted) > BLOCK_TERMS:
            yield Queries(ids, list(numbers), *np.array(entries).T)
            ids, numbers, entries = [], {}, []
        if counted:
            entries += [(len(ids), numbers.setdefault(t, len(numbers)), n) for t, n in counted.items()]
            ids.append(row["item_id"])
    if ids:
        yield Queries(ids, list(numbers), *np.array(entries).T)


def document_frequencies(docs: DataFrame, wanted: list[bytes]) -> np.ndarray:
    """In how many documents each of the given terms occurs."""
    numbers = {t: k for k, t in enumerate(wanted)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(numbers), np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(found, [numbers[t] for t in numbers.keys() & set(terms(text))], 1)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([some, found[some]], ["term", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "term bigint, n bigint")
    out = np.zeros(len(wanted), np.int64)
    for row in counts.groupBy("term").agg(F.sum("n").alias("n")).collect():  # a row per wanted term at most
        out[row["term"]] = row["n"]
    return out


def upper_bounds(block: Queries, hashed: np.ndarray, sizes: np.ndarray, slices: np.ndarray) -> np.ndarray:
    """Upper bounds of the scores of each query (rows) for up to 64 documents (columns)."""
    gains = np.zeros((hashed.size, LANES), np.int64)
    some, words, before = np.arange(hashed.size), np.uint64(2**64 - 1), np.zeros_like(sizes)
    for level in range(len(LEVEL_FROM)):
        a, b, c = (slices[at] for at in places(hashed[some], level, slices.size))
        words = words & a & b & c
        some, words = some[words != 0], words[words != 0]
        most = block.part(sizes if level == len(LEVEL_TO) else np.minimum(LEVEL_TO[level], sizes), sizes)
        most = np.maximum(most, before)
        bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        gains[some] += bits * np.pad(most - before, (0, LANES - sizes.size))
        before = most
    each = gains[block.term] * (block.weights[block.term] * block.repeats)[:, None]
    return np.add.reduceat(each, np.flatnonzero(np.diff(block.query, prepend=-1)))[:, : sizes.size]


def candidates(index: DataFrame, block: Queries, top: int, limits: np.ndarray | None = None) -> DataFrame:
    """(query, doc_id): the documents whose bound reaches the query's limit; without limits, the ``top`` highest."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = hashes(block.terms)
        best: list[list] = [[] for _ in block.ids]
        floor = np.ones(len(block.ids), np.int64) if limits is None else limits
        count = 0
        for batch in batches:
            for ids, sizes, slices in zip(*(batch[c].to_pylist() for c in ("doc_ids", "sizes", "slices")), strict=True):
                bounds = upper_bounds(block, hashed, np.array(sizes, np.int64), np.frombuffer(slices, "<u8"))
                query, lane = np.nonzero(bounds >= floor[:, None])
                if limits is not None:
                    found = pa.array([ids[k] for k in lane.tolist()], pa.int64())
                    yield pa.RecordBatch.from_arrays([query, bounds[query, lane], found], ["query", "bound", "doc_id"])
                    continue
                for q, k in zip(query.tolist(), lane.tolist(), strict=True):
                    count += 1
                    entry = (int(bounds[q, k]), count, ids[k])
                    if len(best[q]) < top:
                        heappush(best[q], entry)
                    elif entry > best[q][0]:
                        heapreplace(best[q], entry)
                    if len(best[q]) == top:
                        floor[q] = best[q][0][0] + 1
        rows = [(q, bound, doc_id) for q, kept in enumerate(best) for bound, _, doc_id in kept]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "bound", "doc_id"])

    found = index.select("doc_ids", "sizes", "slices").mapInArrow(find, "query bigint, bound bigint, doc_id bigint")
    if limits is None:
        highest = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
        found = found.withColumn("place", F.row_number().over(highest)).where(F.col("place") <= top)
    return found.select("query", "doc_id")


def exact_scores(docs: DataFrame, found: DataFrame, block: Queries) -> DataFrame:
    """(query, doc_id, score) of the pairs found, from the documents' whole texts."""
    wanted = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("query")).alias("queries")).checkpoint(eager=True)
    starts = np.searchsorted(block.query, np.arange(len(block.ids) + 1))

    @F.pandas_udf("array<bigint>")
    def score(texts: pd.Series, queries: pd.Series) -> pd.Series:
        out = []
        for text, asked in zip(texts, queries, strict=True):
            found = terms(text)
            counted, size, scores = Counter(found), len(found), []
            for q in asked:
                total = 0
                for e in range(starts[q], starts[q + 1]):
                    if tf := counted.get(block.terms[block.term[e]]):
                        total += int(block.repeats[e]) * int(block.weights[block.term[e]]) * block.part(tf, size)
                scores.append(total)
            out.append(scores)
        return pd.Series(out, dtype=object)

    side = F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST else wanted
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = rows.join(side, rows.doc_id.eqNullSafe(wanted.doc_id)).select(rows.doc_id, "queries", score("text", "queries").alias("scores"))
    pairs = rows.select("doc_id", F.explode(F.arrays_zip("queries", "scores")).alias("p"))
    return pairs.select(F.col("p.queries").alias("query"), "doc_id", F.col("p.scores").alias("score")).where("score > 0")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 20, index: str | None = None) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest scores above 0 for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``;
    other columns are ignored. ``index`` names a folder written by
    :func:`write_index` for the same documents; without it one is written. Equal
    scores are ranked by doc_id, null first. Rows that repeat an id are documents
    of their own. Null texts and texts without terms are never found, and queries
    without terms find nothing.
    """
    spark: SparkSession = docs.sparkSession
    if index is None:
        index = new_workspace(spark, "signatures")
        write_index(docs, index)
    signatures = spark.read.schema(INDEX).parquet(index)
    corpus = signatures.agg(F.sum("n_filled"), F.sum("n_terms")).first()
    item_type = queries.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    for block in query_blocks(queries) if corpus[0] else ():
        block.n_filled, block.n_terms = corpus
        holding = document_frequencies(docs, block.terms).tolist()
        weight = [math.floor(1000 * math.log((2 * block.n_filled + 2) / (2 * n + 1))) for n in holding]
        block.weights = np.array(weight, np.int64)
        likely = exact_scores(docs, candidates(signatures, block, top), block)
        by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = likely.withColumn("rank", F.row_number().over(by_score))
        limits = np.ones(len(block.ids), np.int64)
        for row in ranked.where(F.col("rank") == top).collect():  # one row per query of the block at most
            limits[row["query"]] = row["score"]
        scored = exact_scores(docs, candidates(signatures, block, top, limits), block)
        ranked = scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query bigint, item_id {item_type}")
        result = result.unionByName(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result
