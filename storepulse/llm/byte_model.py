"""Scoring texts by prediction by partial matching over bytes, learned from the corpus itself.

A word is coded byte by byte, in the context of all its bytes so far. The contexts
form a trie that holds how often each byte followed them. If a byte never did, the
model escapes to ever shorter contexts: the last three bytes, two, one, none, and
at last all bytes alike. Bytes that a longer context has already ruled out are
excluded there. How likely an escape is gets estimated from the trie: leaving out
each occurrence in turn shows how often the next byte would have been new.

The words are sorted and cut into ranges, so each task holds a part of the trie.
Only contexts on the edge of a range are put together from several tasks.

Texts differ by language and subject, which their commonest word gives away. Each
text therefore starts with the number of its topic, a hash of that word, and the
topic's own word counts are blended with the trie's probabilities. Each different
word of a topic is scored once; the texts then add up their words' scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.session import new_workspace

# After each word comes a stop, after the last one the end of the text. Neither occurs in a word, nor does the padding.
STOP, PAD, END = 0x20, 0x09, b"\n"
# Longest context at the start of a word, in bytes.
DEPTH = 24
SHORT = (3, 2, 1, 0)
RANGE_WORDS = 400_000
# Words that a task counts before it sends them on.
COUNTED = 400_000
# The commonest words are looked up by the tasks that read the texts; all others are joined.
COMMON, COMMON_BYTES = 300_000, 64
TOPICS = 64
# How many words of a topic weigh as much as the trie.
TRIE_WEIGHT = 100_000
EDGE, FOLLOWER, ESCAPE = range(3)
SUMMARY = "kind int, prefix binary, code bigint, n bigint"
# Tasks send their summaries in so many parts, each in one row.
PARTS = 64


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case, and its end."""
    return [*(text or b"").lower().split(), END]


def topic(counted: Counter) -> int:
    """The topic of a text with these words: a hash of the commonest, the least one of several."""
    most = max(counted.values())
    return crc32(min(w for w, n in counted.items() if n == most)) % TOPICS


def count_words(docs: DataFrame) -> DataFrame:
    """(topic, word, n) of all texts; ``n`` counts only occurrences in rows with ``learn``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned: list[Counter] = [Counter() for _ in range(TOPICS)]
        others: list[set[bytes]] = [set() for _ in range(TOPICS)]

        def flush() -> Iterator[pa.RecordBatch]:
            for number, (known, rest) in enumerate(zip(learned, others, strict=True)):
                rest -= known.keys()
                found = pa.array([*known, *rest], pa.binary())
                n = np.concatenate([np.fromiter(known.values(), np.int64), np.zeros(len(rest), np.int64)])
                yield pa.RecordBatch.from_arrays([np.full(n.size, number, np.int32), found, n], ["topic", "word", "n"])
                known.clear()
                rest.clear()

        for batch in batches:
            for text, learn in zip(batch["text"].to_pylist(), batch["learn"].to_pylist(), strict=True):
                counted = Counter(words(text))
                if learn:
                    learned[topic(counted)].update(counted)
                else:
                    others[topic(counted)].update(counted)
            if sum(map(len, learned)) + sum(map(len, others)) > COUNTED:
                yield from flush()
        yield from flush()

    pairs = docs.select("text", "learn").mapInArrow(count, "topic int, word binary, n bigint")
    return pairs.groupBy("topic", "word").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """All contexts of one length in a range of sorted words, and the bytes that follow them."""

    depth: int
    first_row: np.ndarray  # of each follower
    follower: np.ndarray  # of each row
    symbol: np.ndarray
    n: np.ndarray
    context: np.ndarray  # of each follower
    recent: np.ndarray  # the last three bytes before each follower

    def edges(self) -> list[int]:
        """The contexts that may reach over the ends of the range."""
        last = int(self.context[-1])
        return [k for k in {0, last} if self.symbol[np.searchsorted(self.context, k)] != PAD]

    def totals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per context: all occurrences, different followers, and followers seen once."""
        at = np.flatnonzero(np.diff(self.context, prepend=-1))
        return tuple(np.add.reduceat(x, at, dtype=np.int64) for x in (self.n, self.n > 0, self.n == 1))


def levels(found: pa.Array, counts: np.ndarray) -> Iterator[Level]:
    """The trie of sorted words, one length of contexts at a time."""
    starts = np.frombuffer(found.buffers()[1], np.int32)[found.offset : found.offset + len(found) + 1]
    data = np.frombuffer(found.buffers()[2] or b"\0", np.uint8)
    sizes, starts = np.diff(starts), starts[:-1]
    begins = np.zeros(len(found), dtype=bool)
    begins[0] = True
    recent = np.full(len(found), STOP * 0x10101, np.uint32)
    for depth in range(DEPTH):
        symbol = np.full(len(found), PAD, np.uint8)
        symbol[sizes > depth] = data[starts[sizes > depth] + depth]
        symbol[sizes == depth] = STOP
        if (symbol == PAD).all():
            return
        follows = begins.copy()
        follows[1:] |= symbol[1:] != symbol[:-1]
        at = np.flatnonzero(follows)
        context = (np.cumsum(begins) - 1)[at]
        yield Level(depth, at, np.cumsum(follows) - 1, symbol[at], np.add.reduceat(counts, at), context, recent[at])
        begins, recent = follows, (recent << np.uint32(8) | symbol) & np.uint32(0xFFFFFF)


def one_range(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    """All words of a task, and their counts."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return pa.array([], pa.binary()), np.zeros(0, np.int64)
    table = pa.Table.from_batches(held)
    return pa.concat_arrays(table["word"].chunks), table["n"].to_numpy()


def size_class(n: np.ndarray) -> np.ndarray:
    """Counts under 16 as they are, larger ones by their size."""
    return np.where(n < 16, n, 8 + 2 * np.log2(np.maximum(n, 1))).astype(np.int64)


def context_code(n: np.ndarray, kinds: np.ndarray, depth: int) -> np.ndarray:
    """An even number for all contexts of a length that are alike in occurrences and followers."""
    return ((size_class(n) * 512 + kinds) * DEPTH + depth) * 2


def escape_codes(n: np.ndarray, kinds: np.ndarray, once: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For contexts left one occurrence short: their codes then, plus 1 if the byte was new, and weights."""
    some = n > 1
    n, kinds, once = n[some], kinds[some], once[some]
    codes = [context_code(n - 1, kinds - 1, depth) + 1, context_code(n - 1, kinds, depth)]
    return np.concatenate(codes), np.concatenate([once, n - once])


def follower_codes(recent: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Codes of the last three bytes (hashed to 16 bits) and of the last two, each with the byte that follows."""
    three = (recent.astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)) >> np.uint64(16)
    two = recent.astype(np.uint64) & np.uint64(0xFFFF)
    return np.concatenate([three << np.uint64(8) | symbol, (two | np.uint64(1 << 16)) << np.uint64(8) | symbol]).astype(np.int64)


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What other tasks need of a range: contexts on its edges, short contexts, and how often bytes were new."""
    found, counts = one_range(batches)
    codes: dict[int, list] = {FOLLOWER: [np.zeros((2, 0), np.int64)], ESCAPE: [np.zeros((2, 0), np.int64)]}
    edges = []
    for level in levels(found, counts) if len(found) else ():
        shared = np.isin(level.context, level.edges())
        for k in level.edges():
            prefix = found[int(level.first_row[np.searchsorted(level.context, k)])].as_py()[: level.depth]
            own = (level.context == k) & (level.n > 0)
            edges += [(prefix, s, n) for s, n in zip(level.symbol[own].tolist(), level.n[own].tolist(), strict=True)]
        inner = ~shared & (level.n > 0) & (level.symbol != PAD)
        follows = follower_codes(level.recent[inner], level.symbol[inner])
        codes[FOLLOWER].append(np.stack([follows, np.ones_like(follows)]))
        alone = np.ones(level.context[-1] + 1, dtype=bool)
        alone[level.edges()] = False
        alone[level.context[level.symbol == PAD]] = False
        codes[ESCAPE].append(np.stack(escape_codes(*(x[alone] for x in level.totals()), level.depth)))
    columns = [[EDGE] * len(edges), *(list(zip(*edges, strict=True)) or [()] * 3)]
    for kind, parts in codes.items():
        each, n = added(*np.concatenate(parts, axis=1))
        columns = [[*old, *new] for old, new in zip(columns, ([kind] * each.size, [b""] * each.size, each.tolist(), n.tolist()), strict=True)]
    part = np.array(columns[2], np.int64) % PARTS
    order = np.argsort(part, kind="stable")
    ends = pa.array(np.searchsorted(part[order], np.arange(PARTS + 1)), pa.int32())
    types = (pa.int32(), pa.binary(), pa.int64(), pa.int64())
    lists = [pa.ListArray.from_arrays(ends, pa.array(c, t).take(pa.array(order))) for c, t in zip(columns, types, strict=True)]
    yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), *lists], ["part", "kind", "prefix", "code", "n"])


def added(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different code, and the sum of its numbers."""
    each, place = np.unique(codes, return_inverse=True)
    total = np.zeros(each.size, np.int64)
    np.add.at(total, place, n)
    return each, total


def summary_of(ranges: DataFrame) -> pa.Table:
    """The summaries of all ranges of sorted words, added up."""

    def merge(rows: pa.Table) -> pa.Table:
        keys = ["kind", "prefix", "code"]
        flat = pa.table({c: pa.compute.list_flatten(rows[c]) for c in [*keys, "n"]})
        return flat.group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"])

    packed = "part int, kind array<int>, prefix array<binary>, code array<bigint>, n array<bigint>"
    return ranges.mapInArrow(summarise, packed).groupBy("part").applyInArrow(merge, SUMMARY).toArrow()


@dataclass
class SharedModel:
    """The parts of the model that all tasks use. Their size is bounded, apart from a few contexts per range."""

    edges: dict[bytes, np.ndarray]  # counts of all 256 bytes after each context
    followers: tuple[np.ndarray, np.ndarray]
    escapes: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, summary: pa.Table) -> SharedModel:
        kind, code, n = (summary[c].to_numpy() for c in ("kind", "code", "n"))
        edges: dict[bytes, np.ndarray] = {}
        on_edge = summary.filter(pa.array(kind == EDGE))
        for prefix, symbol, count in zip(*(on_edge[c].to_pylist() for c in ("prefix", "code", "n")), strict=True):
            edges.setdefault(prefix, np.zeros(256, np.int64))[symbol] += count
        follow_code, follow_n = [code[kind == FOLLOWER]], [n[kind == FOLLOWER]]
        escapes = Counter(dict(zip(code[kind == ESCAPE].tolist(), n[kind == ESCAPE].tolist(), strict=True)))
        for prefix, counts in edges.items():
            recent = int.from_bytes((b"   " + prefix)[-3:], "big")
            symbols = np.flatnonzero(counts).astype(np.uint64)
            follow_code.append(follower_codes(np.full(symbols.size, recent), symbols))
            follow_n.append(np.ones(2 * symbols.size, np.int64))
            for c, weight in zip(*escape_codes(*(np.array([x]) for x in (counts.sum(), (counts > 0).sum(), (counts == 1).sum())), len(prefix)), strict=True):
                escapes[int(c)] += int(weight)
        return cls(edges, (np.concatenate(follow_code), np.concatenate(follow_n)), dict(escapes))

    @cached_property
    def tables(self) -> dict[int, np.ndarray]:
        """For short contexts of each length, in how many longer ones each byte followed."""
        both = np.zeros((1 << 17, 256), np.uint32)
        np.add.at(both.reshape(-1), *self.followers)
        two = both[1 << 16 :]
        one = two.reshape(256, 256, 256).sum(0, dtype=np.uint32)
        return {3: both[: 1 << 16], 2: two, 1: one, 0: one.sum(0, dtype=np.uint32)[None]}

    def escape(self, n: np.ndarray, kinds: np.ndarray, depth: int) -> np.ndarray:
        """Probability that a byte is new after a context seen ``n`` times with so many different followers."""
        known = context_code(n, kinds, depth)
        each, place = np.unique(known, return_inverse=True)
        new = np.array([self.escapes.get(c + 1, 0) for c in each.tolist()], float)[place]
        old = np.array([self.escapes.get(c, 0) for c in each.tolist()], float)[place]
        return (new + 2 * kinds / np.maximum(n + kinds, 1)) / (new + old + 2)

    def short_contexts(self, recent: np.ndarray, symbol: np.ndarray, excluded: np.ndarray) -> np.ndarray:
        """log10 probability of each byte after the three before it, when the ``excluded`` ones can't come."""
        out, rows = np.zeros(symbol.size), np.arange(symbol.size)
        codes = follower_codes(recent, np.zeros_like(symbol)).reshape(2, -1) >> 8
        at = {3: codes[0], 2: codes[1] - (1 << 16), 1: recent & 0xFF, 0: np.zeros_like(symbol)}
        for length in SHORT:
            counts = np.where(excluded[rows], 0, self.tables[length][at[length][rows]])
            n, kinds, own = counts.sum(1), (counts > 0).sum(1), counts[np.arange(rows.size), symbol[rows]]
            chance = np.where(own > 0, own, kinds) / np.maximum(n + kinds, 1)
            out[rows] += np.log10(np.where(n > 0, chance, 1))
            excluded[rows] |= counts > 0
            rows = rows[own == 0]
        out[rows] -= np.log10(256 - excluded[rows].sum(1))
        return out

    def score(self, found: pa.Array, counts: np.ndarray) -> np.ndarray:
        """log10 probability of each word of a sorted range."""
        total = np.zeros(len(found))
        late_row, late_recent, late_symbol = [], [], []
        for level in levels(found, counts):
            n, kinds, _ = level.totals()
            counted = level.n.copy()
            shared = {}
            for k in level.edges():
                prefix = found[int(level.first_row[np.searchsorted(level.context, k)])].as_py()[: level.depth]
                shared[k] = self.edges.get(prefix, np.zeros(256, np.int64))
                counted[level.context == k] = shared[k][level.symbol[level.context == k]]
                n[k], kinds[k] = shared[k].sum(), (shared[k] > 0).sum()
            n, kinds, real = n[level.context], kinds[level.context], level.symbol != PAD
            escape = np.where(n > 0, self.escape(n, kinds, level.depth), 1)
            chance = np.where(counted > 0, (1 - escape) * counted / np.maximum(n, 1), escape)
            logs = np.where(real, np.log10(np.where(real, chance, 1)), 0)
            new = np.flatnonzero(real & (counted == 0) & (n > 0))
            for part in np.array_split(new, new.size // 8192 + 1):
                excluded = np.zeros((part.size, 256), dtype=bool)
                nodes, place = np.unique(level.context[part], return_inverse=True)
                among = np.isin(level.context, nodes) & (counted > 0)
                followed = np.zeros((nodes.size, 256), dtype=bool)
                followed[np.searchsorted(nodes, level.context[among]), level.symbol[among]] = True
                for k in shared.keys() & set(nodes.tolist()):
                    followed[np.searchsorted(nodes, k)] = shared[k] > 0
                excluded |= followed[place]
                logs[part] += self.short_contexts(level.recent[part], level.symbol[part], excluded)
            total += logs[level.follower]
            row = np.flatnonzero((real & (n == 0))[level.follower])
            late_row.append(row)
            late_recent.append(level.recent[level.follower[row]])
            late_symbol.append(level.symbol[level.follower[row]])
        for row, size in enumerate(pa.compute.binary_length(found).to_numpy(zero_copy_only=False).tolist()):
            if size >= DEPTH:
                b = np.frombuffer(found[row].as_py()[DEPTH - 3 :] + b" ", np.uint8).astype(np.uint32)
                late_row.append(np.full(b.size - 3, row))
                late_recent.append(b[:-3] << 16 | b[1:-2] << 8 | b[2:-1])
                late_symbol.append(b[3:].astype(np.uint8))
        row, recent, symbol = map(np.concatenate, (late_row, late_recent, late_symbol))
        each, place = np.unique(recent.astype(np.int64) << 8 | symbol, return_inverse=True)
        logs = np.zeros(each.size)
        for at in range(0, each.size, 8192):
            some = each[at : at + 8192]
            free = np.zeros((some.size, 256), dtype=bool)
            logs[at : at + 8192] = self.short_contexts((some >> 8).astype(np.uint32), (some & 0xFF).astype(np.uint8), free)
        return total + np.bincount(row, logs[place], len(found))


def score_words(counts: DataFrame, n_words: int) -> DataFrame:
    """(word, n, score): the log10 probability of every word under the model of all of them."""
    ranges = counts.repartitionByRange(n_words // RANGE_WORDS + 1, "word").sortWithinPartitions("word").checkpoint(eager=True)
    shared = SharedModel.of(summary_of(ranges))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = one_range(batches)
        if len(found):
            yield pa.RecordBatch.from_arrays([found, n, shared.score(found, n)], ["word", "n", "score"])

    return ranges.mapInArrow(score, "word binary, n bigint, score double")


def score_by_topic(counts: DataFrame, scored: DataFrame) -> DataFrame:
    """(topic, word, own, n, score): every word of every topic, blended from the topic's counts and the trie."""
    sizes = {r["topic"]: r["n"] for r in counts.groupBy("topic").agg(F.sum("n").alias("n")).collect()}  # TOPICS rows
    size = F.element_at(F.array(*[F.lit(sizes.get(k, 0)) for k in range(TOPICS)]), F.col("topic") + 1)
    blended = (F.col("own") + TRIE_WEIGHT * F.pow(F.lit(10.0), "score")) / (size + TRIE_WEIGHT)
    # A long word's probability can be too small for a number; its score then comes from the trie alone.
    score = F.when(F.col("score") > -250, F.log10(blended)).otherwise(
        F.greatest(F.col("score") + F.log10(TRIE_WEIGHT / (size + TRIE_WEIGHT)), F.log10(F.col("own") / (size + TRIE_WEIGHT)))
    )
    both = counts.withColumnRenamed("n", "own").join(scored, "word")
    return both.select("topic", "word", "own", "n", score.alias("score"))


def common_words(scored: DataFrame) -> pa.Table:
    """The words that occur most often in their topics, ``COMMON`` at most, none of them long."""
    short = scored.where((F.col("own") > 0) & (F.octet_length("word") <= COMMON_BYTES))
    size = F.floor(8 * F.log2("own"))
    least, left = None, COMMON
    for row in short.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # 8 * 63 rows at most
        left -= row["count"]
        if left < 0:
            break
        least = row["size"]
    return short.where(size >= F.lit(least)).toArrow()


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score all texts by a model learned from the rows where ``learn`` is true.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The result has
    ``doc_id``; ``learned``, whether the model knows the text; ``n_tokens``, its words
    and its end; ``n_known``, those that occur in learned texts; ``train_tokens``, the
    tokens of all learned texts; ``base_score``, the text's log10 probability by word
    frequencies alone; and ``score``, by the model. Null texts are scored as empty
    ones. Rows that repeat an id are texts of their own. If there is nothing to learn
    from, words are only as likely as their bytes.
    """
    spark, place = docs.sparkSession, new_workspace(docs.sparkSession, "byte-model")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    count_words(texts).write.parquet(place + "/counts")
    counts = spark.read.parquet(place + "/counts")
    score_words(counts.groupBy("word").agg(F.sum("n").alias("n")), counts.count()).write.parquet(place + "/words")
    scored = spark.read.parquet(place + "/words")
    size = scored.agg(F.count_if(F.col("n") > 0).alias("kinds"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    unit = size["tokens"] + 0.5 * (size["kinds"] + 1)
    score_by_topic(counts, scored).write.parquet(place + "/topics")
    scored = spark.read.parquet(place + "/topics")
    common = common_words(scored)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: list[dict[bytes, int]] = [{} for _ in range(TOPICS)]
        for k, (t, word) in enumerate(zip(common["topic"].to_pylist(), common["word"].to_pylist(), strict=True)):
            numbers[t][word] = k
        base, score = np.log10((common["n"].to_numpy() + 0.5) / unit), common["score"].to_numpy()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            sums, ends = [], [0]
            rare: list[bytes] = []
            rare_times: list[int] = []
            for text in batch["text"].to_pylist():
                counted = Counter(words(text))
                about = topic(counted)
                number, own = numbers[about], list(counted)
                places = np.array([number.get(w, -1) for w in own])
                times = np.fromiter(counted.values(), np.int64)
                known, places = places >= 0, places[places >= 0]
                new = np.flatnonzero(~known)
                rare += [own[k] for k in new.tolist()]
                rare_times += times[new].tolist()
                ends.append(len(rare))
                n = times[known]
                sums.append((about, int(times.sum()), int(n.sum()), float(base[places] @ n), float(score[places] @ n)))
            pairs = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(rare_times, pa.int64())], ["word", "times"])
            types = (pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            columns = [pa.array(c, t) for c, t in zip(list(zip(*sums, strict=True)) or [()] * 5, types, strict=True)]
            rows = np.arange(row, row + batch.num_rows)
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [rows, batch["doc_id"], batch["learn"], *columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                ["row", "doc_id", "learned", "topic", "n_tokens", "n_known", "base", "score", "rare"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sums = f"row bigint, doc_id {id_type}, learned boolean, topic int, n_tokens bigint, n_known bigint, base double, score double, "
    texts.mapInArrow(add_up, sums + "rare array<struct<word: binary, times: bigint>>").write.parquet(place + "/texts")
    read = spark.read.parquet(place + "/texts")
    rest = (
        read.select("row", "topic", F.explode("rare").alias("r"))
        .select("row", "topic", "r.*")
        .join(scored, ["topic", "word"])
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.log10((F.col("n") + 0.5) / F.lit(unit))).alias("more_base"),
            F.sum(F.col("times") * F.col("score")).alias("more_score"),
        )
    )
    more = lambda name: F.coalesce(F.col(name), F.lit(0))
    return read.join(rest, "row", "left").select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("n_known") + more("more_known")).alias("n_known"),
        F.lit(size["tokens"]).cast("bigint").alias("train_tokens"),
        (F.col("base") + more("more_base")).alias("base_score"),
        (F.col("score") + more("more_score") - F.log10(F.lit(float(TOPICS)))).alias("score"),
    )
