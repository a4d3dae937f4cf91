"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

Two fingerprints are linked if they differ in few of their 64 bits. To find
all links without comparing all pairs, each fingerprint is copied to the code
words of a perfect Hamming code that lie near it, and compared only with the
others at the same code word.

Each half of the fingerprint has anchors of its own: of four differing bits,
one half holds two at most. The [31, 26] code has covering radius 1, so a
point between two halves that differ in two bits has a code word within 1,
and that code word is within 2 of both. So anchors within the covering radius
plus each side's share of the threshold are enough: 16 at most per half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from storepulse.llm.groups import group_numbers, in_cells, pairs_within, sorted_groups, to_compare
from storepulse.operators.rings import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
CODE_BITS = 31


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no word.

    A-Z are lower-cased. Each shingle's XXH64 votes on every bit, repeats
    included, and a bit is set if over half of the votes are for it. A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[: last + 1].tolist(), ends[-last - 1 :].tolist(), strict=True)
    hashes = np.frombuffer(b"".join([xxh64_digest(joined[a:b], SEED) for a, b in spans]), np.uint8)
    votes = np.zeros(64, np.int64)
    for part in range(0, last + 1, 1 << 16):  # a very long text is counted in parts
        votes += np.unpackbits(hashes[8 * part : 8 * (part + (1 << 16))]).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last + 1).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return each(text)


def anchors(fingerprint: Column) -> Column:
    """The code words near either half of a fingerprint, numbered apart for the two halves.

    Bit ``p`` of 1 to 31 has syndrome ``p``. A half with syndrome ``s`` becomes
    a code word by flipping bit ``s``, or any two bits whose numbers give ``s``
    by exclusive or; with syndrome 0 it is one already.
    """
    flips = [[0]] + [
        [1 << (s - 1), *[(1 << (p - 1)) | (1 << ((p ^ s) - 1)) for p in range(1, 32) if p < p ^ s]]
        for s in range(1, 32)
    ]
    table = F.array(*[F.array(*[F.lit(f).cast("bigint") for f in row]) for row in flips])
    out = []
    for number, shift in enumerate((0, 32)):
        half = F.shiftrightunsigned(fingerprint, shift).bitwiseAND(F.lit((1 << CODE_BITS) - 1).cast("bigint"))
        syndrome = F.lit(0)
        for k in range(5):
            members = sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1)
            syndrome = syndrome + (F.bit_count(half.bitwiseAND(F.lit(members).cast("bigint"))) % 2) * (1 << k)
        tagged = half + F.lit(number << CODE_BITS).cast("bigint")
        out.append(F.transform(F.get(table, syndrome), tagged.bitwiseXOR))
    return F.concat(*out)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that join all fingerprints at most ``max_bits`` apart.

    ``prints`` has one distinct ``fingerprint`` per row. Inside each cell of
    compared fingerprints only a spanning forest of the links comes out, so a
    dense group gives about as many rows as it has members.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the anchors cover {MAX_BITS} differing bits at most")
    near = prints.select(F.explode(anchors(F.col("fingerprint"))).alias("anchor"), "fingerprint")
    near = near.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor"))).where("n > 1")
    cells = in_cells(near, "anchor", "n", F.col("fingerprint")).select("anchor", "cell", "side", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, 2):
            side, own = table["side"].to_numpy(), table["fingerprint"].to_numpy()
            label = np.arange(own.size)
            for a, b in pairs_within(group_numbers(table, 2)):
                new = (label[a] != label[b]) & to_compare(side, a, b)
                a, b = a[new], b[new]
                linked = np.bitwise_count((own[a] ^ own[b]).view(np.uint64)) <= max_bits
                if linked.any():
                    join(label, a[linked], b[linked])
            moved = label != np.arange(own.size)
            yield pa.RecordBatch.from_arrays([own[moved], own[label[moved]]], ["src", "dst"])

    return cells.sortWithinPartitions("anchor", "cell").mapInArrow(compare, "src bigint, dst bigint").distinct()


def join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the same label, the smallest row number of their component."""
    while a.size:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while not np.array_equal(label, label[label]):
            label[:] = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    The component id is the smallest id that can be reached over links. Null
    and empty texts have fingerprint 0 and are linked like any others; rows
    with a null id get a component id, and count for it only if no row of
    their component has an id. Repeated rows come out as often as they are in.
    """
    prints = docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col("text"), shingle_words).alias("fingerprint"))
    # Fingerprints are read three times; the texts only once.
    prints = prints.checkpoint(eager=True)
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = components(links(firsts.select("fingerprint"), max_bits)).select(F.col("node").alias("fingerprint"), "label")
    lowest = labels.join(firsts, "fingerprint").groupBy("label").agg(F.min("first").alias("lowest"))
    groups = firsts.join(labels.join(lowest, "label"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "first").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest doc_id.

    Among equal ids the smallest hash of the text decides. A row with a null id
    stays only if no row of its group has an id. Groups follow from the texts
    alone, so different texts under one id, or without any, are kept apart.
    """
    text_hash = F.xxhash64("text")
    prints = docs.select("doc_id", text_hash.alias("text_hash"), fingerprints(F.col("text"), shingle_words).alias("fingerprint"))
    # Fingerprints are read twice; the texts only once.
    prints = prints.checkpoint(eager=True)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    firsts = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    labels = components(links(firsts.select("fingerprint"), max_bits)).select(F.col("node").alias("fingerprint"), "label")
    group = F.coalesce("label", "fingerprint").alias("group")
    chosen = firsts.join(labels, "fingerprint", "left").groupBy(group).agg(F.min("first").alias("first")).select("first.*")
    hashed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_hash.alias("hash"))
    same = hashed.id.eqNullSafe(chosen.doc_id) & (hashed.hash == chosen.text_hash)
    # Rows that are left with the same id and text are copies of one document.
    return hashed.join(chosen, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
