"""Token ids in compressed shards that can be searched without unpacking them.

A shard holds the ids of successive documents as a wavelet matrix: one plane of
bits per binary digit of the ids, each stably sorted by the digits above it,
with counts of set bits beside it. From the planes alone one can read the id at
a position, count a token in a range and find its n-th occurrence, in as many
steps as an id has digits.

Shards are rows of a Parquet table, so Spark's own writer places, compresses
and commits them, on any storage that Spark can write to.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storepulse.llm.words import SPLIT

END_ID = 0
# A shard is closed by the document that brings it to this many ids.
SHARD_IDS = 1 << 20
# Bits between two stored counts of set bits.
STRIDE = 512

SHARDS = "part int, shard int, start bigint, n_ids bigint, doc_ids array<bigint>, n_tokens array<bigint>, digits int, planes binary"


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WaveletMatrix:
    """Ids as bit planes, highest digit first, with rank and select on each plane."""

    def __init__(self, size: int, digits: int, planes: bytes):
        self.size, self.digits = size, digits
        self.bits = np.frombuffer(planes, np.uint8).reshape(digits, -1)
        blocks = np.bitwise_count(self.bits).reshape(digits, -1, STRIDE // 8).sum(2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((digits, 1), np.int64), np.cumsum(blocks, axis=1)], axis=1)
        self.zeros = size - self.before[:, -1]

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[int, bytes]:
        """(digits, planes) of an array of unsigned ids."""
        digits = max(int(ids.max()).bit_length(), 1) if ids.size else 1
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        width = -(-max(ids.size, 1) // STRIDE) * STRIDE // 8
        planes = np.zeros((digits, width), np.uint8)
        for plane, digit in enumerate(reversed(range(digits))):
            ones = (ids >> digit & 1).astype(bool)
            packed = np.packbits(ones)
            planes[plane, : packed.size] = packed
            ids = np.concatenate([ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))])
        return digits, planes.tobytes()

    def unpack(self) -> np.ndarray:
        """All ids in order, from the lowest plane up."""
        ids = np.zeros(self.size, np.uint16 if self.digits <= 16 else np.uint32)
        for plane in reversed(range(self.digits)):
            ones = np.unpackbits(self.bits[plane], count=self.size).view(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)] = ids[: self.zeros[plane]]
            above[np.flatnonzero(ones)] = ids[self.zeros[plane] :] | ids.dtype.type(1 << (self.digits - 1 - plane))
            ids = above
        return ids

    def rank(self, plane: int, at: int) -> int:
        """Set bits of a plane before position ``at``."""
        block, rest = divmod(at, STRIDE)
        first = block * STRIDE // 8
        bits = np.unpackbits(self.bits[plane, first : first + -(-rest // 8)], count=rest)
        return int(self.before[plane, block]) + int(bits.sum())

    def select(self, plane: int, n: int, one: bool) -> int:
        """Position of the n-th set (or clear) bit of a plane, counted from 0."""
        before = self.before[plane] if one else np.arange(self.before.shape[1]) * STRIDE - self.before[plane]
        block = int(np.searchsorted(before, n, side="right")) - 1
        first = block * STRIDE // 8
        bits = np.unpackbits(self.bits[plane, first : first + STRIDE // 8])
        return block * STRIDE + int(np.flatnonzero(bits == one)[n - before[block]])

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for plane in range(self.digits):
            ones = self.rank(plane, at)
            one = self.rank(plane, at + 1) - ones
            at = int(self.zeros[plane]) + ones if one else at - ones
            value = value << 1 | one
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences in a range stand below the lowest plane."""
        for plane in range(self.digits):
            a, b = self.rank(plane, start), self.rank(plane, end)
            if token >> (self.digits - 1 - plane) & 1:
                start, end = int(self.zeros[plane]) + a, int(self.zeros[plane]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs in a range of positions."""
        if token >> self.digits:
            return 0
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def locate(self, token: int, n: int) -> int:
        """Position of a token's n-th occurrence, counted from 0."""
        if not 0 <= n < self.count(token):
            raise IndexError(f"token {token} has no occurrence {n}")
        at = self._range(token, 0, self.size)[0] + n
        for plane in reversed(range(self.digits)):
            one = bool(token >> (self.digits - 1 - plane) & 1)
            at = self.select(plane, at - int(self.zeros[plane]) if one else at, one)
        return at


class TextEncoder:
    """The ids that the tokenizers library gives whole texts, found faster.

    tiktoken gives the same ids in a fraction of the time if it gets the file's
    own vocabulary, and the ids follow the order of merges, as is checked here.
    Only texts that hold one of the file's special strings go through the
    library itself.
    """

    def __init__(self, tokenizer_file: str):
        self.file = tokenizer_file
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        ids = described["model"]["vocab"]
        self.special = [t["content"] for t in described["added_tokens"]]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        order = [ids[a + b] for a, b in pairs]
        if order != sorted(order):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in ids.items() if token not in self.special}
        self.fast = tiktoken.Encoding("fast", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.file)

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: its own, or the next from 256 on if it has no visible one."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer."""
    return TextEncoder(tokenizer_file)


def write_shards(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Encode all texts in ascending doc_id order and write them as shards to ``path``.

    ``end_id`` follows each document. A null text is encoded as an empty one.
    Rows with a null id come first; rows with equal ids stand side by side, in
    order of their texts. A shard holds whole documents.
    """
    tokenizer = tokenizer_file or default_tokenizer()
    end = np.array([end_id], "<u4")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, own = TaskContext.get().partitionId(), encoder(tokenizer)
        number = start = held = 0
        doc_ids, packed = [], []

        def closed() -> pa.RecordBatch:
            ids = np.concatenate(packed)
            digits, planes = WaveletMatrix.pack(ids)
            row = [part, number, start, ids.size, doc_ids, [p.size for p in packed], digits, planes]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
            names = [c.split()[0] for c in SHARDS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                doc_ids.append(doc_id)
                packed.append(np.concatenate([own.encode(text or ""), end]))
                held += packed[-1].size
                if held >= SHARD_IDS:
                    yield closed()
                    number, start, held, doc_ids, packed = number + 1, start + held, 0, [], []
        if packed:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARDS).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from its shard.

    ``start`` counts the ids of all documents before it, in all shards.
    """
    table = spark.read.schema(SHARDS).parquet(path)
    # One row per written part; only these few rows are summed up in order.
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_ids"], row["digits"], row["planes"]).unpack().astype("<u4", copy=False)
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * ends.size, pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"], pa.int64()),
                        pa.array(row["n_tokens"], pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    found = table.mapInArrow(documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
