"""Removing lines that repeat earlier ones, also with a few edits, over a whole corpus.

Equal lines meet by their hash. Nearly equal ones are found by a segment join:
a line is cut into one segment more than the edits allowed, so at least one
segment of it stands unchanged in any line within that distance, and close to
the same place. Each line gives a mark for each of its segments and for each
substring that could be a segment of a line up to ``max_edits`` shorter. Lines
that share a mark are compared by banded bit-parallel edit distance.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storepulse.llm.groups import group_numbers, in_cells, pairs_within, sorted_groups, to_compare

MAX_EDITS = 2
# A line may differ by one edit for so many characters; shorter lines are repeats only if they are equal.
CHARS_PER_EDIT = 10
# A line of these alone is blank. Blank lines set text apart and are all kept.
BLANK = " \t\x0b\f\r"
SEED = 42
# Texts whose marks are sent on together.
MARK_TEXTS = 500


def line_hash(line: str) -> int:
    """The same signed 64-bit hash that Spark's ``xxhash64`` gives."""
    value = xxh64_intdigest(line.encode(), SEED)
    return value - (1 << 64) if value >> 63 else value


@lru_cache(maxsize=20_000)
def segment_places(size: int, max_edits: int) -> list[tuple[int, int, int]]:
    """(seed, start, end) of the substrings to mark in a line of ``size`` characters.

    For a line up to ``max_edits`` shorter, a segment can only have moved so far
    that the edits before it and those after it still fit.
    """
    out = []
    for other in range(max(size - max_edits, max_edits + 1), size + 1):
        longer = size - other
        for k in range(max_edits + 1):
            start, end = other * k // (max_edits + 1), other * (k + 1) // (max_edits + 1)
            low = max(start - k, start + longer - (max_edits - k), 0)
            high = min(start + k, start + longer + (max_edits - k), size - (end - start))
            seed = other * (max_edits + 1) + k
            out += [(seed, at, at + end - start) for at in range(low, high + 1)]
    return out


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether the edit distance of two strings is at most ``most``.

    Common ends are cut off first. The rest goes through Myers' bit-vector
    recurrence in a band of ``2 * most + 1`` cells that moves down the diagonal.
    """
    if a == b:
        return True
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(b))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b), strict=False)) if x != y), len(b))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if len(a) <= most:
        return True
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + most)
    width = 2 * most + 1
    band, lowest = (1 << width) - 1, 1 << (width - 1)
    up, down = band & ~((1 << most) - 1), 0  # steps of +1 and -1 from row to row
    along = 1 << (width - 2)
    distance = most
    for column, c in enumerate(b):
        same = places.get(c, 0) >> column & band
        level = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(level | up), level & up
        if column < len(a) - most:
            distance += not level & lowest  # along the diagonal, until the last row
        else:
            distance += bool(right_up & along) - bool(right_down & along)
            along >>= 1
        if distance > 2 * most:
            return False
        up = (right_down | ~(level >> 1 & band | right_up)) & band
        down = level >> 1 & right_up & band
    return distance <= most


def letters(line: str) -> int:
    """One bit per class of characters: whether it occurs an odd number of times.

    An edit changes two bits at most, so lines further apart than that need no comparison.
    """
    codes = np.frombuffer(line.encode("utf-32-le"), "<u4") & 63
    return int(np.packbits(np.bincount(codes, minlength=64).astype(np.uint8) & 1).view(">u8")[0])


def earlier_lines_like(docs: DataFrame, firsts: DataFrame, max_edits: int, chars_per_edit: int) -> DataFrame:
    """(doc_id, doc, line_no) of first occurrences that are nearly equal to an earlier first occurrence."""
    min_chars = max(chars_per_edit, max_edits + 1)

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a repeated line gives its marks once per task
        small = (b.slice(at, MARK_TEXTS) for b in batches for at in range(0, b.num_rows, MARK_TEXTS))
        for batch in small:
            mark, of = array("Q"), array("q")
            for text in batch.column(0).to_pylist():
                for line in (text or "").split("\n"):
                    if len(line) >= min_chars and (h := line_hash(line)) not in seen:
                        seen.add(h)
                        places = segment_places(len(line), max_edits)
                        mark.extend([xxh64_intdigest(line[a:b].encode(), seed) for seed, a, b in places])
                        of.extend([h] * len(places))
            yield pa.RecordBatch.from_arrays([np.array(mark).view(np.int64), np.array(of)], ["mark", "line"])

    same_mark = Window.partitionBy("mark")
    shared = (
        docs.select("text")
        .mapInArrow(marks, "mark bigint, line bigint")
        .select("*", F.min("line").over(same_mark).alias("low"), F.max("line").over(same_mark).alias("high"), F.count("line").over(same_mark).alias("n"))
        .where("low != high")
        .select("mark", "n", "line")
        .distinct()
    )
    places = shared.join(firsts, "line").groupBy("doc_id", "doc").agg(F.collect_list(F.struct("line_no", "line", "mark", "n")).alias("found"))
    rows = (
        docs.join(places, docs.doc_id.eqNullSafe(places.doc_id) & (docs.doc == places.doc))
        .select(docs.doc_id, docs.doc, F.split("text", "\n").alias("lines"), F.explode("found").alias("f"))
        .select("doc_id", "doc", "f.*", F.get("lines", F.col("f.line_no")).alias("text"))
        .where(F.xxhash64("text") == F.col("line"))
    )
    cells = in_cells(rows, "mark", "n", F.col("line"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, 2):
            side, lines = table["side"].to_numpy(), table["text"].to_pylist()
            size = np.array([len(x) for x in lines])
            bits = np.array([letters(x) for x in lines], np.uint64)
            repeats = np.zeros(len(lines), dtype=bool)
            for a, b in pairs_within(group_numbers(table, 2)):
                open_ = ~repeats[b] & to_compare(side, a, b) & (np.abs(size[a] - size[b]) <= max_edits)
                a, b = a[open_], b[open_]
                alike = np.bitwise_count(bits[a] ^ bits[b]) <= 2 * max_edits
                for i, j in zip(a[alike].tolist(), b[alike].tolist(), strict=True):
                    repeats[j] = within_edits(lines[i], lines[j], min(max_edits, max(size[i], size[j]) // chars_per_edit))
            yield from table.select(["doc_id", "doc", "line_no"]).filter(pa.array(repeats)).to_batches()

    return (
        cells.select("mark", "cell", "side", "doc_id", "doc", "line_no", "text")
        .sortWithinPartitions("mark", "cell", "doc_id", "doc", "line_no")
        .mapInArrow(compare, "doc_id bigint, doc bigint, line_no int")
        .distinct()
    )


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """``docs`` without repeated lines, plus ``n_lines`` and ``n_dropped``.

    Of nearly equal lines the first stays, in order of doc_id and line number; a
    line near one that went for this reason goes too. Two lines are nearly equal if
    they differ by one edit for each ``chars_per_edit`` characters of the longer one,
    and by ``max_edits`` at most. Lines of fewer characters go only if they equal an
    earlier one, and blank lines always stay. Null and empty texts stay as they are.
    Different texts under one id, or without any, are documents of their own, in
    order of a hash. Repeated rows with the same id and text are one document and
    keep the same lines; rows with a null id come first in order.
    """
    if "n_lines" in docs.columns or "n_dropped" in docs.columns:
        raise ValueError("docs already has n_lines or n_dropped")
    slim = docs.select("doc_id", "text", F.xxhash64("text").alias("doc"))
    lines = (
        slim.select("doc_id", "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
        .where(F.btrim("text", F.lit(BLANK)) != "")
        .select("doc_id", "doc", "line_no", F.xxhash64("text").alias("line"), F.xxhash64(F.lit(1), "text").alias("check"))
    )
    firsts = lines.groupBy("line", "check").agg(F.min(F.struct("doc_id", "doc", "line_no")).alias("at")).select("line", "at.*")
    near = earlier_lines_like(slim, firsts, max_edits, chars_per_edit)
    same_place = firsts.doc_id.eqNullSafe(near.doc_id) & (firsts.doc == near.doc) & (firsts.line_no == near.line_no)
    stay = firsts.join(near, same_place, "left_anti").groupBy("doc_id", "doc").agg(F.collect_list("line").alias("stay"))

    @F.pandas_udf("text string, n_lines int, n_dropped int")
    def without(texts: pd.Series, stays: pd.Series) -> pd.DataFrame:
        out = []
        for text, stay in zip(texts, stays, strict=True):
            if text is None:
                out.append((None, 0, 0))
                continue
            left = set() if stay is None else set(stay.tolist())
            own, kept = text.split("\n"), []
            for line in own:
                if not line.strip(BLANK):
                    kept.append(line)
                elif (h := line_hash(line)) in left:
                    left.discard(h)  # a second time in the same text it is a repeat
                    kept.append(line)
            out.append(("\n".join(kept), len(own), len(own) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    new = "_".join(["new", *docs.columns])  # no column has this name
    # Keyed as above, so that a table of ids and texts is shuffled only once.
    keyed = docs.withColumn(new, F.xxhash64("text"))
    joined = keyed.join(stay, keyed.doc_id.eqNullSafe(stay.doc_id) & (keyed[new] == stay.doc), "left")
    result = joined.select(*[keyed[c] for c in docs.columns if c != "text"], without(keyed.text, stay.stay).alias(new))
    parts = F.col(f"`{new}`")
    own = [parts["text"].alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return result.select(*own, parts["n_lines"].alias("n_lines"), parts["n_dropped"].alias("n_dropped"))
