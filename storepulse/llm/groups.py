"""Comparing rows that share a key, without ever holding a large group in one task.

``in_cells`` cuts each large group into blocks and deals every pair of blocks
to a cell of its own, so that each two rows of a group meet in one cell.
``sorted_groups`` then hands a task whole cells, many at a time, and
``pairs_within`` goes through the pairs of all cells at once, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one group that are compared with each other in one cell.
BLOCK = 4096


def in_cells(rows: DataFrame, group: str, size: str, identity: Column, block: int = BLOCK) -> DataFrame:
    """Add ``cell`` and ``side``, repeating rows of groups that have over ``block`` rows.

    ``size`` names the column with the row count of the group. Two rows of a
    group meet in exactly one cell; in a cell of two blocks, only rows with
    different ``side`` have to be compared; ``side`` is 0 in a cell of one block.
    """
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64(identity), blocks).cast("int")
    cells = F.when(blocks == 1, F.array(F.lit(-1))).otherwise(
        F.transform(
            F.sequence(F.lit(0), blocks - 1),
            lambda other: F.least(own, other) * blocks + F.greatest(own, other),
        )
    )
    spread = rows.select("*", F.explode(cells).alias("cell"))
    low, high = F.floor(F.col("cell") / blocks), F.col("cell") % blocks
    side = F.when((F.col("cell") < 0) | (low == high), 0).when(low == own, 1).otherwise(2)
    return spread.withColumn("side", side).repartition(group, "cell")


def to_compare(side: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """True for the pairs that meet in this cell only: all of one block, or those across two."""
    return (side[first] == 0) | (side[first] != side[second])


def sorted_groups(batches: Iterable[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Whole groups of a sorted stream, many at a time; the first ``n_keys`` columns are the key.

    Only a group that reaches over the end of a batch is carried on, so memory
    follows the batch size and the largest group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = np.flatnonzero(_changes(batch, n_keys))
        if held and _key(held[-1], -1, n_keys) != _key(batch, 0, n_keys):
            yield pa.Table.from_batches(held)
            held = []
        if starts.size:
            last = int(starts[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def group_numbers(table: pa.Table, n_keys: int) -> np.ndarray:
    """Number of each row's group, counted from 0 in the table."""
    return np.concatenate([[0], np.cumsum(_changes(table, n_keys))])


def pairs_within(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs inside sorted groups: neighbours first, then ever further apart."""
    apart = 1
    first = np.flatnonzero(group[1:] == group[:-1])
    while first.size:
        yield first, first + apart
        apart += 1
        first = first[first + apart < group.size]
        first = first[group[first + apart] == group[first]]


def _changes(rows: pa.RecordBatch | pa.Table, n_keys: int) -> np.ndarray:
    """Whether the key changes after each row but the last."""
    out = np.zeros(max(rows.num_rows - 1, 0), dtype=bool)
    for k in range(n_keys):
        values = np.asarray(rows.column(k))
        out |= values[1:] != values[:-1]
    return out


def _key(batch: pa.RecordBatch, row: int, n_keys: int) -> list:
    return [batch.column(k)[row].as_py() for k in range(n_keys)]
