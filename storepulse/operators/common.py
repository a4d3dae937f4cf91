"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Whole messages that one task may hold while it drops copies.
ROWS_PER_TASK = 1_500_000
# Up to so many tasks, a shuffle is written without holding rows (spark.shuffle.sort.bypassMergeThreshold).
UNBUFFERED_TASKS = 200


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order``.

    ``row_number() == 1`` lets the planner insert a partial group limit before
    the shuffle, so even a hot key ships at most one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def one_per_message(df: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Drop redelivered copies.

    Rows sharing ``id_col`` are identical copies, so a whole-row ``distinct``
    is exact. Rows are dealt out by id first, so that no task holds more than
    about ``ROWS_PER_TASK`` of them; a distinct of the input as it lies would
    hold all rows of each input split.
    Operators whose result ignores repeats (sets, minimums, earliest-row
    picks tied on the id) skip this step altogether.
    """
    rows = df.count()
    tasks = max(min(rows // 50_000 + 1, UNBUFFERED_TASKS), rows // ROWS_PER_TASK + 1)
    return df.repartition(tasks, id_col).distinct()


def check_date(d: str) -> str:
    """Return ``d`` when it is a valid 'yyyy-MM-dd' date, else raise ValueError."""
    if not isinstance(d, str) or len(d) != 10:
        raise ValueError(f"not a yyyy-MM-dd date: {d!r}")
    try:
        datetime.strptime(d, "%Y-%m-%d")
    except ValueError as exc:
        raise ValueError(f"not a yyyy-MM-dd date: {d!r}") from exc
    return d


def day_before(d: str) -> str:
    """The calendar day before ``d`` ('2024-03-01' gives '2024-02-29')."""
    return (date.fromisoformat(check_date(d)) - timedelta(days=1)).isoformat()


def latest_value(df: DataFrame, col: str) -> str | None:
    """Greatest value of a column, as a Python value (one aggregate row)."""
    row = df.agg(F.max(col).alias("m")).first()
    return None if row is None else row["m"]


def midpoint(df: DataFrame, col: str) -> int:
    """Integer midpoint of a numeric column's range, used to split a table into two loads."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0
    return (int(row["lo"]) + int(row["hi"]) + 1) // 2


def split_loads(df: DataFrame, col: str, loads: int) -> list[DataFrame]:
    """Split a table into ``loads`` consecutive ranges of a numeric column, as successive loads."""
    if loads <= 1:
        return [df]
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row["lo"] is None:
        return [df]
    lo, hi = int(row["lo"]), int(row["hi"]) + 1
    step = max(1, (hi - lo + loads - 1) // loads)
    bounds = list(range(lo, hi, step)) + [hi]
    return [df.where((F.col(col) >= a) & (F.col(col) < b)) for a, b in zip(bounds[:-1], bounds[1:])]
