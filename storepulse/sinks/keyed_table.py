"""Keyed, partitioned tables on plain files, with idempotent upserts.

An upsert compares the batch with the stored rows of the partitions it
touches (reading only the columns the comparison needs), appends rows for
new keys, and rewrites only the partitions where a stored key is replaced,
after cutting the lineage with a reliable ``checkpoint()`` so the write never
reads the files it replaces. Applying the same batch twice leaves the table
unchanged, and the common streaming case (new keys, replays) rewrites nothing.

Each key must always map to the same partition (a date inside the key, or a
hash bucket of it). The rewrite is idempotent but not atomic; at larger
scale a table format with ``MERGE INTO`` does the same in one commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.operators.common import first_per_key

NOTES_SCHEMA = "partition string"


def read_keyed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame | None:
    """The stored table, or None when nothing has been written yet."""
    try:
        df = spark.read.schema(schema).format(fmt).load(path)
        df.schema  # resolve the path now
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def touched_partitions(batch: DataFrame, partition_col: str) -> list:
    """Distinct partition values of a batch: one row per partition, never per record."""
    return [r[0] for r in batch.select(partition_col).distinct().collect()]


def unstored(batch: DataFrame, stored: DataFrame | None, key: list[str], partition_col: str,
             prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Rows of a batch of messages to append: one of each key that ``stored`` lacks.

    Rows with equal keys are copies of one message. ``stored`` has at least the
    key and partition columns. Only keys are grouped and joined. The rows move
    in a shuffle only if some keys repeat or are stored, so new messages, the
    usual case, pass straight through. The batch is read more than once, so
    costly steps belong in ``prepare``: it makes the rows to append from those
    of the batch that are not stored, may drop some, and keeps the key.
    """
    keys = batch.groupBy(*key, partition_col).agg((F.count(F.lit(1)) > 1).alias("repeated"))
    if stored is None:
        again = keys.where("repeated").withColumn("stored", F.lit(False))
    else:
        present = stored.where(F.col(partition_col).isin(touched_partitions(batch, partition_col)))
        present = present.select(*key).distinct().withColumn("stored", F.lit(True))
        again = keys.join(present, key, "left").withColumn("stored", F.coalesce("stored", F.lit(False))).where("repeated OR stored")
    again = again.select(*key, "stored").checkpoint(eager=True)
    if again.isEmpty():
        return prepare(batch) if prepare else batch
    new = batch.join(again, key, "left_anti")
    copies = batch.join(again.where("NOT stored"), key, "left_semi")
    if prepare:
        # Without these checkpoints, filters in prepare would run before the joins, on the whole batch.
        new, copies = prepare(new.checkpoint(eager=True)), prepare(copies.checkpoint(eager=True))
    return new.unionByName(copies.dropDuplicates(key))


def append_messages(spark: SparkSession, batch: DataFrame, path: str, key: list[str], partition_col: str) -> None:
    """Append one of each message of a batch whose key the table at ``path`` lacks.

    Rows with equal keys are copies of one message. One shuffle by ranges of
    partition and key brings copies together and gives each partition folder few
    files, whatever its share of the rows. The batch is read more than once.
    """
    # Otherwise an empty batch would be read for each step below, and leave an empty table to compare the next one with.
    if batch.isEmpty():
        return
    stored = read_keyed(spark, path, batch.schema)
    if stored is not None:
        present = stored.where(F.col(partition_col).isin(touched_partitions(batch, partition_col))).select(*key)
        present = present.join(batch.select(*key), key, "left_semi").checkpoint(eager=True)
        if not present.isEmpty():
            batch = batch.join(present, key, "left_anti")
    place = [partition_col, *key]
    rows = batch.repartitionByRange(*place).dropDuplicates(place)
    rows.write.mode("append").option("compression", "zstd").partitionBy(partition_col).parquet(path)


def note_changes(spark: SparkSession, notes: str, partitions: list) -> None:
    """Add partition values to the list at ``notes`` of those that were, or may have been, written."""
    if partitions:
        spark.createDataFrame([(str(p),) for p in partitions], NOTES_SCHEMA).coalesce(1).write.mode("append").parquet(notes)


def noted_changes(spark: SparkSession, notes: str) -> list[str]:
    """Distinct partition values noted since the last :func:`clear_changes`."""
    noted = read_keyed(spark, notes, spark.createDataFrame([], NOTES_SCHEMA).schema)
    return [] if noted is None else sorted(r[0] for r in noted.distinct().collect())


def clear_changes(spark: SparkSession, notes: str) -> None:
    """Empty the list at ``notes``, once whatever depends on those partitions is up to date."""
    spark.createDataFrame([], NOTES_SCHEMA).write.mode("overwrite").parquet(notes)


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key: list[str],
    partition_col: str,
    prefer: list[Column],
    fmt: str = "parquet",
    batch_wins: bool = False,
    count_keys: bool = False,
    compare_cols: list[str] | None = None,
    notes: str | None = None,
) -> dict:
    """Merge ``batch`` into the table at ``path``; per key the row first in ``prefer`` wins.

    Only what changes is written. The batch is compared with the stored
    rows of the partitions it touches, reading just the key, partition and
    ``compare_cols`` columns (the ones ``prefer`` orders by; all columns when
    not given). Batch rows for new keys are appended; partitions where a
    stored key loses to a batch row are rewritten; a replayed batch writes
    nothing. On a tie the stored row stays.

    With ``batch_wins`` a batch row replaces a stored row of the same key
    whatever ``prefer`` says (last write wins) unless it is identical;
    ``prefer`` then only orders rows inside the batch. With ``count_keys``
    the result counts the keys offered and those not stored before. With
    ``notes`` the partitions that change are noted there before they are
    written, so that a crash in between loses none of them.
    """
    reduced = first_per_key(batch, key, prefer).checkpoint(eager=True)
    parts = touched_partitions(reduced, partition_col)
    counts = {"partitions": len(parts)}
    if not parts:
        return counts | ({"keys": 0, "new_keys": 0} if count_keys else {})
    stored = read_keyed(spark, path, reduced.schema, fmt)
    if stored is None:
        if count_keys:
            n = reduced.count()
            counts |= {"keys": n, "new_keys": n}
        if notes:
            note_changes(spark, notes, parts)
        write_partitions(reduced, path, partition_col, fmt)
        return counts
    existing = stored.where(F.col(partition_col).isin(parts)).select(*reduced.columns)
    if batch_wins:
        winners = reduced.join(existing, reduced.columns, "left_anti")
    else:
        cols = list(dict.fromkeys(key + [partition_col] + (compare_cols or reduced.columns)))
        tagged = existing.select(*cols).withColumn("_src", F.lit(0)).unionByName(
            reduced.select(*cols).withColumn("_src", F.lit(1))
        )
        won = first_per_key(tagged, key, prefer + [F.col("_src")]).where(F.col("_src") == 1).select(*key)
        winners = reduced.join(won, key, "left_semi")
    winners = winners.checkpoint(eager=True)
    if notes:
        note_changes(spark, notes, touched_partitions(winners, partition_col))
    stored_keys = existing.select(*key)
    replacing = winners.join(stored_keys, key, "left_semi")
    rewrite = touched_partitions(replacing, partition_col)
    if count_keys:
        counts |= {"keys": reduced.count(), "new_keys": winners.count() - replacing.count()}
    if rewrite:
        in_rewrite = F.col(partition_col).isin(rewrite)
        kept = existing.where(in_rewrite).join(winners.select(*key), key, "left_anti")
        merged = kept.unionByName(winners.where(in_rewrite)).checkpoint(eager=True)
        write_partitions(merged, path, partition_col, fmt, "overwrite")
        winners = winners.where(~in_rewrite)
    write_partitions(winners, path, partition_col, fmt)
    return counts


def write_partitions(rows: DataFrame, path: str, partition_cols: str | list[str], fmt: str = "parquet", mode: str = "append") -> None:
    """Append rows, or with mode ``overwrite`` replace the partitions present in them.

    The rows are rebalanced on the partition columns: each partition folder gets
    a few files instead of one per task, and AQE splits an oversized partition
    across tasks instead of sending it all to one.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else partition_cols
    (
        rows.hint("rebalance", *cols)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )


def replace_partitions(
    spark: SparkSession, rows: DataFrame, path: str, partition_cols: str | list[str], fmt: str = "parquet"
) -> None:
    """Replace whole partitions with ``rows``; partitions absent from ``rows`` stay as they were."""
    write_partitions(rows.checkpoint(eager=True), path, partition_cols, fmt, "overwrite")


def bucket_of(key: Column, buckets: int) -> Column:
    """Stable hash bucket of a key, for tables whose key has no natural partition."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
