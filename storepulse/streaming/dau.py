"""Streaming DAU: first start-up per device and day, across micro-batches.

Each micro-batch is reduced to first start-ups and upserted into the DAU table
(earliest start-up wins), so a start-up that arrives days late still decides
its row, and batch boundaries never change the final table. The table itself
is the only state: nothing grows in a streaming state store, so closed days
cost nothing between batches. A progress table records, per batch, how many
messages arrived more than ``delay_minutes`` behind the stream's progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.activity import with_progress
from storepulse.plans.dau import load_dau, read_dau
from storepulse.session import new_workspace
from storepulse.sinks.keyed_table import read_keyed, upsert
from storepulse.sources import read_landed, read_stream

PROGRESS_SCHEMA = ("batch_id bigint, rows_in bigint, late bigint, max_ts bigint, after_first bigint, "
                   "after_unseen bigint, block bigint")
# Batches per partition of the progress table.
PROGRESS_BLOCK = 10_000


def record_progress(spark: SparkSession, batch: DataFrame, batch_id: int, progress: str, delay_minutes: int,
                    stages: dict) -> dict:
    """Record a batch's rows, its late messages and its de-duplication stage counts.

    A message is late if its ``ts`` is more than the delay below the greatest
    one of all earlier batches and of smaller message ids in its own batch.
    """
    schema = spark.createDataFrame([], PROGRESS_SCHEMA).schema
    stored = read_keyed(spark, progress, schema)
    before = None
    if stored is not None:
        before = stored.where(F.col("batch_id") < batch_id).agg(F.max("max_ts").alias("m")).first()["m"]
    bound = F.greatest(F.col("progress"), F.lit(before).cast("bigint")) - F.lit(int(delay_minutes) * 60_000)
    late = with_progress(batch).where(F.col("ts") < bound).count()
    stats = batch.agg(F.count(F.lit(1)).alias("rows_in"), F.max("ts").alias("max_ts")).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), "rows_in", F.lit(late).cast("bigint").alias("late"),
        "max_ts",
        F.lit(stages["after_first"]).cast("bigint").alias("after_first"),
        F.lit(stages["after_unseen"]).cast("bigint").alias("after_unseen"),
        F.lit(batch_id // PROGRESS_BLOCK).cast("bigint").alias("block"),
    )
    upsert(spark, stats, progress, ["batch_id"], "block", [F.col("batch_id")], compare_cols=["batch_id"])
    return stats.first().asDict()


def dau_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work: str, zone: str, delay_minutes: int) -> None:
    """One micro-batch of the DAU stream: the upsert, then its progress row.

    A replayed batch changes neither the table nor its first progress row.
    """
    batch = batch.checkpoint(eager=True)
    stages = load_dau(spark, batch, work + "/table", zone)
    record_progress(spark, batch, batch_id, work + "/progress", delay_minutes, stages)


def earlier_files(spark: SparkSession, source_dir: str, work: str, **source) -> DataFrame:
    """(file): the files that had landed before the job's first start, and one row without a name.

    They are listed under ``work`` before anything is read, in a single file, so a
    job that stops at any point leaves out the same files when it starts again.
    """
    path, nothing = work + "/earlier_files", spark.createDataFrame([("",)], "file string")
    noted = read_keyed(spark, path, nothing.schema)
    if noted is None or noted.isEmpty():
        landed = read_landed(spark, source_dir, "startup_log", **source)
        found = nothing if landed is None else landed.select(F.col("_metadata.file_path").alias("file")).distinct().union(nothing)
        found.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(nothing.schema).parquet(path)


def start_dau_stream(
    spark: SparkSession,
    source_dir: str,
    work: str,
    zone: str = "UTC",
    delay_minutes: int = 10,
    available_now: bool = False,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    pattern: str | None = None,
    from_latest: bool = False,
):
    """Start the DAU stream reading landed start-up messages; state and progress live under ``work``.

    The trigger is 5 seconds; ``available_now`` drains what has landed and
    stops. Restarting with the same ``work`` resumes after the last committed
    micro-batch, and a replayed batch leaves the table unchanged. With
    ``from_latest`` the first start leaves out what has landed before it.
    """
    stream = read_stream(spark, source_dir, "startup_log", fmt=fmt, files_per_batch=files_per_batch, options=options,
                         pattern=pattern)
    earlier = None
    if from_latest and fmt != "kafka":  # a first start on a bus begins at its latest messages anyway
        earlier = earlier_files(spark, source_dir, work, fmt=fmt, pattern=pattern)
        stream = stream.select("*", F.col("_metadata.file_path").alias("file"))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        if earlier is not None:
            batch = batch.join(earlier, "file", "left_anti").drop("file")
        dau_batch(spark, batch, batch_id, work, zone, delay_minutes)

    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", work + "/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_progress(spark: SparkSession, work: str) -> DataFrame:
    """Per-batch progress rows: rows in, rows judged late, greatest ts, stage counts."""
    stored = read_keyed(spark, work + "/progress", spark.createDataFrame([], PROGRESS_SCHEMA).schema)
    if stored is None:
        return spark.createDataFrame([], PROGRESS_SCHEMA).drop("block")
    return stored.drop("block")


def stream_dau(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Run the DAU stream over the landed start-up log; return the DAU table."""
    work = new_workspace(spark, "dau-stream")
    start_dau_stream(spark, data_dir, work, zone, available_now=True).awaitTermination()
    return read_dau(spark, work + "/table")
