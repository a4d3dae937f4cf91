"""The DAU job: keep each device's first start-up per day in a stored table.

The table is partitioned by ``log_date`` and keyed by (log_date, mid). Every
load reduces its start-ups to first start-ups, then upserts them so that the
earliest start-up wins: late rows in a later load correct the day, and
loading a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import activity as act
from storepulse.operators import logs as lg
from storepulse.operators.common import check_date, first_per_key, latest_value, midpoint, split_loads
from storepulse.schemas import DAU_COLUMNS
from storepulse.session import new_workspace
from storepulse.sinks.keyed_table import bucket_of, read_keyed, replace_partitions, upsert
from storepulse.sources import read_table

DAU_KEY = ["log_date", "mid"]


def earliest():
    """Row preference of the DAU table: smallest ts, then smallest message id."""
    return [F.col("ts"), F.col("msg_id")]


def load_dau(spark: SparkSession, startup_batch: DataFrame, table: str, zone: str = "UTC", notes: str | None = None) -> dict:
    """Upsert one load of start-up messages into the DAU table at ``table``.

    Returns the load's counts: rows in, keys after in-load first-per-device,
    and keys not stored before. With ``notes`` the dates that change are noted there.
    """
    rows_in = startup_batch.count()
    firsts = act.first_startup_with_id(act.startups(startup_batch, zone))
    counts = upsert(spark, firsts, table, DAU_KEY, "log_date", earliest(), count_keys=True,
                    compare_cols=["ts", "msg_id"], notes=notes)
    return {"rows_in": rows_in, "after_first": counts["keys"], "after_unseen": counts["new_keys"]}


def read_dau(spark: SparkSession, table: str) -> DataFrame:
    """The stored DAU rows (without the load bookkeeping column)."""
    schema = spark.createDataFrame([], _dau_stored_schema()).schema
    stored = read_keyed(spark, table, schema)
    if stored is None:
        return spark.createDataFrame([], schema).select(*DAU_COLUMNS)
    return stored.where(F.col("mid").isNotNull()).select(*DAU_COLUMNS)


def _dau_stored_schema() -> str:
    text_cols = [c for c in DAU_COLUMNS if c != "ts"]
    return ", ".join(f"{c} string" for c in text_cols) + ", ts bigint, msg_id bigint"


def read_dau_day(spark: SparkSession, table: str, d: str) -> DataFrame:
    """One day of the stored DAU table; only that date's partition is read."""
    return read_dau(spark, table).where(F.col("log_date") == F.lit(check_date(d)))


def dau_load(spark: SparkSession, data_dir: str, zone: str = "UTC", loads: int = 1) -> DataFrame:
    """Run the DAU job over the start-up log in ``loads`` loads split by msg_id; read the table back.

    Each load's counts (rows in, after in-load first-per-device, after
    dropping stored keys) are kept beside the table in ``load_counts``.
    """
    log = read_table(spark, data_dir, "startup_log")
    work = new_workspace(spark, "dau")
    counts = []
    for n, part in enumerate(split_loads(log, "msg_id", loads)):
        counts.append((n, *[int(v) for v in load_dau(spark, part, work + "/table", zone).values()]))
    spark.createDataFrame(counts, LOAD_COUNTS_SCHEMA).write.mode("overwrite").parquet(work + "/load_counts")
    return read_dau(spark, work + "/table")


LOAD_COUNTS_SCHEMA = "load bigint, rows_in bigint, after_first bigint, after_unseen bigint"


def dau_upsert(spark: SparkSession, data_dir: str, cut: int | None = None, zone: str = "UTC") -> DataFrame:
    """Upsert load A (msg_id < cut), then B, then B again; return the table."""
    log = read_table(spark, data_dir, "startup_log")
    cut = midpoint(log, "msg_id") if cut is None else cut
    table = new_workspace(spark, "dau-upsert") + "/table"
    batch_a = log.where(F.col("msg_id") < cut)
    batch_b = log.where(F.col("msg_id") >= cut)
    for batch in (batch_a, batch_b, batch_b):
        load_dau(spark, batch, table, zone)
    return read_dau(spark, table)


def fact_day_scan(spark: SparkSession, data_dir: str, d: str | None = None) -> DataFrame:
    """Build the DAU table, then read one day of it (default: its latest date) by partition."""
    log = read_table(spark, data_dir, "startup_log")
    table = new_workspace(spark, "dau-scan") + "/table"
    load_dau(spark, log, table)
    d = d or latest_value(read_dau(spark, table).select("log_date"), "log_date") or "1970-01-01"
    return read_dau_day(spark, table, d)


def raw_first_startups(log_lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """DAU rows from raw collector lines: earliest receive time, then smallest line id."""
    starts = lg.raw_startups(log_lines, zone)
    firsts = first_per_key(starts, DAU_KEY, [F.col("ts"), F.col("line_id")])
    return firsts.select(*DAU_COLUMNS, F.col("line_id").alias("msg_id"))


def dau_from_raw_logs(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Raw lines to the DAU table: rejects written apart, DAU table partitioned by log date."""
    lines = read_table(spark, data_dir, "log_lines")
    work = new_workspace(spark, "dau-raw")
    lg.rejects(lines).write.mode("overwrite").parquet(work + "/rejects")
    upsert(spark, raw_first_startups(lines, zone), work + "/table", DAU_KEY, "log_date", earliest(),
           compare_cols=["ts", "msg_id"])
    return read_dau(spark, work + "/table")


def repair_dau_day(spark: SparkSession, archive: DataFrame, table: str, d: str, zone: str = "UTC") -> None:
    """Rebuild the DAU partition of ``d`` from archived stamped lines; other dates stay.

    ``archive`` has (line_id, log_date, value) with the archive folder's date.
    A log's ts is its receive time, so in UTC the start-ups of ``d`` all live
    in the archive folder of ``d`` and only that folder is read.
    """
    check_date(d)
    if zone.upper() == "UTC":
        archive = archive.where(F.col("log_date") == F.lit(d))
    lines = archive.select("line_id", F.lit(None).cast("timestamp").alias("recv_ts"), F.col("value").alias("body"))
    # The archived text already carries the receive time as ts.
    ts = F.get_json_object(F.col("body"), "$.ts").cast("bigint")
    stamped = lines.withColumn("recv_ts", F.timestamp_millis(ts))
    # Cut here, as filters on decoded fields would otherwise take each line's text apart once more.
    stamped = stamped.checkpoint(eager=True)
    firsts = raw_first_startups(stamped, zone).where(F.col("log_date") == F.lit(d))
    # Only partitions with a row are replaced, so a day without start-ups gets one that no reader shows.
    blank = spark.createDataFrame([(d,)], "log_date string").select(
        *[F.col(c) if c == "log_date" else F.lit(None).cast(t).alias(c) for c, t in firsts.dtypes]
    )
    replace_partitions(spark, firsts.unionByName(blank), table, "log_date")


def dau_day_repair(spark: SparkSession, data_dir: str, d: str | None = None, zone: str = "UTC") -> DataFrame:
    """Archive the raw lines, store their DAU, then rebuild day ``d`` from the archive and return it."""
    from storepulse.plans.collector import archive_lines, read_archive

    lines = read_table(spark, data_dir, "log_lines")
    work = new_workspace(spark, "dau-repair")
    archive_lines(spark, lines, work + "/archive")
    table = work + "/table"
    upsert(spark, raw_first_startups(lines, zone), table, DAU_KEY, "log_date", earliest(), compare_cols=["ts", "msg_id"])
    d = d or latest_value(read_dau(spark, table).select("log_date"), "log_date") or "1970-01-01"
    repair_dau_day(spark, read_archive(spark, work + "/archive"), table, d, zone)
    return read_dau_day(spark, table, d)


FIRST_SEEN_BUCKETS = 64
FIRST_SEEN_SCHEMA = "mid string, first_date string, first_ts bigint, bucket int"


def load_first_seen(spark: SparkSession, startup_batch: DataFrame, table: str, zone: str = "UTC") -> dict:
    """Upsert a load's devices into the first-seen table; an earlier start-up moves a device's date back.

    The table is keyed by ``mid`` and partitioned by a hash bucket of it, so a
    device never changes partition when its first date moves.
    """
    firsts = act.device_first_seen(act.startups(startup_batch, zone), zone)
    firsts = firsts.withColumn("bucket", bucket_of(F.col("mid"), FIRST_SEEN_BUCKETS))
    return upsert(spark, firsts, table, ["mid"], "bucket", [F.col("first_ts")], compare_cols=["first_ts"])


def read_first_seen(spark: SparkSession, table: str) -> DataFrame:
    stored = read_keyed(spark, table, spark.createDataFrame([], FIRST_SEEN_SCHEMA).schema)
    if stored is None:
        return spark.createDataFrame([], FIRST_SEEN_SCHEMA).drop("bucket")
    return stored.drop("bucket")


def device_first_seen(spark: SparkSession, data_dir: str, zone: str = "UTC", loads: int = 1) -> DataFrame:
    """Maintain the first-seen table over the start-up log in ``loads`` loads; read it back."""
    table = new_workspace(spark, "first-seen") + "/table"
    for part in split_loads(read_table(spark, data_dir, "startup_log"), "msg_id", loads):
        load_first_seen(spark, part, table, zone)
    return read_first_seen(spark, table)
