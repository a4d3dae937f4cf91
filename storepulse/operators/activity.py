"""Device activity: start-ups, first start-up per day, seen sets and new devices.

A start-up is a start-up message with a device id. Its log date and hour come
from its epoch-millisecond ``ts`` in an explicit zone. The DAU row of a
(log_date, mid) is the start-up with the smallest ``ts``, then the smallest
``msg_id``, so the result never depends on arrival order or load splits.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.timefmt import log_date, log_hour
from storepulse.operators.common import check_date, first_per_key, one_per_message
from storepulse.schemas import DAU_COLUMNS

# Rows per block for the blocked running maximum in ``late_startups``.
LATENESS_BLOCK = 1 << 20


def with_date_hour(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``log_date`` and ``log_hour`` of ``ts`` in ``zone``."""
    return messages.withColumn("log_date", log_date("ts", zone)).withColumn("log_hour", log_hour("ts", zone))


def startups(startup_log: DataFrame, zone: str = "UTC") -> DataFrame:
    """Start-up messages with a device id, dated in ``zone``.

    Redelivered copies are kept: every consumer is insensitive to them (the
    earliest-row pick ties on ``msg_id`` between identical copies; seen sets,
    first-seen minimums and sketches ignore repeats), which saves a full
    shuffle of the log.
    """
    rows = startup_log.where(F.col("mid").isNotNull())
    return with_date_hour(rows, zone).withColumn("log_type", F.col("type"))


def on_days(startup_log: DataFrame, first: str, last: str) -> DataFrame:
    """Start-ups from ``first`` to ``last`` (UTC dates), as a range of ``ts`` that Parquet can skip by."""
    start = datetime.fromisoformat(f"{check_date(first)}T00:00+00:00")
    end = datetime.fromisoformat(f"{check_date(last)}T00:00+00:00") + timedelta(days=1)
    ts = F.col("ts")
    return startup_log.where((ts >= int(start.timestamp()) * 1000) & (ts < int(end.timestamp()) * 1000))


def latest_log_date(startup_log: DataFrame, zone: str = "UTC") -> str | None:
    """Most recent log date with a start-up: one scan of ``ts``, no shuffle."""
    row = startup_log.where(F.col("mid").isNotNull()).agg(F.max("ts").alias("m")).select(log_date("m", zone)).first()
    return None if row is None else row[0]


def first_startup(starts: DataFrame) -> DataFrame:
    """Each device's earliest start-up per log date, with the whole row.

    Ties on ``ts`` go to the smaller ``msg_id``. Keyed by (log_date, mid), so a
    device seen just before and after midnight keeps one row per day.
    """
    first = first_per_key(starts, ["log_date", "mid"], [F.col("ts"), F.col("msg_id")])
    return first.select(*DAU_COLUMNS)


def first_startup_with_id(starts: DataFrame) -> DataFrame:
    """Like :func:`first_startup`, keeping ``msg_id`` for later upserts."""
    first = first_per_key(starts, ["log_date", "mid"], [F.col("ts"), F.col("msg_id")])
    return first.select(*DAU_COLUMNS, "msg_id")


def dau_rows(startup_log: DataFrame, zone: str = "UTC") -> DataFrame:
    """The daily active device rows of a whole start-up log."""
    return first_startup(startups(startup_log, zone))


def message_date_hour(startup_log: DataFrame, zone: str = "UTC") -> DataFrame:
    """One row per distinct message: its ``ts`` and local date and hour."""
    rows = one_per_message(startup_log.select("msg_id", "ts"))
    return with_date_hour(rows, zone)


def seen_devices(starts: DataFrame) -> DataFrame:
    """Distinct (log_date, mid) pairs; ``mid`` compared exactly."""
    return starts.select("log_date", "mid").distinct()


def unseen_devices(batch_starts: DataFrame, seen: DataFrame) -> DataFrame:
    """First start-ups of a batch for (log_date, mid) keys not already seen.

    The seen set grows with daily activity, so it is not broadcast by hint;
    the planner and AQE pick the join from measured sizes.
    """
    return first_startup(batch_starts).join(seen, ["log_date", "mid"], "left_anti")


def dedup_stage_counts(startup_log: DataFrame, cut: int, zone: str = "UTC") -> DataFrame:
    """Row counts of the batch ``msg_id >= cut``: rows in, after in-batch
    first-per-device, and after dropping keys seen before ``cut``.

    One grouping by (log_date, mid) serves all three counts; repeats and
    null devices count in ``rows_in`` only.
    """
    in_batch = F.col("msg_id") >= F.lit(cut)
    per_key = (
        startup_log.withColumn("log_date", log_date("ts", zone))
        .groupBy("log_date", "mid")
        .agg(
            F.count_if(in_batch).alias("batch_rows"),
            F.max(~in_batch).alias("seen_before"),
        )
    )
    keyed = F.col("mid").isNotNull() & (F.col("batch_rows") > 0)
    return per_key.agg(
        F.coalesce(F.sum("batch_rows"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count_if(keyed).alias("after_first"),
        F.count_if(keyed & ~F.col("seen_before")).alias("after_unseen"),
    )


def device_first_seen(starts: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each device's first active date and its earliest ``ts`` on that date.

    The date is monotone in ``ts`` for a fixed zone, so both come from one
    ``min(ts)`` per device, a fixed-width hash aggregate with map-side combine.
    """
    per_device = starts.groupBy("mid").agg(F.min("ts").alias("first_ts"))
    return per_device.select("mid", log_date("first_ts", zone).alias("first_date"), "first_ts")


def new_device_count(first_seen: DataFrame, d: str) -> DataFrame:
    """Devices whose first date is ``d``: one row, 0 when none."""
    counted = first_seen.where(F.col("first_date") == F.lit(d)).agg(F.count(F.lit(1)).alias("new_devices"))
    return counted.select(F.lit(d).alias("log_date"), "new_devices")


def with_progress(startup_log: DataFrame) -> DataFrame:
    """(msg_id, ts, progress): per message, the greatest ``ts`` of messages with smaller ids.

    The running maximum is computed in blocks of ``msg_id``: a per-block
    maximum, an exclusive prefix over the (few) block rows, then a running
    maximum inside each block, so no task ever sees the whole stream. Inside
    a block the frame is a RANGE over ``msg_id`` ending just below the row's
    own id, which leaves out the message's own redelivered copies; the copies
    are then dropped with ``lag`` over the same window, so de-duplication
    costs no extra shuffle.
    """
    msgs = startup_log.select("msg_id", "ts").withColumn("block", F.floor(F.col("msg_id") / F.lit(LATENESS_BLOCK)))
    block_max = msgs.groupBy("block").agg(F.max("ts").alias("block_max"))
    before_block = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_max.select("block", F.max("block_max").over(before_block).alias("prefix_max"))
    by_id = Window.partitionBy("block").orderBy("msg_id")
    earlier_ids = by_id.rangeBetween(Window.unboundedPreceding, -1)
    return (
        msgs.join(block_prefix, "block", "left")
        .withColumn("progress", F.greatest(F.col("prefix_max"), F.max("ts").over(earlier_ids)))
        .withColumn("copy", F.lag("msg_id").over(by_id) == F.col("msg_id"))
        .where(~F.coalesce(F.col("copy"), F.lit(False)))
        .select("msg_id", "ts", "progress")
    )


def late_startups(startup_log: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Per UTC date: messages, late messages and the largest shortfall.

    Arrival order is ``msg_id`` order. A message is late when its ``ts`` is
    below the greatest ``ts`` of messages with smaller ids, minus the delay;
    the shortfall is how far below that bound it falls.
    """
    shortfall = F.col("progress") - F.lit(int(delay_minutes) * 60_000) - F.col("ts")
    flagged = with_progress(startup_log).withColumn("shortfall", F.when(shortfall > 0, shortfall))
    return (
        flagged.withColumn("log_date", log_date("ts", "UTC"))
        .groupBy("log_date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("shortfall").alias("late"),
            F.coalesce(F.max("shortfall"), F.lit(0)).cast("bigint").alias("max_lag_ms"),
        )
    )


def clean_area(area):
    """Area with surrounding white space removed and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(area, r"(?U)^\s+|\s+$", ""))


def dau_by_area(dau: DataFrame) -> DataFrame:
    """DAU rows counted per (log_date, cleaned area); a null area is its own group."""
    return dau.groupBy("log_date", clean_area(F.col("area")).alias("area")).agg(F.count(F.lit(1)).alias("dau"))


def dau_approx(starts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct devices per date.

    Sketches merge map-side, so only one small register array per date and
    partition is shuffled; repeats never inflate the estimate. At ``rsd``
    0.01 the 3-sigma error stays within 3%.
    """
    return starts.groupBy("log_date").agg(F.approx_count_distinct("mid", rsd).cast("bigint").alias("approx_dau"))


RETENTION_DAYS = (1, 3, 7)


def retention(dau: DataFrame, days: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """Per first-active date: cohort size and how many of its devices are active again N days later.

    A device's first date is the minimum of its DAU dates, taken with a
    window over the device's own DAU rows (at most one per day), so the whole
    job is one shuffle by device plus a small aggregate by date.
    """
    first = F.min("log_date").over(Window.partitionBy("mid"))
    rows = dau.select("mid", "log_date").withColumn("first_date", first)
    gap = F.datediff(F.to_date("log_date"), F.to_date("first_date"))
    counts = rows.groupBy("first_date").agg(
        F.count_if(gap == 0).alias("cohort"), *[F.count_if(gap == n).alias(f"day{n}") for n in days]
    )
    shares = [
        (F.col(f"day{n}") / F.col("cohort")).cast("double").alias(f"day{n}_share") for n in days
    ]
    return counts.select("first_date", "cohort", *[f"day{n}" for n in days], *shares)
