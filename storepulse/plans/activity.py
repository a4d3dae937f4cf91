"""Device activity queries over the raw start-up and event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import activity as act
from storepulse.operators import alerts as al
from storepulse.operators.common import check_date, midpoint, one_per_message
from storepulse.sources import read_table


def startup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "startup_log")


def dau(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """DAU rows of the whole start-up log."""
    return act.dau_rows(startup_log(spark, data_dir), zone)


def first_startup(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Each device's earliest start-up per log date."""
    return dau(spark, data_dir, zone)


def log_date_hour(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Local date and hour of every distinct start-up message."""
    return act.message_date_hour(startup_log(spark, data_dir), zone)


def seen_devices(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Per log date, the devices already seen."""
    return act.seen_devices(act.startups(startup_log(spark, data_dir), zone))


def unseen_devices(spark: SparkSession, data_dir: str, cut: int | None = None, zone: str = "UTC") -> DataFrame:
    """First start-ups of the load ``msg_id >= cut`` for keys not seen before it.

    Without ``cut`` the log is split at the midpoint of its message ids.
    """
    log = startup_log(spark, data_dir)
    cut = midpoint(log, "msg_id") if cut is None else cut
    starts = act.startups(log, zone)
    seen = act.seen_devices(starts.where(F.col("msg_id") < cut))
    return act.unseen_devices(starts.where(F.col("msg_id") >= cut), seen)


def dedup_stage_counts(spark: SparkSession, data_dir: str, cut: int | None = None, zone: str = "UTC") -> DataFrame:
    """Counts of the load ``msg_id >= cut``: in, after first-per-device, after dropping seen keys."""
    log = startup_log(spark, data_dir)
    cut = midpoint(log, "msg_id") if cut is None else cut
    return act.dedup_stage_counts(log, cut, zone)


def new_devices(spark: SparkSession, data_dir: str, d: str | None = None) -> DataFrame:
    """Devices first seen on ``d`` (default: the latest log date)."""
    log = startup_log(spark, data_dir)
    d = check_date(d or act.latest_log_date(log) or "1970-01-01")
    return act.new_device_count(act.device_first_seen(act.startups(log)), d)


def late_startups(spark: SparkSession, data_dir: str, delay_minutes: int = 10) -> DataFrame:
    """Per date, start-up messages arriving more than ``delay_minutes`` behind the stream."""
    return act.late_startups(startup_log(spark, data_dir), delay_minutes)


def dau_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU per date and cleaned area."""
    return act.dau_by_area(dau(spark, data_dir))


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate DAU per date from mergeable sketches."""
    return act.dau_approx(act.startups(startup_log(spark, data_dir)))


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event messages with redelivered copies dropped."""
    return one_per_message(read_table(spark, data_dir, "event_log"))


def device_event_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device's actions per day, in time order."""
    return al.device_event_lists(read_table(spark, data_dir, "event_log"))


def dau_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-1, day-3 and day-7 device retention per first-active date."""
    return act.retention(dau(spark, data_dir))
