"""The coupon-abuse job in batch, and its keyed alert store.

Alerts are keyed by ``alert_id`` (device and minute) and stored partitioned by
the UTC date of the alert; writing an id again replaces it and an empty
batch writes nothing. Each alert is also written as one JSON line to the
alert log, the text form operators read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.timefmt import log_date
from storepulse.operators import alerts as al
from storepulse.operators.common import midpoint
from storepulse.operators.rings import coupon_rings
from storepulse.schemas import ALERT_COLUMNS
from storepulse.session import new_workspace
from storepulse.sinks.keyed_table import read_keyed, upsert
from storepulse.sources import read_table

ALERT_SCHEMA = "alert_id string, mid string, uids array<string>, item_ids array<string>, events array<string>, ts bigint, day string"
LINE_SCHEMA = ("alert_id string, mid string, uids array<string>, itemIds array<string>, events array<string>, "
               "ts bigint, day string")


def _events(spark, data_dir):
    return read_table(spark, data_dir, "event_log")


def device_coupon_profile(spark: SparkSession, data_dir: str, length_ms: int = al.DEFAULT_LENGTH_MS,
                          slide_ms: int = al.DEFAULT_SLIDE_MS) -> DataFrame:
    return al.window_profiles(al.device_events(_events(spark, data_dir)), length_ms, slide_ms)


def alert_rule(spark: SparkSession, data_dir: str, length_ms: int = al.DEFAULT_LENGTH_MS,
               slide_ms: int = al.DEFAULT_SLIDE_MS, min_accounts: int = al.DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    events = al.candidate_events(al.device_events(_events(spark, data_dir)), length_ms, min_accounts)
    return al.alerting_windows(al.window_profiles(events, length_ms, slide_ms), min_accounts)


def alert_record(spark: SparkSession, data_dir: str, length_ms: int = al.DEFAULT_LENGTH_MS,
                 slide_ms: int = al.DEFAULT_SLIDE_MS, min_accounts: int = al.DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    return al.alert_records(_events(spark, data_dir), length_ms, slide_ms, min_accounts)


def alert_per_minute(spark: SparkSession, data_dir: str, length_ms: int = al.DEFAULT_LENGTH_MS,
                     slide_ms: int = al.DEFAULT_SLIDE_MS, min_accounts: int = al.DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    return al.alerts(_events(spark, data_dir), length_ms, slide_ms, min_accounts)


def store_alerts(spark: SparkSession, alerts: DataFrame, store: str) -> dict:
    """Upsert alerts into the keyed store (last write wins) and their JSON lines into the alert log."""
    # Materialise the batch once; both stores read the same rows.
    dated = alerts.withColumn("day", log_date("ts", "UTC")).checkpoint(eager=True)
    counts = upsert(spark, dated, store + "/alerts", ["alert_id"], "day", [F.col("ts").desc()], batch_wins=True)
    # The alert log holds one JSON object per line: the alert id and the alert's fields.
    lines = dated.select("alert_id", "mid", "uids", F.col("item_ids").alias("itemIds"), "events", "ts", "day")
    upsert(spark, lines, store + "/alert_log", ["alert_id"], "day", [F.col("alert_id")], fmt="json", batch_wins=True)
    return counts


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    stored = read_keyed(spark, store + "/alerts", spark.createDataFrame([], ALERT_SCHEMA).schema)
    if stored is None:
        return spark.createDataFrame([], ALERT_SCHEMA).select(*ALERT_COLUMNS)
    return stored.select(*ALERT_COLUMNS)


def read_alert_log(spark: SparkSession, store: str) -> DataFrame:
    """(alert_id, line) of every alert in the alert log, the line as JSON text."""
    stored = read_keyed(spark, store + "/alert_log", spark.createDataFrame([], LINE_SCHEMA).schema, "json")
    if stored is None:
        return spark.createDataFrame([], "alert_id string, line string")
    return stored.select("alert_id", F.to_json(F.struct("mid", "uids", "itemIds", "events", "ts")).alias("line"))


def coupon_alert_scan(spark: SparkSession, data_dir: str, length_ms: int = al.DEFAULT_LENGTH_MS,
                      slide_ms: int = al.DEFAULT_SLIDE_MS, min_accounts: int = al.DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    """The batch coupon-abuse job: detect, store by alert id, log as JSON lines; read the store back."""
    store = new_workspace(spark, "alerts")
    store_alerts(spark, al.alerts(_events(spark, data_dir), length_ms, slide_ms, min_accounts), store)
    return read_alerts(spark, store)


def alert_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alerts in two batches split by alert time, the second twice; read the store back."""
    alerts = al.alerts(_events(spark, data_dir)).checkpoint(eager=True)
    cut = midpoint(alerts, "ts")
    store = new_workspace(spark, "alert-upsert")
    for batch in (alerts.where(F.col("ts") < cut), alerts.where(F.col("ts") >= cut), alerts.where(F.col("ts") >= cut)):
        store_alerts(spark, batch, store)
    return read_alerts(spark, store)


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each alert as one JSON line to the alert log; read the lines back."""
    store = new_workspace(spark, "alert-lines")
    store_alerts(spark, al.alerts(_events(spark, data_dir)), store)
    return read_alert_log(spark, store)


def coupon_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices grouped into rings of devices and accounts linked by coupon claims."""
    return coupon_rings(spark, _events(spark, data_dir))
