"""The stored hourly report: active devices and order value by date and hour.

Each load notes which dates of the DAU and order tables it changes. A refresh
reads only those dates, replaces their part of the report and clears the notes.
A refresh that fails in between is repeated by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.common import split_loads
from storepulse.operators.reports import AMOUNT, METRICS, metric_rows
from storepulse.plans.dau import load_dau, read_dau
from storepulse.plans.orders import load_orders, read_orders
from storepulse.session import new_workspace
from storepulse.sinks.keyed_table import clear_changes, noted_changes, read_keyed, replace_partitions
from storepulse.sources import read_table

REPORT_SCHEMA = f"hour string, value {AMOUNT}, metric string, log_date string"
REPORT_COLUMNS = ["metric", "log_date", "hour", "value"]


def changed_dates(work: str, metric: str) -> str:
    """Where loads note the dates whose ``metric`` they change."""
    return f"{work}/changed/{metric}"


def load_facts(spark: SparkSession, startups: DataFrame | None, changes: DataFrame | None, work: str) -> None:
    """Load start-up messages and change entries into the DAU and order tables under ``work``."""
    if startups is not None:
        load_dau(spark, startups, work + "/dau", notes=changed_dates(work, "dau"))
    if changes is not None:
        load_orders(spark, changes, work, notes=changed_dates(work, "order_amount"))


def refresh_report(spark: SparkSession, work: str) -> list[str]:
    """Recompute the report for the dates that changed since the last refresh; return them as metric/date."""
    done = []
    for metric in METRICS:
        dates = noted_changes(spark, changed_dates(work, metric))
        if not dates:
            continue
        facts = (read_dau(spark, work + "/dau"), None) if metric == "dau" else (None, read_orders(spark, work))
        rows = metric_rows(metric, *facts).where(F.col("day_date").isin(dates))
        hours = rows.groupBy(F.col("day_date").alias("log_date"), "hour").agg(F.coalesce(F.sum("v"), F.lit(0)).cast(AMOUNT).alias("value"))
        # Only dates with a row are replaced, so each gets one that no reader shows.
        blank = spark.createDataFrame([(d,) for d in dates], "log_date string").select(
            "log_date", F.lit(None).cast("string").alias("hour"), F.lit(None).cast(AMOUNT).alias("value")
        )
        report = hours.unionByName(blank).withColumn("metric", F.lit(metric))
        replace_partitions(spark, report, work + "/hourly", ["metric", "log_date"])
        clear_changes(spark, changed_dates(work, metric))
        done += [f"{metric}/{d}" for d in dates]
    return done


def read_report(spark: SparkSession, work: str) -> DataFrame:
    """(metric, log_date, hour, value) of the stored report; hours without rows are absent."""
    nothing = spark.createDataFrame([], REPORT_SCHEMA)
    stored = read_keyed(spark, work + "/hourly", nothing.schema)
    return (nothing if stored is None else stored).where(F.col("hour").isNotNull()).select(*REPORT_COLUMNS)


def hourly_report_refresh(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Load both logs in ``loads`` loads, refresh the report after each, and return it."""
    work = new_workspace(spark, "hourly-report")
    startups = split_loads(read_table(spark, data_dir, "startup_log"), "msg_id", loads)
    changes = split_loads(read_table(spark, data_dir, "order_changes"), "entry_id", loads)
    for n in range(max(len(startups), len(changes))):
        load_facts(spark, *(parts[n] if n < len(parts) else None for parts in (startups, changes)), work)
        refresh_report(spark, work)
    return read_report(spark, work)
