"""Report queries of the dashboard service.

Each report takes a date ``d``; without one it reports the latest date that
has rows, the way the dashboard shows 'today'. With ``store``, the folder that
:func:`load_store` keeps up to date, a report reads only the partitions of its
dates. Without it, DAU rows and orders are derived from the raw logs and the
change feed with the same operators the loading jobs use, and the result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import activity as act
from storepulse.operators import orders as od
from storepulse.operators import reports as rp
from storepulse.operators import sales as sl
from storepulse.operators.common import check_date, day_before, latest_value
from storepulse.plans.dau import load_first_seen, read_dau, read_first_seen
from storepulse.plans.hourly_report import load_facts
from storepulse.plans.orders import read_orders
from storepulse.sources import read_table


def load_store(spark: SparkSession, startups: DataFrame, changes: DataFrame, store: str) -> None:
    """Load start-up messages and change entries into the tables that reports read."""
    load_facts(spark, startups, changes, store)
    load_first_seen(spark, startups, store + "/first_seen")


def _dau(spark, data_dir, store: str | None, day: str | None = None):
    """DAU rows; with ``day``, those of that day and the day before, read from their start-ups alone."""
    if store:
        return read_dau(spark, store + "/dau")
    log = read_table(spark, data_dir, "startup_log")
    return act.dau_rows(log if day is None else act.on_days(log, day_before(day), day))


def _orders(spark, data_dir, store: str | None):
    return read_orders(spark, store) if store else od.stored_orders(read_table(spark, data_dir, "order_changes"))


def _first_seen(spark, data_dir, store: str | None):
    if store:
        return read_first_seen(spark, store + "/first_seen")
    return act.device_first_seen(act.startups(read_table(spark, data_dir, "startup_log")))


def _dau_day(spark, data_dir, store: str | None, d: str | None) -> str:
    """``d``, or the latest log date: one aggregate over ``ts`` or the stored dates, no shuffle."""
    if not d:
        d = latest_value(read_dau(spark, store + "/dau"), "log_date") if store else act.latest_log_date(read_table(spark, data_dir, "startup_log"))
    return check_date(d or "1970-01-01")


def _order_day(spark, data_dir, store: str | None, d: str | None) -> str:
    """``d``, or the latest create date of a storable order."""
    if not d:
        d = latest_value(read_orders(spark, store), "create_date") if store else od.latest_create_date(read_table(spark, data_dir, "order_changes"))
    return check_date(d or "1970-01-01")


def _metric_inputs(spark, data_dir, store, metric, d):
    rp.check_metric(metric)
    if metric == "dau":
        day = _dau_day(spark, data_dir, store, d)
        return _dau(spark, data_dir, store, day), None, day
    return None, _orders(spark, data_dir, store), _order_day(spark, data_dir, store, d)


def dau_total(spark: SparkSession, data_dir: str, d: str | None = None, store: str | None = None) -> DataFrame:
    day = _dau_day(spark, data_dir, store, d)
    return rp.dau_total(_dau(spark, data_dir, store, day), day)


def dau_hourly(spark: SparkSession, data_dir: str, d: str | None = None, store: str | None = None) -> DataFrame:
    day = _dau_day(spark, data_dir, store, d)
    return rp.dau_hourly(_dau(spark, data_dir, store, day), day)


def order_amount_total(spark: SparkSession, data_dir: str, d: str | None = None, store: str | None = None) -> DataFrame:
    return rp.order_amount_total(_orders(spark, data_dir, store), _order_day(spark, data_dir, store, d))


def order_amount_hourly(spark: SparkSession, data_dir: str, d: str | None = None, store: str | None = None) -> DataFrame:
    return rp.order_amount_hourly(_orders(spark, data_dir, store), _order_day(spark, data_dir, store, d))


def hourly_map(spark: SparkSession, data_dir: str, metric: str = "dau", d: str | None = None, store: str | None = None) -> DataFrame:
    dau, orders, day = _metric_inputs(spark, data_dir, store, metric, d)
    return rp.hourly_map(metric, day, dau, orders)


def realtime_hour(spark: SparkSession, data_dir: str, metric: str = "dau", d: str | None = None, store: str | None = None) -> DataFrame:
    dau, orders, day = _metric_inputs(spark, data_dir, store, metric, d)
    return rp.hourly_by_day(metric, day, dau, orders)


def hourly_zero_fill(spark: SparkSession, data_dir: str, metric: str = "dau", d: str | None = None, store: str | None = None) -> DataFrame:
    dau, orders, day = _metric_inputs(spark, data_dir, store, metric, d)
    return rp.hourly_zero_fill(spark, metric, day, dau, orders)


def realtime_total(spark: SparkSession, data_dir: str, d: str | None = None, store: str | None = None) -> DataFrame:
    day = _dau_day(spark, data_dir, store, d)
    return rp.realtime_total(day, _dau(spark, data_dir, store, day), _first_seen(spark, data_dir, store), _orders(spark, data_dir, store))


def daily_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return rp.daily_summary(_dau(spark, data_dir, store), _first_seen(spark, data_dir, store), _orders(spark, data_dir, store))


def province_order_amount(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return sl.province_order_amount(_orders(spark, data_dir, store), read_table(spark, data_dir, "provinces"))
