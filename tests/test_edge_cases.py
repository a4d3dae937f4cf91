"""Odd input that jobs must take: trailing text, other session zones, sparse windows, empty tables and days."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storepulse.functions.orderfields import amount
from storepulse.functions.timefmt import log_date, log_hour
from storepulse.operators import logs
from storepulse.plans import activity, dau, orders, reports
from storepulse.plans.collector import archive_lines, read_archive
from storepulse.schemas import TABLES


def lines(spark, bodies, day=5):
    """Made-up log lines, received on a day of March 2026."""
    rows = [(n, dt.datetime(2026, 3, day, 12, 0, n), "10.0.0.1", b) for n, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TABLES["log_lines"])


def test_text_after_the_object_is_rejected(spark):
    bodies = ['{"a":1}]', '{"a":1}] junk', '{"a":1}],[', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1},"b":2', '{"a":1} x']
    assert [r.reason for r in logs.rejects(lines(spark, bodies)).orderBy("line_id").collect()] == ["not_json"] * len(bodies)
    good = logs.stamped(lines(spark, ['{"a":1,"a":2}', ' {"a":"]}"} '])).orderBy("line_id").collect()
    assert [r.line_id for r in good] == [0, 1] and '"a":2' in good[0].value


def test_log_dates_do_not_follow_the_session_zone(spark):
    start = 1772928000000  # 2026-03-08, when clocks change in Los Angeles
    hours = spark.createDataFrame([(start + h * 3_600_000,) for h in range(24)], "ts bigint").select(log_date("ts"), log_hour("ts"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted(map(tuple, hours.collect())) == [("2026-03-08", f"{h:02}") for h in range(24)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_amount_with_a_line_break_is_no_amount(spark):
    rows = spark.createDataFrame([("12.50",), ("12.50\n",)], "a string").select(amount(F.col("a")))
    assert [r[0] is None for r in rows.collect()] == [False, True]


@pytest.fixture()
def empty_dir(spark, scratch):
    for name in ("log_lines", "startup_log", "order_changes"):
        spark.createDataFrame([], TABLES[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


@pytest.mark.parametrize(
    "query", [orders.order_state_merge, dau.fact_day_scan, dau.dau_day_repair, dau.dau_load]
)
def test_empty_tables_give_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_new_devices_of_an_empty_log_are_none(spark, empty_dir):
    assert [r.new_devices for r in activity.new_devices(spark, empty_dir).collect()] == [0]


def test_repair_of_a_day_without_startups_empties_it(spark, scratch):
    startup = ['{"type":"startup","mid":"m1"}']
    both = lines(spark, startup).unionByName(lines(spark, startup, day=6).withColumn("line_id", F.lit(9).cast("bigint")))
    dau.upsert(spark, dau.raw_first_startups(both), scratch + "/dau", dau.DAU_KEY, "log_date", dau.earliest())
    archive_lines(spark, both.where("line_id = 9"), scratch + "/archive")
    dau.repair_dau_day(spark, read_archive(spark, scratch + "/archive"), scratch + "/dau", "2026-03-05")
    assert [r.log_date for r in dau.read_dau(spark, scratch + "/dau").collect()] == ["2026-03-06"]


def test_archiving_again_parses_only_new_lines(spark, scratch, monkeypatch):
    parsed = []
    accepted = logs.accepted
    monkeypatch.setattr(logs, "accepted", lambda rows: parsed.extend(r.line_id for r in rows.collect()) or accepted(rows))
    first = lines(spark, ['{"a":1}', "no object", '{"a":2}'])
    archive_lines(spark, first, scratch + "/archive")
    parsed.clear()
    more = lines(spark, ["", "", "", '{"a":3}']).where("line_id = 3")
    archive_lines(spark, first.unionByName(more).unionByName(more), scratch + "/archive")
    assert sorted(parsed) == [1, 3, 3]
    assert sorted(r.line_id for r in read_archive(spark, scratch + "/archive").collect()) == [0, 2, 3]


def test_day_reports_skip_other_days_in_the_scan(spark, small_dir):
    plan = reports.dau_hourly(spark, small_dir, "2026-03-05")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
