"""Jobs that keep stored tables up to date, in several loads or batches, against SQL over the whole input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import compare, duck_connection, spark_rows
from storepulse.operators.common import split_loads
from storepulse.plans import hourly_report as hr
from storepulse.plans import stored_sql as sql
from storepulse.sources import read_table
from storepulse.streaming import payments


@pytest.mark.parametrize("folder, loads", [("small_dir", 1), ("odd_dir", 3)])
def test_hourly_report_equals_one_over_all_rows(spark, request, folder, loads):
    data_dir = request.getfixturevalue(folder)
    assert compare(hr.hourly_report_refresh(spark, data_dir, loads), duck_connection(data_dir), sql.HOURLY_REPORT_SQL) is None


def test_refresh_reads_and_writes_only_changed_dates(spark, small_dir, scratch):
    day = 86_400_000
    cols = read_table(spark, small_dir, "startup_log").schema
    row = lambda msg_id, mid, ts: tuple({"msg_id": msg_id, "mid": mid, "ts": ts, "type": "startup"}.get(c) for c in cols.names)
    hr.load_facts(spark, spark.createDataFrame([row(1, "a", 3_600_000), row(2, "b", day + 5)], cols), None, scratch)
    assert hr.refresh_report(spark, scratch) == ["dau/1970-01-01", "dau/1970-01-02"]
    assert hr.refresh_report(spark, scratch) == []
    hr.load_facts(spark, spark.createDataFrame([row(3, "a", 9), row(4, "b", day + 9)], cols), None, scratch)
    assert hr.refresh_report(spark, scratch) == ["dau/1970-01-01"]  # only a's first start-up moved
    assert [(r["log_date"], r["hour"]) for r in hr.read_report(spark, scratch).orderBy("log_date").collect()] == [
        ("1970-01-01", "00"),
        ("1970-01-02", "00"),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_payment_matches_equal_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert compare(payments.stream_payment_match(spark, data_dir), duck_connection(data_dir), sql.PAYMENT_MATCH_SQL) is None


def test_payments_match_in_any_order_and_across_restarts(spark, small_dir, scratch):
    feed = read_table(spark, small_dir, "order_changes")
    for n, part in enumerate(reversed(split_loads(feed, "entry_id", 3))):  # the latest entries land first
        part.write.parquet(f"{scratch}/landed/{n}")
        payments.start_payment_stream(spark, scratch + "/landed/*", scratch, available_now=True, pattern="*.parquet").awaitTermination()
    payments.match_batch(spark, feed.where(F.col("entry_id") % 3 == 0), scratch)  # entries delivered again
    assert spark_rows(payments.read_matches(spark, scratch)) == spark_rows(payments.stream_payment_match(spark, small_dir))
