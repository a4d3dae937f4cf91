"""Streaming jobs that stop and start again between landings give what one run over everything gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from storepulse.operators.common import split_loads
from storepulse.plans import activity, collector, orders
from storepulse.plans.dau import read_dau
from storepulse.sinks import keyed_table
from storepulse.sources import read_table
from storepulse.streaming import dau as stream_dau
from storepulse.streaming.bus import land_batch, read_messages, start_bus_landing


def run_collector(spark, source, work):
    collector.run_collector(spark, source, work + "/out", work + "/checkpoint", pattern="*.parquet").awaitTermination()
    return collector.read_topic(spark, work + "/out", "event").unionByName(collector.read_topic(spark, work + "/out", "startup"))


def run_relay(spark, source, work):
    orders.start_order_relay(spark, source, work, available_now=True, pattern="*.parquet").awaitTermination()
    return orders.read_relay(spark, work + "/topic")


@pytest.mark.parametrize(
    "job, table, place, whole",
    [
        (run_collector, "log_lines", "line_id", lambda *a: collector.collect_logs(*a).drop("topic")),
        (run_relay, "order_changes", "entry_id", orders.order_feed_relay),
    ],
)
def test_restarted_jobs_go_on_where_they_stopped(spark, small_dir, scratch, job, table, place, whole):
    for n, part in enumerate(split_loads(read_table(spark, small_dir, table), place, 2)):
        part.write.parquet(f"{scratch}/landed/{n}")
        got = job(spark, scratch + "/landed/*", scratch + "/work")
    want = whole(spark, small_dir)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_a_stop_during_the_first_start_loses_nothing(spark, small_dir, scratch, monkeypatch):
    log = read_table(spark, small_dir, "startup_log")
    # Made-up devices that had landed before the job was ever started.
    log.withColumn("mid", F.concat(F.lit("earlier-"), "mid")).write.parquet(scratch + "/landed/0")

    def run():
        start = stream_dau.start_dau_stream(spark, scratch + "/landed/*", scratch + "/work", available_now=True, pattern="*.parquet", from_latest=True)
        start.awaitTermination()

    with monkeypatch.context() as broken:
        broken.setattr(stream_dau, "dau_batch", lambda *a: 1 / 0)
        with pytest.raises(Exception):
            run()
    log.write.parquet(scratch + "/landed/1")
    run()
    assert spark_rows(read_dau(spark, scratch + "/work/table")) == spark_rows(activity.first_startup(spark, small_dir))


def test_bus_messages_land_once(spark, scratch):
    """Made-up messages: equal offsets in other partitions and topics, one delivered again, one without a time."""
    rows = [("event", 0, 1, '{"ts":0}'), ("event", 1, 1, '{"ts":86400000,"a":null}'), ("startup", 0, 1, '{"ts":5}'), ("event", 0, 2, "{}")]
    schema = "topic string, partition int, offset bigint, value string"
    for n, part in enumerate((rows[:2], [rows[0], *rows[2:], rows[2]])):
        spark.createDataFrame(part, schema).write.parquet(f"{scratch}/bus/{n}")
        start_bus_landing(spark, scratch + "/bus/*", scratch + "/raw", available_now=True).awaitTermination()
    got = {tuple(r) for r in read_messages(spark, scratch + "/raw").collect()}
    dates = ("1970-01-01", "1970-01-02", "1970-01-01", "undated")
    assert got == {(t, p, o, d, v) for (t, p, o, v), d in zip(rows, dates)} and read_messages(spark, scratch + "/raw").count() == 4


def test_landing_a_batch_joins_and_keeps_no_whole_messages(spark, scratch, monkeypatch):
    """Made-up messages, each delivered twice."""
    batch = spark.range(50).selectExpr("'event' topic", "int(id % 3) partition", "id offset", """'{"ts":5}' value""")
    batch = batch.unionByName(batch)
    moved = []
    for step in ("checkpoint", "join"):
        plain = getattr(type(batch), step)
        monkeypatch.setattr(type(batch), step, lambda df, *a, plain=plain, **k: moved.extend(df.columns) or plain(df, *a, **k))
    land_batch(spark, batch, scratch)
    assert "value" not in moved and read_messages(spark, scratch).count() == 50
    land_batch(spark, batch, scratch)
    assert read_messages(spark, scratch).count() == 50


def test_a_topic_without_messages_is_neither_stored_nor_compared(spark, scratch, monkeypatch):
    """Made-up messages: a batch of one topic, then one of the other, then an empty one."""
    compared = []
    plain = keyed_table.touched_partitions
    monkeypatch.setattr(keyed_table, "touched_partitions", lambda *a: compared.append(a) or plain(*a))
    batch = spark.range(3).selectExpr("'startup' topic", "0 partition", "id offset", """'{"ts":5}' value""")
    for messages in (batch, batch.withColumn("topic", F.lit("event")), batch.where("offset < 0")):
        land_batch(spark, messages, scratch)
    assert not compared and read_messages(spark, scratch).count() == 6
