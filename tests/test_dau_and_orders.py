"""DAU and order jobs: midnight, late loads, idempotent upserts, stream equals batch, plan shape."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from compare import spark_rows
from storepulse.operators import activity as act
from storepulse.operators import changes as ch
from storepulse.operators import orders as od
from storepulse.plans.dau import load_dau, read_dau, read_dau_day
from storepulse.plans.orders import load_orders, merge_order_state, read_orders
from storepulse.sources import read_table
from storepulse.streaming.dau import read_progress, start_dau_stream
from storepulse.streaming.orders import start_order_stream

STARTUP = "msg_id long, type string, mid string, uid string, os string, appid string, area string, ch string, vs string, ts long"
MIDNIGHT = 1_772_409_600_000  # 2026-03-02 00:00:00 UTC


def _starts(spark, rows):
    return spark.createDataFrame(
        [(i, "startup", mid, "u", "ios", "app", "x", "c", "1.0", ts) for i, mid, ts in rows], STARTUP
    )


def test_device_around_midnight_gets_two_days(spark):
    dau = act.dau_rows(_starts(spark, [(1, "m", MIDNIGHT - 1000), (2, "m", MIDNIGHT + 1000)])).collect()
    assert sorted((r["log_date"], r["log_hour"]) for r in dau) == [("2026-03-01", "23"), ("2026-03-02", "00")]


def test_late_earlier_startup_in_a_later_load_wins(spark, scratch):
    table = scratch + "/dau"
    ten, nine = MIDNIGHT + 10 * 3_600_000, MIDNIGHT + 9 * 3_600_000
    load_dau(spark, _starts(spark, [(1, "m", ten)]), table)
    load_dau(spark, _starts(spark, [(2, "m", nine)]), table)
    rows = read_dau(spark, table).collect()
    assert [(r["log_hour"], r["ts"]) for r in rows] == [("09", nine)]


def test_reloading_a_batch_changes_nothing(spark, scratch, small_dir):
    table = scratch + "/dau"
    log = read_table(spark, small_dir, "startup_log")
    counts = load_dau(spark, log, table)
    before = sorted(read_dau(spark, table).collect())
    again = load_dau(spark, log, table)
    assert sorted(read_dau(spark, table).collect()) == before
    assert counts["rows_in"] >= counts["after_first"] >= counts["after_unseen"]
    assert again["after_unseen"] == 0


def test_day_read_is_pruned_to_its_partition(spark, scratch, small_dir):
    table = scratch + "/dau"
    load_dau(spark, read_table(spark, small_dir, "startup_log"), table)
    day = read_dau_day(spark, table, "2026-03-05")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-03-05" in plan
    assert {r["log_date"] for r in day.collect()} == {"2026-03-05"}


def test_stream_in_many_batches_equals_batch(spark, scratch, small_dir):
    log = read_table(spark, small_dir, "startup_log")
    for i, part in enumerate(log.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.write.parquet(f"{scratch}/land/b{i}")
    work = scratch + "/work"
    start_dau_stream(spark, f"{scratch}/land/*", work, available_now=True, files_per_batch=1,
                     pattern="*.parquet").awaitTermination()
    got = read_dau(spark, work + "/table")
    want = act.dau_rows(log)
    assert spark_rows(got) == spark_rows(want)
    assert read_progress(spark, work).count() >= 3


def test_approximate_dau_stays_within_three_percent(spark, small_dir):
    starts = act.startups(read_table(spark, small_dir, "startup_log"))
    exact = {r[0]: r[1] for r in act.dau_rows(read_table(spark, small_dir, "startup_log")).groupBy("log_date").count().collect()}
    for r in act.dau_approx(starts).collect():
        assert abs(r["approx_dau"] - exact[r["log_date"]]) <= 0.03 * exact[r["log_date"]]


def test_no_python_udf_in_core_plans(spark, small_dir):
    from storepulse.plans import alerts, reports, sales

    for df in (reports.hourly_zero_fill(spark, small_dir), alerts.alert_per_minute(spark, small_dir),
               sales.sale_search(spark, small_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan


CHANGES = ("entry_id long, exec_ts timestamp, entry_type string, schema_name string, table_name string, "
           "event_type string, rows array<struct<before:array<struct<name:string,value:string>>,"
           "after:array<struct<name:string,value:string>>>>")


def _rec(**kv):
    return [(k, v) for k, v in kv.items()]


def _feed(spark, entries):
    return spark.createDataFrame(
        [(i, None, t, "shop", tbl, ev, rows) for i, t, tbl, ev, rows in entries], CHANGES
    )


def _order(i, ct="2026-03-05 10:11:12", amt="12.50", tel="13912345678"):
    """An order record; the name and phone number are made up for the test."""
    return _rec(id=str(i), province_id="1", consignee="Made Up Person", consignee_tel=tel, order_status="1001",
                user_id="7", total_amount=amt, create_time=ct)


def test_only_order_inserts_become_orders(spark):
    feed = _feed(spark, [
        (1, "TRANSACTIONBEGIN", None, None, []),
        (2, "ROWDATA", "order_info", "INSERT", [(None, _order(1)), (None, _order(2))]),
        (3, "ROWDATA", "order_info", "UPDATE", [(_order(1), _order(1, amt="99.00"))]),
        (4, "ROWDATA", "order_info", "DELETE", [(_order(2), None)]),
        (5, "ROWDATA", "payment_info", "INSERT", [(None, _order(9))]),
        (6, "ROWDATA", "order_info", "insert", [(None, _order(8))]),
        (2, "ROWDATA", "order_info", "INSERT", [(None, _order(1)), (None, _order(2))]),
    ])
    stored = od.stored_orders(feed).collect()
    assert sorted(r["id"] for r in stored) == ["1", "2"]
    assert {r["consignee_tel"] for r in stored} == {"139********"}
    assert {str(r["total_amount"]) for r in stored} == {"12.50"}
    state = {r["id"]: r for r in od.order_state(feed).collect()}
    assert list(state) == ["1"] and state["1"]["total_amount"] == "99.00"


def test_rejects_name_the_first_reason(spark):
    feed = _feed(spark, [
        (1, "ROWDATA", "order_info", "INSERT", [
            (None, _rec(province_id="1", create_time="2026-03-05 10:00:00")),
            (None, _order(2, ct="2026-03-05")),
            (None, _order(3, amt="1,234.50")),
            (None, _order(4, amt=None)),
        ]),
    ])
    reasons = {r["row_no"]: r["reason"] for r in od.rejected(ch.inserted_records(feed)).collect()}
    assert reasons == {0: "no_id", 1: "bad_time", 2: "bad_amount"}
    record = od.rejected(ch.inserted_records(feed)).where("row_no = 0").first()["record"]
    assert json.loads(record) == {"province_id": "1", "create_time": "2026-03-05 10:00:00"}


def test_order_loads_in_any_split_give_one_table(spark, scratch, small_dir):
    feed = read_table(spark, small_dir, "order_changes")
    whole = od.stored_orders(feed)
    load_orders(spark, feed.where(F.col("entry_id") >= 100), scratch + "/a")
    load_orders(spark, feed.where(F.col("entry_id") < 100), scratch + "/a")
    load_orders(spark, feed.where(F.col("entry_id") < 100), scratch + "/a")
    got = read_orders(spark, scratch + "/a")
    assert spark_rows(got) == spark_rows(whole)


def test_order_stream_equals_batch(spark, scratch, small_dir):
    feed = read_table(spark, small_dir, "order_changes")
    for i, part in enumerate(feed.randomSplit([1.0, 1.0], seed=3)):
        part.write.parquet(f"{scratch}/land/b{i}")
    start_order_stream(spark, f"{scratch}/land/*", scratch + "/w", available_now=True, files_per_batch=1,
                       pattern="*.parquet").awaitTermination()
    got, want = read_orders(spark, scratch + "/w"), od.stored_orders(feed)
    assert spark_rows(got) == spark_rows(want)


def test_an_order_whose_date_moves_keeps_one_row(spark, scratch):
    days = ["2026-03-05 10:00:00", "2026-03-06 10:00:00", "2026-03-05 11:00:00", "2026-03-07 10:00:00"]
    entries = [(n, "ROWDATA", "order_info", "INSERT", [(None, _order(1, ct=ct)), (None, _order(f"x{n}"))]) for n, ct in enumerate(days)]
    for k, order in enumerate([(0, 1, 2, 3), (3, 0, 1, 2), (1, 0, 2, 2), (0, 1, 0, 1)]):
        for n in order:
            load_orders(spark, _feed(spark, [entries[n]]), f"{scratch}/{k}")
        stored = {r["id"]: r["create_time"] for r in read_orders(spark, f"{scratch}/{k}").collect()}
        assert read_orders(spark, f"{scratch}/{k}").count() == len(stored) == len(set(order)) + 1
        assert stored["1"] == days[max(order)]


def test_first_start_leaves_out_what_has_landed(spark, scratch):
    def run():
        start_dau_stream(spark, scratch + "/land/*", scratch + "/work", available_now=True, pattern="*.parquet",
                         from_latest=True).awaitTermination()
        return {r["mid"] for r in read_dau(spark, scratch + "/work/table").collect()}

    seen = []
    for n, mid in enumerate("abc"):
        _starts(spark, [(n, mid, MIDNIGHT + n)]).write.parquet(f"{scratch}/land/{n}")
        seen.append(run())
    assert seen == [set(), {"b"}, {"b", "c"}]


def test_stream_counts_late_messages_inside_a_batch(spark, scratch, small_dir):
    start_dau_stream(spark, small_dir, scratch, available_now=True).awaitTermination()
    late = read_progress(spark, scratch).agg(F.sum("late")).first()[0]
    want = act.late_startups(read_table(spark, small_dir, "startup_log")).agg(F.sum("late")).first()[0]
    assert late == want > 0


def test_state_merge_deletes_across_batches(spark, scratch):
    table = scratch + "/state"
    merge_order_state(spark, _feed(spark, [(1, "ROWDATA", "order_info", "INSERT", [(None, _order(1))])]), table)
    merge_order_state(spark, _feed(spark, [(2, "ROWDATA", "order_info", "DELETE", [(_order(1), None)])]), table)
    live = spark.read.parquet(table).where("NOT deleted")
    assert live.count() == 0


def _files(table):
    import os

    return {os.path.join(d, f) for d, _, fs in os.walk(table) for f in fs if f.endswith(".parquet")}


def test_new_keys_append_and_replays_write_nothing(spark, scratch):
    table = scratch + "/dau"
    load_dau(spark, _starts(spark, [(1, "a", MIDNIGHT + 1000), (2, "b", MIDNIGHT + 2000)]), table)
    first = _files(table)
    load_dau(spark, _starts(spark, [(3, "c", MIDNIGHT + 3000)]), table)
    second = _files(table)
    assert first < second
    load_dau(spark, _starts(spark, [(3, "c", MIDNIGHT + 3000)]), table)
    assert _files(table) == second
    load_dau(spark, _starts(spark, [(4, "a", MIDNIGHT + 500)]), table)
    rows = {r["mid"]: r["ts"] for r in read_dau(spark, table).collect()}
    assert rows == {"a": MIDNIGHT + 500, "b": MIDNIGHT + 2000, "c": MIDNIGHT + 3000}
