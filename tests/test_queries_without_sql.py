"""Queries whose results are JSON text, maps, estimates or iterative work,
checked by brute force in Python, round trips and their stated laws."""

from __future__ import annotations

import json

import duckdb

from compare import spark_rows
from storepulse.operators.reports import hourly_map as fold_hours
from storepulse.plans import activity, alerts, collector, dau, orders, reports, sales
from storepulse.sinks.keyed_table import upsert
from storepulse.sources import read_table


def _bodies(data_dir):
    return duckdb.sql(f"SELECT line_id, body, epoch_ms(recv_ts) FROM '{data_dir}/log_lines.parquet'").fetchall()


def _expected_accepted(data_dir):
    out = {}
    for line_id, body, ts in _bodies(data_dir):
        if body is None or not body.strip():
            continue
        try:
            obj = json.loads(body.strip())
        except ValueError:
            continue
        if isinstance(obj, dict):
            obj.pop("ts", None)
            obj["ts"] = ts
            out[line_id] = obj
    return out


def test_stamp_round_trip(spark, odd_dir):
    want = _expected_accepted(odd_dir)
    got = {r["line_id"]: json.loads(r["value"]) for r in collector.log_stamp(spark, odd_dir).collect()}
    assert got == want


def test_collector_outputs_partition_the_input(spark, odd_dir):
    rows = collector.collect_logs(spark, odd_dir).collect()
    rejects = collector.log_rejects(spark, odd_dir).count()
    total = read_table(spark, odd_dir, "log_lines").count()
    assert len(rows) + rejects == total
    want = _expected_accepted(odd_dir)
    assert {r["line_id"]: json.loads(r["value"]) for r in rows} == want
    for r in rows:
        is_startup = want[r["line_id"]].get("type") == "startup"
        assert r["topic"] == ("startup" if is_startup else "event")


def test_archive_twice_holds_each_line_once(spark, odd_dir):
    got = collector.raw_log_archive(spark, odd_dir).collect()
    assert len(got) == len({r["line_id"] for r in got})
    want = _expected_accepted(odd_dir)
    assert {r["line_id"]: json.loads(r["value"]) for r in got} == want


def test_topic_sink_reads_back_every_message(spark, odd_dir):
    got = sorted(json.dumps(json.loads(r["value"]), sort_keys=True) for r in collector.topic_sink(spark, odd_dir).collect())
    want = sorted(json.dumps(v, sort_keys=True) for v in _expected_accepted(odd_dir).values())
    assert got == want


def _expected_records(data_dir):
    rows = duckdb.sql(
        f"SELECT DISTINCT entry_id, rows FROM '{data_dir}/order_changes.parquet' "
        "WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type = 'INSERT'"
    ).fetchall()
    out = {}
    for entry_id, changed in rows:
        for i, row in enumerate(changed):
            rec = {}
            for pair in row["after"] or []:
                if pair["name"] is not None:
                    rec[pair["name"]] = pair["value"]
            out[(entry_id, i)] = rec
    return out


def test_change_records_and_relay_are_last_name_wins(spark, odd_dir):
    want = _expected_records(odd_dir)
    got = {(r["entry_id"], r["row_no"]): json.loads(r["record"]) for r in orders.change_to_record(spark, odd_dir).collect()}
    assert got == want
    relayed = {(r["entry_id"], r["row_no"]): json.loads(r["value"]) for r in orders.order_feed_relay(spark, odd_dir).collect()}
    assert relayed == want


def test_rejects_plus_stored_records_are_all_records(spark, odd_dir):
    want = _expected_records(odd_dir)
    rejected = orders.order_rejects(spark, odd_dir).collect()
    for r in rejected:
        assert json.loads(r["record"]) == want[(r["entry_id"], r["row_no"])]
    bad_keys = {(r["entry_id"], r["row_no"]) for r in rejected}
    storable_ids = {rec.get("id") for key, rec in want.items() if key not in bad_keys}
    stored_ids = [r["id"] for r in orders.order_load(spark, odd_dir).collect()]
    assert len(stored_ids) == len(set(stored_ids)) and set(stored_ids) == storable_ids


def test_hourly_map_equals_hourly_counts(spark, small_dir):
    row = reports.hourly_map(spark, small_dir).first()
    hourly = {r["log_hour"]: r["ct"] for r in reports.dau_hourly(spark, small_dir, d=row["log_date"]).collect()}
    assert {h: int(v) for h, v in row["hours"].items()} == hourly
    empty = fold_hours("dau", "1999-01-01", activity.dau(spark, small_dir), None).first()
    assert empty["hours"] == {}


def test_alert_lines_carry_the_alert(spark, small_dir):
    lines = {r["alert_id"]: json.loads(r["line"]) for r in alerts.alert_lines(spark, small_dir).collect()}
    stored = {r["alert_id"]: r for r in alerts.alert_per_minute(spark, small_dir).collect()}
    assert set(lines) == set(stored) and lines
    for k, line in lines.items():
        a = stored[k]
        assert line == {"mid": a["mid"], "uids": a["uids"], "itemIds": a["item_ids"], "events": a["events"], "ts": a["ts"]}


def test_search_reply_combines_the_parts(spark, small_dir):
    reply = sales.sale_search_page(spark, small_dir).first()
    assert reply["total"] == sales.sale_search(spark, small_dir).count()
    page = sales.sale_page(spark, small_dir).collect()
    assert [r["order_detail_id"] for r in reply["detail"]] == [r["order_detail_id"] for r in page]
    assert [r["value"] for r in reply["age_share"]] == [r["value"] for r in sales.sale_age_share(spark, small_dir).collect()]
    assert sum(r["value"] for r in reply["gender_share"]) <= reply["total"]


def test_day_repair_restores_a_damaged_partition(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "log_lines")
    collector.archive_lines(spark, lines, scratch + "/archive")
    table = scratch + "/table"
    full = dau.raw_first_startups(lines)
    day = full.agg({"log_date": "max"}).first()[0]
    damaged = full.where((full.log_date != day) | (full.msg_id % 2 == 0))
    upsert(spark, damaged, table, dau.DAU_KEY, "log_date", dau.earliest())
    other_before = spark_rows(dau.read_dau(spark, table).where(f"log_date <> '{day}'"))
    archive = collector.read_archive(spark, scratch + "/archive")
    dau.repair_dau_day(spark, archive, table, day)
    dau.repair_dau_day(spark, archive, table, day)
    want = full.where(full.log_date == day).drop("msg_id")
    assert spark_rows(dau.read_dau_day(spark, table, day)) == spark_rows(want)
    assert spark_rows(dau.read_dau(spark, table).where(f"log_date <> '{day}'")) == other_before


def test_rings_match_union_find_over_the_events(spark, odd_dir):
    pairs = duckdb.sql(
        f"SELECT DISTINCT mid, uid FROM '{odd_dir}/event_log.parquet' "
        "WHERE evid = 'coupon' AND mid IS NOT NULL AND uid IS NOT NULL"
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for mid, uid in pairs:
        a, b = find(("d", mid)), find(("a", uid))
        if a != b:
            parent[b] = a
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        mids = sorted((n[1] for n in members if n[0] == "d"), key=lambda s: s.encode())
        uids = [n for n in members if n[0] == "a"]
        for m in mids:
            want[m] = (mids[0], len(mids), len(uids))
    got = {r["mid"]: (r["component"], r["devices"], r["accounts"]) for r in alerts.coupon_ring_components(spark, odd_dir).collect()}
    assert got == want
