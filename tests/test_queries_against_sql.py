"""Every query with a DuckDB statement returns the same rows as that statement.

Runs over the small scale and over the folder of odd rows (nulls, repeats,
repeated keys), so dirty input is covered as well as clean input.
"""

from __future__ import annotations

import pytest

from compare import compare, duck_connection
from storepulse.plans import activity, alerts, collector, dau, orders, reports, sales
from storepulse.plans.duckdb_sql import all_sql
from storepulse.streaming import dau as stream_dau
from storepulse.streaming import orders as stream_orders

QUERIES = {
    "first_startup": activity.first_startup,
    "dau_load": dau.dau_load,
    "dau_upsert": dau.dau_upsert,
    "stream_dau": stream_dau.stream_dau,
    "fact_day_scan": dau.fact_day_scan,
    "log_date_hour": activity.log_date_hour,
    "seen_devices": activity.seen_devices,
    "unseen_devices": activity.unseen_devices,
    "dedup_stage_counts": activity.dedup_stage_counts,
    "late_startups": activity.late_startups,
    "device_first_seen": dau.device_first_seen,
    "dau_total": reports.dau_total,
    "dau_hourly": reports.dau_hourly,
    "new_devices": activity.new_devices,
    "dau_by_area": activity.dau_by_area,
    "message_dedup": activity.message_dedup,
    "device_event_list": activity.device_event_list,
    "device_coupon_profile": alerts.device_coupon_profile,
    "alert_rule": alerts.alert_rule,
    "alert_record": alerts.alert_record,
    "alert_per_minute": alerts.alert_per_minute,
    "coupon_alert_scan": alerts.coupon_alert_scan,
    "alert_upsert": alerts.alert_upsert,
    "change_insert_filter": orders.change_insert_filter,
    "change_explode_rows": orders.change_explode_rows,
    "order_decode": orders.order_decode,
    "order_date_hour": orders.order_date_hour,
    "order_mask_phone": orders.order_mask_phone,
    "order_load": orders.order_load,
    "order_upsert": orders.order_upsert,
    "stream_orders": stream_orders.stream_orders,
    "order_state_merge": orders.order_state_merge,
    "order_amount_total": reports.order_amount_total,
    "order_amount_hourly": reports.order_amount_hourly,
    "province_order_amount": reports.province_order_amount,
    "realtime_hour": reports.realtime_hour,
    "hourly_zero_fill": reports.hourly_zero_fill,
    "realtime_total": reports.realtime_total,
    "daily_summary": reports.daily_summary,
    "sale_detail": sales.sale_detail,
    "sale_search": sales.sale_search,
    "sale_page": sales.sale_page,
    "sale_age_share": sales.sale_age_share,
    "sale_gender_share": sales.sale_gender_share,
    "province_sales": sales.province_sales,
    "log_rejects": collector.log_rejects,
    "log_route": collector.log_route,
    "startup_decode": collector.startup_decode,
    "event_decode": collector.event_decode,
    "dau_from_raw_logs": dau.dau_from_raw_logs,
    "dau_retention": activity.dau_retention,
}

SQL = all_sql()
NAMES = sorted(n for n in QUERIES if n in SQL)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck_connection(odd_dir)


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck_connection(small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_sql(spark, odd_dir, odd_con, name):
    assert compare(QUERIES[name](spark, odd_dir), odd_con, SQL[name]) is None


@pytest.mark.parametrize("name", ["first_startup", "coupon_alert_scan", "order_load", "sale_detail", "daily_summary"])
def test_small_scale_matches_sql(spark, small_dir, small_con, name):
    assert compare(QUERIES[name](spark, small_dir), small_con, SQL[name]) is None
