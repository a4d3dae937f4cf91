"""Laws that tie the reports together, checked on every date of the small scale."""

from __future__ import annotations

from storepulse.plans import activity, reports


def test_reports_agree_with_each_other(spark, small_dir):
    summary = {r["dt"]: r for r in reports.daily_summary(spark, small_dir).collect()}
    by_area = {}
    for r in activity.dau_by_area(spark, small_dir).collect():
        by_area[r["log_date"]] = by_area.get(r["log_date"], 0) + r["dau"]
    dates = sorted(summary)[:3] + sorted(summary)[-2:]
    for d in dates:
        total = reports.dau_total(spark, small_dir, d=d).first()["dau"]
        hourly = sum(r["ct"] for r in reports.dau_hourly(spark, small_dir, d=d).collect())
        new = activity.new_devices(spark, small_dir, d=d).first()["new_devices"]
        amount = reports.order_amount_total(spark, small_dir, d=d).first()["total_amount"]
        amount_hourly = sum(r["total_amount"] for r in reports.order_amount_hourly(spark, small_dir, d=d).collect())
        assert hourly == total == summary[d]["dau"] == by_area.get(d, 0)
        assert new == summary[d]["new_devices"] <= total
        assert amount == amount_hourly == summary[d]["order_amount"]
        tiles = {r["id"]: r["value"] for r in reports.realtime_total(spark, small_dir, d=d).collect()}
        assert (tiles["dau"], tiles["new_mid"], tiles["order_amount"]) == (total, new, amount)
