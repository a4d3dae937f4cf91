"""Report rules, sale shares and coupon rings against brute force."""

from __future__ import annotations

import random
from datetime import date

import pytest

from storepulse.operators import reports as rp
from storepulse.operators import sales as sl
from storepulse.operators.common import day_before
from storepulse.operators.rings import components


def test_day_before_crosses_leap_day():
    assert day_before("2024-03-01") == "2024-02-29"


def test_unknown_metric_and_bad_date_raise(spark):
    dau = spark.createDataFrame([], "log_date string, log_hour string")
    with pytest.raises(ValueError):
        rp.hourly_by_day("clicks", "2024-03-01", dau, None)
    with pytest.raises(ValueError):
        rp.hourly_map("dau", "2024-02-30", dau, None)


def test_empty_day_gives_zero_total_and_24_zero_hours(spark):
    orders = spark.createDataFrame([], "create_date string, create_hour string, total_amount decimal(18,2)")
    assert rp.order_amount_total(orders, "2024-01-05").first()["total_amount"] == 0
    rows = rp.hourly_zero_fill(spark, "order_amount", "2024-01-05", None, orders).collect()
    assert len(rows) == 24 and all(r["today"] == 0 and r["yesterday"] == 0 for r in rows)
    assert rp.hourly_map("order_amount", "2024-01-05", None, orders).first()["hours"] == {}


def test_age_bands(spark):
    rows = spark.createDataFrame([(a,) for a in (19, 20, 30, 31, None)], "user_age int")
    got = {r["name"]: (r["value"], r["share"]) for r in sl.age_share(rows).collect()}
    assert [got[n][0] for n in sl.AGE_BANDS] == [1, 2, 1]
    assert got[sl.AGE_BANDS[1]][1] == pytest.approx(0.4)


def test_whole_years_before_and_after_birthday(spark):
    df = spark.createDataFrame([(date(2000, 3, 6), date(2026, 3, 5)), (date(2000, 3, 5), date(2026, 3, 5))], "b date, d date")
    assert [r[0] for r in df.select(sl.whole_years(df.b, df.d)).collect()] == [25, 26]


def test_page_size_must_be_listed(spark):
    with pytest.raises(ValueError):
        sl.sale_page(spark.createDataFrame([], "order_detail_id long"), 0, 15)


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"0d{i:03d}" for i in range(60)] + [f"1a{i:03d}" for i in range(40)]
    edges = {(rnd.choice(nodes[60:]), rnd.choice(nodes[:60])) for _ in range(70)}
    chain = [(f"1a{i:03d}", f"0d{i:03d}") for i in range(30)] + [(f"1a{i:03d}", f"0d{i + 1:03d}") for i in range(30)]
    edges |= set(chain)
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    got = {r["node"]: r["label"] for r in components(df).collect()}
    assert got == _brute_components(edges)
