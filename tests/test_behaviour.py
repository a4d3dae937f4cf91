"""Visits, device growth, item funnels and baskets against SQL and on small built cases."""

from __future__ import annotations

from itertools import combinations

import pytest

from compare import compare, duck_connection
from storepulse.operators import baskets, growth, visits
from storepulse.plans import behaviour
from storepulse.plans import behaviour_sql as sql

CASES = {
    "visit_sessions": sql.VISIT_SESSIONS_SQL,
    "item_cart_funnel": sql.ITEM_CART_FUNNEL_SQL,
    "device_growth": sql.DEVICE_GROWTH_SQL,
    "bought_together": sql.BOUGHT_TOGETHER_SQL,
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert compare(getattr(behaviour, name)(spark, data_dir), duck_connection(data_dir), CASES[name]) is None


def test_visit_edges(spark):
    """Equal times, a start-up blocks earlier, events before any start-up, and redelivered messages."""
    starts = spark.createDataFrame(
        [(1, "a", 100, "c1", "v1"), (2, "a", 100, "c2", "v2"), (2, "a", 100, "c2", "v2"), (9, None, 5, "c", "v")],
        "msg_id bigint, mid string, ts bigint, ch string, vs string",
    )
    events = spark.createDataFrame(
        [(1, "a", 99), (2, "a", 100), (3, "a", 5_000), (3, "a", 5_000), (4, "b", 7), (5, None, 7)],
        "msg_id bigint, mid string, ts bigint",
    )
    for block_ms in (10, 1_000, 3_600_000):
        got = {tuple(r) for r in visits.visit_sessions(starts, events, block_ms).collect()}
        assert got == {
            ("a", None, None, 99, None, None, 1),
            ("a", 1, 100, 100, "c1", "v1", 0),
            ("a", 2, 100, 5_000, "c2", "v2", 2),
            ("b", None, None, 7, None, None, 1),
        }


def test_week_of_active_devices_over_gaps(spark):
    day = growth.DAY_MS
    active = [("a", 0), ("a", 1), ("a", 9), ("b", 1), ("b", 7), ("c", 9)]
    log = spark.createDataFrame([(m, d * day + 5) for m, d in active] * 2, "mid string, ts bigint")
    got = {r["log_date"]: tuple(r)[1:] for r in growth.device_growth(log).collect()}
    assert got == {
        "1970-01-01": (1, 1, 0, 0, 0, 1),
        "1970-01-02": (2, 1, 1, 0, 0, 2),
        "1970-01-08": (1, 0, 0, 1, 0, 2),
        "1970-01-10": (2, 1, 0, 1, 0, 3),
    }


def test_large_baskets_are_paired_across_blocks(spark):
    sold = {1: list(range(23)), 2: [5, 40], 3: [7]}
    found = spark.createDataFrame(list(sold.items()), "order_id bigint, items array<bigint>")
    got = {(r["sku_a"], r["sku_b"]): r["orders"] for r in baskets.bought_together(found, block=4).collect()}
    assert got == {pair: 1 for items in sold.values() for pair in combinations(items, 2)}


def test_empty_inputs(spark):
    log = spark.createDataFrame([], "msg_id bigint, mid string, ts bigint, ch string, vs string, itemid string, evid string")
    assert visits.visit_sessions(log, log).count() == 0
    assert visits.item_cart_funnel(log).count() == 0
    assert growth.device_growth(log).count() == 0
    assert baskets.bought_together(spark.createDataFrame([], "order_id bigint, items array<bigint>")).count() == 0
