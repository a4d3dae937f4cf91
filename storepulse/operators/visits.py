"""Visits: app events assigned to the start-up that opened them, and what a visit led to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISIT_COLUMNS = ["mid", "startup_id", "start_ts", "end_ts", "ch", "vs", "events"]
# A device's log is cut at multiples of this time, so that a busy device is spread over many tasks.
BLOCK_MS = 3_600_000

# What a row of the merged log is, in the order in which rows of one time are read.
CARRIED, STARTUP, EVENT = 0, 1, 2


def visit_sessions(startups: DataFrame, events: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """One row per start-up with its visit's last time and number of events.

    An event belongs to its device's latest start-up at or before it; of equal
    times the greatest ``msg_id`` is the latest. Events before a device's first
    start-up form one more row without a start-up. Rows without ``mid`` are left
    out, and redelivered messages count once.

    Both logs are merged by device and time block. Each block first gets the
    device's last start-up from earlier blocks, which is worked out from one
    row per block; so no task needs more than one block of a device.
    """
    def log(df, kind, *more):
        block = F.floor(F.col("ts") / block_ms).alias("block")
        return df.where(F.col("mid").isNotNull()).select("mid", block, "ts", F.lit(kind).alias("kind"), "msg_id", *more)

    starts = log(startups, STARTUP, "ch", "vs")
    acts = log(events, EVENT)
    opened = F.max(F.when(F.col("kind") == STARTUP, F.struct("ts", "msg_id")))
    blocks = starts.drop("ch", "vs").unionByName(acts).groupBy("mid", "block").agg(opened.alias("opened"))
    earlier = Window.partitionBy("mid").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("mid", "block", F.last("opened", ignorenulls=True).over(earlier).alias("from_before")).where(
        F.col("from_before").isNotNull()
    ).select("mid", "block", "from_before.ts", F.lit(CARRIED).alias("kind"), "from_before.msg_id")

    merged = starts.unionByName(acts, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    in_order = Window.partitionBy("mid", "block").orderBy("ts", "kind", "msg_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    this = F.struct("kind", "msg_id")
    placed = merged.select(
        "*",
        F.last(F.when(F.col("kind") != EVENT, F.col("msg_id")), ignorenulls=True).over(so_far).alias("startup_id"),
        F.coalesce(F.lag(this).over(in_order) == this, F.lit(False)).alias("redelivered"),
    ).where((F.col("kind") != CARRIED) & ~F.col("redelivered"))
    visits = placed.groupBy("mid", "startup_id").agg(
        F.max(F.when(F.col("kind") == STARTUP, F.struct("ts", "ch", "vs"))).alias("start"),
        F.max("ts").alias("end_ts"),
        F.count_if(F.col("kind") == EVENT).alias("events"),
    )
    return visits.select("mid", "startup_id", F.col("start.ts").alias("start_ts"), "end_ts", "start.ch", "start.vs", "events")


def item_cart_funnel(events: DataFrame) -> DataFrame:
    """(itemid, clicked, carted, cart_share): devices that clicked an item and then put it in the cart.

    A device's last cart event comes after its first click exactly if any does,
    so one minimum and one maximum per item and device decide, and repeated
    messages do not matter.
    """
    at = F.struct("ts", "msg_id")
    known = events.where(F.col("mid").isNotNull() & F.col("itemid").isNotNull() & F.col("evid").isin("clickItem", "addCart"))
    per_device = known.groupBy("itemid", "mid").agg(
        F.min(F.when(F.col("evid") == "clickItem", at)).alias("first_click"),
        F.max(F.when(F.col("evid") == "addCart", at)).alias("last_cart"),
    ).where(F.col("first_click").isNotNull())
    items = per_device.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("clicked"), F.count_if(F.col("last_cart") > F.col("first_click")).alias("carted")
    )
    return items.select("*", (F.col("carted") / F.col("clicked")).alias("cart_share"))
