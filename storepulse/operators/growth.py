"""How the number of active devices changes from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.timefmt import log_date

DAY_MS = 86_400_000
WEEK_DAYS = 7


def device_growth(startups: DataFrame) -> DataFrame:
    """Per UTC date with active devices: active, new, kept, returned and lapsed devices, and the week's.

    Reads ``mid`` and ``ts``; repeated messages do not matter. Each device's
    active days are collected once, partly before the shuffle. To count a
    device once in every seven-day span, an active day adds it from that day
    on and takes it out after seven days or on its next active day, whichever
    comes first. The running sum of these steps over the dates, one row each,
    is the number of different devices.
    """
    days = startups.where(F.col("mid").isNotNull()).groupBy("mid").agg(
        F.array_sort(F.collect_set(F.floor(F.col("ts") / DAY_MS).cast("int"))).alias("days")
    )

    def steps(day, i):
        before, after = F.get("days", i - 1), F.get("days", i + 1)
        leaves = F.least(day + WEEK_DAYS, after)
        new, kept = F.when(i == 0, 1).otherwise(0), F.when((i > 0) & (before == day - 1), 1).otherwise(0)
        zero = F.lit(0)
        return F.array(
            F.struct(day.alias("day"), F.lit(1).alias("active"), new.alias("new"), kept.alias("kept"), F.lit(1).alias("step")),
            F.struct(leaves.alias("day"), zero.alias("active"), zero.alias("new"), zero.alias("kept"), F.lit(-1).alias("step")),
        )

    per_day = (
        days.select(F.explode(F.flatten(F.transform("days", steps))).alias("s"))
        .groupBy("s.day")
        .agg(*[F.sum(f"s.{c}").alias(c) for c in ("active", "new", "kept", "step")])
    )
    # From here on there is one row per calendar date.
    in_order = Window.orderBy("day")
    was_active = F.when(F.lag("day").over(in_order) == F.col("day") - 1, F.lag("active").over(in_order)).otherwise(0)
    counted = per_day.select(
        "*", (was_active - F.col("kept")).alias("lapsed"), F.sum("step").over(in_order).alias("active_7d")
    ).where(F.col("active") > 0)
    return counted.select(
        log_date(F.col("day").cast("bigint") * DAY_MS).alias("log_date"),
        "active",
        F.col("new").alias("new_devices"),
        "kept",
        (F.col("active") - F.col("new") - F.col("kept")).alias("returned"),
        "lapsed",
        "active_7d",
    )
