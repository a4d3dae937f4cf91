"""Dashboard reports: day totals, hourly series, today against yesterday.

All amounts are exact decimals; a day without rows reports 0, never null.
Today and yesterday are read in one scan with conditional aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.common import check_date, day_before

METRICS = ("dau", "order_amount")
AMOUNT = "decimal(38,2)"

# Headline tiles of the day-total report, in display order: id and label.
TOTAL_TILES = [
    ("dau", "新增日活"),
    ("new_mid", "新增设备"),
    ("order_amount", "新增交易额"),
]


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return metric


def dau_total(dau: DataFrame, d: str) -> DataFrame:
    """(log_date, dau): DAU rows on ``d``; 0 when none."""
    check_date(d)
    n = dau.where(F.col("log_date") == F.lit(d)).agg(F.count(F.lit(1)).alias("dau"))
    return n.select(F.lit(d).alias("log_date"), "dau")


def dau_hourly(dau: DataFrame, d: str) -> DataFrame:
    """(log_hour, ct): DAU rows on ``d`` by the hour of the first start-up."""
    check_date(d)
    return dau.where(F.col("log_date") == F.lit(d)).groupBy("log_hour").agg(F.count(F.lit(1)).alias("ct"))


def order_amount_total(orders: DataFrame, d: str) -> DataFrame:
    """(create_date, total_amount): exact sum of a day's order value; 0 when none."""
    check_date(d)
    s = orders.where(F.col("create_date") == F.lit(d)).agg(F.sum("total_amount").alias("s"))
    return s.select(F.lit(d).alias("create_date"), F.coalesce(F.col("s"), F.lit(0)).cast(AMOUNT).alias("total_amount"))


def order_amount_hourly(orders: DataFrame, d: str) -> DataFrame:
    """(create_hour, total_amount): a day's order value by creation hour."""
    check_date(d)
    day = orders.where(F.col("create_date") == F.lit(d))
    return day.groupBy("create_hour").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT).alias("total_amount"))


def metric_rows(metric: str, dau: DataFrame | None, orders: DataFrame | None) -> DataFrame:
    """(day_date, hour, v) rows of a metric: one per DAU row or stored order."""
    check_metric(metric)
    if metric == "dau":
        return dau.select(F.col("log_date").alias("day_date"), F.col("log_hour").alias("hour"), F.lit(1).cast(AMOUNT).alias("v"))
    return orders.select(F.col("create_date").alias("day_date"), F.col("create_hour").alias("hour"), F.col("total_amount").cast(AMOUNT).alias("v"))


def hourly_by_day(metric: str, d: str, dau: DataFrame | None, orders: DataFrame | None) -> DataFrame:
    """(day, hour, value) for ``d`` ('today') and the day before ('yesterday'), one scan."""
    check_date(d)
    yesterday = day_before(d)
    rows = metric_rows(metric, dau, orders).where(F.col("day_date").isin(d, yesterday))
    day = F.when(F.col("day_date") == F.lit(d), F.lit("today")).otherwise(F.lit("yesterday"))
    return rows.groupBy(day.alias("day"), "hour").agg(F.coalesce(F.sum("v"), F.lit(0)).cast(AMOUNT).alias("value"))


def hourly_map(metric: str, d: str, dau: DataFrame | None, orders: DataFrame | None) -> DataFrame:
    """One row: metric, log_date and a sparse map from hour to value; an empty day gives an empty map."""
    check_date(d)
    rows = metric_rows(metric, dau, orders).where(F.col("day_date") == F.lit(d))
    per_hour = rows.groupBy("hour").agg(F.coalesce(F.sum("v"), F.lit(0)).cast(AMOUNT).alias("value"))
    folded = per_hour.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", "value")))).alias("hours"))
    return folded.select(F.lit(metric).alias("metric"), F.lit(d).alias("log_date"), "hours")


def hours_of_day(spark: SparkSession) -> DataFrame:
    """The 24 hour labels '00'..'23'."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def hourly_zero_fill(spark: SparkSession, metric: str, d: str, dau: DataFrame | None, orders: DataFrame | None) -> DataFrame:
    """Exactly 24 rows (hour, today, yesterday), zero where a day has no rows in the hour."""
    by_day = hourly_by_day(metric, d, dau, orders)
    pivoted = by_day.groupBy("hour").agg(
        F.sum(F.when(F.col("day") == "today", F.col("value"))).alias("today"),
        F.sum(F.when(F.col("day") == "yesterday", F.col("value"))).alias("yesterday"),
    )
    # The hour axis has exactly 24 rows, so broadcasting it is always cheap.
    filled = F.broadcast(hours_of_day(spark)).join(pivoted, "hour", "left")
    zero = F.lit(0).cast(AMOUNT)
    return filled.select(
        "hour",
        F.coalesce(F.col("today").cast(AMOUNT), zero).alias("today"),
        F.coalesce(F.col("yesterday").cast(AMOUNT), zero).alias("yesterday"),
    )


def realtime_total(d: str, dau: DataFrame, first_seen: DataFrame, orders: DataFrame) -> DataFrame:
    """Three rows (pos, id, name, value): active devices, new devices, order value of ``d``."""
    check_date(d)
    parts = [
        dau.where(F.col("log_date") == F.lit(d)).select(F.lit(1).alias("pos"), F.lit(1).cast(AMOUNT).alias("v")),
        first_seen.where(F.col("first_date") == F.lit(d)).select(F.lit(2).alias("pos"), F.lit(1).cast(AMOUNT).alias("v")),
        orders.where(F.col("create_date") == F.lit(d)).select(F.lit(3).alias("pos"), F.col("total_amount").cast(AMOUNT).alias("v")),
    ]
    unioned = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sums = unioned.agg(*[F.sum(F.when(F.col("pos") == i + 1, F.col("v"))).alias(f"p{i + 1}") for i in range(3)])
    stacked = ", ".join(f"{i + 1}, '{tid}', '{name}', p{i + 1}" for i, (tid, name) in enumerate(TOTAL_TILES))
    tiles = sums.select(F.expr(f"stack(3, {stacked}) as (pos, id, name, value)"))
    return tiles.select(
        F.col("pos").cast("int").alias("pos"), "id", "name", F.coalesce(F.col("value"), F.lit(0)).cast(AMOUNT).alias("value")
    )


def daily_summary(dau: DataFrame, first_seen: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date: active devices, new devices, order count and order value.

    The three sources are reduced per date first and then unioned and summed,
    so there is no join and only date-level rows are shuffled at the end.
    """
    zero = F.lit(0).cast("bigint")
    zero_amt = F.lit(0).cast(AMOUNT)
    a = dau.groupBy(F.col("log_date").alias("dt")).agg(F.count(F.lit(1)).alias("dau")).select(
        "dt", "dau", zero.alias("new_devices"), zero.alias("orders"), zero_amt.alias("order_amount"))
    b = first_seen.groupBy(F.col("first_date").alias("dt")).agg(F.count(F.lit(1)).alias("new_devices")).select(
        "dt", zero.alias("dau"), "new_devices", zero.alias("orders"), zero_amt.alias("order_amount"))
    c = orders.groupBy(F.col("create_date").alias("dt")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount")
    ).select("dt", zero.alias("dau"), zero.alias("new_devices"), "orders", "order_amount")
    return a.unionByName(b).unionByName(c).groupBy("dt").agg(
        F.sum("dau").cast("bigint").alias("dau"),
        F.sum("new_devices").cast("bigint").alias("new_devices"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("order_amount").cast(AMOUNT).alias("order_amount"),
    )
