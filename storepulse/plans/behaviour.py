"""What devices and buyers do: visits, growth, item funnels and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.timefmt import log_date
from storepulse.operators import baskets, growth, visits
from storepulse.plans.orders import stored_orders
from storepulse.session import new_workspace
from storepulse.sources import read_table


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every visit to a table with one folder per day of its start, and read it back."""
    table = new_workspace(spark, "visits") + "/table"
    rows = visits.visit_sessions(read_table(spark, data_dir, "startup_log"), read_table(spark, data_dir, "event_log"))
    rows = rows.withColumn("visit_date", log_date(F.coalesce("start_ts", "end_ts")))
    rows.hint("rebalance", "visit_date").write.partitionBy("visit_date").parquet(table)
    return spark.read.schema(rows.schema).parquet(table).select(*visits.VISIT_COLUMNS)


def item_cart_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.item_cart_funnel(read_table(spark, data_dir, "event_log"))


def device_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.device_growth(read_table(spark, data_dir, "startup_log"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs over the baskets of all stored orders."""
    found = baskets.baskets(read_table(spark, data_dir, "order_lines"), stored_orders(spark, data_dir))
    return baskets.bought_together(found)
