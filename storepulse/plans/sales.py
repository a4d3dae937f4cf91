"""Sale detail table and the dashboard's sale search.

A search names the ``store`` folder that :func:`store_sales` keeps, and then reads
only its day's partition; without one, the sale rows are derived from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import orders as od
from storepulse.operators import sales as sl
from storepulse.operators.common import check_date, latest_value
from storepulse.session import new_workspace
from storepulse.sinks.keyed_table import read_keyed, write_partitions
from storepulse.sources import read_table

SALES_SCHEMA = (
    "order_detail_id bigint, order_id bigint, user_id bigint, sku_id bigint, user_gender string, user_age int, user_level string, "
    "sku_price decimal(10,2), sku_num bigint, sku_name string, sku_tm_id bigint, province_id string, dt string"
)


def detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows: order lines of stored orders with buyer and item columns."""
    return sl.sale_detail(
        read_table(spark, data_dir, "order_lines"),
        od.stored_orders(read_table(spark, data_dir, "order_changes")),
        read_table(spark, data_dir, "shop_users"),
        read_table(spark, data_dir, "skus"),
    )


def store_sales(spark: SparkSession, data_dir: str, store: str) -> None:
    """Write all sale rows to ``store``/sales, one folder per date."""
    write_partitions(detail(spark, data_dir), store + "/sales", "dt", mode="overwrite")


def read_sales(spark: SparkSession, store: str) -> DataFrame:
    """The stored sale rows."""
    nothing = spark.createDataFrame([], SALES_SCHEMA)
    stored = read_keyed(spark, store + "/sales", nothing.schema)
    return (nothing if stored is None else stored).select(*sl.SALE_COLUMNS)


def sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sale detail table, partitioned by ``dt``, and read it back."""
    store = new_workspace(spark, "sale-detail")
    store_sales(spark, data_dir, store)
    return read_sales(spark, store)


def latest_sale_date(spark: SparkSession, data_dir: str) -> str | None:
    """Most recent date of a sale row: stored orders that some order line names.

    Only the order ids of the lines are needed, not the buyer and item joins.
    """
    orders = od.stored_orders(read_table(spark, data_dir, "order_changes"))
    line_orders = read_table(spark, data_dir, "order_lines").select(F.col("order_id").cast("string").alias("id"))
    return orders.join(line_orders, "id", "left_semi").agg(F.max("create_date")).first()[0]


def _matched(spark, data_dir, d, keyword, store):
    if store:
        rows = read_sales(spark, store)
        d = d or latest_value(rows, "dt")
    else:
        rows = detail(spark, data_dir)
        d = d or latest_sale_date(spark, data_dir)
    return sl.sale_search(rows, check_date(d or "1970-01-01"), keyword)


def sale_search(spark: SparkSession, data_dir: str, d: str | None = None, keyword: str = "", store: str | None = None) -> DataFrame:
    return _matched(spark, data_dir, d, keyword, store)


def sale_page(spark: SparkSession, data_dir: str, d: str | None = None, keyword: str = "", offset: int = 0,
              size: int = 10, store: str | None = None) -> DataFrame:
    return sl.sale_page(_matched(spark, data_dir, d, keyword, store), offset, size)


def sale_age_share(spark: SparkSession, data_dir: str, d: str | None = None, keyword: str = "", store: str | None = None) -> DataFrame:
    return sl.age_share(_matched(spark, data_dir, d, keyword, store))


def sale_gender_share(spark: SparkSession, data_dir: str, d: str | None = None, keyword: str = "", store: str | None = None) -> DataFrame:
    return sl.gender_share(_matched(spark, data_dir, d, keyword, store))


def sale_search_page(spark: SparkSession, data_dir: str, d: str | None = None, keyword: str = "", offset: int = 0,
                     size: int = 10, store: str | None = None) -> DataFrame:
    return sl.search_reply(_matched(spark, data_dir, d, keyword, store), offset, size)


def province_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only order lines, orders and provinces are read."""
    orders = od.stored_orders(read_table(spark, data_dir, "order_changes"))
    return sl.province_sales(sl.sold_lines(read_table(spark, data_dir, "order_lines"), orders), read_table(spark, data_dir, "provinces"))

