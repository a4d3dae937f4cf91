"""Which items are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of one basket that are paired in one row; a larger basket is cut into blocks of this size.
BLOCK_ITEMS = 256


def baskets(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, items): the different items of each stored order, sorted."""
    stored = orders.select(F.col("id").alias("order_key"))
    lines = order_lines.select("order_id", "sku_id", F.col("order_id").cast("string").alias("order_key"))
    sold = lines.where(F.col("sku_id").isNotNull()).join(stored, "order_key", "left_semi")
    return sold.groupBy("order_id").agg(F.array_sort(F.collect_set("sku_id")).alias("items"))


def bought_together(baskets: DataFrame, block: int = BLOCK_ITEMS) -> DataFrame:
    """(sku_a, sku_b, orders, lift) of every two items found in one basket.

    ``lift`` tells how many times more often the pair occurs than if the items
    were bought independently. A basket's number of pairs grows with the square
    of its size, so its items are cut into blocks, and each two blocks are
    paired in a row of their own, which the shuffle spreads over the tasks.
    """
    last = F.floor((F.size("items") - 1) / block).cast("int")
    blocks = F.sequence(F.lit(0), last)
    rows = (
        baskets.select("order_id", "items", last.alias("last"), F.explode(blocks).alias("i"))
        .select("order_id", "items", "i", F.explode(F.sequence("i", "last")).alias("j"))
        .select("order_id", "i", "j", *[F.slice("items", F.col(c) * block + 1, F.lit(block)).alias(n) for c, n in (("i", "left"), ("j", "right"))])
        .repartition("order_id", "i", "j")
    )
    # Items are sorted, so "greater than" gives each pair once, inside one block and across two.
    pairs = rows.select("right", F.explode("left").alias("sku_a")).select(
        "sku_a", F.explode(F.filter("right", lambda x: x > F.col("sku_a"))).alias("sku_b")
    )
    counts = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))
    single = baskets.select(F.explode("items").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).cast("double").alias("n"))
    total = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    a = single.select(F.col("sku").alias("sku_a"), F.col("n").alias("n_a"))
    b = single.select(F.col("sku").alias("sku_b"), F.col("n").alias("n_b"))
    lift = F.col("orders") * total / (F.col("n_a") * F.col("n_b"))
    return counts.join(a, "sku_a").join(b, "sku_b").select("sku_a", "sku_b", "orders", lift.alias("lift"))
