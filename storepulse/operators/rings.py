"""Coupon rings: connected components of the device-account coupon graph.

Nodes are devices and accounts; an edge joins a device and an account when
the account claimed a coupon on the device. Components are found with the
alternating large-star / small-star rounds of Kiveris et al. (SoCC 2014),
which converge in O(log^2 n) rounds using only grouping and equi-joins: no
task ever holds a whole component, and a hub device only costs one partial
aggregate plus a skew-split join. Each round's edges are checkpointed to cut
the lineage.

Device ids are prefixed with "0" and account ids with "1", so the smallest
node of a component, its label, is always its smallest device id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.alerts import COUPON, device_events

DEVICE = "0"
ACCOUNT = "1"
MAX_ROUNDS = 64


def coupon_edges(events: DataFrame) -> DataFrame:
    """Distinct (src, dst) device-account edges with src > dst."""
    pairs = events.where(
        (F.col("evid") == F.lit(COUPON)) & F.col("mid").isNotNull() & F.col("uid").isNotNull()
    ).select(F.concat(F.lit(DEVICE), "mid").alias("d"), F.concat(F.lit(ACCOUNT), "uid").alias("a"))
    return pairs.select(F.col("a").alias("src"), F.col("d").alias("dst")).distinct()


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour-or-self."""
    nbr = _neighbours(edges)
    mins = nbr.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # Repeated edges are harmless here: small_star groups by source and
    # de-duplicates its own output, so no separate distinct is needed.
    return nbr.join(mins, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("src"), F.col("m").alias("dst")
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    mins = edges.groupBy("src").agg(F.min("dst").alias("m"))
    joined = edges.join(mins, "src")
    moved = joined.where(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = mins.select("src", F.col("m").alias("dst"))
    return moved.unionByName(own).distinct()


def _unsettled(edges: DataFrame) -> int:
    """Edges whose target still points further, plus nodes with several targets."""
    targets_moving = edges.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
    many = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    row = targets_moving.select(F.lit(1).alias("k")).unionByName(many.select(F.lit(1).alias("k"))).agg(
        F.count(F.lit(1)).alias("n")
    ).first()
    return int(row["n"])


def components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, label) for every node of an undirected graph given as (src, dst) edges."""
    current = edges.checkpoint(eager=True)
    for _ in range(max_rounds):
        current = small_star(large_star(current)).checkpoint(eager=True)
        if _unsettled(current) == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    pointed = current.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    roots = current.select(F.col("dst").alias("node")).distinct().withColumn("label", F.col("node"))
    return pointed.unionByName(roots)


def coupon_rings(spark: SparkSession, event_log: DataFrame) -> DataFrame:
    """(mid, component, devices, accounts) for every device of the coupon graph."""
    labels = components(coupon_edges(device_events(event_log)))
    sizes = labels.groupBy("label").agg(
        F.count_if(F.col("node").startswith(DEVICE)).alias("devices"),
        F.count_if(F.col("node").startswith(ACCOUNT)).alias("accounts"),
    )
    devices = labels.where(F.col("node").startswith(DEVICE))
    return devices.join(sizes, "label").select(
        F.expr("substring(node, 2)").alias("mid"),
        F.expr("substring(label, 2)").alias("component"),
        F.col("devices").cast("bigint").alias("devices"),
        F.col("accounts").cast("bigint").alias("accounts"),
    )
