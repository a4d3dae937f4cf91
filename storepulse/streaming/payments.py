"""Streaming reconciliation of orders with their payments, in whatever order they arrive.

Each micro-batch adds its orders and payments to two tables keyed by their place
in the change feed, then matches again the orders it touched. A payment can come
long before its order or after it, and a batch repeated after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import changes as ch
from storepulse.operators import orders as od
from storepulse.operators.payments import MATCH_COLUMNS, inserted_payments, payment_matches
from storepulse.plans.orders import RECORD_KEY, id_block, latest
from storepulse.session import new_workspace
from storepulse.sinks.keyed_table import read_keyed, touched_partitions, upsert
from storepulse.sources import read_stream

MATCH_SCHEMA = "order_id string, order_amount decimal(18,2), payments bigint, paid_amount decimal(38,2), state string, block bigint"


def match_batch(spark: SparkSession, batch: DataFrame, work: str) -> None:
    """Store a batch's orders and payments, and update the matches of the orders they belong to."""
    inserts = od.prepared(ch.inserted_records(batch, dedupe=False)).select("id", "total_amount", *RECORD_KEY)
    orders = od.latest_per_id(inserts).withColumn("block", id_block()).checkpoint(eager=True)
    payments = inserted_payments(batch).withColumn("block", id_block("order_id")).checkpoint(eager=True)
    upsert(spark, orders, work + "/orders", ["id"], "block", latest(), compare_cols=RECORD_KEY)
    upsert(spark, payments, work + "/payments", RECORD_KEY, "block", [F.col("entry_id")], compare_cols=RECORD_KEY)
    touched = orders.select("id", "block").union(payments.select("order_id", "block")).distinct().checkpoint(eager=True)
    blocks = touched_partitions(touched, "block")
    if not blocks:
        return

    def known(name: str, rows: DataFrame, key: str) -> DataFrame:
        stored = read_keyed(spark, f"{work}/{name}", rows.schema)
        stored = rows if stored is None else stored.where(F.col("block").isin(blocks))
        return stored.join(touched.select(F.col("id").alias(key)), key, "left_semi")

    matched = payment_matches(known("orders", orders, "id"), known("payments", payments, "order_id"))
    matched = matched.withColumn("block", id_block("order_id"))
    upsert(spark, matched, work + "/matches", ["order_id"], "block", [F.col("order_id")], batch_wins=True)


def start_payment_stream(spark: SparkSession, source_dir: str, work: str, available_now: bool = False, **source):
    """Start matching orders and payments of the change feed; ``source`` goes to ``read_stream``."""
    stream = read_stream(spark, source_dir, "order_changes", **source)
    writer = stream.writeStream.foreachBatch(lambda df, _id: match_batch(spark, df, work)).option(
        "checkpointLocation", work + "/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_matches(spark: SparkSession, work: str) -> DataFrame:
    """The stored matches, one row per order id."""
    nothing = spark.createDataFrame([], MATCH_SCHEMA)
    stored = read_keyed(spark, work + "/matches", nothing.schema)
    return (nothing if stored is None else stored).select(*MATCH_COLUMNS)


def stream_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reconciliation over the landed change feed; return the match table."""
    work = new_workspace(spark, "payment-match")
    start_payment_stream(spark, data_dir, work, available_now=True).awaitTermination()
    return read_matches(spark, work)
