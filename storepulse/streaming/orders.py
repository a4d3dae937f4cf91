"""Streaming order job: change-feed inserts become stored orders every 5 seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.orders import load_orders, read_orders
from storepulse.session import new_workspace
from storepulse.sources import read_stream


def start_order_stream(spark: SparkSession, source_dir: str, work: str, available_now: bool = False,
                       **source):
    """Start the streaming order job; each micro-batch upserts orders and rejects.

    ``source`` goes to ``read_stream``: a Kafka feed, files per batch, file names.

    Production runs use the 5-second trigger; ``available_now`` drains what
    has landed and stops. The checkpoint under ``work`` makes restarts resume,
    and the keyed upserts make a replayed batch harmless.
    """
    stream = read_stream(spark, source_dir, "order_changes", **source)
    writer = stream.writeStream.foreachBatch(lambda df, _id: load_orders(spark, df, work)).option(
        "checkpointLocation", work + "/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def stream_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order stream over the landed change feed; return the order table."""
    work = new_workspace(spark, "order-stream")
    start_order_stream(spark, data_dir, work, available_now=True).awaitTermination()
    return read_orders(spark, work)
