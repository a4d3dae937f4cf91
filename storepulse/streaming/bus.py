"""Landing the log topics of a message bus in raw tables, each message once.

A message is known by its topic, partition and offset. The stream's checkpoint
holds the last committed offset of each partition, from which a restart goes on;
messages that come again are not stored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.timefmt import log_date
from storepulse.session import checkpoint_root
from storepulse.sinks.keyed_table import append_messages, read_keyed

TOPICS = ("startup", "event")
MESSAGE_KEY = ["partition", "offset"]
BUS_SCHEMA = "topic string, partition int, offset bigint, value string"
LANDED_SCHEMA = "partition int, offset bigint, value string, log_date string"
# Folder of messages whose value has no readable time.
UNDATED = "undated"


def read_bus(spark: SparkSession, folder: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Both topics as a stream from the earliest message, from a Kafka bus or from files of bus records."""
    if fmt == "kafka":
        settings = {"subscribe": ",".join(TOPICS), "startingOffsets": "earliest"} | (options or {})
        records = spark.readStream.format("kafka").options(**settings).load()
    else:
        records = spark.readStream.schema(BUS_SCHEMA).options(**(options or {})).format(fmt).load(folder)
    return records.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


def land_batch(spark: SparkSession, records: DataFrame, work: str) -> None:
    """Append the messages that the raw tables don't hold yet, one table per topic and one folder per UTC date."""
    day = log_date(F.get_json_object("value", "$.ts").try_cast("bigint"))
    dated = records.withColumn("log_date", F.coalesce(day, F.lit(UNDATED)))
    for topic in TOPICS:
        rows = dated.where(F.col("topic") == topic).drop("topic")
        append_messages(spark, rows, f"{work}/{topic}", MESSAGE_KEY, "log_date")


def start_bus_landing(spark: SparkSession, source: str, work: str, available_now: bool = False, **bus):
    """Start landing both topics under ``work``; ``bus`` goes to :func:`read_bus`."""
    checkpoint_root(spark)
    writer = read_bus(spark, source, **bus).writeStream.foreachBatch(lambda df, _id: land_batch(spark, df, work))
    writer = writer.option("checkpointLocation", work + "/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_messages(spark: SparkSession, work: str) -> DataFrame:
    """(topic, partition, offset, log_date, value) of all landed messages."""
    columns = ["topic", *MESSAGE_KEY, "log_date", "value"]
    landed = spark.createDataFrame([], f"topic string, {LANDED_SCHEMA}").select(*columns)
    schema = spark.createDataFrame([], LANDED_SCHEMA).schema
    for topic in TOPICS:
        stored = read_keyed(spark, f"{work}/{topic}", schema)
        if stored is not None:
            landed = landed.unionByName(stored.withColumn("topic", F.lit(topic)).select(*columns))
    return landed
