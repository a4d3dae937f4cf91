"""The order job and the change-feed relay.

Order inserts from the change feed become stored orders: amount as an exact
decimal, phone masked, create date and hour split from the local create
time. The order table is partitioned by ``create_date`` and keyed by ``id``;
the insert with the greatest (entry_id, row_no) wins, also if it moves the
order to another date, so loading the feed in any split, or twice, gives the
same table. Records that cannot be keyed,
dated or priced go to a rejects table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import changes as ch
from storepulse.operators import orders as od
from storepulse.operators.common import midpoint, split_loads
from storepulse.schemas import ORDER_FIELDS, ORDER_TABLE_COLUMNS
from storepulse.session import new_workspace
from storepulse.sinks.keyed_table import bucket_of, read_keyed, touched_partitions, upsert
from storepulse.sources import read_stream, read_table

def latest():
    """Row preference of the order table: greatest (entry_id, row_no)."""
    return [F.col("entry_id").desc(), F.col("row_no").desc()]
RECORD_KEY = ["entry_id", "row_no"]
# Entries per partition of tables keyed by change-feed position.
ENTRY_BLOCK = 1_000_000
# Hash buckets of the current-state table, keyed by order id.
STATE_BUCKETS = 64
# Order ids per partition of the index of dates. Ids are handed out in ascending order, so a batch touches few.
ID_BLOCK = 1_000_000
DATES_SCHEMA = "id string, create_date string, entry_id bigint, row_no int, block bigint"


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_changes")


def entry_block(col: str = "entry_id"):
    return F.floor(F.col(col) / F.lit(ENTRY_BLOCK)).cast("bigint")


def id_block(col: str = "id"):
    """Partition of an order id in tables keyed by it: its range, or a bucket below 0 if it is no number."""
    by_range = F.floor(F.col(col).try_cast("bigint") / F.lit(ID_BLOCK))
    return F.coalesce(by_range, -1 - F.pmod(F.xxhash64(col), F.lit(STATE_BUCKETS))).cast("bigint")


def with_moves(spark: SparkSession, good: DataFrame, index: str) -> DataFrame:
    """Rows to store for the latest inserts ``good``, given each stored order's date in ``index``.

    An insert older than the stored one is left out. One that gives its order
    another date comes out twice: as the order, and with ``moved`` true under
    the old date, where it takes the place of the row that no longer holds.
    """
    stored = read_keyed(spark, index, spark.createDataFrame([], DATES_SCHEMA).schema)
    if stored is None:
        return good.withColumn("moved", F.lit(False))
    blocks = touched_partitions(good.select(id_block().alias("block")), "block")
    known = stored.where(F.col("block").isin(blocks)).select(
        "id", F.col("create_date").alias("old_date"), F.struct("entry_id", "row_no").alias("old")
    )
    current = good.join(known, "id", "left").where(F.col("old").isNull() | (F.struct("entry_id", "row_no") >= F.col("old")))
    dates = F.when(F.col("old_date") != F.col("create_date"), F.array("create_date", "old_date")).otherwise(F.array("create_date"))
    placed = current.withColumn("date", F.explode(dates)).withColumn("moved", F.col("date") != F.col("create_date"))
    return placed.withColumn("create_date", F.col("date")).select(*good.columns, "moved")


def load_orders(spark: SparkSession, change_batch: DataFrame, work: str, notes: str | None = None) -> dict:
    """Upsert one batch of change entries into ``work``/orders; rejects into ``work``/rejects.

    ``work``/order_dates tells where each order is stored. It is written last,
    so a batch repeated after a crash finds the same moves again. With ``notes``
    the create dates that change are noted there.
    """
    records = ch.inserted_records(change_batch, dedupe=False).checkpoint(eager=True)
    bad = od.rejected(records).withColumn("block", entry_block())
    upsert(spark, bad, work + "/rejects", RECORD_KEY, "block", [F.col("entry_id")], compare_cols=["entry_id"])
    good = od.latest_per_id(od.prepared(records)).checkpoint(eager=True)
    rows = with_moves(spark, good, work + "/order_dates")
    counts = upsert(spark, rows, work + "/orders", ["id", "create_date"], "create_date", latest(), compare_cols=RECORD_KEY, notes=notes)
    dates = good.select("id", "create_date", *RECORD_KEY, id_block().alias("block"))
    upsert(spark, dates, work + "/order_dates", ["id"], "block", latest(), compare_cols=RECORD_KEY)
    return counts


def read_orders(spark: SparkSession, work: str) -> DataFrame:
    """The stored order table."""
    schema = ", ".join(f"{c} decimal(18,2)" if c == "total_amount" else f"{c} string" for c in ORDER_FIELDS)
    schema += ", create_hour string, entry_id bigint, row_no int, moved boolean, create_date string"
    stored = read_keyed(spark, work + "/orders", spark.createDataFrame([], schema).schema)
    if stored is None:
        return spark.createDataFrame([], schema).select(*ORDER_TABLE_COLUMNS)
    return stored.where(~F.col("moved")).select(*ORDER_TABLE_COLUMNS)


def order_load(spark: SparkSession, data_dir: str, loads: int = 1) -> DataFrame:
    """Run the order job over the feed in ``loads`` loads split by entry id; read the table back."""
    work = new_workspace(spark, "orders")
    for part in split_loads(changes(spark, data_dir), "entry_id", loads):
        load_orders(spark, part, work)
    return read_orders(spark, work)


def order_upsert(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Upsert batch A (entry_id < cut), then B, then B again; return the table."""
    feed = changes(spark, data_dir)
    cut = midpoint(feed, "entry_id") if cut is None else cut
    work = new_workspace(spark, "order-upsert")
    batch_a, batch_b = feed.where(F.col("entry_id") < cut), feed.where(F.col("entry_id") >= cut)
    for batch in (batch_a, batch_b, batch_b):
        load_orders(spark, batch, work)
    return read_orders(spark, work)


def relay_batch(spark: SparkSession, change_batch: DataFrame, topic: str) -> dict:
    """Publish each inserted order row of a batch as one JSON message, keyed by feed position."""
    msgs = ch.record_texts(change_batch, dedupe=False).select("entry_id", "row_no", F.col("record").alias("value"))
    return upsert(spark, msgs.withColumn("block", entry_block()), topic, RECORD_KEY, "block", [F.col("entry_id")],
                  compare_cols=["entry_id"])


def read_relay(spark: SparkSession, topic: str) -> DataFrame:
    schema = spark.createDataFrame([], "entry_id bigint, row_no int, value string, block bigint").schema
    stored = read_keyed(spark, topic, schema)
    if stored is None:
        return spark.createDataFrame([], "entry_id bigint, row_no int, value string")
    return stored.select("entry_id", "row_no", "value")


def start_order_relay(spark: SparkSession, source_dir: str, work: str, available_now: bool = False, **source):
    """Start relaying the change feed to ``work``/topic; ``source`` goes to ``read_stream``."""
    stream = read_stream(spark, source_dir, "order_changes", **source)
    writer = stream.writeStream.foreachBatch(lambda df, _id: relay_batch(spark, df, work + "/topic")).option(
        "checkpointLocation", work + "/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def order_feed_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the change feed to the order topic as a stream; read the topic back."""
    work = new_workspace(spark, "relay")
    start_order_relay(spark, data_dir, work, available_now=True).awaitTermination()
    return read_relay(spark, work + "/topic")


def merge_order_state(spark: SparkSession, change_batch: DataFrame, table: str) -> dict:
    """Apply a batch of order row changes to the current-state table (deletes as tombstones)."""
    latest = od.current_state(od.order_state_changes(change_batch))
    latest = latest.withColumn("bucket", bucket_of(F.col("id"), STATE_BUCKETS))
    return upsert(spark, latest, table, ["id"], "bucket", [F.col("last_entry_id").desc(), F.col("row_no").desc()],
                  compare_cols=["last_entry_id", "row_no"])


def order_state_merge(spark: SparkSession, data_dir: str, loads: int = 1) -> DataFrame:
    """Merge the feed into current order state in ``loads`` loads; return live orders."""
    table = new_workspace(spark, "order-state") + "/table"
    for part in split_loads(changes(spark, data_dir), "entry_id", loads):
        merge_order_state(spark, part, table)
    schema = ("id string, order_status string, operate_time string, total_amount string, create_time string, "
              "last_entry_id bigint, row_no int, deleted boolean, bucket int")
    nothing = spark.createDataFrame([], schema)
    stored = read_keyed(spark, table, nothing.schema)
    return (nothing if stored is None else stored).where(~F.col("deleted")).select("id", *od.STATE_FIELDS, "last_entry_id")


def change_insert_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.insert_counts(changes(spark, data_dir))


def change_explode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.inserted_rows(changes(spark, data_dir))


def change_to_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.record_texts(changes(spark, data_dir))


def order_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.decoded(ch.inserted_records(changes(spark, data_dir)))


def order_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.dated(ch.inserted_records(changes(spark, data_dir)))


def order_mask_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.masked(ch.inserted_records(changes(spark, data_dir)))


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.rejected(ch.inserted_records(changes(spark, data_dir)))


def stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table of a full load, computed without writing it."""
    return od.stored_orders(changes(spark, data_dir))
