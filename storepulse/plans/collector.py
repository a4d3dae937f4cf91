"""The collector job: stamp raw log lines, archive them by day, route them to topics.

Offline, every output is a keyed folder, so a rerun over the same lines (or a
replayed micro-batch after a crash) leaves all outputs unchanged:

- ``archive/``: one JSON line per accepted line, ``{"line_id": .., "log": {..}}``,
  partitioned by receive day;
- ``topics/startup`` and ``topics/event``: the stamped messages of each topic;
- ``rejects/``: lines that are not one JSON object, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.timefmt import utc_date_of_instant
from storepulse.operators import logs as lg
from storepulse.session import new_workspace
from storepulse.sinks.keyed_table import read_keyed, unstored, write_partitions
from storepulse.sources import read_stream, read_table

TOPICS = ("startup", "event")
LINE_KEY = ["line_id"]

# An archived line is {"line_id":1,"log":{...}}, with the stamped log as it was published.
ARCHIVE_SCHEMA = "value string, log_date string"
ARCHIVE_LINE = r'^\{"line_id":(-?[0-9]+),"log":'
TOPIC_SCHEMA = "line_id bigint, ts bigint, value string, log_date string"


def log_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.stamped(read_table(spark, data_dir, "log_lines"))


def log_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.routed(read_table(spark, data_dir, "log_lines"))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.rejects(read_table(spark, data_dir, "log_lines"))


def startup_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.startup_records(read_table(spark, data_dir, "log_lines"))


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.event_records(read_table(spark, data_dir, "log_lines"))


def archive_lines(spark: SparkSession, lines: DataFrame, archive: str) -> None:
    """Add the stamped accepted lines to the archive, each once; only lines that it lacks are parsed."""
    dated = lines.withColumn("log_date", utc_date_of_instant("recv_ts"))
    _archive(unstored(dated, _archived(spark, archive), LINE_KEY, "log_date", _archive_rows), archive)


def archive_accepted(spark: SparkSession, acc: DataFrame, archive: str) -> None:
    """:func:`archive_lines` for lines already accepted and stamped."""
    _archive(unstored(acc.select("line_id", "value", "log_date"), _archived(spark, archive), LINE_KEY, "log_date"), archive)


def _archive_rows(lines: DataFrame) -> DataFrame:
    return lg.accepted(lines).select("line_id", "value", "log_date")


def _archive(rows: DataFrame, archive: str) -> None:
    if rows.isEmpty():
        return  # a text table without any partition could not be read again
    line = F.concat(F.lit('{"line_id":'), F.col("line_id").cast("string"), F.lit(',"log":'), F.col("value"), F.lit("}"))
    write_partitions(rows.select(line.alias("value"), "log_date"), archive, "log_date", "text")


def _archived(spark: SparkSession, archive: str) -> DataFrame | None:
    stored = read_keyed(spark, archive, spark.createDataFrame([], ARCHIVE_SCHEMA).schema, "text")
    if stored is None:
        return None
    line_id = F.regexp_extract("value", ARCHIVE_LINE, 1)
    log = F.expr("substring(value, length(line_id) + 19, length(value) - length(line_id) - 19)")
    return stored.withColumn("line_id", line_id).select(F.col("line_id").cast("bigint"), "log_date", log.alias("value"))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """(line_id, log_date, value) of every archived line."""
    stored = _archived(spark, archive)
    return spark.createDataFrame([], "line_id bigint, log_date string, value string") if stored is None else stored


def store_lines(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append the lines that ``table`` does not hold yet, one folder per ``log_date``."""
    stored = read_keyed(spark, table, rows.select("line_id", "log_date").schema)
    write_partitions(unstored(rows, stored, LINE_KEY, "log_date"), table, "log_date")


def publish_topics(spark: SparkSession, acc: DataFrame, out: str) -> None:
    """Store accepted lines in the folder of their topic, ``out``/topics/<topic>."""
    for topic in TOPICS:
        msgs = acc.where(F.col("topic") == topic).select("line_id", "ts", "value", "log_date")
        store_lines(spark, msgs, f"{out}/topics/{topic}")


def collect_batch(spark: SparkSession, lines: DataFrame, out: str, bus: dict | None = None) -> None:
    """One collector batch: archive, publish to both topics, quarantine rejects.

    ``bus`` holds the producer settings of a Kafka bus to publish to as well. A
    batch repeated after a crash publishes its messages there again.
    """
    # Parse every body once; all four outputs read the parsed batch.
    parsed = lg.parsed_lines(lines).checkpoint(eager=True)
    acc = lg.accepted_from_parsed(parsed)
    archive_accepted(spark, acc, out + "/archive")
    publish_topics(spark, acc, out)
    if bus:
        publish_to_bus(acc, bus)
    bad = lg.rejects_from_parsed(parsed).withColumn("log_date", utc_date_of_instant("recv_ts"))
    store_lines(spark, bad, out + "/rejects")


def publish_to_bus(acc: DataFrame, options: dict) -> None:
    """Publish accepted, stamped lines to the start-up and event topics of a Kafka bus.

    Messages carry no key, only the stamped JSON text. ``options`` holds the
    producer settings (at least ``kafka.bootstrap.servers``). The offline
    equivalent is the keyed topic folders written by :func:`collect_batch`.
    """
    msgs = acc.select(F.col("topic"), F.col("value"))
    msgs.write.format("kafka").options(**options).save()


def read_topic(spark: SparkSession, out: str, topic: str) -> DataFrame:
    """(line_id, ts, value, log_date) of the messages published to ``topic``."""
    schema = spark.createDataFrame([], TOPIC_SCHEMA).schema
    stored = read_keyed(spark, f"{out}/topics/{topic}", schema)
    if stored is None:
        return spark.createDataFrame([], TOPIC_SCHEMA)
    return stored.select("line_id", "ts", "value", "log_date")


def run_collector(spark: SparkSession, source_dir: str, out: str, checkpoint: str, available_now: bool = True,
                  bus: dict | None = None, **source):
    """Run the collector as a stream over log lines; ``source`` goes to ``read_stream``, ``bus`` to ``collect_batch``.

    Each micro-batch goes through :func:`collect_batch`; the checkpoint makes
    a restart continue after the last committed batch, and the keyed outputs
    make a replayed batch harmless.
    """
    stream = read_stream(spark, source_dir, "log_lines", **source)
    writer = stream.writeStream.foreachBatch(lambda df, _id: collect_batch(spark, df, out, bus)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def collect_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector stream over the log-line table; return every published message."""
    work = new_workspace(spark, "collector")
    query = run_collector(spark, data_dir, work + "/out", work + "/checkpoint")
    query.awaitTermination()
    parts = [read_topic(spark, work + "/out", t).withColumn("topic", F.lit(t)) for t in TOPICS]
    return parts[0].unionByName(parts[1]).select("line_id", "topic", "log_date", "ts", "value")


def raw_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stamped lines by receive day (twice, to show reruns add nothing); read it back."""
    lines = read_table(spark, data_dir, "log_lines")
    archive = new_workspace(spark, "archive") + "/archive"
    archive_lines(spark, lines, archive)
    archive_lines(spark, lines, archive)
    return read_archive(spark, archive)


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stamped logs to the start-up and event topic folders; read the messages back."""
    lines = read_table(spark, data_dir, "log_lines")
    out = new_workspace(spark, "topics")
    publish_topics(spark, lg.accepted(lines).checkpoint(eager=True), out)
    parts = [read_topic(spark, out, t).select(F.lit(t).alias("topic"), "value") for t in TOPICS]
    return parts[0].unionByName(parts[1])
