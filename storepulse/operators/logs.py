"""Collector operators over raw log lines: accept, stamp, route, decode.

Each line's body is parsed into a VARIANT map; the reject reason, the topic,
the stamped JSON and the decoded record all read that parsed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import jsonlog
from storepulse.functions.timefmt import epoch_millis, log_date, log_hour

STARTUP_RECORD = ["mid", "uid", "appid", "area", "os", "ch", "log_type", "vs"]
EVENT_RECORD = ["log_type", "mid", "uid", "os", "appid", "area", "ch", "evid", "pgid", "npgid", "itemid"]


def parsed_lines(log_lines: DataFrame) -> DataFrame:
    """Log lines with the parsed body object, the receive time in epoch ms and a reject reason.

    Of a key that an object repeats, the last value counts; the session is set so.
    """
    log_lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    # One step per column: an expression used more than once is then worked out once.
    return (
        log_lines.withColumn("_json", jsonlog.trimmed(body))
        .withColumn("_json", jsonlog.with_numbers_as_text(F.col("_json")))
        .withColumn("_wrapped", jsonlog.parse_wrapped(F.col("_json")))
        .withColumn("fields", jsonlog.object_fields(F.col("_wrapped")))
        .withColumn("reason", jsonlog.reject_reason(body, F.col("_wrapped"), F.col("fields")))
        .withColumn("ts", epoch_millis("recv_ts"))
        .drop("_wrapped", "_json")
    )


def accepted(log_lines: DataFrame, only_startups: bool = False) -> DataFrame:
    """Accepted lines, or the start-ups among them, with their ``topic``, receive ``log_date``, ``ts`` and stamped ``value``."""
    return accepted_from_parsed(parsed_lines(log_lines), only_startups)


def accepted_from_parsed(parsed: DataFrame, only_startups: bool = False) -> DataFrame:
    """:func:`accepted` over lines already passed through :func:`parsed_lines`."""
    fields = F.col("fields")
    # Only an accepted line has a type, so a start-up needs no other test.
    ok = parsed.where(jsonlog.topic_of(fields) == "startup" if only_startups else fields.isNotNull())
    return ok.select(
        "line_id",
        "recv_ts",
        jsonlog.topic_of(F.col("fields")).alias("topic"),
        log_date("ts", "UTC").alias("log_date"),
        "ts",
        jsonlog.with_numbers(jsonlog.stamp(F.col("fields"), F.col("ts"))).alias("value"),
        "fields",
    )


def rejects(log_lines: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, unchanged, with the reason."""
    return rejects_from_parsed(parsed_lines(log_lines))


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`rejects` over lines already passed through :func:`parsed_lines`."""
    return parsed.where(F.col("fields").isNull()).select("line_id", "recv_ts", "body", "reason")


def stamped(log_lines: DataFrame) -> DataFrame:
    """(line_id, ts, value) of accepted lines, ``ts`` replaced by the receive time."""
    return accepted(log_lines).select("line_id", "ts", "value")


def routed(log_lines: DataFrame) -> DataFrame:
    """(line_id, topic) of accepted lines: 'startup' only for an exact string type."""
    return accepted(log_lines).select("line_id", "topic")


def _decoded(acc: DataFrame, names: list[str]) -> DataFrame:
    fields = {n: jsonlog.field_text(F.col("fields"), "type" if n == "log_type" else n) for n in names}
    return acc.select("line_id", *[jsonlog.with_numbers(text).alias(n) for n, text in fields.items()], "ts")


def startup_records(log_lines: DataFrame) -> DataFrame:
    """Start-up topic lines bound to the start-up record; ``ts`` is the receive time."""
    # The type stands in the body as it is or with escapes; other lines need no parsing.
    likely = log_lines.where(F.col("body").contains("startup") | F.col("body").contains("\\"))
    return _decoded(accepted(likely, only_startups=True), STARTUP_RECORD)


def event_records(log_lines: DataFrame) -> DataFrame:
    """Event topic lines bound to the event record, numbers read as text."""
    return _decoded(accepted(log_lines).where(F.col("topic") == "event"), EVENT_RECORD)


def raw_startups(log_lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Start-ups with a device id from raw lines, dated by receive time, shaped for DAU."""
    recs = startup_records(log_lines).where(F.col("mid").isNotNull())
    return recs.withColumn("log_date", log_date("ts", zone)).withColumn("log_hour", log_hour("ts", zone))
