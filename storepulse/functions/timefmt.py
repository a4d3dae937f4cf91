"""Date and hour text from epoch milliseconds, in an explicit zone.

The result never depends on the session or machine zone: the instant is turned
into UTC wall-clock time with plain arithmetic on TIMESTAMP_NTZ, then shifted
into the requested zone. Its text is cut from the cast to STRING, as
``date_format`` would go through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def local_time(ts_ms: Column | str, zone: str = "UTC") -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) in ``zone`` of epoch milliseconds."""
    ts_ms = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    utc = F.timestamp_add("MILLISECOND", ts_ms, F.expr(_EPOCH_NTZ))
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def log_date(ts_ms: Column | str, zone: str = "UTC") -> Column:
    """'yyyy-MM-dd' of epoch milliseconds in ``zone``."""
    return F.substring(local_time(ts_ms, zone).cast("string"), 1, 10)


def log_hour(ts_ms: Column | str, zone: str = "UTC") -> Column:
    """Zero-padded hour 'HH' of epoch milliseconds in ``zone``."""
    return F.substring(local_time(ts_ms, zone).cast("string"), 12, 2)


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def utc_date_of_instant(ts: Column | str) -> Column:
    """'yyyy-MM-dd' UTC date of a TIMESTAMP instant, whatever the session zone."""
    return log_date(epoch_millis(ts), "UTC")


def valid_date_text(text: Column) -> Column:
    """The text itself when it is a real calendar date 'yyyy-MM-dd' from year 1 on, else null.

    A DATE has no zone, so a day that some zone skipped is valid too.
    """
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~text.startswith("0000")
    return F.when(shaped & text.try_cast("date").isNotNull(), text)
