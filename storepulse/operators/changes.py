"""Change-feed operators: keep order inserts, flatten changed rows, pivot to records.

Entries are deduplicated on ``entry_id`` (a redelivered entry is an exact
copy). Each element of an entry's ``rows`` is one changed table row; its
``after`` name/value list is the new image, its ``before`` list the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.orderfields import last_value, record_json, record_struct
from storepulse.operators.common import one_per_message
from storepulse.schemas import ORDER_FIELDS

ORDER_TABLE = "order_info"


def entries(order_changes: DataFrame) -> DataFrame:
    """One row per distinct entry."""
    return one_per_message(order_changes, "entry_id")


def row_count(rows_col="rows"):
    return F.coalesce(F.size(F.col(rows_col)), F.lit(0)).cast("int")


def entry_summary(order_changes: DataFrame) -> DataFrame:
    """Entry id, kind, table, change type and the number of changed rows."""
    return entries(order_changes).select(
        "entry_id", "entry_type", "table_name", "event_type", row_count().alias("row_count")
    )


def order_inserts(order_changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Insert entries of the order table, matched exactly; all else is dropped.

    The filter runs before the de-duplication, so only insert entries are
    shuffled; callers that ignore repeats may skip it.
    """
    is_insert = (
        (F.col("entry_type") == "ROWDATA") & (F.col("table_name") == ORDER_TABLE) & (F.col("event_type") == "INSERT")
    )
    inserts = order_changes.where(is_insert)
    return entries(inserts) if dedupe else inserts


def insert_counts(order_changes: DataFrame) -> DataFrame:
    """(entry_id, row_count) of each order insert entry."""
    return order_inserts(order_changes).select("entry_id", row_count().alias("row_count"))


def inserted_rows(order_changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """(entry_id, row_no, after): one row per row an insert added, numbered from 0."""
    ins = order_inserts(order_changes, dedupe).select("entry_id", F.posexplode("rows").alias("row_no", "r"))
    return ins.select("entry_id", "row_no", F.col("r.after").alias("after"))


def inserted_records(order_changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Inserted order records: entry_id, row_no, the after list and its text fields."""
    rows = inserted_rows(order_changes, dedupe)
    return rows.select("entry_id", "row_no", "after", record_struct(F.col("after"), ORDER_FIELDS).alias("rec")).select(
        "entry_id", "row_no", "after", "rec.*"
    )


def record_texts(order_changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """(entry_id, row_no, record): each inserted row as one JSON object of strings."""
    return inserted_rows(order_changes, dedupe).select("entry_id", "row_no", record_json(F.col("after")).alias("record"))


def order_row_changes(order_changes: DataFrame) -> DataFrame:
    """Every changed order row in commit order: entry_id, row_no, kind, id and image.

    Inserts and updates carry the after image and its id; deletes carry the id
    of the before image and no image. Redelivered entries give their changes
    again; picking the latest change per order ignores them.
    """
    is_order_row = (F.col("entry_type") == "ROWDATA") & (F.col("table_name") == ORDER_TABLE)
    exploded = order_changes.where(is_order_row).select(
        "entry_id", "event_type", F.posexplode("rows").alias("row_no", "r")
    )
    is_delete = F.col("event_type") == "DELETE"
    return exploded.select(
        "entry_id",
        "row_no",
        "event_type",
        F.when(is_delete, last_value(F.col("r.before"), "id")).otherwise(last_value(F.col("r.after"), "id")).alias("id"),
        F.when(~is_delete, F.col("r.after")).alias("after"),
    ).where(F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
