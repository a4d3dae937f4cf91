"""Order operators: decode amounts and dates, mask phones, reject, prepare, merge state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import orderfields as of
from storepulse.functions.orderfields import last_value, record_json
from storepulse.operators.changes import inserted_records, order_row_changes
from storepulse.operators.common import first_per_key
from storepulse.schemas import ORDER_FIELDS, ORDER_TABLE_COLUMNS

REJECT_NO_ID = "no_id"
REJECT_BAD_TIME = "bad_time"
REJECT_BAD_AMOUNT = "bad_amount"

STATE_FIELDS = ["order_status", "operate_time", "total_amount", "create_time"]


def decoded(records: DataFrame) -> DataFrame:
    """Key fields with ``total_amount`` as DECIMAL(18,2) (null unless a plain decimal)."""
    return records.select(
        "entry_id", "row_no", "id", "user_id", "province_id", "order_status",
        of.amount(F.col("total_amount")).alias("total_amount"), "create_time",
    )


def dated(records: DataFrame) -> DataFrame:
    """Create date and hour split from the local create time text; no zone applied."""
    ct = F.col("create_time")
    return records.select("entry_id", "row_no", "id", "create_time",
                          of.create_date(ct).alias("create_date"), of.create_hour(ct).alias("create_hour"))


def masked(records: DataFrame) -> DataFrame:
    """Phone masked to its first three characters and eight '*'."""
    return records.select("entry_id", "row_no", "id", of.mask_phone(F.col("consignee_tel")).alias("consignee_tel"))


def reject_reason():
    """First reason a record cannot be stored: no id, bad create time, bad amount."""
    ct = F.col("create_time")
    return (
        F.when(F.col("id").isNull(), F.lit(REJECT_NO_ID))
        .when(of.create_date(ct).isNull(), F.lit(REJECT_BAD_TIME))
        .when(of.bad_amount(F.col("total_amount")), F.lit(REJECT_BAD_AMOUNT))
    )


def with_reason(records: DataFrame) -> DataFrame:
    return records.withColumn("reason", reject_reason())


def rejected(records: DataFrame) -> DataFrame:
    """Records that cannot be keyed, dated or priced, with the reason and the JSON record."""
    bad = with_reason(records).where(F.col("reason").isNotNull())
    return bad.select("entry_id", "row_no", "id", "reason", record_json(F.col("after")).alias("record"))


def prepared(records: DataFrame) -> DataFrame:
    """Storable order rows: amount as decimal, phone masked, date and hour added.

    Keeps ``entry_id`` and ``row_no`` so that upserts can let the latest insert win.
    """
    ok = with_reason(records).where(F.col("reason").isNull())
    cols = []
    for name in ORDER_FIELDS:
        if name == "total_amount":
            cols.append(of.amount(F.col(name)).alias(name))
        elif name == "consignee_tel":
            cols.append(of.mask_phone(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    ct = F.col("create_time")
    cols += [of.create_date(ct).alias("create_date"), of.create_hour(ct).alias("create_hour")]
    return ok.select(*cols, "entry_id", "row_no")


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per order id: the one with the greatest (entry_id, row_no)."""
    return first_per_key(rows, ["id"], [F.col("entry_id").desc(), F.col("row_no").desc()])


def stored_orders(order_changes: DataFrame) -> DataFrame:
    """The order table a full load of the feed produces: one row per id.

    Redelivered entries need no separate pass: copies tie on (entry_id,
    row_no) and are identical, so the latest-per-id pick keeps one of them.
    """
    records = inserted_records(order_changes, dedupe=False)
    return latest_per_id(prepared(records)).select(*ORDER_TABLE_COLUMNS)


def latest_create_date(order_changes: DataFrame) -> str | None:
    """Most recent create date among storable orders, without ranking or de-duplication."""
    ok = with_reason(inserted_records(order_changes, dedupe=False)).where(F.col("reason").isNull())
    return ok.agg(F.max(of.create_date(F.col("create_time")))).first()[0]


def order_state_changes(order_changes: DataFrame) -> DataFrame:
    """Each keyed order row change, carrying its state fields and a delete flag."""
    changes = order_row_changes(order_changes).where(F.col("id").isNotNull())
    return changes.select(
        "id",
        *[last_value(F.col("after"), n).alias(n) for n in STATE_FIELDS],
        F.col("entry_id").alias("last_entry_id"),
        "row_no",
        (F.col("event_type") == "DELETE").alias("deleted"),
    )


def current_state(changes: DataFrame) -> DataFrame:
    """Apply changes in commit order: the last change of each id decides; a delete removes it.

    Deleted ids are kept as tombstones with ``deleted`` true, so that an
    incremental merge can still see that a later batch removed an order.
    """
    return first_per_key(changes, ["id"], [F.col("last_entry_id").desc(), F.col("row_no").desc()])


def order_state(order_changes: DataFrame) -> DataFrame:
    """Current state of every order present after the whole feed."""
    state = current_state(order_state_changes(order_changes)).where(~F.col("deleted"))
    return state.select("id", *STATE_FIELDS, "last_entry_id")
