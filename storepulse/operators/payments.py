"""Payments from the change feed, and how they match the orders they pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.orderfields import amount, last_value

PAYMENT_TABLE = "payment_info"
MATCH_COLUMNS = ["order_id", "order_amount", "payments", "paid_amount", "state"]


def inserted_payments(order_changes: DataFrame) -> DataFrame:
    """(entry_id, row_no, order_id, amount) of every inserted payment that names an order.

    ``amount`` is null unless it is a plain decimal. Redelivered entries give their payments again.
    """
    is_payment = (
        (F.col("entry_type") == "ROWDATA") & (F.col("table_name") == PAYMENT_TABLE) & (F.col("event_type") == "INSERT")
    )
    rows = order_changes.where(is_payment).select("entry_id", F.posexplode("rows").alias("row_no", "r"))
    after = F.col("r.after")
    paid = rows.select("entry_id", "row_no", last_value(after, "order_id").alias("order_id"), amount(last_value(after, "total_amount")).alias("amount"))
    return paid.where(F.col("order_id").isNotNull())


def payment_matches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order id that has an order (``id``, ``total_amount``), a payment or both, with their state."""
    paid = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("paid_amount")
    )
    both = orders.select("id", F.col("total_amount").alias("order_amount")).join(paid, F.col("id") == F.col("order_id"), "full")
    state = (
        F.when(F.col("id").isNull(), "not_stored")
        .when(F.col("payments").isNull(), "unpaid")
        .when(F.col("paid_amount") == F.col("order_amount"), "matched")
        .otherwise("mismatch")
    )
    return both.select(
        F.coalesce("id", "order_id").alias("order_id"),
        "order_amount",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("paid_amount", F.lit(0)).cast("decimal(38,2)").alias("paid_amount"),
        state.alias("state"),
    )
