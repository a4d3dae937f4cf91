"""Declared schemas of the raw inputs and of the records the jobs produce.

Nothing is inferred: every read names its schema, so a changed upstream type
fails loudly instead of silently turning a column into nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _fields(names, dtype=_S):
    return [T.StructField(n, dtype, True) for n in names]


# Raw collector input: one row per HTTP log post.
LOG_LINES = T.StructType([
    T.StructField("line_id", _L, True),
    T.StructField("recv_ts", T.TimestampType(), True),
    T.StructField("client_ip", _S, True),
    T.StructField("body", _S, True),
])

# Start-up topic message as landed.
STARTUP_LOG = T.StructType(
    [T.StructField("msg_id", _L, True)]
    + _fields(["type", "mid", "uid", "os", "appid", "area", "ch", "vs"])
    + [T.StructField("ts", _L, True)]
)

# Event topic message as landed.
EVENT_LOG = T.StructType(
    [T.StructField("msg_id", _L, True)]
    + _fields(["type", "mid", "uid", "os", "appid", "area", "ch", "evid", "pgid", "npgid", "itemid"])
    + [T.StructField("ts", _L, True)]
)

NAME_VALUE = T.StructType([T.StructField("name", _S, True), T.StructField("value", _S, True)])
NAME_VALUE_LIST = T.ArrayType(NAME_VALUE, True)
CHANGED_ROW = T.StructType([
    T.StructField("before", NAME_VALUE_LIST, True),
    T.StructField("after", NAME_VALUE_LIST, True),
])

# One entry of the order database's change feed.
ORDER_CHANGES = T.StructType([
    T.StructField("entry_id", _L, True),
    T.StructField("exec_ts", T.TimestampType(), True),
    T.StructField("entry_type", _S, True),
    T.StructField("schema_name", _S, True),
    T.StructField("table_name", _S, True),
    T.StructField("event_type", _S, True),
    T.StructField("rows", T.ArrayType(CHANGED_ROW, True), True),
])

ORDER_LINES = T.StructType([
    T.StructField("id", _L, True),
    T.StructField("order_id", _L, True),
    T.StructField("sku_id", _L, True),
    T.StructField("sku_name", _S, True),
    T.StructField("order_price", T.DecimalType(10, 2), True),
    T.StructField("sku_num", _L, True),
    T.StructField("create_time", T.TimestampType(), True),
])

SHOP_USERS = T.StructType([
    T.StructField("id", _L, True),
    *_fields(["login_name", "nick_name", "name", "phone_num", "email", "user_level"]),
    T.StructField("birthday", T.DateType(), True),
    T.StructField("gender", _S, True),
    T.StructField("create_time", T.TimestampType(), True),
])

SKUS = T.StructType([
    T.StructField("id", _L, True),
    T.StructField("spu_id", _L, True),
    T.StructField("price", T.DecimalType(10, 2), True),
    T.StructField("sku_name", _S, True),
    T.StructField("sku_desc", _S, True),
    T.StructField("weight_kg", T.DoubleType(), True),
    T.StructField("tm_id", _L, True),
    T.StructField("category3_id", _L, True),
    T.StructField("create_time", T.TimestampType(), True),
])

PROVINCES = T.StructType([T.StructField("id", _L, True), *_fields(["name", "region_id", "area_code", "iso_code"])])

TABLES = {
    "log_lines": LOG_LINES,
    "startup_log": STARTUP_LOG,
    "event_log": EVENT_LOG,
    "order_changes": ORDER_CHANGES,
    "order_lines": ORDER_LINES,
    "shop_users": SHOP_USERS,
    "skus": SKUS,
    "provinces": PROVINCES,
}

# Fields of the order record as the order topic carries it, in wire order.
ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]

# Columns of the stored order table.
ORDER_TABLE_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]

# Columns of the daily active device table, key (log_date, mid).
DAU_COLUMNS = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "log_type", "vs", "log_hour", "ts"]

# Wire fields of a start-up and an event log, as decoded from the JSON body.
STARTUP_WIRE_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
EVENT_WIRE_FIELDS = ["type", "mid", "uid", "os", "appid", "area", "ch", "evid", "pgid", "npgid", "itemid"]

ALERT_COLUMNS = ["alert_id", "mid", "uids", "item_ids", "events", "ts"]
