"""DuckDB SQL stating what each query returns, over the raw tables as views.

These statements are independent restatements of the query definitions, used
to check the Spark jobs: the tests run both over the same tables and compare
the rows. Defaults match the jobs' defaults: the report date is the latest
date with rows, and a load split falls at the midpoint of the id range.
"""

from __future__ import annotations

# Start-ups with a device id, one per message, dated in UTC; then DAU rows.
STARTUPS = """
st AS (
  SELECT DISTINCT msg_id, type, mid, uid, os, appid, area, ch, vs, ts,
         strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour,
         type AS log_type
  FROM startup_log WHERE mid IS NOT NULL
),
dau AS (
  SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, log_hour, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_id) AS rn FROM st
  ) WHERE rn = 1
),
first_seen AS (
  SELECT mid, strftime(epoch_ms(min(ts)), '%Y-%m-%d') AS first_date, min(ts) AS first_ts FROM st GROUP BY mid
)"""

# Order records of insert entries, and the stored order table.
ORDERS = """
ent AS (SELECT DISTINCT * FROM order_changes),
ins AS (
  SELECT entry_id, rows FROM ent
  WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type = 'INSERT'
),
rec0 AS (
  SELECT entry_id, CAST(n - 1 AS INTEGER) AS row_no, r.after AS after
  FROM ins, unnest(ins.rows) WITH ORDINALITY AS t(r, n)
),
rec AS (
  SELECT entry_id, row_no, after,
    list_extract(list_filter(after, lambda x: x.name = 'id'), -1).value AS id,
    list_extract(list_filter(after, lambda x: x.name = 'province_id'), -1).value AS province_id,
    list_extract(list_filter(after, lambda x: x.name = 'consignee'), -1).value AS consignee,
    list_extract(list_filter(after, lambda x: x.name = 'order_comment'), -1).value AS order_comment,
    list_extract(list_filter(after, lambda x: x.name = 'consignee_tel'), -1).value AS consignee_tel,
    list_extract(list_filter(after, lambda x: x.name = 'order_status'), -1).value AS order_status,
    list_extract(list_filter(after, lambda x: x.name = 'payment_way'), -1).value AS payment_way,
    list_extract(list_filter(after, lambda x: x.name = 'user_id'), -1).value AS user_id,
    list_extract(list_filter(after, lambda x: x.name = 'img_url'), -1).value AS img_url,
    list_extract(list_filter(after, lambda x: x.name = 'total_amount'), -1).value AS amount_text,
    list_extract(list_filter(after, lambda x: x.name = 'expire_time'), -1).value AS expire_time,
    list_extract(list_filter(after, lambda x: x.name = 'delivery_address'), -1).value AS delivery_address,
    list_extract(list_filter(after, lambda x: x.name = 'create_time'), -1).value AS create_time,
    list_extract(list_filter(after, lambda x: x.name = 'operate_time'), -1).value AS operate_time,
    list_extract(list_filter(after, lambda x: x.name = 'tracking_no'), -1).value AS tracking_no,
    list_extract(list_filter(after, lambda x: x.name = 'parent_order_id'), -1).value AS parent_order_id,
    list_extract(list_filter(after, lambda x: x.name = 'out_trade_no'), -1).value AS out_trade_no,
    list_extract(list_filter(after, lambda x: x.name = 'trade_body'), -1).value AS trade_body
  FROM rec0
),
recd AS (
  SELECT *,
    CASE WHEN regexp_full_match(amount_text, '-?[0-9]+(\\.[0-9]{0,2})?') THEN CAST(amount_text AS DECIMAL(18,2)) END
      AS total_amount,
    amount_text IS NOT NULL AND NOT regexp_full_match(amount_text, '-?[0-9]+(\\.[0-9]{0,2})?') AS bad_amount,
    CASE WHEN strpos(create_time, ' ') > 0
          AND regexp_full_match(split_part(create_time, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND strftime(try_strptime(split_part(create_time, ' ', 1), '%Y-%m-%d'), '%Y-%m-%d')
              = split_part(create_time, ' ', 1)
          AND regexp_full_match(substr(create_time, strpos(create_time, ' ') + 1, 3), '([01][0-9]|2[0-3]):')
         THEN split_part(create_time, ' ', 1) END AS create_date,
    CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 3) || '********' END AS masked_tel
  FROM rec
),
recr AS (
  SELECT *, CASE WHEN create_date IS NOT NULL THEN substr(create_time, strpos(create_time, ' ') + 1, 2) END AS create_hour,
    CASE WHEN id IS NULL THEN 'no_id' WHEN create_date IS NULL THEN 'bad_time' WHEN bad_amount THEN 'bad_amount' END
      AS reason
  FROM recd
),
orders_t AS (
  SELECT id, province_id, consignee, order_comment, masked_tel AS consignee_tel, order_status, payment_way, user_id,
         img_url, total_amount, expire_time, delivery_address, create_time, operate_time, tracking_no,
         parent_order_id, out_trade_no, trade_body, create_date, create_hour
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) AS rn
    FROM recr WHERE reason IS NULL
  ) WHERE rn = 1
)"""

EVENTS = """
ev AS (SELECT DISTINCT msg_id, mid, uid, evid, itemid, ts FROM event_log WHERE mid IS NOT NULL)"""


def _window_profiles(length_ms: int, slide_ms: int) -> str:
    return f"""
wev AS (
  SELECT ev.*, k * {slide_ms} AS window_start
  FROM ev, unnest(range(CAST(floor((ts - {length_ms}) / {slide_ms}) AS BIGINT) + 1,
                        CAST(floor(ts / {slide_ms}) AS BIGINT) + 1)) AS t(k)
),
prof AS (
  SELECT mid, CAST(window_start AS BIGINT) AS window_start, CAST(window_start + {length_ms} AS BIGINT) AS window_end,
    coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL))), [])
      AS uids,
    coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))), [])
      AS item_ids,
    CAST(count(*) FILTER (WHERE evid = 'clickItem') AS BIGINT) AS clicks
  FROM wev GROUP BY mid, window_start
)"""


ALERTS = _window_profiles(30_000, 5_000) + """,
rule AS (SELECT * FROM prof WHERE len(uids) >= 3 AND clicks = 0),
rule_ev AS (
  SELECT r.mid, r.window_start, list(e.evid ORDER BY e.ts, e.msg_id) FILTER (WHERE e.evid IS NOT NULL) AS events
  FROM rule r JOIN ev e ON e.mid = r.mid AND e.ts >= r.window_start AND e.ts < r.window_end
  GROUP BY r.mid, r.window_start
),
rec_a AS (
  SELECT r.mid, r.window_start,
         r.mid || '-' || CAST(CAST(floor(r.window_end / 60000) AS BIGINT) AS VARCHAR) AS alert_id,
         r.uids, r.item_ids, coalesce(x.events, []) AS events, r.window_end AS ts
  FROM rule r LEFT JOIN rule_ev x ON x.mid = r.mid AND x.window_start = r.window_start
),
per_min AS (
  SELECT alert_id, mid, uids, item_ids, events, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC) AS rn FROM rec_a
  ) WHERE rn = 1
)"""

DAY = "(SELECT max(log_date) FROM dau)"
ORDER_DAY = "(SELECT max(create_date) FROM orders_t)"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


FIRST_STARTUP_SQL = _with(STARTUPS) + "SELECT * FROM dau"

LOG_DATE_HOUR_SQL = """
SELECT DISTINCT msg_id, ts, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
FROM startup_log"""

SEEN_DEVICES_SQL = _with(STARTUPS) + "SELECT DISTINCT log_date, mid FROM st"

CUT = "(SELECT (min(msg_id) + max(msg_id) + 1) // 2 FROM startup_log)"

UNSEEN_DEVICES_SQL = _with(STARTUPS) + f"""
, b AS (SELECT * FROM st WHERE msg_id >= {CUT}),
seen AS (SELECT DISTINCT log_date, mid FROM st WHERE msg_id < {CUT})
SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, log_hour, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_id) AS rn FROM b
) x WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM seen WHERE seen.log_date = x.log_date AND seen.mid = x.mid)"""

DEDUP_STAGE_COUNTS_SQL = f"""
WITH raw AS (SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date FROM startup_log),
b AS (SELECT DISTINCT log_date, mid FROM raw WHERE msg_id >= {CUT} AND mid IS NOT NULL),
seen AS (SELECT DISTINCT log_date, mid FROM raw WHERE msg_id < {CUT} AND mid IS NOT NULL)
SELECT (SELECT count(*) FROM raw WHERE msg_id >= {CUT}) AS rows_in,
       (SELECT count(*) FROM b) AS after_first,
       (SELECT count(*) FROM b WHERE NOT EXISTS
          (SELECT 1 FROM seen WHERE seen.log_date = b.log_date AND seen.mid = b.mid)) AS after_unseen"""

LATE_STARTUPS_SQL = """
WITH m AS (SELECT DISTINCT msg_id, ts FROM startup_log),
p AS (SELECT *, max(ts) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress FROM m),
f AS (SELECT *, CASE WHEN progress - 600000 - ts > 0 THEN progress - 600000 - ts END AS shortfall FROM p)
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, count(*) AS messages, count(shortfall) AS late,
       CAST(coalesce(max(shortfall), 0) AS BIGINT) AS max_lag_ms
FROM f GROUP BY 1"""

DAU_TOTAL_SQL = _with(STARTUPS) + f"SELECT {DAY} AS log_date, (SELECT count(*) FROM dau WHERE log_date = {DAY}) AS dau"

DAU_HOURLY_SQL = _with(STARTUPS) + f"SELECT log_hour, count(*) AS ct FROM dau WHERE log_date = {DAY} GROUP BY log_hour"

NEW_DEVICES_SQL = _with(STARTUPS) + f"""
SELECT {DAY} AS log_date, (SELECT count(*) FROM first_seen WHERE first_date = {DAY}) AS new_devices"""

DAU_BY_AREA_SQL = _with(STARTUPS) + """
SELECT log_date, lower(regexp_replace(area, '^\\s+|\\s+$', '', 'g')) AS area, count(*) AS dau FROM dau GROUP BY 1, 2"""

DEVICE_FIRST_SEEN_SQL = _with(STARTUPS) + "SELECT * FROM first_seen"

MESSAGE_DEDUP_SQL = "SELECT DISTINCT * FROM event_log"

TOPIC_SCAN_SQL = "SELECT * FROM event_log"

DEVICE_EVENT_LIST_SQL = """
WITH e AS (SELECT DISTINCT msg_id, mid, evid, ts FROM event_log WHERE mid IS NOT NULL)
SELECT mid, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, count(*) AS n_events,
       coalesce(list(evid ORDER BY ts, msg_id) FILTER (WHERE evid IS NOT NULL), []) AS events
FROM e GROUP BY 1, 2"""

DEVICE_COUPON_PROFILE_SQL = _with(EVENTS, _window_profiles(30_000, 5_000)) + """
SELECT mid, window_start, window_end, uids, item_ids, clicks FROM prof"""

ALERT_RULE_SQL = _with(EVENTS, ALERTS) + "SELECT mid, window_start, window_end, uids, item_ids, clicks FROM rule"

ALERT_RECORD_SQL = _with(EVENTS, ALERTS) + "SELECT * FROM rec_a"

ALERT_PER_MINUTE_SQL = _with(EVENTS, ALERTS) + "SELECT * FROM per_min"

CHANGE_FEED_SCAN_SQL = """
SELECT DISTINCT entry_id, entry_type, table_name, event_type, CAST(coalesce(len(rows), 0) AS INTEGER) AS row_count
FROM order_changes"""

CHANGE_INSERT_FILTER_SQL = _with(ORDERS) + "SELECT entry_id, CAST(coalesce(len(rows), 0) AS INTEGER) AS row_count FROM ins"

CHANGE_EXPLODE_ROWS_SQL = _with(ORDERS) + "SELECT entry_id, row_no, after FROM rec0"

ORDER_DECODE_SQL = _with(ORDERS) + """
SELECT entry_id, row_no, id, user_id, province_id, order_status, total_amount, create_time FROM recr"""

ORDER_DATE_HOUR_SQL = _with(ORDERS) + "SELECT entry_id, row_no, id, create_time, create_date, create_hour FROM recr"

ORDER_MASK_PHONE_SQL = _with(ORDERS) + "SELECT entry_id, row_no, id, masked_tel AS consignee_tel FROM recr"

ORDER_LOAD_SQL = _with(ORDERS) + "SELECT * FROM orders_t"

ORDER_AMOUNT_TOTAL_SQL = _with(ORDERS) + f"""
SELECT {ORDER_DAY} AS create_date,
       CAST(coalesce((SELECT sum(total_amount) FROM orders_t WHERE create_date = {ORDER_DAY}), 0) AS DECIMAL(38,2))
         AS total_amount"""

ORDER_AMOUNT_HOURLY_SQL = _with(ORDERS) + f"""
SELECT create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM orders_t WHERE create_date = {ORDER_DAY} GROUP BY create_hour"""

PROVINCE_ORDER_AMOUNT_SQL = _with(ORDERS) + """
SELECT o.create_date, o.province_id, p.name, o.orders, o.order_amount FROM (
  SELECT create_date, province_id, count(*) AS orders,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS order_amount
  FROM orders_t GROUP BY 1, 2
) o LEFT JOIN provinces p ON CAST(p.id AS VARCHAR) = o.province_id"""

ORDER_STATE_MERGE_SQL = """
WITH ent AS (SELECT DISTINCT * FROM order_changes WHERE entry_type = 'ROWDATA' AND table_name = 'order_info'),
ch AS (
  SELECT entry_id, n AS row_no, event_type,
    CASE WHEN event_type = 'DELETE' THEN list_extract(list_filter(r.before, lambda x: x.name = 'id'), -1).value
         ELSE list_extract(list_filter(r.after, lambda x: x.name = 'id'), -1).value END AS id,
    r.after AS after
  FROM ent, unnest(ent.rows) WITH ORDINALITY AS t(r, n)
  WHERE event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) AS rn FROM ch WHERE id IS NOT NULL
  ) WHERE rn = 1 AND event_type <> 'DELETE'
)
SELECT id,
  list_extract(list_filter(after, lambda x: x.name = 'order_status'), -1).value AS order_status,
  list_extract(list_filter(after, lambda x: x.name = 'operate_time'), -1).value AS operate_time,
  list_extract(list_filter(after, lambda x: x.name = 'total_amount'), -1).value AS total_amount,
  list_extract(list_filter(after, lambda x: x.name = 'create_time'), -1).value AS create_time,
  entry_id AS last_entry_id
FROM last"""

_DAY_METRIC_DAU = """
md AS (SELECT log_date AS day_date, log_hour AS hour, CAST(1 AS DECIMAL(38,2)) AS v FROM dau)"""

REALTIME_HOUR_SQL = _with(STARTUPS, _DAY_METRIC_DAU) + f"""
SELECT CASE WHEN day_date = {DAY} THEN 'today' ELSE 'yesterday' END AS day, hour,
       CAST(sum(v) AS DECIMAL(38,2)) AS value
FROM md WHERE day_date IN ({DAY}, strftime(CAST({DAY} AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d'))
GROUP BY 1, 2"""

HOURLY_ZERO_FILL_SQL = _with(STARTUPS, _DAY_METRIC_DAU) + f""",
h AS (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS hour FROM range(24) t(i)),
agg AS (
  SELECT hour,
    sum(v) FILTER (WHERE day_date = {DAY}) AS today,
    sum(v) FILTER (WHERE day_date = strftime(CAST({DAY} AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')) AS yesterday
  FROM md GROUP BY hour
)
SELECT h.hour, CAST(coalesce(today, 0) AS DECIMAL(38,2)) AS today, CAST(coalesce(yesterday, 0) AS DECIMAL(38,2))
  AS yesterday
FROM h LEFT JOIN agg ON h.hour = agg.hour"""

REALTIME_TOTAL_SQL = _with(STARTUPS, ORDERS) + f"""
SELECT CAST(1 AS INTEGER) AS pos, 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(*) FROM dau WHERE log_date = {DAY}) AS DECIMAL(38,2)) AS value
UNION ALL
SELECT 2, 'new_mid', '新增设备', CAST((SELECT count(*) FROM first_seen WHERE first_date = {DAY}) AS DECIMAL(38,2))
UNION ALL
SELECT 3, 'order_amount', '新增交易额',
       CAST(coalesce((SELECT sum(total_amount) FROM orders_t WHERE create_date = {DAY}), 0) AS DECIMAL(38,2))"""

DAILY_SUMMARY_SQL = _with(STARTUPS, ORDERS) + """,
dts AS (SELECT log_date AS dt FROM dau UNION SELECT create_date FROM orders_t UNION SELECT first_date FROM first_seen),
a AS (SELECT log_date AS dt, count(*) AS n FROM dau GROUP BY 1),
b AS (SELECT first_date AS dt, count(*) AS n FROM first_seen GROUP BY 1),
c AS (SELECT create_date AS dt, count(*) AS n, sum(total_amount) AS amt FROM orders_t GROUP BY 1)
SELECT dts.dt, CAST(coalesce(a.n, 0) AS BIGINT) AS dau, CAST(coalesce(b.n, 0) AS BIGINT) AS new_devices,
       CAST(coalesce(c.n, 0) AS BIGINT) AS orders, CAST(coalesce(c.amt, 0) AS DECIMAL(38,2)) AS order_amount
FROM dts LEFT JOIN a ON a.dt = dts.dt LEFT JOIN b ON b.dt = dts.dt LEFT JOIN c ON c.dt = dts.dt"""

SALES = """,
sd AS (
  SELECT l.id AS order_detail_id, l.order_id,
    CASE WHEN regexp_full_match(o.user_id, '-?[0-9]+') THEN TRY_CAST(o.user_id AS BIGINT) END AS user_id,
    l.sku_id,
    CASE WHEN upper(trim(u.gender)) IN ('F', 'M') THEN upper(trim(u.gender)) END AS user_gender,
    CAST(year(CAST(o.create_date AS DATE)) - year(u.birthday)
         - CASE WHEN month(CAST(o.create_date AS DATE)) < month(u.birthday)
                  OR (month(CAST(o.create_date AS DATE)) = month(u.birthday)
                      AND day(CAST(o.create_date AS DATE)) < day(u.birthday)) THEN 1 ELSE 0 END AS INTEGER) AS user_age,
    u.user_level, l.order_price AS sku_price, l.sku_num, s.sku_name, s.tm_id AS sku_tm_id, o.province_id,
    o.create_date AS dt
  FROM order_lines l JOIN orders_t o ON CAST(l.order_id AS VARCHAR) = o.id
  LEFT JOIN shop_users u ON u.id = (CASE WHEN regexp_full_match(o.user_id, '-?[0-9]+') THEN TRY_CAST(o.user_id AS BIGINT) END)
  LEFT JOIN skus s ON s.id = l.sku_id
),
sday AS (SELECT * FROM sd WHERE dt = (SELECT max(dt) FROM sd))"""

SALE_DETAIL_SQL = _with(ORDERS) + SALES + "\nSELECT * FROM sd"

SALE_SEARCH_SQL = _with(ORDERS) + SALES + "\nSELECT * FROM sday"

SALE_PAGE_SQL = _with(ORDERS) + SALES + """
SELECT CAST(row_number() OVER (ORDER BY order_detail_id) AS BIGINT) AS row_no, order_detail_id, order_id, user_id,
       sku_id, user_gender, user_age, user_level, sku_price, sku_name, sku_tm_id, dt
FROM sday QUALIFY row_number() OVER (ORDER BY order_detail_id) <= 10"""

SALE_AGE_SHARE_SQL = _with(ORDERS) + SALES + """,
tot AS (SELECT count(*) AS n FROM sday),
bands AS (
  SELECT '20岁以下' AS name, count(*) FILTER (WHERE user_age < 20) AS value FROM sday
  UNION ALL SELECT '20-30岁', count(*) FILTER (WHERE user_age BETWEEN 20 AND 30) FROM sday
  UNION ALL SELECT '30岁以上', count(*) FILTER (WHERE user_age > 30) FROM sday
)
SELECT name, CAST(value AS BIGINT) AS value,
       CAST(CASE WHEN tot.n > 0 THEN value / tot.n ELSE 0 END AS DOUBLE) AS share
FROM bands, tot"""

SALE_GENDER_SHARE_SQL = _with(ORDERS) + SALES + """,
tot AS (SELECT count(*) AS n FROM sday),
g AS (
  SELECT 'M' AS gender, '男' AS name, count(*) FILTER (WHERE user_gender = 'M') AS value FROM sday
  UNION ALL SELECT 'F', '女', count(*) FILTER (WHERE user_gender = 'F') FROM sday
)
SELECT gender, name, CAST(value AS BIGINT) AS value,
       CAST(CASE WHEN tot.n > 0 THEN value / tot.n ELSE 0 END AS DOUBLE) AS share
FROM g, tot"""

PROVINCE_SALES_SQL = _with(ORDERS) + SALES + """
SELECT p.id, p.name, CAST(coalesce(sum(sd.sku_num), 0) AS BIGINT) AS units
FROM provinces p LEFT JOIN sd ON sd.province_id = CAST(p.id AS VARCHAR)
GROUP BY p.id, p.name"""

# Accepted raw log lines: exactly one JSON object after trimming.
LOGS = """
lines AS (
  SELECT line_id, recv_ts, body,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN regexp_full_match(body, '\\s*') THEN 'empty'
         WHEN NOT json_valid(trim(body)) THEN 'not_json'
         WHEN json_type(trim(body)) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM log_lines
),
acc AS (
  SELECT line_id, trim(body) AS j, epoch_ms(recv_ts) AS ts,
    CASE WHEN json_type(trim(body), '$.type') = 'VARCHAR' AND json_extract_string(trim(body), '$.type') = 'startup'
         THEN 'startup' ELSE 'event' END AS topic
  FROM lines WHERE reason IS NULL
)"""

LOG_REJECTS_SQL = _with(LOGS) + "SELECT line_id, recv_ts, body, reason FROM lines WHERE reason IS NOT NULL"

LOG_ROUTE_SQL = _with(LOGS) + "SELECT line_id, topic FROM acc"


def _field(name: str) -> str:
    return f"json_extract_string(j, '$.\"{name}\"')"


STARTUP_DECODE_SQL = _with(LOGS) + f"""
SELECT line_id, {_field('mid')} AS mid, {_field('uid')} AS uid, {_field('appid')} AS appid, {_field('area')} AS area,
       {_field('os')} AS os, {_field('ch')} AS ch, {_field('type')} AS log_type, {_field('vs')} AS vs, ts
FROM acc WHERE topic = 'startup'"""

EVENT_DECODE_SQL = _with(LOGS) + f"""
SELECT line_id, {_field('type')} AS log_type, {_field('mid')} AS mid, {_field('uid')} AS uid, {_field('os')} AS os,
       {_field('appid')} AS appid, {_field('area')} AS area, {_field('ch')} AS ch, {_field('evid')} AS evid,
       {_field('pgid')} AS pgid, {_field('npgid')} AS npgid, {_field('itemid')} AS itemid, ts
FROM acc WHERE topic = 'event'"""

DAU_FROM_RAW_LOGS_SQL = _with(LOGS) + f""",
s AS (
  SELECT line_id, ts, {_field('mid')} AS mid, {_field('uid')} AS uid, {_field('appid')} AS appid,
         {_field('area')} AS area, {_field('os')} AS os, {_field('ch')} AS ch, {_field('type')} AS log_type,
         {_field('vs')} AS vs, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
  FROM acc WHERE topic = 'startup'
)
SELECT log_date, mid, uid, appid, area, os, ch, log_type, vs, log_hour, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, line_id) AS rn FROM s WHERE mid IS NOT NULL
) WHERE rn = 1"""


DAU_RETENTION_SQL = _with(STARTUPS) + """,
fd AS (SELECT mid, log_date, min(log_date) OVER (PARTITION BY mid) AS first_date FROM dau),
g AS (SELECT first_date, date_diff('day', CAST(first_date AS DATE), CAST(log_date AS DATE)) AS gap FROM fd),
c AS (
  SELECT first_date, count(*) FILTER (WHERE gap = 0) AS cohort, count(*) FILTER (WHERE gap = 1) AS day1,
         count(*) FILTER (WHERE gap = 3) AS day3, count(*) FILTER (WHERE gap = 7) AS day7
  FROM g GROUP BY first_date
)
SELECT first_date, cohort, day1, day3, day7, CAST(day1 / cohort AS DOUBLE) AS day1_share,
       CAST(day3 / cohort AS DOUBLE) AS day3_share, CAST(day7 / cohort AS DOUBLE) AS day7_share
FROM c"""


def all_sql() -> dict[str, str]:
    """Expected-result SQL by query name."""
    dau_sql = FIRST_STARTUP_SQL
    alerts_sql = ALERT_PER_MINUTE_SQL
    orders_sql = ORDER_LOAD_SQL
    return {
        "first_startup": FIRST_STARTUP_SQL,
        "dau_load": dau_sql,
        "dau_upsert": dau_sql,
        "stream_dau": dau_sql,
        "stream_resume": dau_sql,
        "fact_day_scan": _with(STARTUPS) + f"SELECT * FROM dau WHERE log_date = {DAY}",
        "log_date_hour": LOG_DATE_HOUR_SQL,
        "seen_devices": SEEN_DEVICES_SQL,
        "unseen_devices": UNSEEN_DEVICES_SQL,
        "dedup_stage_counts": DEDUP_STAGE_COUNTS_SQL,
        "late_startups": LATE_STARTUPS_SQL,
        "device_first_seen": DEVICE_FIRST_SEEN_SQL,
        "dau_total": DAU_TOTAL_SQL,
        "dau_hourly": DAU_HOURLY_SQL,
        "new_devices": NEW_DEVICES_SQL,
        "dau_by_area": DAU_BY_AREA_SQL,
        "message_dedup": MESSAGE_DEDUP_SQL,
        "device_event_list": DEVICE_EVENT_LIST_SQL,
        "device_coupon_profile": DEVICE_COUPON_PROFILE_SQL,
        "alert_rule": ALERT_RULE_SQL,
        "alert_record": ALERT_RECORD_SQL,
        "alert_per_minute": alerts_sql,
        "coupon_alert_scan": alerts_sql,
        "alert_upsert": alerts_sql,
        "change_insert_filter": CHANGE_INSERT_FILTER_SQL,
        "change_explode_rows": CHANGE_EXPLODE_ROWS_SQL,
        "order_decode": ORDER_DECODE_SQL,
        "order_date_hour": ORDER_DATE_HOUR_SQL,
        "order_mask_phone": ORDER_MASK_PHONE_SQL,
        "order_load": orders_sql,
        "order_upsert": orders_sql,
        "stream_orders": orders_sql,
        "order_state_merge": ORDER_STATE_MERGE_SQL,
        "order_amount_total": ORDER_AMOUNT_TOTAL_SQL,
        "order_amount_hourly": ORDER_AMOUNT_HOURLY_SQL,
        "province_order_amount": PROVINCE_ORDER_AMOUNT_SQL,
        "realtime_hour": REALTIME_HOUR_SQL,
        "hourly_zero_fill": HOURLY_ZERO_FILL_SQL,
        "realtime_total": REALTIME_TOTAL_SQL,
        "daily_summary": DAILY_SUMMARY_SQL,
        "sale_detail": SALE_DETAIL_SQL,
        "sale_search": SALE_SEARCH_SQL,
        "sale_page": SALE_PAGE_SQL,
        "sale_age_share": SALE_AGE_SHARE_SQL,
        "sale_gender_share": SALE_GENDER_SHARE_SQL,
        "province_sales": PROVINCE_SALES_SQL,
        "log_rejects": LOG_REJECTS_SQL,
        "log_route": LOG_ROUTE_SQL,
        "startup_decode": STARTUP_DECODE_SQL,
        "event_decode": EVENT_DECODE_SQL,
        "dau_from_raw_logs": DAU_FROM_RAW_LOGS_SQL,
        "dau_retention": DAU_RETENTION_SQL,
    }
