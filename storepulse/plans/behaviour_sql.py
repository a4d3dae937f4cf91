"""DuckDB SQL stating what the jobs on device and buyer behaviour return, for the tests."""

from __future__ import annotations

from storepulse.plans.duckdb_sql import ORDERS

VISIT_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT mid, ts, msg_id, ch, vs FROM startup_log WHERE mid IS NOT NULL),
o AS (SELECT *, lead(ts) OVER d AS next_ts, lead(msg_id) OVER d AS next_id FROM s WINDOW d AS (PARTITION BY mid ORDER BY ts, msg_id)),
e AS (SELECT DISTINCT mid, ts, msg_id FROM event_log WHERE mid IS NOT NULL),
v AS (
  SELECT e.mid, e.ts, o.msg_id AS startup_id FROM e LEFT JOIN o
  ON e.mid = o.mid AND o.ts <= e.ts AND (o.next_ts IS NULL OR o.next_ts > e.ts)
),
n AS (SELECT mid, startup_id, max(ts) AS end_ts, count(*) AS events FROM v GROUP BY ALL)
SELECT s.mid, s.msg_id AS startup_id, s.ts AS start_ts, coalesce(n.end_ts, s.ts) AS end_ts, s.ch, s.vs,
       coalesce(n.events, 0) AS events
FROM s LEFT JOIN n ON s.msg_id = n.startup_id AND s.mid = n.mid
UNION ALL
SELECT mid, NULL, NULL, end_ts, NULL, NULL, events FROM n WHERE startup_id IS NULL
"""

ITEM_CART_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT msg_id, mid, itemid, evid, ts FROM event_log WHERE mid IS NOT NULL AND itemid IS NOT NULL),
c AS (SELECT itemid, mid, min((ts, msg_id)) AS at FROM e WHERE evid = 'clickItem' GROUP BY ALL),
d AS (
  SELECT c.itemid, c.mid,
    EXISTS (SELECT 1 FROM e WHERE evid = 'addCart' AND e.itemid = c.itemid AND e.mid = c.mid AND (e.ts, e.msg_id) > c.at) AS carted
  FROM c
)
SELECT itemid, count(*) AS clicked, count(*) FILTER (WHERE carted) AS carted,
       CAST(count(*) FILTER (WHERE carted) / count(*) AS DOUBLE) AS cart_share
FROM d GROUP BY itemid
"""

DEVICE_GROWTH_SQL = """
WITH a AS (SELECT DISTINCT mid, CAST(epoch_ms(ts) AS DATE) AS d FROM startup_log WHERE mid IS NOT NULL),
days AS (SELECT DISTINCT d FROM a),
k AS (SELECT a.*, a.d = min(a.d) OVER (PARTITION BY a.mid) AS is_new, y.mid IS NOT NULL AS was_on
      FROM a LEFT JOIN a y ON y.mid = a.mid AND y.d = a.d - 1),
l AS (SELECT y.d + 1 AS d, count(*) AS lapsed FROM a y ANTI JOIN a t ON t.mid = y.mid AND t.d = y.d + 1 GROUP BY ALL),
w AS (SELECT days.d, count(DISTINCT a.mid) AS active_7d FROM days JOIN a ON a.d BETWEEN days.d - 6 AND days.d GROUP BY ALL)
SELECT strftime(k.d, '%Y-%m-%d') AS log_date, count(*) AS active, count(*) FILTER (WHERE is_new) AS new_devices,
       count(*) FILTER (WHERE was_on) AS kept, count(*) FILTER (WHERE NOT is_new AND NOT was_on) AS returned,
       coalesce(any_value(l.lapsed), 0) AS lapsed, any_value(w.active_7d) AS active_7d
FROM k LEFT JOIN l USING (d) JOIN w USING (d) GROUP BY k.d
"""

BOUGHT_TOGETHER_SQL = "WITH " + ORDERS.strip() + """,
b AS (SELECT DISTINCT order_id, sku_id FROM order_lines SEMI JOIN orders_t ON orders_t.id = CAST(order_lines.order_id AS VARCHAR)),
s AS (SELECT sku_id, count(*) AS n FROM b GROUP BY sku_id),
p AS (SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, orders,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN s a ON a.sku_id = sku_a JOIN s c ON c.sku_id = sku_b
"""
