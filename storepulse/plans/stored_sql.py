"""DuckDB SQL stating what the jobs that keep stored tables return, for the tests."""

from __future__ import annotations

from storepulse.plans.duckdb_sql import ORDERS

HOURLY_REPORT_SQL = "WITH " + ORDERS.strip() + """,
s AS (SELECT DISTINCT msg_id, mid, ts FROM startup_log WHERE mid IS NOT NULL),
f AS (SELECT min(ts) AS ts FROM s GROUP BY mid, CAST(epoch_ms(ts) AS DATE))
SELECT 'dau' AS metric, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS hour,
       CAST(count(*) AS DECIMAL(38,2)) AS value
FROM f GROUP BY ALL
UNION ALL
SELECT 'order_amount', create_date, create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2))
FROM orders_t GROUP BY ALL
"""

PAYMENT_MATCH_SQL = "WITH " + ORDERS.strip() + """,
p AS (
  SELECT list_extract(list_filter(r.after, lambda x: x.name = 'order_id'), -1).value AS order_id,
         list_extract(list_filter(r.after, lambda x: x.name = 'total_amount'), -1).value AS paid
  FROM (SELECT unnest(rows) AS r FROM ent WHERE entry_type = 'ROWDATA' AND table_name = 'payment_info' AND event_type = 'INSERT')
),
q AS (
  SELECT order_id, count(*) AS n,
         sum(CASE WHEN regexp_full_match(paid, '-?[0-9]+([.][0-9]{0,2})?') THEN TRY_CAST(paid AS DECIMAL(18,2)) END) AS paid
  FROM p WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT coalesce(o.id, q.order_id) AS order_id, o.total_amount AS order_amount, coalesce(q.n, 0) AS payments,
       CAST(coalesce(q.paid, 0) AS DECIMAL(38,2)) AS paid_amount,
       CASE WHEN o.id IS NULL THEN 'not_stored' WHEN q.n IS NULL THEN 'unpaid'
            WHEN coalesce(q.paid, 0) = o.total_amount THEN 'matched' ELSE 'mismatch' END AS state
FROM orders_t o FULL JOIN q ON o.id = q.order_id
"""
