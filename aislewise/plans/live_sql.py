"""DuckDB reference queries for the final state of the live views."""

from aislewise.plans import marts_sql, quality_sql
from aislewise.plans.sales_sql import build_dashboard_sql
from aislewise.plans.shared_sql import DECODE_CTES, ratio, utc_date


def _shown(field: str) -> str:
    json_types = "('VARCHAR', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN json_type(object, '{field}') IN {json_types} THEN object ->> '{field}' ELSE 'N/A' END"


STREAM_LIVE_DASHBOARD = build_dashboard_sql("true", "true")

STREAM_INGEST_THROUGHPUT = quality_sql.INGEST_THROUGHPUT

STREAM_PRODUCT_STATS = marts_sql.PRODUCT_STATS

STREAM_RECENT_LINES = f"""
WITH {DECODE_CTES}
SELECT row_number() OVER (ORDER BY msg_time DESC, partition_id DESC, msg_offset DESC)::INT AS recency_rank,
       partition_id, msg_offset, msg_time, {_shown("order_id")} AS order_text, {_shown("product_id")} AS product_text,
       {_shown("add_to_cart_order")} AS position_text, {_shown("event_time")} AS time_text,
       coalesce((object -> 'reordered')::VARCHAR IN ('1', '1.0'), false) AS is_reorder, recency_rank <= 10 AS shown
FROM message_members WHERE readable QUALIFY recency_rank <= 50
"""

STREAM_TOP_PRODUCTS = """
SELECT department, row_number() OVER (PARTITION BY department ORDER BY count(*) DESC, product_name)::INT AS sales_rank,
       product_name, count(*) AS line_count
FROM order_facts GROUP BY department, product_name QUALIFY sales_rank <= 10
"""

STREAM_DAILY_KPIS = f"""
SELECT {utc_date("event_time")} AS event_date, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       count(DISTINCT user_id) AS customer_count,
       {ratio("count(*)", "count(DISTINCT (order_id, user_id))")} AS avg_basket
FROM order_facts GROUP BY event_date
"""

STREAM_ANOMALY_ALERTS = """
SELECT 'oversized_basket' AS alert_kind, user_id, order_id, count(*) AS observed_count,
       list(event_time ORDER BY event_time)[51] AS crossed_at
FROM order_facts GROUP BY user_id, order_id HAVING count(*) > 50
UNION ALL
SELECT 'hyperactive_customer', user_id, 0, count(*), list(first_seen ORDER BY first_seen)[101]
FROM (SELECT user_id, min(event_time) AS first_seen FROM order_facts GROUP BY user_id, order_id)
GROUP BY user_id HAVING count(*) > 100
"""
