"""Data quality checks in DuckDB SQL."""

from aislewise.plans.shared_sql import FIRST_HEADERS_CTE, ratio, utc, utc_date


def _build_completeness_sql(table: str) -> str:
    counts_sql = " UNION ALL ".join(
        f"SELECT '{column}' AS column_name, count(*) AS total_count, count({column}) AS non_null_count FROM {table}"
        for column in ("order_id", "product_id", "user_id", "event_time")
    )
    pct_expr = ratio("100 * non_null_count", "total_count")
    return f"SELECT *, {pct_expr} AS complete_pct, complete_pct >= 95 AS acceptable FROM ({counts_sql})"


def _build_freshness_sql(*times_of_day: str) -> str:
    check_times = ", ".join(
        f"TIMESTAMPTZ '2025-05-01 {time}+00'" for time in times_of_day
    )
    return f"""
    SELECT checked_at, last_seen, date_diff('minute', {utc("last_seen")}, {utc("checked_at")}) AS age_minutes,
           CASE WHEN age_minutes < 5 THEN 'fresh' WHEN age_minutes < 60 THEN 'warning' ELSE 'stale' END AS status
    FROM (SELECT unnest([{check_times}]) AS checked_at, max(event_time) AS last_seen FROM order_facts)"""


QUALITY_OVERVIEW = """
SELECT count(*) AS line_count, count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS customer_count,
       count(DISTINCT product_id) AS product_count, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM order_facts
"""

COLUMN_COMPLETENESS = f"WITH {FIRST_HEADERS_CTE} {_build_completeness_sql('order_lines LEFT JOIN first_headers USING (order_id)')}"

OVERSIZED_BASKETS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, order_id, user_id)::INT AS size_rank, order_id, user_id,
       count(*) AS line_count
FROM order_facts GROUP BY order_id, user_id HAVING count(*) > 50 QUALIFY size_rank <= 10
"""

HYPERACTIVE_CUSTOMERS = """
SELECT row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, user_id)::INT AS activity_rank, user_id,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count
FROM order_facts GROUP BY user_id HAVING count(DISTINCT order_id) > 100 QUALIFY activity_rank <= 10
"""

DAILY_ORDERS = f"""
SELECT {utc_date("event_time")} AS event_date, count(DISTINCT order_id) AS order_count FROM order_facts GROUP BY ALL
"""

DATA_FRESHNESS = _build_freshness_sql("00:03:30", "00:04:00", "00:59:00")

REPLAYED_LINES = """
SELECT order_id, product_id, add_to_cart_order, count(*) AS copy_count,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM order_facts GROUP BY ALL HAVING count(*) > 1
"""

INGEST_THROUGHPUT = """
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS line_count,
       count(*) / 60 AS lines_per_second
FROM (SELECT date_trunc('minute', event_time) AS window_start FROM order_facts) GROUP BY window_start
"""

QUALITY_REPORT = f"""
SELECT 'overview' AS section, unnest(['line_count', 'order_count', 'customer_count', 'product_count']) AS item,
       unnest([line_count, order_count, customer_count, product_count])::DOUBLE AS amount, NULL::VARCHAR AS status
FROM ({QUALITY_OVERVIEW})
UNION ALL SELECT 'completeness', column_name, complete_pct, CASE WHEN acceptable THEN 'ok' ELSE 'low' END
FROM ({_build_completeness_sql("order_facts")})
UNION ALL SELECT 'oversized_basket', order_id || ':' || user_id, line_count, NULL FROM ({OVERSIZED_BASKETS})
UNION ALL SELECT 'hyperactive_customer', user_id::VARCHAR, order_count, NULL FROM ({HYPERACTIVE_CUSTOMERS})
UNION ALL SELECT 'daily_orders', event_date::VARCHAR, order_count, NULL FROM ({DAILY_ORDERS})
UNION ALL SELECT 'freshness', 'minutes', age_minutes, status FROM ({_build_freshness_sql("00:30:00")})
"""
