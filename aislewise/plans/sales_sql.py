"""Sales reports in DuckDB SQL."""

from aislewise.plans.shared_sql import ratio, utc_date

_FRESH_FOOD_FILTER = "department IN ('greengrocer', 'crèmerie', 'baker''s shelf')"
_START_DATE_FILTER = f"{utc_date('event_time')} >= DATE '2025-02-01'"
_END_DATE_FILTER = f"{utc_date('event_time')} <= DATE '2025-03-31'"


def _build_kpis_sql(condition: str) -> str:
    return f"""
    SELECT count(DISTINCT order_id) AS order_count, count(*) AS line_count, count(DISTINCT user_id) AS customer_count,
           {ratio("count(*)", "count(DISTINCT (order_id, user_id))")} AS avg_basket
    FROM order_facts WHERE {condition}"""


def _build_top_ten_sql(column: str, condition: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS sales_rank, {column}, count(*) AS line_count
    FROM order_facts WHERE {condition} GROUP BY {column} QUALIFY sales_rank <= 10"""


def _build_department_lines_sql(condition: str) -> str:
    return f"SELECT department, count(*) AS line_count FROM order_facts WHERE {condition} GROUP BY department"


def _build_share_sql(counts_sql: str) -> str:
    return f"SELECT *, {ratio('100 * line_count', 'sum(line_count) OVER ()')} AS share_pct FROM ({counts_sql})"


def _build_orders_by_hour_sql(condition: str) -> str:
    return f"SELECT hour, count(DISTINCT order_id) AS order_count FROM order_facts WHERE {condition} GROUP BY hour"


def build_dashboard_sql(department_filter: str, date_filter: str) -> str:
    condition = f"{department_filter} AND {date_filter}"
    return f"""
    SELECT 'kpi' AS panel, unnest(['order_count', 'line_count', 'customer_count', 'avg_basket']) AS item,
           unnest([order_count, line_count, customer_count, avg_basket])::DOUBLE AS amount FROM ({_build_kpis_sql(condition)})
    UNION ALL SELECT 'top_product', product_name, line_count FROM ({_build_top_ten_sql("product_name", condition)})
    UNION ALL SELECT 'hour', hour::VARCHAR, order_count FROM ({_build_orders_by_hour_sql(condition)})
    UNION ALL SELECT 'department_lines', department, line_count FROM ({_build_department_lines_sql(date_filter)})
    UNION ALL SELECT 'department_pct', department, share_pct FROM ({_build_share_sql(_build_department_lines_sql(date_filter))})"""


FILTER_FACT_LINES = f"SELECT * FROM order_facts WHERE {_FRESH_FOOD_FILTER} AND {_START_DATE_FILTER} AND {_END_DATE_FILTER}"

SALES_KPIS = _build_kpis_sql(f"{_FRESH_FOOD_FILTER} AND {_START_DATE_FILTER}")

TOP_PRODUCTS = _build_top_ten_sql("product_name", "true")

DEPARTMENT_FACETS = _build_department_lines_sql("true")

DEPARTMENT_SHARE = _build_share_sql(_build_department_lines_sql(_END_DATE_FILTER))

TOP_DEPARTMENT_SHARE = _build_share_sql(_build_top_ten_sql("department", "true"))

ORDERS_BY_HOUR = _build_orders_by_hour_sql(_FRESH_FOOD_FILTER)

LATEST_LINES = f"""
SELECT row_number() OVER (ORDER BY event_time DESC, order_id, user_id, product_name, department)::INT AS recency_rank,
       event_time, order_id, user_id, product_name, department
FROM ({FILTER_FACT_LINES}) QUALIFY recency_rank <= 100
"""

SALES_DASHBOARD = f"""
{build_dashboard_sql(_FRESH_FOOD_FILTER, f"{_START_DATE_FILTER} AND {_END_DATE_FILTER}")}
UNION ALL SELECT 'facet', department, line_count FROM ({DEPARTMENT_FACETS})
"""

FACT_SQL = """
SELECT aisle, order_type, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (reordered = 1) AS reorder_count
FROM order_facts WHERE department = 'baker''s shelf' GROUP BY ALL
"""

PURCHASE_HISTORY = """
SELECT user_id, product_id, product_name, count(*) AS line_count, max(event_time) AS last_seen,
       max(CASE WHEN reordered = 1 THEN event_time END) AS last_reorder_at
FROM order_facts GROUP BY ALL
"""

_SELECTION_FILTERS = {
    "all": ("true", "true"),
    "fresh": (_FRESH_FOOD_FILTER, f"{_START_DATE_FILTER} AND {_END_DATE_FILTER}"),
    "dry": (
        "department IN ('grains, pulses', 'nibbles')",
        f"{utc_date('event_time')} >= DATE '2025-04-10'",
    ),
    "winter": (
        "department = 'winter market'",
        f"{utc_date('event_time')} <= DATE '2025-01-20'",
    ),
}
DASHBOARD_SELECTIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS selection, * FROM (
        {build_dashboard_sql(*conditions)} UNION ALL SELECT 'facet', * FROM ({DEPARTMENT_FACETS}))"""
    for name, conditions in _SELECTION_FILTERS.items()
)
