"""DuckDB reference queries for the ingestion jobs."""

from aislewise.plans.shared_sql import (
    BACKFILL_CTES,
    DECODE_CTES,
    DIMENSION_CTE,
    FIRST_HEADERS_CTE,
    INGEST_CTES,
    enrich_lines_sql,
    extract_json_fields_sql,
    utc_date,
    validate_lines_sql,
)

_HEADER_ARRIVAL_TIMES = "(SELECT order_id, min(loaded_at) AS header_at FROM order_headers GROUP BY order_id)"

DECODE_ORDER_LINES = f"""
WITH {DECODE_CTES}
SELECT partition_id, msg_offset, status, order_id, product_id, add_to_cart_order, reordered FROM decoded
"""

PRODUCT_DIMENSION = f"WITH {DIMENSION_CTE} SELECT * FROM dimension"

ORDER_HEADER_SNAPSHOT = f"""
WITH {FIRST_HEADERS_CTE}
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order,
       header_count, conflicting
FROM first_headers JOIN (
    SELECT order_id, count(*) AS header_count,
           count(DISTINCT (user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order)) > 1
               AS conflicting
    FROM order_headers GROUP BY order_id) USING (order_id)
"""

STREAM_ENRICH = f"WITH {INGEST_CTES} SELECT * FROM ingested"

INGEST_ORDER_FILES = rf"""
WITH lines AS (SELECT DISTINCT file_name, line_no, regexp_replace(line_text, '\r$', '') AS text FROM order_file_lines),
csv_lines AS (
    SELECT *, [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN raw_fields] AS fields,
           array_to_string(raw_fields, ',') = text AS well_quoted
    FROM (SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1) AS raw_fields
          FROM lines WHERE file_name LIKE '%.csv')),
members AS (
    SELECT file_name, record.line_no,
           coalesce(record.well_quoted AND header.well_quoted AND len(record.fields) = len(header.fields), false)
               AS readable,
           record.fields[-list_position(list_reverse(header.fields), 'order_id')] AS order_text,
           record.fields[-list_position(list_reverse(header.fields), 'product_id')] AS product_text,
           record.fields[-list_position(list_reverse(header.fields), 'add_to_cart_order')] AS position_text,
           record.fields[-list_position(list_reverse(header.fields), 'reordered')] AS reordered_text
    FROM csv_lines AS record LEFT JOIN (SELECT * FROM csv_lines WHERE line_no = 1) AS header USING (file_name)
    WHERE record.line_no <> 1 AND record.text <> ''
    UNION ALL BY NAME
    {extract_json_fields_sql("lines WHERE file_name LIKE '%.json' AND text <> ''")})
SELECT file_name, line_no, CASE WHEN status = 'ok' THEN 'topic' ELSE 'failure' END AS route,
       order_id, product_id, add_to_cart_order, reordered
FROM ({validate_lines_sql("members")})
"""

STREAM_WAIT_FOR_HEADERS = """
SELECT order_id, product_id, event_time,
       CASE WHEN loaded_at <= event_time THEN 'on_time'
            WHEN loaded_at <= event_time + INTERVAL 1 HOUR THEN 'recovered' ELSE 'expired' END AS outcome,
       CASE WHEN outcome <> 'expired' THEN header.header_id END AS header_id,
       CASE WHEN outcome <> 'expired' THEN coalesce(header.user_id, 0) END AS user_id
FROM order_lines LEFT JOIN (
    SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, header_id) = 1
) AS header USING (order_id)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
"""

BACKFILL_ORDER_LINES = f"WITH {BACKFILL_CTES} SELECT * FROM backfilled"

BACKFILL_SET_ASIDE = f"""
SELECT order_lines.*, CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_id' ELSE 'no_header' END AS reason
FROM order_lines LEFT JOIN {_HEADER_ARRIVAL_TIMES} USING (order_id)
WHERE product_id IS NULL OR header_at IS NULL
"""

UNMATCHED_ORDER_LINES = f"""
SELECT order_id, CASE WHEN header_at IS NULL THEN 'no_header' ELSE 'late_header' END AS reason,
       count(*) FILTER (lost) AS lost_count, count(*) AS line_count, min(event_time) FILTER (lost) AS first_lost_at,
       header_at
FROM (SELECT *, header_at IS NULL OR header_at > event_time AS lost
      FROM order_lines LEFT JOIN {_HEADER_ARRIVAL_TIMES} USING (order_id))
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, header_at HAVING lost_count > 0
"""

UNKNOWN_PRODUCTS = """
SELECT line.product_id,
       CASE WHEN products.product_id IS NULL THEN 'no_product' WHEN aisles.aisle_id IS NULL THEN 'no_aisle'
            ELSE 'no_department' END AS reason,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, max(event_time) AS last_seen
FROM order_lines AS line
LEFT JOIN products ON products.product_id = line.product_id
LEFT JOIN aisles ON aisles.aisle_id = products.aisle_id
LEFT JOIN departments ON departments.department_id = products.department_id
WHERE line.product_id IS NOT NULL AND (aisles.aisle_id IS NULL OR departments.department_id IS NULL)
GROUP BY ALL
"""

INGEST_RECONCILIATION = f"""
WITH {DECODE_CTES}, {DIMENSION_CTE}
SELECT {utc_date("msg_time")} AS message_date, count(*) AS message_count,
       count(*) FILTER (status <> 'ok') AS rejected_count,
       count(*) FILTER (status = 'ok' AND header_at IS NULL) AS unmatched_count,
       count(header_at) AS fact_count, count(*) FILTER (header_at > msg_time) AS late_header_count,
       count(header_at) FILTER (product_id NOT IN (SELECT product_id FROM dimension)) AS unknown_product_count
FROM decoded LEFT JOIN {_HEADER_ARRIVAL_TIMES} USING (order_id) GROUP BY message_date
"""

_CHANNEL = ", CASE WHEN json_type(object, 'channel') = 'VARCHAR' THEN object ->> 'channel' ELSE 'unknown' END"

EVOLVE_FACT_SCHEMA = f"""
WITH {DIMENSION_CTE}, {FIRST_HEADERS_CTE}, {DECODE_CTES}
SELECT {utc_date("event_time")} AS event_date, channel, count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM (SELECT *, 'unknown' AS channel FROM order_facts UNION ALL {enrich_lines_sql("message_lines", _CHANNEL)})
GROUP BY ALL
"""

REPAIR_UNKNOWN_PRODUCTS = f"""
WITH {DIMENSION_CTE}
SELECT product_id, line_count, dimension.product_id IS NOT NULL AS repaired,
       coalesce(product_name, 'Inconnu') AS product_name, coalesce(aisle, 'Inconnu') AS aisle,
       coalesce(department, 'Inconnu') AS department
FROM (SELECT product_id, count(*) AS line_count FROM order_facts
      WHERE product_name = 'Inconnu' AND aisle = 'Inconnu' AND department = 'Inconnu' GROUP BY product_id)
LEFT JOIN dimension USING (product_id)
"""
