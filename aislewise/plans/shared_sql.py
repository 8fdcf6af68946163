"""DuckDB SQL fragments shared by the ``*_sql`` modules. The constants are CTEs for use in a ``WITH`` clause."""


def ratio(numerator: str, denominator: str) -> str:
    """Build a division rounded half to even to two decimal places. Exact for integers well below 2^53."""
    return (
        f"round_even((100 * {numerator})::DOUBLE / nullif({denominator}, 0), 0) / 100"
    )


def utc(column: str) -> str:
    return f"({column} AT TIME ZONE 'UTC')"


def utc_date(column: str) -> str:
    return f"{utc(column)}::DATE"


def extract_json_fields_sql(source: str) -> str:
    """Build a query that adds ``object`` (``text`` if it is a JSON object) and its four fields to ``source``."""
    return f"""
    SELECT *, object IS NOT NULL AS readable,
           object ->> 'order_id' AS order_text, object ->> 'product_id' AS product_text,
           object ->> 'add_to_cart_order' AS position_text, object ->> 'reordered' AS reordered_text
    FROM (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM {source})"""


def validate_lines_sql(source: str) -> str:
    """Build a query that validates the four text fields, adds ``status`` and casts them to integers in valid rows."""
    return f"""
    SELECT *, CASE WHEN status = 'ok' THEN order_text::BIGINT END AS order_id,
              CASE WHEN status = 'ok' THEN product_text::BIGINT END AS product_id,
              CASE WHEN status = 'ok' THEN coalesce(position_text, '0')::INT END AS add_to_cart_order,
              CASE WHEN status = 'ok' THEN coalesce(reordered_text, '0')::INT END AS reordered
    FROM (
        SELECT *, CASE
            WHEN NOT readable THEN 'bad_json'
            WHEN order_text IS NULL OR product_text IS NULL THEN 'missing_id'
            WHEN list_bool_and([regexp_full_match(x, '[0-9]{{1,18}}')
                                FOR x IN [order_text, product_text, position_text, reordered_text]])
                 AND greatest(TRY_CAST(position_text AS BIGINT), TRY_CAST(reordered_text AS BIGINT), 0) <= 255 THEN 'ok'
            ELSE 'bad_number' END AS status
        FROM {source})"""


def enrich_lines_sql(source: str, extra_columns: str = "") -> str:
    """Build a query that enriches order lines into fact rows. Requires ``DIMENSION_CTE`` and ``FIRST_HEADERS_CTE``."""
    return f"""
    SELECT date_trunc('second', coalesce(event_time, TIMESTAMPTZ '2025-06-01 00:00:00+00')) AS event_time, order_id,
           coalesce(user_id, 0) AS user_id, coalesce(nullif(eval_set, ''), 'unknown') AS order_type,
           coalesce(order_number, 0) AS order_number, coalesce(order_dow, 0) AS dow,
           coalesce(order_hour_of_day, 0) AS hour, coalesce(days_since_prior_order, 0) AS days_since_prior, product_id,
           coalesce(add_to_cart_order, 0) AS add_to_cart_order, coalesce(reordered, 0) AS reordered,
           coalesce(product_name, 'Inconnu') AS product_name, coalesce(aisle, 'Inconnu') AS aisle,
           coalesce(department, 'Inconnu') AS department {extra_columns}
    FROM {source} JOIN first_headers USING (order_id) LEFT JOIN dimension USING (product_id)
    WHERE product_id IS NOT NULL"""


def build_mart_ctes(fact_table: str) -> str:
    """Build the mart CTEs for a fact table: profiles, favourites, product_mart, department_mart and patterns."""
    weighted_basket = ratio("sum(basket_size)", "count(*)")
    reorder_pct = ratio("100 * sum(reordered)", "count(*)")
    return f"""
sized AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS basket_size FROM {fact_table}),
favourites AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_name)::INT AS favourite_rank,
           product_name, count(*) AS line_count
    FROM {fact_table} GROUP BY user_id, product_name QUALIFY favourite_rank <= 5),
profiles AS (
    SELECT * FROM (
        SELECT user_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count, {weighted_basket} AS weighted_basket,
               max(order_number) AS last_order_number, min(event_time) AS first_seen, max(event_time) AS last_seen,
               {reorder_pct} AS reorder_pct
        FROM sized GROUP BY user_id)
    JOIN (SELECT user_id, list(department ORDER BY lines DESC, department) AS departments
          FROM (SELECT user_id, department, count(*) AS lines FROM {fact_table} GROUP BY ALL)
          GROUP BY user_id) USING (user_id)
    JOIN (SELECT user_id, list(product_name ORDER BY favourite_rank) AS top_products
          FROM favourites GROUP BY user_id) USING (user_id)),
product_mart AS (
    SELECT * FROM (
        SELECT product_id, product_name, aisle, department FROM {fact_table}
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, aisle, department) = 1)
    JOIN (SELECT product_id, count(*) AS line_count, count(DISTINCT user_id) AS customer_count,
                 count(DISTINCT order_id) AS order_count, {reorder_pct} AS reorder_pct,
                 {ratio("sum(add_to_cart_order)", "count(*)")} AS avg_cart_position
          FROM {fact_table} GROUP BY product_id) USING (product_id)),
department_mart AS (
    SELECT department, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
           count(DISTINCT user_id) AS customer_count, count(DISTINCT order_id) AS order_count,
           {reorder_pct} AS reorder_pct, {weighted_basket} AS weighted_basket
    FROM sized GROUP BY department),
patterns AS (
    SELECT dow || '_' || hour AS pattern_id, dow, hour, count(DISTINCT order_id) AS order_count,
           count(*) AS line_count, {weighted_basket} AS weighted_basket
    FROM sized GROUP BY dow, hour)"""


MART_CTES = build_mart_ctes("order_facts")

DIMENSION_CTE = """
dimension AS (
    SELECT product_id, product_name, aisle, department
    FROM products JOIN aisles USING (aisle_id) JOIN departments USING (department_id))"""

FIRST_HEADERS_CTE = """
first_headers AS (
    SELECT * FROM order_headers WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY header_id) = 1)"""

DECODE_CTES = f"""
message_members AS ({extract_json_fields_sql("(SELECT *, try(decode(payload)) AS text FROM line_messages)")}),
decoded AS ({validate_lines_sql("message_members")}),
message_lines AS (SELECT *, msg_time AS event_time FROM decoded WHERE status = 'ok')"""

BACKFILL_CTES = f"{DIMENSION_CTE}, {FIRST_HEADERS_CTE}, backfilled AS ({enrich_lines_sql('order_lines')})"

INGEST_CTES = f"{DIMENSION_CTE}, {FIRST_HEADERS_CTE}, {DECODE_CTES}, ingested AS ({enrich_lines_sql('message_lines')})"
