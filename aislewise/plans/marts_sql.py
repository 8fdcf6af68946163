"""DuckDB reference queries for the marts and the jobs that read from them."""

from aislewise.plans.shared_sql import MART_CTES, utc

BASKET_SIZE = f"WITH {MART_CTES} SELECT event_time, order_id, user_id, product_id, basket_size FROM sized"

CUSTOMER_PROFILES = f"WITH {MART_CTES} SELECT * FROM profiles"

PRODUCT_STATS = f"WITH {MART_CTES} SELECT * FROM product_mart"

DEPARTMENT_PERFORMANCE = f"WITH {MART_CTES} SELECT * FROM department_mart"

TEMPORAL_PATTERNS = f"WITH {MART_CTES} SELECT * FROM patterns"

CUSTOMER_DEPARTMENTS = f"WITH {MART_CTES} SELECT user_id, departments FROM profiles"

CUSTOMER_TOP_PRODUCTS = f"WITH {MART_CTES} SELECT * FROM favourites"

TOP_CUSTOMERS = f"""
WITH {MART_CTES}
SELECT row_number() OVER (ORDER BY order_count DESC, user_id)::INT AS activity_rank,
       user_id, order_count, line_count, weighted_basket
FROM profiles QUALIFY activity_rank <= 5
"""

POPULAR_PRODUCTS = f"""
WITH {MART_CTES}
SELECT row_number() OVER (ORDER BY line_count DESC, product_id)::INT AS sales_rank,
       product_id, product_name, aisle, department, line_count
FROM product_mart WHERE department IN ('greengrocer', 'crèmerie', 'baker''s shelf') QUALIFY sales_rank <= 1000
"""

CUSTOMER_LOOKUP = f"""
WITH {MART_CTES}
SELECT request_id, user_id, profiles.user_id IS NOT NULL AS found,
       order_count, line_count, weighted_basket, reorder_pct, top_products
FROM (SELECT request_id, TRY_CAST(user_input AS BIGINT) AS user_id FROM recommendation_requests
      WHERE regexp_full_match(user_input, ' *[+-]?[0-9]{{1,18}} *'))
LEFT JOIN profiles USING (user_id)
"""

PROFILE_EXPORT = f"""
WITH {MART_CTES}
SELECT user_id, strftime({utc("first_seen")}, '%Y-%m-%d %H:%M:%S') AS first_seen_text,
       strftime({utc("last_seen")}, '%Y-%m-%d %H:%M:%S') AS last_seen_text,
       array_to_string(departments, ',') AS departments_text, array_to_string(top_products, ',') AS top_products_text,
       [trim(item, ' ') FOR item IN string_split(top_products_text, ',') IF trim(item, ' ') <> ''] AS reread_products,
       reread_products = top_products AS lossless
FROM profiles
"""
