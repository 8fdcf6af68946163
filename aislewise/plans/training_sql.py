"""DuckDB SQL for the deterministic steps of model training."""

from aislewise.ml.features import BASE_FEATURES, FEATURES
from aislewise.plans.shared_sql import FIRST_HEADERS_CTE, MART_CTES

_RESOLVED_PRODUCTS_CTE = """
resolved AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS id_count FROM product_mart
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY line_count DESC, product_id) = 1)"""

_BASE_FEATURES = """
profiles.order_count, weighted_basket, profiles.reorder_pct, product.line_count AS product_lines, avg_cart_position"""

RESOLVE_PRODUCT_NAME = f"WITH {MART_CTES}, {_RESOLVED_PRODUCTS_CTE} SELECT product_name, product_id, line_count, id_count FROM resolved"

POPULAR_POOL = f"""
WITH {MART_CTES}, {_RESOLVED_PRODUCTS_CTE}
SELECT product_name, product_id, line_count, avg_cart_position FROM resolved
WHERE product_name IN (SELECT product_name FROM product_mart ORDER BY line_count DESC, product_id LIMIT 200)
"""

POSITIVE_EXAMPLES = f"""
WITH {MART_CTES}, {_RESOLVED_PRODUCTS_CTE}
SELECT user_id, favourite_rank, product_id, product_name, {_BASE_FEATURES}, 1 AS label
FROM favourites JOIN resolved AS product USING (product_name) JOIN profiles USING (user_id)
WHERE favourite_rank BETWEEN 2 AND 4
"""

IMPUTE_MEDIANS = f"""
WITH {MART_CTES}, {FIRST_HEADERS_CTE},
pairs AS (
    SELECT user_id, product_id, {_BASE_FEATURES}
    FROM (SELECT DISTINCT user_id, product_id FROM order_lines JOIN first_headers USING (order_id))
    LEFT JOIN profiles USING (user_id) LEFT JOIN product_mart AS product USING (product_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT user_id, product_id,
       {", ".join(f"coalesce({name}::DOUBLE, median({name}::DOUBLE) OVER ()) AS {name}" for name in BASE_FEATURES)},
       {" + ".join(f"(pairs.{name} IS NULL)::INT" for name in BASE_FEATURES)} AS missing_count
FROM pairs
"""

DERIVE_FEATURES = f"""
WITH {MART_CTES}
SELECT *, product_lines / max(product_lines) OVER () AS popularity_ratio, reorder_pct * order_count AS client_loyalty,
       ln(1 + product_lines) / nullif(avg_cart_position + 1, 0) AS product_popularity_score,
       order_count * weighted_basket AS client_engagement
FROM (SELECT user_id, product_id, {_BASE_FEATURES}
      FROM (SELECT DISTINCT user_id, product_id FROM order_facts)
      JOIN profiles USING (user_id) JOIN product_mart AS product USING (product_id))
"""


def _z_score(name: str) -> str:
    mean, stddev = (
        f"(SELECT {agg}({name}) FROM pairs WHERE split_name = 'train')"
        for agg in ("avg", "stddev_pop")
    )
    return f"({name} - {mean}) / coalesce(nullif({stddev}, 0), 1) AS {name}"


STANDARDIZE_FEATURES = f"""
WITH pairs AS MATERIALIZED (
    SELECT * FROM ({DERIVE_FEATURES}) JOIN (
        SELECT user_id, product_id,
               if(min(event_time) < TIMESTAMPTZ '2025-04-01 00:00:00+00', 'train', 'test') AS split_name
        FROM order_facts GROUP BY user_id, product_id) USING (user_id, product_id))
SELECT user_id, product_id, split_name, {", ".join(map(_z_score, FEATURES))} FROM pairs
"""
