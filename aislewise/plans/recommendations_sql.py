"""Recommendation candidate generation in DuckDB SQL."""

from aislewise.plans.shared_sql import MART_CTES

RECOMMENDATION_CANDIDATES = f"""
WITH {MART_CTES},
own_pools AS (
    SELECT user_id, product_id, product_name,
           row_number() OVER (PARTITION BY user_id ORDER BY line_count DESC, product_id) AS pool_rank
    FROM (SELECT user_id, unnest(departments[1:3]) AS department FROM profiles) JOIN product_mart USING (department)
    QUALIFY pool_rank <= 1000 AND count(*) OVER (PARTITION BY user_id) >= 100),
overall_pool AS (
    SELECT product_id, product_name, row_number() OVER (ORDER BY line_count DESC, product_id) AS pool_rank
    FROM product_mart QUALIFY pool_rank <= 1000),
pools AS (
    SELECT *, false AS used_fallback FROM own_pools
    UNION ALL
    SELECT user_id, unnest((SELECT list(overall_pool) FROM overall_pool), recursive := true), true
    FROM profiles ANTI JOIN own_pools USING (user_id))
SELECT user_id, product_id, pool_rank::INT AS pool_rank, used_fallback
FROM pools ANTI JOIN favourites USING (user_id, product_name)
"""
