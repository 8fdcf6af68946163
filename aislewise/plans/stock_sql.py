"""Stock on hand, stock KPIs and stockout periods in DuckDB SQL."""

from aislewise.plans.shared_sql import utc_date

_VALID_INPUT_CTES = """
levels AS (SELECT * FROM stock_levels WHERE on_hand >= 0 AND product_id IS NOT NULL AND counted_at IS NOT NULL),
purchases AS (SELECT * FROM deliveries WHERE quantity > 0 AND product_id IS NOT NULL),
counts AS (
    SELECT product_id, counted_at, sum(on_hand)::BIGINT AS counted_units
    FROM (SELECT * FROM levels QUALIFY level_id = max(level_id) OVER (PARTITION BY product_id, counted_at, location_id))
    GROUP BY ALL)"""


def _build_on_hand_sql(as_of: str) -> str:
    return f"""
    WITH {_VALID_INPUT_CTES},
    last_counts AS (
        SELECT * FROM counts WHERE counted_at < {as_of}
        QUALIFY counted_at = max(counted_at) OVER (PARTITION BY product_id)),
    totals AS (
        SELECT product_id, counted_at, counted_units,
            0 * counted_units + (SELECT coalesce(sum(quantity), 0)::BIGINT FROM purchases p
                WHERE p.product_id = known.product_id AND received_at > counted_at AND received_at < {as_of}
            ) AS received,
            0 * counted_units + (SELECT count(*) FROM order_facts f
                WHERE f.product_id = known.product_id AND event_time > counted_at AND event_time < {as_of}) AS sold,
            (SELECT coalesce(sum(quantity), 0)::BIGINT FROM purchases p WHERE p.product_id = known.product_id
                AND ordered_at < {as_of} AND (received_at IS NULL OR received_at >= {as_of})) AS on_order
        FROM (SELECT product_id FROM levels UNION SELECT product_id FROM purchases
              UNION SELECT product_id FROM order_facts) known LEFT JOIN last_counts USING (product_id))
    SELECT product_id, counted_at, counted_units, received AS received_units, sold AS sold_units,
           counted_units + received - sold AS on_hand, on_order FROM totals"""


STOCK_ON_HAND = _build_on_hand_sql("TIMESTAMPTZ '2025-05-01 00:00:00+00'")

_LAST_DAY = f"(SELECT max({utc_date('event_time')}) FROM order_facts)"

STOCK_KPIS = f"""
WITH daily AS (
    SELECT product_id, {_LAST_DAY} - {utc_date("event_time")} AS age, count(*) AS units FROM order_facts GROUP BY 1, 2),
demand AS (
    SELECT product_id, sum(units) FILTER (age < 28) AS units, sum(units * units) FILTER (age < 28) AS squares,
           max(age) + 1 AS days_on_sale
    FROM daily GROUP BY product_id),
products AS (
    SELECT *, (SELECT least(28, max(age) + 1) FROM daily) AS days
    FROM ({_build_on_hand_sql(f"(({_LAST_DAY} + 1)::TIMESTAMP AT TIME ZONE 'UTC')")}) LEFT JOIN demand USING (product_id))
SELECT product_id, coalesce(units, 0)::BIGINT AS recent_units, recent_units / days AS daily_units, on_hand, on_order,
       ceil(daily_units * 2 + sqrt(greatest(coalesce(squares, 0) / days - daily_units ** 2, 0)) * (1.65 * sqrt(2)))
           ::BIGINT AS reorder_point,
       if(on_hand < 0, 0, on_hand) * days / nullif(recent_units, 0) AS days_of_cover,
       CASE WHEN on_hand IS NULL THEN 'uncounted' WHEN days_on_sale < 7 THEN 'new'
            WHEN recent_units = 0 THEN 'idle' WHEN recent_units < 7 THEN 'slow'
            WHEN on_hand <= 0 THEN 'stockout' WHEN on_hand + on_order < reorder_point THEN 'reorder'
            WHEN days_of_cover > 56 THEN 'overstock' ELSE 'ok' END AS status
FROM products
"""

STREAM_STOCKOUT_ALERTS = f"""
WITH {_VALID_INPUT_CTES},
instants AS (
    SELECT product_id, moment, sum(change) AS change, max(counted) AS counted FROM (
        SELECT product_id, event_time AS moment, -1 AS change, NULL AS counted FROM order_facts
        UNION ALL SELECT product_id, received_at, quantity, NULL FROM purchases WHERE received_at IS NOT NULL
        UNION ALL SELECT product_id, counted_at, 0, counted_units FROM counts)
    GROUP BY ALL),
balances AS (
    SELECT product_id, moment,
           sum(coalesce(counted, change)) OVER (PARTITION BY product_id, count_no ORDER BY moment) AS balance
    FROM (SELECT *, count(counted) OVER (PARTITION BY product_id ORDER BY moment) AS count_no FROM instants)
    WHERE count_no > 0),
periods AS (
    SELECT product_id, moment AS started_at,
           min(moment) FILTER (balance > 0) OVER (PARTITION BY product_id ORDER BY moment DESC) AS ended_at
    FROM balances
    QUALIFY balance <= 0 AND lag(balance, 1, 1) OVER (PARTITION BY product_id ORDER BY moment) > 0)
SELECT *, (SELECT count(*) FROM order_facts f WHERE f.product_id = periods.product_id
           AND event_time > started_at AND (ended_at IS NULL OR event_time < ended_at)) AS oversold_units
FROM periods
"""
