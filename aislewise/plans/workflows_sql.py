"""DuckDB SQL equivalents of the workflows. Each query recomputes its result in full."""

from aislewise.plans.shared_sql import BACKFILL_CTES, INGEST_CTES, build_mart_ctes

TOPIC_TO_MARTS = f"""
WITH {INGEST_CTES}, combined AS (SELECT * FROM order_facts UNION ALL SELECT * FROM ingested), {build_mart_ctes("combined")}
SELECT * FROM department_mart
"""

INCREMENTAL_PROFILE_REFRESH = f"""
WITH {BACKFILL_CTES}, combined AS (SELECT * FROM order_facts UNION ALL SELECT * FROM backfilled), {build_mart_ctes("combined")}
SELECT *, user_id IN (SELECT user_id FROM combined SEMI JOIN backfilled USING (order_id)) AS refreshed FROM profiles
"""
