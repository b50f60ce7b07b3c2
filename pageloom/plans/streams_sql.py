"""DuckDB SQL for the expected results of the plans in `streams` after all input is processed."""

from pageloom.plans.merging_sql import VERSIONS
from pageloom.plans.shared_sql import KEY, LEAVES, is_json_type

HOURLY_HEALTH = """
SELECT regexp_extract(url, '://([^/]*)', 1) AS host, date_trunc('hour', received_at) AS hour_start,
    count(*) AS attempts, count(*) FILTER (attempt > 1) AS retries, count(*) - count(status) AS no_replies,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors, count(*) FILTER (status >= 500) AS server_errors,
    avg(elapsed_ms) AS mean_ms
FROM (SELECT DISTINCT * FROM page_replies) GROUP BY ALL"""

COLUMN_REGISTRY = f"""
WITH RECURSIVE {LEAVES}
SELECT path, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
    first(request_id ORDER BY landed_at, request_id) AS first_request_id
FROM leaves GROUP BY path"""

LATEST_VERSIONS = f"""
WITH {VERSIONS}
SELECT record_id, modified_at, {KEY},
    CASE WHEN {is_json_type("doc", "$.is_active", "BOOLEAN")} THEN (doc ->> '$.is_active') = 'true' END AS is_active, record
FROM latest"""
