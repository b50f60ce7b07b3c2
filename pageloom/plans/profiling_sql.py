"""DuckDB SQL for the exact (non-approximate) plans in `profiling`."""

from pageloom.plans.shared_sql import (
    KEY,
    LEAVES,
    NODES,
    parse_strict_date,
    parse_strict_timestamp,
)

COLUMN_ORDER = f"""
WITH RECURSIVE {LEAVES}
SELECT path, (row_number() OVER (ORDER BY path) - 1)::INTEGER AS column_pos FROM leaves GROUP BY path"""

REPORT_HEADERS = f"""
WITH RECURSIVE {LEAVES}
SELECT request_id, path, (row_number() OVER (PARTITION BY request_id ORDER BY path) - 1)::INTEGER AS column_pos,
    count(*) AS records, count(*) FILTER (value != '') AS filled
FROM leaves GROUP BY request_id, path"""

COLUMN_PROFILE = f"""
WITH RECURSIVE {LEAVES}
SELECT path, count(*) AS records, count(DISTINCT request_id) AS reports,
    count(*) FILTER (kind = 'string') AS strings, count(*) FILTER (kind = 'number') AS numbers,
    count(*) FILTER (kind = 'boolean') AS booleans, count(*) FILTER (kind = 'null') AS nulls,
    max(length(value))::INTEGER AS max_length, count(value) / (SELECT count(doc) FROM records) AS fill_rate
FROM leaves GROUP BY path"""

COLUMN_TYPES = f"""
WITH RECURSIVE {LEAVES}
SELECT path,
    CASE count(value) WHEN 0 THEN 'void' WHEN count_if(kind = 'boolean') THEN 'boolean'
        WHEN count(try_cast(value AS BIGINT)) FILTER (kind = 'number' AND value NOT LIKE '%.%') THEN 'bigint'
        WHEN count_if(kind = 'number') THEN 'double'
        WHEN count({parse_strict_date("value")}) THEN 'date' WHEN count({parse_strict_timestamp("value")}) THEN 'timestamp'
        ELSE 'string' END AS column_type,
    count(value) < (SELECT count(doc) FROM records) AS nullable
FROM leaves GROUP BY path"""

SAFE_NAMES = f"""
WITH RECURSIVE {LEAVES},
bases AS (
    SELECT path, lower(regexp_replace(path, '[^A-Za-z0-9]+', '_', 'g')) AS plain,
        left(if(regexp_matches(plain, '^[a-z]'), '', 'c') || plain, 100) AS base
    FROM (SELECT DISTINCT path FROM leaves))
SELECT path,
    base || coalesce('__' || nullif(row_number() OVER (PARTITION BY base ORDER BY path), 1), '') AS column_name,
    (count(*) OVER (PARTITION BY base))::INTEGER AS clashes
FROM bases"""

NESTED_SCHEMA = f"""
WITH RECURSIVE {NODES}
SELECT location, kind, count(*) AS nodes, count(DISTINCT ({KEY})) AS records,
    count_if(kind != 'null') OVER (PARTITION BY location) > 1 AS mixed
FROM nodes GROUP BY location, kind"""

SHAPE_CONFLICTS = f"""
WITH RECURSIVE {NODES},
usual AS (
    SELECT location, kind AS usual_kind FROM nodes WHERE kind != 'null' GROUP BY location, kind
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, kind) = 1)
SELECT {KEY}, location, kind, usual_kind, count(*) AS nodes
FROM nodes JOIN usual USING (location) WHERE kind NOT IN ('null', usual_kind) GROUP BY ALL"""

ARRAY_WIDTHS = f"""
WITH RECURSIVE {NODES},
arrays AS (SELECT request_id, location, json_array_length(node)::INTEGER AS size FROM nodes WHERE kind = 'array')
SELECT location, count(*) AS arrays, sum(size)::BIGINT AS elements, max(size) AS max_length,
    list(size ORDER BY size)[(count(*) * 95 + 99) // 100] AS p95_length,
    first(request_id ORDER BY size DESC, request_id) AS longest_request_id
FROM arrays GROUP BY location"""

MONTHLY_DRIFT = f"""
WITH RECURSIVE {NODES},
monthly AS (
    SELECT date_trunc('month', landed_at)::DATE AS month_start, location, kind, count(DISTINCT ({KEY})) AS records
    FROM nodes GROUP BY ALL),
months AS (SELECT month_start, lead(month_start) OVER (ORDER BY month_start) AS next_month FROM monthly GROUP BY 1),
now AS (SELECT * FROM monthly WHERE kind != 'null' AND month_start IN (SELECT next_month FROM months)),
earlier AS (
    SELECT next_month AS month_start, location, kind, records FROM monthly JOIN months USING (month_start)
    WHERE kind != 'null' AND next_month IS NOT NULL)
SELECT month_start, location, kind, 'added' AS change, records
FROM now ANTI JOIN earlier USING (month_start, location, kind)
UNION ALL
SELECT month_start, location, kind, 'dropped', records FROM earlier ANTI JOIN now USING (month_start, location, kind)"""
