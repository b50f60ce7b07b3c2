"""DuckDB SQL for the plans in `requests`."""

from pageloom.plans.shared_sql import parse_strict_date

REQUEST_CALLS = """
SELECT request_id, CASE WHEN lob = 'all' THEN api_url ELSE api_url || '/' || lob END AS url,
    json_merge_patch('{}', json_object(
        'start_date', start_date, 'end_date', end_date, 'includes', string_split(includes, ','),
        'report_level', report_level, 'currency_code', currency_code, 'locale', locale, 'date_type', date_type,
        'active_records_only', active_records_only))::VARCHAR AS body
FROM report_requests"""

EXPORT_TARGETS = r"""
SELECT request_id, CASE WHEN lower(response_format) = 'csv' THEN 'csv' ELSE 'json' END AS export_format,
    coalesce(lower(response_format) NOT IN ('csv', 'json'), true) AS format_defaulted,
    CASE WHEN coalesce(target_path, '') = '' THEN 'no_target'
        WHEN is_folder AND folder IS NULL THEN 'missing_folder'
        WHEN is_folder AND file_name IS NULL THEN 'no_file_name' END AS error,
    CASE WHEN error IS NULL THEN target_path
        || CASE WHEN is_folder THEN file_name || strftime(submitted_at, '%Y_%m_%d-%H_%M_%S') ELSE '' END
        || '.' || export_format END AS export_path
FROM (SELECT *, right(target_path, 1) IN ('/', '\') AS is_folder FROM report_requests)
    LEFT JOIN export_folders ON folder = target_path"""

DATED_REQUESTS = f"""
dated AS (
    SELECT *, {parse_strict_date("start_date")} AS first_day, {parse_strict_date("end_date")} AS last_day,
        coalesce(date_type, 'order_date') AS date_field
    FROM report_requests)"""

REQUEST_PROBLEMS = f"""
WITH {DATED_REQUESTS}
SELECT request_id, 'bad_start_date' AS problem FROM dated WHERE first_day IS NULL
UNION SELECT request_id, 'bad_end_date' FROM dated WHERE last_day IS NULL
UNION SELECT request_id, 'reversed_range' FROM dated WHERE first_day > last_day
UNION SELECT request_id, 'odd_lob' FROM dated WHERE NOT regexp_full_match(lob, '[a-z]+')
UNION SELECT request_id, 'odd_includes' FROM dated WHERE regexp_matches(',' || includes || ',', ',,|, | ,')
UNION SELECT request_id, 'odd_date_type' FROM dated
    WHERE date_type NOT IN ('order_date', 'service_date', 'invoice_date')
UNION SELECT request_id, 'odd_active_flag' FROM dated WHERE lower(active_records_only) NOT IN ('true', 'false')"""

COVERAGE_GAPS = f"""
WITH {DATED_REQUESTS},
covered AS (
    SELECT DISTINCT account_id, lob, date_field,
        unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS covered_day
    FROM dated WHERE first_day <= last_day)
SELECT account_id, lob, date_field AS date_type, covered_day + 1 AS gap_start,
    lead(covered_day) OVER (PARTITION BY account_id, lob, date_field ORDER BY covered_day) - 1 AS gap_end,
    (gap_end - covered_day)::INTEGER AS days
FROM covered QUALIFY gap_end > covered_day"""
