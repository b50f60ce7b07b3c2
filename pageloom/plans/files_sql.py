"""DuckDB SQL for the data that the plans in `files` read back."""

from pageloom.plans.requests_sql import EXPORT_TARGETS
from pageloom.plans.shared_sql import LEAVES

TYPED_JSON_SUMMARY = """
SELECT txn_id, order_date, t.customer.name AS customer_name, t.price.total AS price_total, note,
    len(charges)::INTEGER AS charge_count, len(tags)::INTEGER AS tag_count, cardinality(custom)::INTEGER AS custom_count
FROM typed_transactions t"""

TARGET_CONTENTS = f"""
WITH RECURSIVE {LEAVES},
sizes AS (SELECT request_id, count(*) AS size FROM records WHERE doc IS NOT NULL GROUP BY request_id),
widths AS (SELECT request_id, count(DISTINCT path)::INTEGER AS width FROM leaves GROUP BY request_id)
SELECT export_path, export_format, count(*) AS runs,
    last(request_id ORDER BY submitted_at, request_id) AS last_request_id,
    if(export_format = 'csv', last(size ORDER BY submitted_at, request_id), sum(size))::BIGINT AS records,
    if(export_format = 'csv', last(coalesce(width, 0) ORDER BY submitted_at, request_id), NULL) AS csv_columns
FROM ({EXPORT_TARGETS}) JOIN report_requests USING (request_id) JOIN sizes USING (request_id)
    LEFT JOIN widths USING (request_id)
WHERE export_path IS NOT NULL GROUP BY export_path, export_format"""
