"""DuckDB SQL for the plans in `filtering`, with their default options."""

from pageloom.plans.requests_sql import DATED_REQUESTS

TRANSACTIONS_IN_RANGE = """
SELECT date_type, txn_id, txn_date, account_id, lob
FROM (SELECT txn_id, account_id, lob, order_date, service_date, invoice_date FROM typed_transactions)
    UNPIVOT (txn_date FOR date_type IN (order_date, service_date, invoice_date))
WHERE txn_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'"""

TRANSACTIONS_BY_LOB = """
SELECT 'all' AS lob_param, txn_id, lob, account_id FROM typed_transactions
UNION ALL SELECT lob, txn_id, lob, account_id FROM typed_transactions WHERE lob IN ('air', 'ALL')"""

TRANSACTIONS_BY_FLAG = """
SELECT unnest(['false', 'yes']) AS flag, txn_id, is_active, account_id FROM typed_transactions
UNION ALL SELECT 'TRUE', txn_id, is_active, account_id FROM typed_transactions WHERE is_active"""

INCLUDED_SECTIONS = """
SELECT txn_id, account_id, order_date, t.customer.name AS customer_name, t.customer.segment AS customer_segment,
    t.customer.home.city AS customer_home_city, t.customer.home.country AS customer_home_country,
    t.price.total AS price_total, t.price.tax AS price_tax, t.price.currency AS price_currency
FROM typed_transactions t"""

SERVED_TRANSACTIONS = f"""
WITH {DATED_REQUESTS}
SELECT request_id, txn_id,
    CASE date_field WHEN 'order_date' THEN order_date WHEN 'service_date' THEN service_date
        WHEN 'invoice_date' THEN invoice_date END AS txn_date,
    t.price.total AS price_total,
    CASE WHEN list_contains(string_split(includes, ','), 'customer') THEN t.customer.name END AS customer_name,
    CASE WHEN list_contains(string_split(includes, ','), 'charges') THEN len(charges)::INTEGER END AS charge_count
FROM dated r JOIN typed_transactions t USING (account_id)
WHERE txn_date BETWEEN first_day AND last_day AND (r.lob = 'all' OR r.lob = t.lob)
    AND (lower(active_records_only) IS DISTINCT FROM 'true' OR is_active)"""
