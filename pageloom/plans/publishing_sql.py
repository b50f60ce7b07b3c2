"""DuckDB SQL for the data that the plans in `publishing` read back."""

from pageloom.plans.merging_sql import FETCHED, VERSIONS
from pageloom.plans.shared_sql import KEY

EARLIER_COPIES = f"""
WITH {VERSIONS}, {FETCHED}
SELECT {KEY}, record_id, landed_at FROM identified SEMI JOIN fetched USING (record_id)"""

PUBLISHED_TRANSACTIONS = """
SELECT txn_id, account_id, order_date, t.customer.name AS customer_name, t.price.total AS price_total, note
FROM typed_transactions t"""
