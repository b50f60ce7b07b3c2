"""DuckDB SQL for the plans in `merging`."""

from pageloom.plans.requests_sql import DATED_REQUESTS
from pageloom.plans.shared_sql import (
    KEY,
    PAGES,
    RECORDS,
    parse_strict_date,
    parse_strict_timestamp,
    number_at,
    string_at,
)

_VERSION_FIELDS = f"""{string_at("doc", "$.id")} AS record_id, {number_at("doc", "$.price.total")} AS price_total,
    {parse_strict_timestamp(string_at("doc", "$.modified_at"))} AS modified_at"""

VERSIONS = f"""{RECORDS},
identified AS (SELECT *, {_VERSION_FIELDS} FROM records WHERE record_id IS NOT NULL),
versions AS (SELECT * FROM identified WHERE modified_at IS NOT NULL),
latest AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY (modified_at, {KEY}) DESC) = 1)"""

FETCHED = f"""{PAGES},
first_pages AS (
    SELECT request_id, url, json_extract(doc, '$.transactions[*]') AS items FROM good_pages
    QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id, url)),
fetched AS (
    SELECT *, {_VERSION_FIELDS}
    FROM (SELECT request_id, url, generate_subscripts(items, 1) AS place, unnest(items) AS doc FROM first_pages))"""

REBUFFERED_PAGES = f"""
WITH {RECORDS},
contents AS (
    SELECT request_id, page_seq, list((record_pos, record) ORDER BY record_pos) AS texts FROM records GROUP BY ALL)
SELECT p.request_id, p.page_seq, len(p.texts) AS records, p.texts IS NOT DISTINCT FROM b.texts AS is_copy,
    CASE WHEN NOT is_copy THEN row_number() OVER (PARTITION BY p.request_id, is_copy ORDER BY p.page_seq)
        END AS clean_seq
FROM contents p LEFT JOIN contents b ON b.request_id = p.request_id AND b.page_seq = p.page_seq - 1"""

SHIFTED_DUPLICATES = f"""
WITH {VERSIONS}
SELECT request_id, record_id, count(*) AS copies, count(DISTINCT page_seq) AS pages, min(page_seq) AS first_page,
    max(page_seq) AS last_page, count(DISTINCT record) = 1 AS identical
FROM identified GROUP BY request_id, record_id HAVING count(DISTINCT page_seq) > 1"""

MERGED_VERSIONS = f"""
WITH {VERSIONS}, {FETCHED},
candidates AS (
    SELECT * FROM fetched WHERE record_id IS NOT NULL AND modified_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY (modified_at, request_id, url, place) DESC) = 1),
changes AS (
    SELECT record_id, if(s.modified_at IS NULL, 'inserted', 'updated') AS action, c.modified_at, c.request_id,
        c.price_total
    FROM candidates c LEFT JOIN latest s USING (record_id) WHERE s.modified_at IS NULL OR c.modified_at > s.modified_at)
SELECT * FROM changes
UNION ALL
SELECT record_id, 'kept', modified_at, request_id, price_total FROM latest ANTI JOIN changes USING (record_id)"""

REFRESHED_RECORDS = f"""
WITH {RECORDS}, {DATED_REQUESTS},
runs AS (
    SELECT * FROM dated SEMI JOIN landed_records USING (request_id)
    WHERE date_field IN ('order_date', 'service_date', 'invoice_date')),
counted AS (
    SELECT *, {parse_strict_date("json_extract_string(doc, '$.' || date_field)")} AS txn_date
    FROM records JOIN runs USING (request_id) WHERE txn_date BETWEEN first_day AND last_day)
SELECT {KEY}, account_id, txn_date, {string_at("doc", "$.id")} AS record_id
FROM counted c WHERE NOT EXISTS (
    SELECT 1 FROM runs r
    WHERE r.account_id = c.account_id AND r.lob = c.lob AND r.date_field = c.date_field
        AND (r.submitted_at, r.request_id) > (c.submitted_at, c.request_id)
        AND c.txn_date BETWEEN r.first_day AND r.last_day)"""

VERSION_HISTORY = f"""
WITH {VERSIONS}
SELECT record_id, row_number() OVER timeline AS version_no, modified_at AS valid_from,
    lead(modified_at) OVER timeline AS valid_to, count(*) AS sightings, min(landed_at) AS first_landed_at,
    last(price_total ORDER BY {KEY}) AS price_total
FROM versions GROUP BY record_id, modified_at WINDOW timeline AS (PARTITION BY record_id ORDER BY modified_at)"""
