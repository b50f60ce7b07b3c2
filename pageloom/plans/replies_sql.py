"""DuckDB SQL for the plans in `replies`."""

from pageloom.plans.feeds_sql import LINK_PAGES
from pageloom.plans.shared_sql import PAGES

_ORIGIN = "nullif(lower(regexp_extract({}, '^[A-Za-z]+://[^/?#]*')), '')"

_ATTEMPTS = """
attempts AS (
    SELECT 'token' AS source, request_id, '' AS url, attempt, received_at, elapsed_ms, status, raises FROM token_replies
    UNION SELECT 'open', request_id, '', attempt, received_at, elapsed_ms, status, raises FROM open_replies
    UNION SELECT 'page', request_id, url, attempt, received_at, elapsed_ms, status, raises FROM page_replies
    UNION SELECT 'link', 0, url, attempt, received_at, elapsed_ms, status, raises FROM link_replies)"""

PARSED_PAGES = f"""
WITH {PAGES}
SELECT request_id, url, attempt, NULL::VARCHAR AS error, current_page, total_pages, records, link AS next_url
FROM good_pages
UNION ALL
SELECT request_id, url, attempt,
    CASE WHEN status IS NULL THEN 'no_reply' WHEN status >= 400 THEN 'http_error'
        WHEN doc IS NULL THEN 'invalid_json' ELSE 'bad_envelope' END, NULL, NULL, NULL, NULL
FROM page_envelopes WHERE NOT is_page"""

PAGE_SEQUENCE = f"""
WITH {PAGES},
both_batches AS (
    SELECT 'landed' AS batch, request_id, page_seq, min(landed_at) AS arrived_at, count(DISTINCT record_pos) AS records
    FROM landed_records GROUP BY request_id, page_seq
    UNION ALL BY NAME
    SELECT 'fetched' AS batch, request_id, url, attempt, received_at AS arrived_at, records FROM good_pages)
SELECT row_number() OVER arrival AS page_no, batch, request_id, arrived_at, records,
    (sum(records) OVER arrival - records)::BIGINT AS records_before
FROM both_batches WINDOW arrival AS (ORDER BY arrived_at, request_id, batch, page_seq, url, attempt)"""

FOREIGN_LINKS = f"""
WITH {PAGES}, {LINK_PAGES},
links AS (
    SELECT 'page' AS source, url, unnest([next_href, last_href]) AS link FROM good_pages
    UNION SELECT 'link', url, next_url FROM link_pages WHERE status < 400)
SELECT *, {_ORIGIN.format("link")} AS link_origin FROM links WHERE link_origin != {_ORIGIN.format("url")}"""

RETRY_YIELD = f"""
WITH {_ATTEMPTS}
SELECT f.source, coalesce(f.status::VARCHAR, f.raises, 'unknown') AS failure, f.attempt, count(*) AS failures,
    count(n.attempt) AS retried, count(*) FILTER (n.status < 400) AS recovered,
    recovered / nullif(retried, 0) AS recovery_rate
FROM attempts f LEFT JOIN attempts n
    ON n.source = f.source AND n.request_id = f.request_id AND n.url = f.url AND n.attempt = f.attempt + 1
WHERE f.status IS NULL OR f.status >= 400 GROUP BY 1, 2, 3"""

OUTAGES = f"""
WITH {_ATTEMPTS},
minutes AS (
    SELECT {_ORIGIN.format("url")} AS origin, date_trunc('minute', received_at) AS at_minute, count(*) AS tries,
        count(*) - count(status) AS silent, count(*) FILTER (status < 500) AS answered
    FROM attempts WHERE origin IS NOT NULL GROUP BY 1, 2),
stretches AS (SELECT *, sum(answered) OVER (PARTITION BY origin ORDER BY at_minute) AS stretch FROM minutes)
SELECT origin, min(at_minute) AS first_minute, max(at_minute) AS last_minute, sum(tries)::BIGINT AS attempts,
    sum(silent)::BIGINT AS no_replies
FROM stretches WHERE answered = 0 GROUP BY origin, stretch HAVING sum(tries) >= 2"""

CALL_COSTS = f"""
WITH {_ATTEMPTS}
SELECT request_id, count(DISTINCT (source, url)) AS calls, count(DISTINCT url) FILTER (source = 'page') AS page_calls,
    count(*) - calls AS retries, sum(elapsed_ms)::BIGINT AS elapsed_ms,
    min(received_at) AS first_reply_at, max(received_at) AS last_reply_at
FROM attempts WHERE source != 'link' GROUP BY request_id"""
