"""DuckDB SQL for the plans in `reports`."""

from pageloom.plans.requests_sql import EXPORT_TARGETS
from pageloom.plans.shared_sql import (
    VALID_BODY,
    PAGES,
    integer_at,
    is_json_type,
    string_at,
)

AUTH_RESULTS = f"""
WITH settled AS (
    SELECT * FROM (SELECT DISTINCT *, {VALID_BODY} AS doc FROM token_replies)
    WHERE attempt BETWEEN 1 AND 4 AND (status BETWEEN 400 AND 499 OR {is_json_type("doc", "$.access_token", "VARCHAR")})
    QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id))
SELECT request_id,
    CASE WHEN status < 400 THEN 'ok' WHEN status >= 400 THEN 'refused'
        WHEN request_id IN (SELECT request_id FROM token_replies) THEN 'failed' ELSE 'not_run' END AS outcome,
    attempt, status
FROM report_requests LEFT JOIN settled USING (request_id)"""

MANIFESTS = f"""
WITH sign_ins AS ({AUTH_RESULTS}),
decoded AS (
    SELECT request_id, attempt, status, {string_at("doc", "$.report_id")} AS report_id,
        {integer_at("doc", "$.metadata.total_records")} AS total_records,
        {integer_at("doc", "$.metadata.page_limit")} AS page_limit,
        {integer_at("doc", "$.metadata.total_pages")} AS total_pages,
        CASE WHEN total_pages > 1 THEN {string_at("doc", "$._links.next.href")}
            ELSE {string_at("doc", "$._links.last.href")} END AS first_url,
        CASE WHEN status = 204 THEN 'empty' WHEN status BETWEEN 400 AND 499 THEN 'refused'
            WHEN report_id || total_records || page_limit || total_pages IS NOT NULL THEN 'ok' END AS opening
    FROM (SELECT DISTINCT *, {VALID_BODY} AS doc FROM open_replies)),
openings AS (
    SELECT * FROM decoded WHERE attempt BETWEEN 1 AND 4 AND opening IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id)),
opened AS (
    SELECT * EXCLUDE (outcome), if(outcome = 'ok', coalesce(opening, 'failed'), outcome) AS outcome
    FROM sign_ins LEFT JOIN openings USING (request_id))
SELECT request_id, outcome, report_id, total_records, page_limit, total_pages, first_url
FROM opened WHERE outcome = 'ok'
UNION ALL SELECT request_id, outcome, NULL, if(outcome = 'empty', 0, NULL), NULL, if(outcome = 'empty', 0, NULL), NULL
FROM opened WHERE outcome != 'ok'"""

PAGE_FETCHES = f"""
WITH {PAGES}
SELECT request_id, url, CASE is_page WHEN true THEN 'ok' WHEN false THEN 'refused' ELSE 'failed' END AS outcome,
    attempt, status, CASE WHEN is_page THEN body END AS body
FROM (SELECT DISTINCT request_id, url FROM page_replies) LEFT JOIN settled_pages USING (request_id, url)"""

# Each row in `steps` holds the next URL to fetch and the URLs already visited.
_WALKS = f"""
WITH RECURSIVE {PAGES},
manifests AS ({MANIFESTS}),
fetches AS MATERIALIZED (SELECT request_id, url, is_page, current_page, total_pages, records, link FROM settled_pages),
steps AS (
    SELECT request_id, first_url AS url, []::VARCHAR[] AS seen, false AS is_last FROM manifests WHERE outcome = 'ok'
    UNION ALL
    SELECT request_id, link, list_append(seen, url), current_page > total_pages
    FROM steps JOIN fetches USING (request_id, url)
    WHERE is_page AND NOT is_last AND current_page != total_pages AND NOT list_contains(seen, url)),
tried AS (
    SELECT *, len(seen) + 1 AS page_seq, list_contains(seen, url) AS is_repeat
    FROM steps LEFT JOIN fetches USING (request_id, url)),
pages_read AS (SELECT * FROM tried WHERE is_page AND NOT is_repeat),
walks AS (
    SELECT request_id, count(*) FILTER (is_page AND NOT is_repeat) AS pages,
        count(DISTINCT current_page) FILTER (is_page) AS distinct_pages,
        coalesce(sum(records) FILTER (is_page AND NOT is_repeat), 0)::BIGINT AS all_records,
        arg_max(CASE WHEN is_repeat THEN if(is_last, 'complete', 'failed') WHEN is_page THEN 'complete'
            WHEN NOT is_page THEN 'stopped' ELSE 'failed' END, page_seq) AS ending
    FROM tried GROUP BY request_id)"""

WALKED_PAGES = f"""{_WALKS}
SELECT request_id, page_seq, url, current_page, total_pages, records, ending
FROM pages_read JOIN walks USING (request_id)"""

PAGES_BY_RUN = f"""{_WALKS}
SELECT request_id, page_seq, url, records, if(submitted_at < TIMESTAMP '2024-12-09', 1, 2) AS run_no
FROM pages_read JOIN report_requests USING (request_id)"""

REQUEST_STATUS = f"""{_WALKS}
SELECT request_id, coalesce(ending, outcome) AS outcome, report_id, coalesce(pages, 0) AS pages,
    coalesce(all_records, 0) AS records
FROM manifests LEFT JOIN walks USING (request_id)"""

EXPORT_OUTCOMES = f"""
SELECT request_id, if(t.error IS NULL, s.outcome, 'bad_target') AS outcome, if(t.error IS NULL, s.pages, 0) AS pages,
    if(t.error IS NULL, s.records, 0) AS records, export_format,
    CASE WHEN s.outcome IN ('complete', 'stopped') AND s.records > 0 THEN export_path END AS export_path
FROM ({EXPORT_TARGETS}) t JOIN ({REQUEST_STATUS}) s USING (request_id)"""

COMPLETENESS = f"""{_WALKS}
SELECT request_id, total_records AS declared_records, total_pages AS declared_pages,
    coalesce(w.pages, 0) AS pages_read, coalesce(w.distinct_pages, 0) AS distinct_pages,
    coalesce(all_records, 0) AS records_read,
    (coalesce(w.pages, 0), coalesce(w.distinct_pages, 0), records_read) = (total_pages, total_pages, total_records)
        AS complete
FROM manifests LEFT JOIN walks w USING (request_id) WHERE outcome IN ('ok', 'empty')"""

MISSING_PAGES = f"""
WITH {PAGES},
expected AS (SELECT request_id, unnest(range(1, total_pages + 1)) AS current_page FROM ({MANIFESTS})),
missing AS (
    SELECT *, current_page - row_number() OVER (PARTITION BY request_id ORDER BY current_page) AS stretch
    FROM expected ANTI JOIN good_pages USING (request_id, current_page))
SELECT request_id, min(current_page) AS first_page, max(current_page) AS last_page, count(*) AS pages
FROM missing GROUP BY request_id, stretch"""
