"""DuckDB SQL for the plans in `feeds`."""

LINK_PAGES = """
link_pages AS (
    SELECT DISTINCT *,
        regexp_extract(list_filter(
            regexp_extract_all(link_header, '<[^>]*>([^",]|"[^"]*")*'),
            lambda entry: regexp_full_match(entry, '<[^>]*>([^"]|"[^"]*")*; *rel *= *("next"|next) *(;.*)?')
        )[-1], '<([^>]*)', 1) AS next_url,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'ARRAY', json_array_length(body), 1)
            END::BIGINT AS records,
        status IS NULL AND raises IS NOT DISTINCT FROM 'connection' AS is_reset
    FROM link_replies)"""

_FINAL_ATTEMPTS = f"""{LINK_PAGES},
settled AS (
    SELECT *, coalesce(status < 400 AND records IS NOT NULL, false) AS is_ok FROM link_pages WHERE NOT is_reset
    QUALIFY attempt = min(attempt) OVER (PARTITION BY url)),
readable AS MATERIALIZED (SELECT url, next_url, records FROM settled WHERE is_ok)"""

_WALKS = f"""
WITH RECURSIVE {_FINAL_ATTEMPTS},
steps AS (
    SELECT feed_id, url, next_url, records, [url] AS seen FROM link_feeds JOIN readable USING (url)
    UNION ALL
    SELECT feed_id, r.url, r.next_url, r.records, list_append(seen, r.url)
    FROM steps s JOIN readable r ON r.url = s.next_url WHERE NOT list_contains(seen, r.url))"""

PARSED_LINK_PAGES = (
    f"WITH {LINK_PAGES} SELECT url, attempt, next_url, records FROM link_pages"
)

LINK_FETCHES = f"""
WITH {_FINAL_ATTEMPTS}
SELECT url, CASE s.is_ok WHEN true THEN 'ok' WHEN false THEN 'failed' ELSE 'unreachable' END AS outcome,
    (count(*) FILTER (s.attempt IS NULL OR p.attempt < s.attempt))::INTEGER AS resets, s.attempt, s.status,
    CASE WHEN s.is_ok THEN s.link_header END AS link_header, CASE WHEN s.is_ok THEN s.body END AS body
FROM link_pages p LEFT JOIN settled s USING (url)
GROUP BY url, s.is_ok, s.attempt, s.status, s.link_header, s.body"""

WALKED_FEED_PAGES = f"""{_WALKS}
SELECT feed_id, len(seen) AS page_seq, url, records,
    last(CASE WHEN next_url IS NULL THEN 'complete' WHEN list_contains(seen, next_url) THEN 'cycle' ELSE 'failed' END)
        OVER (PARTITION BY feed_id ORDER BY len(seen) ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ending
FROM steps"""

DELIVERED_FEED_PAGES = (
    f"{_WALKS} SELECT feed_id, len(seen) AS page_seq, url, next_url, records FROM steps"
)

UNREACHED_PAGES = f"""{_WALKS}
SELECT url, records, url NOT IN (SELECT next_url FROM readable WHERE next_url IS NOT NULL) AS is_head
FROM readable ANTI JOIN steps USING (url)"""

CHAIN_ENDS = f"""
WITH RECURSIVE {_FINAL_ATTEMPTS},
ends AS (
    SELECT url, if(next_url IS NULL, 'complete', 'failed') AS ending, url AS last_url, 1::BIGINT AS pages_left
    FROM readable WHERE next_url IS NULL OR next_url NOT IN (SELECT url FROM readable)
    UNION ALL
    SELECT r.url, ending, last_url, pages_left + 1 FROM ends e JOIN readable r ON r.next_url = e.url)
SELECT url, coalesce(ending, 'cycle') AS ending, last_url, pages_left FROM readable LEFT JOIN ends USING (url)"""
