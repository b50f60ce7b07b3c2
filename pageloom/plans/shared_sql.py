"""Shared fragments of the DuckDB reference queries that tests compare plan results against.

DuckDB accepts some input that is not strict JSON, such as trailing commas, so this SQL is meant for
typical data. The brute-force tests cover the edge cases.
"""


def is_json_type(expr: str, path: str, *json_types: str) -> str:
    type_list = ", ".join(f"'{json_type}'" for json_type in json_types)
    return f"coalesce(json_type({expr}, '{path}') IN ({type_list}), false)"


def string_at(expr: str, path: str) -> str:
    return f"CASE WHEN {is_json_type(expr, path, 'VARCHAR')} THEN json_extract_string({expr}, '{path}') END"


def integer_at(expr: str, path: str) -> str:
    value = f"try_cast(json_extract_string({expr}, '{path}') AS BIGINT)"
    return f"CASE WHEN {is_json_type(expr, path, 'BIGINT', 'UBIGINT')} THEN {value} END"


def number_at(expr: str, path: str) -> str:
    value = f"try_cast(json_extract_string({expr}, '{path}') AS DOUBLE)"
    return f"CASE WHEN {is_json_type(expr, path, 'BIGINT', 'UBIGINT', 'DOUBLE')} THEN {value} END"


def parse_strict_date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({expr} AS DATE) END"


def parse_strict_timestamp(expr: str) -> str:
    return f"CASE WHEN length({expr}) = 20 THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END"


KEY = "request_id, page_seq, record_pos"
VALID_BODY = "CASE WHEN status < 400 AND json_valid(body) THEN body END"

RECORDS = """
records AS (SELECT DISTINCT *, CASE WHEN json_valid(record) THEN record END AS doc FROM landed_records)"""

# One row per JSON node of each record. Sorting by `place` gives document order.
NODES = f"""{RECORDS},
walk AS (
    SELECT {KEY}, landed_at, '$' AS location, []::VARCHAR[] AS steps, []::BIGINT[] AS place, json(doc) AS node
    FROM records WHERE doc IS NOT NULL
    UNION ALL
    SELECT {KEY}, landed_at, location || CASE WHEN is_array THEN '[]' ELSE '.' || names[i] END,
        list_append(steps, CASE WHEN is_array THEN (i - 1)::VARCHAR ELSE names[i] END),
        list_append(place, CASE WHEN is_array THEN i ELSE list_position(names, names[i]) END), child
    FROM (
        SELECT * EXCLUDE (children), unnest(children) AS child, generate_subscripts(children, 1) AS i
        FROM (
            SELECT * EXCLUDE (node), json_type(node) = 'ARRAY' AS is_array, json_keys(node) AS names,
                CASE WHEN is_array THEN json_extract(node, '$[*]') ELSE json_extract(node, '$.*') END AS children
            FROM walk WHERE json_type(node) IN ('OBJECT', 'ARRAY')))
    WHERE is_array OR NOT list_contains(names[i + 1:], names[i])),
nodes AS (
    SELECT *, CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
    FROM walk)"""

LEAVES = f"""{NODES},
all_leaves AS (
    SELECT {KEY}, landed_at, place, coalesce(array_to_string(steps, '_'), '') AS path, kind,
        json_extract_string(node, '$') AS value
    FROM nodes WHERE kind NOT IN ('object', 'array')),
leaves AS (SELECT * FROM all_leaves QUALIFY row_number() OVER (PARTITION BY {KEY}, path ORDER BY place DESC) = 1)"""

PAGES = f"""
page_envelopes AS (
    SELECT *, {integer_at("doc", "$.metadata.current_page")} AS current_page,
        {integer_at("doc", "$.metadata.total_pages")} AS total_pages,
        json_array_length(doc, '$.transactions')::BIGINT AS records,
        {string_at("doc", "$._links.next.href")} AS next_href, {string_at("doc", "$._links.last.href")} AS last_href,
        CASE WHEN current_page < total_pages THEN next_href WHEN current_page > total_pages THEN last_href END AS link,
        {is_json_type("doc", "$.transactions", "ARRAY")} AND current_page IS NOT NULL AND total_pages IS NOT NULL AS is_page
    FROM (SELECT DISTINCT *, {VALID_BODY} AS doc FROM page_replies)),
good_pages AS (SELECT * FROM page_envelopes WHERE is_page),
settled_pages AS (
    SELECT * FROM page_envelopes WHERE attempt BETWEEN 1 AND 4 AND (is_page OR status BETWEEN 400 AND 499)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id, url))"""
