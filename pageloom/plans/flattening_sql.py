"""DuckDB SQL for the plans in `flattening`."""

from pageloom.plans.flattening import WIDE_PATHS
from pageloom.plans.shared_sql import KEY, LEAVES, NODES

FLAT_LEAVES = f"WITH RECURSIVE {LEAVES} SELECT {KEY}, path, kind, value FROM leaves"

_WIDE_CELLS = ", ".join(
    f"max(value) FILTER (path = '{path}') AS {path}" for path in WIDE_PATHS
)

WIDE_RECORDS = f"""
WITH RECURSIVE {LEAVES}
SELECT {KEY}, {_WIDE_CELLS}, (count(*) FILTER (path NOT IN {WIDE_PATHS}))::INTEGER AS other_leaves
FROM records LEFT JOIN leaves USING ({KEY}) WHERE doc IS NOT NULL GROUP BY {KEY}"""

ARRAY_ROWS = f"""
WITH RECURSIVE {NODES},
arrays AS (
    SELECT {KEY}, steps[1] AS array_name FROM nodes WHERE kind = 'array' AND len(steps) = 1 AND location != '$[]'),
scalars AS (SELECT *, steps[1] AS array_name FROM nodes WHERE kind NOT IN ('object', 'array'))
SELECT {KEY}, array_name, (place[2] - 1)::INTEGER AS element_pos,
    coalesce(array_to_string(steps[3:], '_'), '') AS path, last(json_extract_string(node, '$') ORDER BY place) AS value
FROM scalars JOIN arrays USING ({KEY}, array_name) GROUP BY ALL"""

COLLIDING_PATHS = f"""
WITH RECURSIVE {LEAVES}
SELECT {KEY}, path, count(*)::INTEGER AS leaves, first(value ORDER BY place) AS first_value,
    last(value ORDER BY place) AS kept_value
FROM all_leaves GROUP BY {KEY}, path HAVING count(*) > 1"""
