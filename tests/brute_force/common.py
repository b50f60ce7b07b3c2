"""JSON, date and grouping helpers for the brute-force reference implementations."""

import csv
import datetime
import io
import json
import re
from collections import defaultdict

import numpy as np

INVALID = object()
KINDS = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


class JsonMatcher:
    """Expected-value placeholder for any JSON text that decodes to `value`."""

    def __init__(self, value):
        self.text = json.dumps(value)

    def __repr__(self):
        return self.text


class FloatWithText(float):
    """A float that preserves its original text representation."""

    def __init__(self, text):
        self.text = text


def decode(text):
    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(
            text or "", parse_float=FloatWithText, parse_constant=reject_constant
        )
    except ValueError:
        return INVALID


def kind(value):
    return KINDS.get(float if type(value) is FloatWithText else type(value), "null")


def field(value, *path, of=None):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value if of is None or type(value) is of else None


def spell(value):
    if isinstance(value, float):
        return np.format_float_positional(value, trim="0")
    return value if value is None or type(value) is str else json.dumps(value)


def walk(value, path=()):
    """Yield (path, node) for every node in document order; a path is a tuple of keys and array indices."""
    yield path, value
    children = (
        value.items()
        if type(value) is dict
        else enumerate(value) if type(value) is list else ()
    )
    for segment, child in children:
        yield from walk(child, (*path, segment))


def all_leaves(value):
    return [
        ("_".join(map(str, path)), node)
        for path, node in walk(value)
        if type(node) not in (dict, list)
    ]


def flatten_json(value):
    return dict(all_leaves(value))


def nodes_with_paths(value):
    return [
        ("$" + "".join(f".{s}" if type(s) is str else "[]" for s in path), node)
        for path, node in walk(value)
    ]


def _parse_strict(text, pattern, parse):
    try:
        return (
            parse(text)
            if type(text) is str and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def date(text):
    return _parse_strict(text, r"\d{4}-\d\d-\d\d", datetime.date.fromisoformat)


def time(text):
    return _parse_strict(
        text,
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ",
        lambda t: datetime.datetime.fromisoformat(t[:-1]),
    )


def distinct(rows, *key_cols):
    return sorted(
        {tuple(row[k] for k in key_cols): row for row in rows}.values(),
        key=lambda row: [row[k] for k in key_cols],
    )


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def landed(tables):
    """Return (record key, decoded record, row) for the landed rows, deduplicated and sorted by key."""
    rows = distinct(tables["landed_records"], "request_id", "page_seq", "record_pos")
    return [
        (
            (row["request_id"], row["page_seq"], row["record_pos"]),
            decode(row["record"]),
            row,
        )
        for row in rows
    ]


def valid_records(tables):
    return [entry for entry in landed(tables) if entry[1] is not INVALID]


def csv_lines(records):
    rows = [flatten_json(record) for record in records]
    columns = sorted({path for row in rows for path in row})
    lines = []
    for cells in [
        columns,
        *([spell(row.get(name)) or "" for name in columns] for row in rows),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(cells)
        lines.append(buffer.getvalue()[:-2])
    return lines if rows else []


def page_summary(records):
    ids = [field(record, "id", of=str) for record in records] or [None]
    return len(records), ids[0], ids[-1], JsonMatcher(records)
