"""Brute-force reference implementations for flattening, profiling, merging and exporting landed records."""

import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from hashlib import sha256

from tests.brute_force import calls
from tests.brute_force.common import (
    INVALID,
    JsonMatcher,
    all_leaves,
    csv_lines,
    date,
    decode,
    field,
    flatten_json,
    group_by,
    kind,
    landed,
    nodes_with_paths,
    page_summary,
    spell,
    time,
    valid_records,
    walk,
)

WIDE_PATHS = """id lob is_active order_date customer_name customer_home_city price_total price_tax price_tax_amount
    charges_0_code charges_10_code legs_0_to tags_0 note""".split()


def flatten_leaves(tables):
    for key, value, _ in valid_records(tables):
        yield from (
            (*key, path, kind(leaf), spell(leaf))
            for path, leaf in flatten_json(value).items()
        )


def collapse_leaves(tables):
    for key, value, _ in valid_records(tables):
        nodes, writes = list(walk(value)), []
        for index, (segments, node) in enumerate(nodes):
            names = [segment for segment in segments if type(segment) is str]
            if type(node) is list:
                scalars = [item for item in node if type(item) not in (dict, list)]
                end_index = index + len(list(walk(node))) - 1
                writes += [
                    (
                        (end_index, -len(segments)),
                        "".join(names[-1:]),
                        list(enumerate(scalars)),
                    )
                ] * bool(scalars)
            elif type(node) is not dict and (not segments or type(segments[-1]) is str):
                first_non_empty = next(
                    (i for i, name in enumerate(names) if name), len(names)
                )
                writes.append(
                    (
                        (index, -len(segments)),
                        "_".join(names[first_non_empty:]),
                        [(-1, node)],
                    )
                )
        last_writes = {
            path: items for _, path, items in sorted(writes, key=lambda write: write[0])
        }
        yield from (
            (*key, path, pos, spell(item))
            for path, items in last_writes.items()
            for pos, item in items
        )


def widen_leaves(tables, names=WIDE_PATHS):
    for key, value, _ in valid_records(tables):
        leaves = flatten_json(value)
        yield *key, *(spell(leaves.get(name)) for name in names), len(
            leaves.keys() - names
        )


def stream_flatten_csv(tables):
    rows = widen_leaves(
        tables,
        ["id", "order_date", "customer_name", "price_total", "charges_0_code", "note"],
    )
    return [tuple(None if cell == "" else cell for cell in row) for row in rows]


def split_array_rows(tables):
    for key, value, _ in valid_records(tables):
        for segments, element in walk(value):
            if [type(segment) for segment in segments] == [str, int]:
                yield from (
                    (*key, *segments, path, spell(leaf))
                    for path, leaf in flatten_json(element).items()
                )


def path_collisions(tables):
    for key, value, _ in valid_records(tables):
        for path, leaves in group_by(all_leaves(value), lambda leaf: leaf[0]).items():
            if len(leaves) > 1:
                yield *key, path, len(leaves), spell(leaves[0][1]), spell(leaves[-1][1])


def money(number):
    if kind(number) != "number" or abs(number) >= 10**13:
        return None
    rounded = (
        Decimal(getattr(number, "text", number)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        + 0
    )
    return rounded if abs(rounded) < 10**12 else None


def typed(value):
    if type(value) is not dict:
        return *[None] * 7, "invalid_json" if value is INVALID else "not_object"
    parse_str = lambda v: field(v, of=str)
    parse_bool = lambda v: field(v, of=bool)
    parsers = {
        "id": parse_str,
        "lob": parse_str,
        "is_active": parse_bool,
        "order_date": date,
    }
    parsers |= {
        "customer.name": parse_str,
        "price.total": money,
        "price.currency": parse_str,
    }
    raw = {path: field(value, *path.split(".")) for path in parsers}
    parsed = {path: parse(raw[path]) for path, parse in parsers.items()}
    invalid_fields = sorted(
        path.replace(".", "_")
        for path in parsers
        if parsed[path] is None and raw[path] is not None
    )
    return *parsed.values(), ",".join(invalid_fields) or None


def parse_typed_records(tables):
    return [(*key, *typed(value)) for key, value, _ in landed(tables)]


def reports_to_flat_table(tables):
    for request_id, (outcome, pages) in calls.paginate_reports(tables).items():
        for page_seq, body in enumerate(
            pages.values() if outcome == "complete" else (), 1
        ):
            for pos, (*values, error) in enumerate(map(typed, body["transactions"])):
                if (
                    not error
                    and values[3]
                    and date("2024-04-01") <= values[3] <= date("2024-09-30")
                ):
                    yield request_id, page_seq, pos, *values


def group_leaves_by_path(tables):
    return group_by(flatten_leaves(tables), lambda leaf: leaf[3])


def discover_columns(tables):
    return [
        (path, pos) for pos, path in enumerate(sorted(group_leaves_by_path(tables)))
    ]


def discover_report_columns(tables):
    for request_id, report_leaves in group_by(
        flatten_leaves(tables), lambda leaf: leaf[0]
    ).items():
        for pos, (path, leaves) in enumerate(
            sorted(group_by(report_leaves, lambda leaf: leaf[3]).items())
        ):
            yield request_id, path, pos, len(leaves), sum(
                bool(leaf[5]) for leaf in leaves
            )


def column_profile(tables):
    total = len(valid_records(tables))
    for path, leaves in group_leaves_by_path(tables).items():
        type_counts, lengths = Counter(leaf[4] for leaf in leaves), [
            len(leaf[5]) for leaf in leaves if leaf[5] is not None
        ]
        counts = [
            type_counts[json_type]
            for json_type in ("string", "number", "boolean", "null")
        ]
        report_count = len({leaf[0] for leaf in leaves})
        yield path, len(leaves), report_count, *counts, max(lengths, default=None), len(
            lengths
        ) / total


def infer_column_types(tables):
    type_checks = {
        "void": lambda json_type, text: False,
        "boolean": lambda json_type, text: json_type == "boolean",
        "bigint": lambda json_type, text: json_type == "number"
        and "." not in text
        and -(2**63) <= int(text) < 2**63,
        "double": lambda json_type, text: json_type == "number",
        "date": lambda json_type, text: date(text),
        "timestamp": lambda json_type, text: time(text),
        "string": lambda json_type, text: True,
    }
    total = len(valid_records(tables))
    for path, leaves in group_leaves_by_path(tables).items():
        non_null = [leaf[4:] for leaf in leaves if leaf[5] is not None]
        column_type = next(
            name
            for name, matches in type_checks.items()
            if all(matches(*leaf) for leaf in non_null)
        )
        yield path, column_type, len(non_null) < total


def safe_column_names(tables):
    def sanitize(path):
        normalized = re.sub("[^A-Za-z0-9]+", "_", path).lower()
        return (normalized if normalized[:1].isalpha() else "c" + normalized)[:100]

    for name, paths in group_by(sorted(group_leaves_by_path(tables)), sanitize).items():
        yield from (
            (path, f"{name}__{n}" if n > 1 else name, len(paths))
            for n, path in enumerate(paths, 1)
        )


def flatten_to_inferred_table(tables):
    parsers = {
        "boolean": bool,
        "bigint": int,
        "double": float,
        "date": date,
        "timestamp": time,
    }
    columns = [
        (path, parsers.get(column_type, spell))
        for path, column_type, _ in sorted(infer_column_types(tables))
    ]
    for key, value, _ in valid_records(tables):
        leaves = flatten_json(value)
        yield *key, *(
            None if leaves.get(path) is None else parse(leaves[path])
            for path, parse in columns
        ), None


def stream_evolving_table(tables):
    return [
        (*row[:-1], None)
        for row in widen_leaves(tables, sorted(group_leaves_by_path(tables)))
    ]


def count_node_types(value):
    return Counter((path, kind(node)) for path, node in nodes_with_paths(value))


def infer_nested_schema(tables):
    node_counts, record_counts = Counter(), Counter()
    for _, value, _ in valid_records(tables):
        node_counts.update(counts := count_node_types(value))
        record_counts.update(counts.keys())
    types_per_path = Counter(
        path for path, json_type in node_counts if json_type != "null"
    )
    return [
        (*pair, node_counts[pair], record_counts[pair], types_per_path[pair[0]] > 1)
        for pair in node_counts
    ]


def shape_conflicts(tables):
    ranked = sorted(
        (-row[2], row[1], row[0])
        for row in infer_nested_schema(tables)
        if row[1] != "null"
    )
    dominant_types = {path: json_type for _, json_type, path in reversed(ranked)}
    for key, value, _ in valid_records(tables):
        for (path, json_type), node_count in count_node_types(value).items():
            if json_type not in ("null", dominant_types.get(path)):
                yield *key, path, json_type, dominant_types[path], node_count


def array_widths(tables):
    nodes = [
        (path, node, key[0])
        for key, value, _ in valid_records(tables)
        for path, node in nodes_with_paths(value)
    ]
    arrays = [
        (path, len(node), request_id)
        for path, node, request_id in nodes
        if type(node) is list
    ]
    for path, occurrences in group_by(arrays, lambda array: array[0]).items():
        lengths = sorted(length for _, length, _ in occurrences)
        widest_request_id = min(
            request_id for _, length, request_id in occurrences if length == lengths[-1]
        )
        yield path, len(lengths), sum(lengths), lengths[-1], lengths[
            (len(lengths) * 95 - 1) // 100
        ], widest_request_id


def schema_drift(tables):
    months = sorted(
        group_by(
            valid_records(tables),
            lambda entry: entry[2]["landed_at"].date().replace(day=1),
        ).items()
    )
    schemas = [
        (
            month,
            Counter(
                p for _, v, _ in rows for p in count_node_types(v) if p[1] != "null"
            ),
        )
        for month, rows in months
    ]
    for (_, old), (month, new) in zip(schemas, schemas[1:]):
        yield from (
            (month, *pair, "added", new[pair]) for pair in new.keys() - old.keys()
        )
        yield from (
            (month, *pair, "dropped", old[pair]) for pair in old.keys() - new.keys()
        )


def stream_column_registry(tables):
    occurrences = [
        (path, row["landed_at"], key[0])
        for key, value, row in valid_records(tables)
        for path in flatten_json(value)
    ]
    for path, entries in group_by(occurrences, lambda entry: entry[0]).items():
        yield path, min(entries)[1], max(entries)[1], min(entries)[2]


def drop_rebuffered_pages(tables):
    entries = group_by(landed(tables), lambda entry: entry[0][:2])
    pages = {
        page: [(key[2], row["record"]) for key, _, row in rows]
        for page, rows in entries.items()
    }
    deduplicated_counts = Counter()
    for (request_id, page_seq), content in pages.items():
        is_duplicate = pages.get((request_id, page_seq - 1)) == content
        deduplicated_counts[request_id] += not is_duplicate
        yield request_id, page_seq, len(content), is_duplicate, (
            None if is_duplicate else deduplicated_counts[request_id]
        )


def records_with_id(tables):
    return [
        entry for entry in landed(tables) if field(entry[1], "id", of=str) is not None
    ]


def page_shift_duplicates(tables):
    for group, entries in group_by(
        records_with_id(tables), lambda entry: (entry[0][0], entry[1]["id"])
    ).items():
        pages = {key[1] for key, _, _ in entries}
        payloads = {row["record"] for *_, row in entries}
        if len(pages) > 1:
            yield *group, len(entries), len(pages), min(pages), max(pages), len(
                payloads
            ) == 1


def keyed_lookup(tables):
    lookup_ids = {
        field(record, "id", of=str) for *_, record in calls.fetched_records(tables)
    }
    return [
        (*key, value["id"], row["landed_at"])
        for key, value, row in records_with_id(tables)
        if value["id"] in lookup_ids
    ]


def group_versions_by_id(entries):
    """Return each id's versions as (modified_at, key, record, row) tuples, sorted oldest to newest."""
    versions = [
        (time(field(value, "modified_at")), key, value, row)
        for key, value, row in entries
    ]
    valid_versions = [
        entry
        for entry in versions
        if entry[0] and field(entry[2], "id", of=str) is not None
    ]
    return group_by(
        sorted(valid_versions, key=lambda entry: entry[:2]),
        lambda entry: entry[2]["id"],
    )


def price(value):
    total = field(value, "price", "total")
    return float(total) if kind(total) == "number" else None


def stream_latest_transactions(tables):
    for record_id, (*_, (modified_at, key, value, row)) in group_versions_by_id(
        landed(tables)
    ).items():
        yield record_id, modified_at, *key, field(value, "is_active", of=bool), row[
            "record"
        ]


def upsert_transactions(tables):
    target = {
        record_id: ("kept", versions[-1])
        for record_id, versions in group_versions_by_id(landed(tables)).items()
    }
    for record_id, versions in group_versions_by_id(
        (key, value, None) for key, _, value in calls.fetched_records(tables)
    ).items():
        if record_id not in target or versions[-1][0] > target[record_id][1][0]:
            target[record_id] = (
                "updated" if record_id in target else "inserted"
            ), versions[-1]
    return [
        (record_id, action, ts, key[0], price(value))
        for record_id, (action, (ts, key, value, _)) in target.items()
    ]


def transaction_history(tables):
    for record_id, versions in group_versions_by_id(landed(tables)).items():
        by_time = group_by(versions, lambda entry: entry[0])
        for version_no, (valid_from, valid_to) in enumerate(
            zip(by_time, [*list(by_time)[1:], None]), 1
        ):
            entries = by_time[valid_from]
            first_landed_at = min(row["landed_at"] for *_, row in entries)
            yield record_id, version_no, valid_from, valid_to, len(
                entries
            ), first_landed_at, price(entries[-1][2])


def landed_requests(tables):
    landed_ids = {row["request_id"] for row in tables["landed_records"]}
    requests = [
        request
        for request in tables["report_requests"]
        if request["request_id"] in landed_ids
    ]
    return sorted(
        requests, key=lambda request: (request["submitted_at"], request["request_id"])
    )


def refresh_date_ranges(tables):
    records = group_by(landed(tables), lambda entry: entry[0][0])
    schedules = group_by(
        landed_requests(tables),
        lambda r: (r["account_id"], r["lob"], calls.date_type(r)),
    )
    for (account_id, _, date_type), requests in schedules.items():
        target_rows = []
        for request in requests:
            start, end = date(request["start_date"]), date(request["end_date"])
            if start and end and date_type in calls.DATE_TYPES:
                target_rows = [row for row in target_rows if not start <= row[4] <= end]
                for key, value, _ in records[request["request_id"]]:
                    if (day := date(field(value, date_type))) and start <= day <= end:
                        target_rows.append(
                            (*key, account_id, day, field(value, "id", of=str))
                        )
        yield from target_rows


def report_diff(tables):
    records = group_by(records_with_id(tables), lambda entry: entry[0][0])
    group_cols = ["account_id", "api_url", "lob", *calls.OPTIONS]
    for runs in group_by(
        landed_requests(tables),
        lambda request: tuple(request[name] for name in group_cols),
    ).values():
        ids = [run["request_id"] for run in runs]
        for previous_id, current_id in zip(ids, ids[1:]):
            old, new = (
                {value["id"]: value for _, value, _ in records[run]}
                for run in (previous_id, current_id)
            )
            yield from (
                (current_id, record_id, previous_id, "added", None)
                for record_id in new.keys() - old.keys()
            )
            yield from (
                (current_id, record_id, previous_id, "removed", None)
                for record_id in old.keys() - new.keys()
            )
            for record_id in old.keys() & new.keys():
                left, right = (
                    {
                        (p, kind(v), spell(v))
                        for p, v in flatten_json(snapshot[record_id]).items()
                    }
                    for snapshot in (old, new)
                )
                if left != right:
                    yield current_id, record_id, previous_id, "changed", len(
                        {leaf[0] for leaf in left ^ right}
                    )


def write_csv(tables):
    return list(enumerate(csv_lines([value for _, value, _ in valid_records(tables)])))


def write_json_records(tables):
    for key, value, _ in valid_records(tables):
        leaves = list(flatten_json(value).values())
        yield *key, field(value, "id", of=str), len(leaves), leaves.count(
            None
        ), JsonMatcher(value)


def write_json_pages(tables):
    pages = group_by(valid_records(tables), lambda entry: entry[0][:2])
    return [
        (*page, *page_summary([value for _, value, _ in entries]))
        for page, entries in pages.items()
    ]


def rerun_exports(tables):
    records = group_by(valid_records(tables), lambda entry: entry[0][0])
    targets = {
        row[0]: (row[4], row[1])
        for row in calls.resolve_export_targets(tables)
        if not row[3]
    }
    runs = [
        r["request_id"]
        for r in landed_requests(tables)
        if r["request_id"] in targets and records[r["request_id"]]
    ]
    for (path, fmt), ids in group_by(runs, targets.get).items():
        content = [
            value
            for run in (ids[-1:] if fmt == "csv" else ids)
            for _, value, _ in records[run]
        ]
        column_count = (
            len({name for value in content for name in flatten_json(value)})
            if fmt == "csv"
            else None
        )
        yield path, fmt, len(ids), ids[-1], len(content), column_count


def import_json_exports(tables):
    for file in (
        file for file in tables["export_files"] if file["file_path"].endswith(".json")
    ):
        documents, rest = [], file["content"] or ""
        while rest := rest.lstrip(" \t\r\n"):
            try:
                end = json.JSONDecoder().raw_decode(rest)[1]
            except ValueError:
                break
            pages = decode(rest[:end])
            if type(pages) is not list or {type(page) for page in pages} - {list}:
                break
            documents, rest = [*documents, pages], rest[end:]
        for segments, record in walk(documents):
            if len(segments) == 3:
                position = segments[0] + 1, segments[1] + 1, segments[2]
                yield file["file_id"], *position, field(record, "id", of=str), bool(
                    rest
                ), JsonMatcher(record)


def parse_csv(text):
    """Parse CSV text into lists of cells, dropping the last row if it has an unterminated quoted field."""
    rows, state = [[""]], "cell_start"
    for token in re.findall(r"\r\n|.", text, re.DOTALL):
        if state == "quoted":
            state = "after_quote" if token == '"' else state
            rows[-1][-1] += token * (token != '"')
        elif token == '"' and state != "plain":
            rows[-1][-1] += token * (state == "after_quote")
            state = "quoted"
        elif token in (",", "\n", "\r\n"):
            (rows[-1] if token == "," else rows).append("" if token == "," else [""])
            state = "cell_start"
        else:
            rows[-1][-1] += token
            state = "plain"
    return (
        rows[:-1]
        if state == "quoted" or (state == "cell_start" and rows[-1] == [""])
        else rows
    )


def import_csv_exports(tables):
    for file in (
        file for file in tables["export_files"] if file["file_path"].endswith(".csv")
    ):
        header, *rows = parse_csv(file["content"] or "") or [None]
        for row_no, row in enumerate(rows, 1):
            if len(row) == len(header):
                yield from (
                    (file["file_id"], row_no, pos, header[pos], cell)
                    for pos, cell in enumerate(row)
                    if cell
                )


def old_exports_to_leaves(tables):
    for file_id, rows in group_by(
        import_json_exports(tables), lambda row: row[0]
    ).items():
        for record_no, (*_, record_id, _, record) in enumerate(rows, 1):
            for path, leaf in flatten_json(json.loads(record.text)).items():
                yield file_id, record_no, path, "json", record_id, kind(leaf), spell(
                    leaf
                )
    for row_key, cells in group_by(
        import_csv_exports(tables), lambda cell: cell[:2]
    ).items():
        typed_cells = {
            name: (
                ("boolean", text.lower()) if text in ("True", "False") else (None, text)
            )
            for *_, name, text in cells
        }
        record_id = typed_cells.get("id", (None, None))[1]
        yield from (
            (*row_key, name, "csv", record_id, *leaf)
            for name, leaf in typed_cells.items()
        )


def deliver_named_exports(tables):
    scans = calls.paginate_reports(tables)
    submitted_at = {
        r["request_id"]: r["submitted_at"] for r in tables["report_requests"]
    }
    exports = sorted(
        (submitted_at[row[0]], row[0], row[-1])
        for row in calls.report_export(tables)
        if row[-1]
    )
    for path, runs in group_by(exports, lambda run: run[2]).items():
        is_safe_path = all(
            re.fullmatch("[A-Za-z0-9][A-Za-z0-9_.-]{0,254}", segment)
            for segment in path.split("/")
        )
        escaped = f"+{sha256(path.encode()).hexdigest()[:32]}_{re.sub('[^A-Za-z0-9.-]+', '_', path)[-120:]}"
        output_path = path if is_safe_path else escaped
        run_records = [
            [
                item
                for body in scans[run[1]][1].values()
                for item in body["transactions"]
            ]
            for run in runs
        ]
        if path.endswith(".csv"):
            yield from (
                (path, n, output_path, line, None, None)
                for n, line in enumerate(csv_lines(run_records[-1]))
            )
        else:
            for n, record in enumerate(sum(run_records, []), 1):
                yield path, n, output_path, None, field(
                    record, "id", of=str
                ), JsonMatcher(record)


def sync_reports_to_database(tables):
    accounts = {
        request["request_id"]: request["account_id"]
        for request in tables["report_requests"]
    }
    fetched = [
        ((request_id, page_seq, pos), record, None)
        for request_id, (outcome, pages) in calls.paginate_reports(tables).items()
        for page_seq, body in enumerate(
            pages.values() if outcome == "complete" else (), 1
        )
        for pos, record in enumerate(body["transactions"])
    ]
    for record_id, (*_, (modified_at, key, value, _)) in group_versions_by_id(
        fetched
    ).items():
        yield record_id, modified_at, key[0], accounts[key[0]], *typed(value)[1:-1]
