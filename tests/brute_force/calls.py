"""Brute-force reference implementations for requests, recorded API calls and pagination."""

import datetime
import json
import re
from collections import Counter
from itertools import groupby

from tests.brute_force.common import (
    INVALID,
    JsonMatcher,
    csv_lines,
    date,
    decode,
    distinct,
    field,
    group_by,
    kind,
    landed,
    page_summary,
)

DATE_TYPES = ("order_date", "service_date", "invoice_date")
OPTIONS = "start_date end_date includes report_level currency_code locale date_type active_records_only".split()
CALL_KEYS = {
    "token": ["request_id"],
    "open": ["request_id"],
    "page": ["request_id", "url"],
    "link": ["url"],
}


def build_requests(tables):
    for row in tables["report_requests"]:
        body = {name: row[name] for name in OPTIONS if row[name] is not None}
        if "includes" in body:
            body["includes"] = body["includes"].split(",")
        url = row["api_url"] + ("" if row["lob"] == "all" else "/" + row["lob"])
        yield row["request_id"], url, json.dumps(
            body, separators=(",", ":"), ensure_ascii=False
        )


def resolve_export_targets(tables):
    folders = {row["folder"] for row in tables["export_folders"]}
    for row in tables["report_requests"]:
        requested_fmt = (row["response_format"] or "").lower()
        path = row["target_path"]
        error = None
        fmt = "csv" if requested_fmt == "csv" else "json"
        if not path:
            error = "no_target"
        elif path[-1] in "/\\":
            error = (
                "missing_folder"
                if path not in folders
                else "no_file_name" if row["file_name"] is None else None
            )
            path += f"{row['file_name']}{row['submitted_at']:%Y_%m_%d-%H_%M_%S}"
        yield row["request_id"], fmt, requested_fmt != fmt, error, (
            None if error else f"{path}.{fmt}"
        )


def validate_requests(tables):
    for row in tables["report_requests"]:
        start = date(row["start_date"])
        end = date(row["end_date"])
        flag = row["active_records_only"]
        includes = [] if row["includes"] is None else row["includes"].split(",")
        violations = {
            "bad_start_date": not start,
            "bad_end_date": not end,
            "reversed_range": start and end and start > end,
            "odd_lob": not re.fullmatch("[a-z]+", row["lob"]),
            "odd_includes": any(
                not item or item != item.strip(" ") for item in includes
            ),
            "odd_date_type": row["date_type"] not in (None, *DATE_TYPES),
            "odd_active_flag": flag is not None
            and flag.lower() not in ("true", "false"),
        }
        yield from (
            (row["request_id"], name)
            for name, is_violated in violations.items()
            if is_violated
        )


def date_type(request):
    return "order_date" if request["date_type"] is None else request["date_type"]


def find_gaps(numbers):
    ordered = sorted(set(numbers))
    return [
        (low + 1, high - 1, high - low - 1)
        for low, high in zip(ordered, ordered[1:])
        if high - low > 1
    ]


def request_coverage_gaps(tables):
    for group, rows in group_by(
        tables["report_requests"], lambda r: (r["account_id"], r["lob"], date_type(r))
    ).items():
        ranges = [(date(row["start_date"]), date(row["end_date"])) for row in rows]
        days = [
            day
            for start, end in ranges
            if start and end
            for day in range(start.toordinal(), end.toordinal() + 1)
        ]
        for first, last, count in find_gaps(days):
            yield *group, datetime.date.fromordinal(first), datetime.date.fromordinal(
                last
            ), count


def replies(tables, source):
    return distinct(tables[f"{source}_replies"], *CALL_KEYS[source], "attempt")


def calls(tables, source):
    return group_by(
        replies(tables, source),
        lambda row: tuple(row[name] for name in CALL_KEYS[source]),
    )


def succeeded(row):
    return row["status"] is not None and row["status"] < 400


def document(row, required_field, of, *counters):
    body = decode(row["body"])
    counts = [field(body, "metadata", name, of=int) for name in counters]
    is_valid = field(body, required_field, of=of) is not None and all(
        n is not None and -(2**63) <= n < 2**63 for n in counts
    )
    return body if succeeded(row) and is_valid else None


def page(row):
    return document(row, "transactions", list, "current_page", "total_pages")


def manifest(row):
    return document(row, "report_id", str, "total_records", "page_limit", "total_pages")


def href(body, relation):
    return field(body, "_links", relation, "href", of=str)


def counters(body):
    return body["metadata"]["current_page"], body["metadata"]["total_pages"]


def resolve_outcome(attempts, is_valid):
    for row in attempts:
        if 1 <= row["attempt"] <= 4 and (
            row["status"] in range(400, 500) or is_valid(row)
        ):
            return "ok" if succeeded(row) else "refused", row
    return "failed", dict.fromkeys(("attempt", "status"))


def authorize_requests(tables):
    token_calls = calls(tables, "token")
    for request in tables["report_requests"]:
        attempts = token_calls[request["request_id"],]
        outcome, row = resolve_outcome(
            attempts, lambda row: document(row, "access_token", str)
        )
        yield request["request_id"], outcome if attempts else "not_run", row[
            "attempt"
        ], row["status"]


def open_reports(tables):
    open_calls = calls(tables, "open")
    for request_id, outcome, _, _ in authorize_requests(tables):
        if outcome == "ok":
            outcome, row = resolve_outcome(
                open_calls[request_id,],
                lambda row: row["status"] == 204 or manifest(row),
            )
        if outcome != "ok":
            yield request_id, outcome, None, None, None, None, None
        elif row["status"] == 204:
            yield request_id, "empty", None, 0, None, 0, None
        else:
            body = manifest(row)
            totals = [
                body["metadata"][name]
                for name in ("total_records", "page_limit", "total_pages")
            ]
            yield request_id, "ok", body["report_id"], *totals, href(
                body, "next" if totals[2] > 1 else "last"
            )


def fetch_pages(tables):
    for call_key, attempts in calls(tables, "page").items():
        outcome, row = resolve_outcome(attempts, page)
        yield *call_key, outcome, row["attempt"], row["status"], (
            row["body"] if outcome == "ok" else None
        )


def paginate_reports(tables, patient=False):
    """Return each opened report's pagination outcome and its pages, keyed by URL in fetch order."""
    page_calls = calls(tables, "page")

    def paginate(request_id, url):
        pages, beyond_total = {}, False
        while url is not None and url not in pages:
            outcome, row = resolve_outcome(page_calls[request_id, url], page)
            if patient and outcome != "ok":
                row = next(filter(page, page_calls[request_id, url]), None)
                outcome = "ok" if row else "failed"
            if outcome != "ok":
                return {"refused": "stopped", "failed": "failed"}[outcome], pages
            pages[url] = body = page(row)
            current, total = counters(body)
            if beyond_total or current == total:
                return "complete", pages
            beyond_total = current > total
            url = href(body, "last" if beyond_total else "next")
        return "complete" if beyond_total and url is not None else "failed", pages

    return {
        row[0]: paginate(row[0], row[-1])
        for row in open_reports(tables)
        if row[1] == "ok"
    }


def report_scan(tables, patient=False):
    for request_id, (outcome, pages) in paginate_reports(tables, patient).items():
        for page_seq, (url, body) in enumerate(pages.items(), 1):
            yield request_id, page_seq, url, *counters(body), len(
                body["transactions"]
            ), outcome


def resume_broken_reports(tables):
    scanned_keys = {row[:2] for row in report_scan(tables)}
    return [
        (*row[:3], *row[5:])
        for row in report_scan(tables, patient=True)
        if row[:2] not in scanned_keys
    ]


def report_ingest_restart(tables):
    second_run_ids = {
        r["request_id"]
        for r in tables["report_requests"]
        if r["submitted_at"] >= datetime.datetime(2024, 12, 9)
    }
    return [
        (*row[:3], row[5], 2 if row[0] in second_run_ids else 1)
        for row in report_scan(tables)
    ]


def stream_request_ingest(tables):
    scans = paginate_reports(tables)
    for request_id, outcome, report_id, *_ in open_reports(tables):
        outcome, pages = scans.get(request_id, (outcome, {}))
        yield request_id, outcome, report_id, len(pages), sum(
            len(body["transactions"]) for body in pages.values()
        )


def report_export(tables):
    status = {row[0]: row for row in stream_request_ingest(tables)}
    for request_id, fmt, _, error, path in resolve_export_targets(tables):
        _, outcome, _, page_count, record_count = (
            (None, "bad_target", None, 0, 0) if error else status[request_id]
        )
        is_exported = outcome in ("complete", "stopped") and record_count
        yield request_id, outcome, page_count, record_count, fmt, (
            path if is_exported else None
        )


def exported_pages(tables, fmt):
    formats = {row[0]: row[1] for row in resolve_export_targets(tables)}
    for request_id, (outcome, pages_by_url) in paginate_reports(tables).items():
        pages = [body["transactions"] for body in pages_by_url.values()]
        if formats[request_id] == fmt and outcome != "failed" and any(pages):
            yield request_id, pages


def report_to_csv(tables):
    for request_id, pages in exported_pages(tables, "csv"):
        yield from (
            (request_id, *line) for line in enumerate(csv_lines(sum(pages, [])))
        )


def report_to_json(tables):
    for request_id, pages in exported_pages(tables, "json"):
        yield from (
            (request_id, page_seq, *page_summary(records))
            for page_seq, records in enumerate(pages, 1)
        )


def reconcile_reports(tables):
    scanned = group_by(report_scan(tables), lambda row: row[0])
    for request_id, outcome, _, total_records, _, total_pages, _ in open_reports(
        tables
    ):
        if outcome in ("ok", "empty"):
            rows = scanned[request_id]
            actual = (
                len(rows),
                len({row[3] for row in rows}),
                sum(row[5] for row in rows),
            )
            yield request_id, total_records, total_pages, *actual, actual == (
                total_pages,
                total_pages,
                total_records,
            )


def valid_page_replies(tables):
    return [(row, body) for row in replies(tables, "page") if (body := page(row))]


def missing_page_ranges(tables):
    pages_by_request = group_by(
        valid_page_replies(tables), lambda pair: pair[0]["request_id"]
    )
    for request_id, outcome, _, _, _, total, _ in open_reports(tables):
        if outcome == "ok" and total > 0:
            numbers = [counters(body)[0] for _, body in pages_by_request[request_id]]
            yield from (
                (request_id, *gap)
                for gap in find_gaps(
                    [0, total + 1, *(n for n in numbers if 0 < n <= total)]
                )
            )


def parse_report_pages(tables):
    for row in replies(tables, "page"):
        key = row["request_id"], row["url"], row["attempt"]
        if body := page(row):
            current, total = counters(body)
            link = (
                None
                if current == total
                else href(body, "next" if current < total else "last")
            )
            yield *key, None, current, total, len(body["transactions"]), link
        elif succeeded(row):
            yield *key, (
                "invalid_json" if decode(row["body"]) is INVALID else "bad_envelope"
            ), None, None, None, None
        else:
            yield *key, (
                "no_reply" if row["status"] is None else "http_error"
            ), None, None, None, None


def fetched_records(tables):
    for call_key, pairs in group_by(
        valid_page_replies(tables), lambda pair: (pair[0]["request_id"], pair[0]["url"])
    ).items():
        body = pairs[0][1]
        yield from (
            ((*call_key, pos), counters(body)[0], record)
            for pos, record in enumerate(body["transactions"])
        )


def explode_records(tables):
    for key, current_page, record in fetched_records(tables):
        yield *key, current_page, kind(record), field(
            record, "id", of=str
        ), JsonMatcher(record)


def stream_report_records(tables):
    for row, body in valid_page_replies(tables):
        key = row["request_id"], row["url"], row["attempt"]
        for pos, record in enumerate(body["transactions"]):
            yield *key, pos, counters(body)[0], field(
                record, "id", of=str
            ), JsonMatcher(record)


def concat_pages(tables):
    pages = [
        (
            row["received_at"],
            row["request_id"],
            "fetched",
            (row["url"], row["attempt"]),
            len(body["transactions"]),
        )
        for row, body in valid_page_replies(tables)
    ]
    for (request_id, page_seq), entries in group_by(
        landed(tables), lambda entry: entry[0][:2]
    ).items():
        pages.append(
            (
                min(row["landed_at"] for *_, row in entries),
                request_id,
                "landed",
                page_seq,
                len(entries),
            )
        )
    offset = 0
    for page_no, (arrived_at, request_id, batch, _, record_count) in enumerate(
        sorted(pages), 1
    ):
        yield page_no, batch, request_id, arrived_at, record_count, offset
        offset += record_count


def stream_report_completion(tables):
    manifest_totals = {}
    for row in replies(tables, "open"):
        if body := manifest(row):
            manifest_totals.setdefault(
                row["request_id"],
                (body["metadata"]["total_pages"], body["metadata"]["total_records"]),
            )
    pages_by_request = group_by(
        valid_page_replies(tables), lambda pair: pair[0]["request_id"]
    )
    for request_id in {*manifest_totals, *pages_by_request}:
        attempts_desc = sorted(
            pages_by_request[request_id],
            key=lambda pair: (pair[0]["attempt"], pair[0]["url"]),
            reverse=True,
        )
        page_sizes = {
            counters(body)[0]: len(body["transactions"]) for _, body in attempts_desc
        }
        expected = manifest_totals.get(request_id)
        actual = (len(page_sizes), sum(page_sizes.values()))
        state = (
            "no_manifest"
            if expected is None
            else "complete" if expected == actual else "incomplete"
        )
        yield request_id, *(expected or (None, None)), *actual, state


def stream_call_health(tables):
    def get_host_and_hour(row):
        host = row["url"].partition("://")[2].split("/")[0]
        return host, row["received_at"].replace(minute=0, second=0, microsecond=0)

    for group, rows in group_by(replies(tables, "page"), get_host_and_hour).items():
        status_classes = Counter(
            None if row["status"] is None else min(row["status"] // 100, 5)
            for row in rows
        )
        latencies = [row["elapsed_ms"] for row in rows if row["elapsed_ms"] is not None]
        retries = sum(row["attempt"] > 1 for row in rows)
        mean = sum(latencies) / len(latencies) if latencies else None
        yield *group, len(rows), retries, status_classes[None], status_classes[
            4
        ], status_classes[5], mean


def retry_yield(tables):
    failures = []
    for source in CALL_KEYS:
        for attempts in calls(tables, source).values():
            by_attempt = {row["attempt"]: row for row in attempts}
            for row in (row for row in attempts if not succeeded(row)):
                error_type = next(
                    str(label)
                    for label in (row["status"], row["raises"], "unknown")
                    if label is not None
                )
                failures.append(
                    (
                        (source, error_type, row["attempt"]),
                        by_attempt.get(row["attempt"] + 1),
                    )
                )
    for group, entries in group_by(failures, lambda entry: entry[0]).items():
        retries = [row for _, row in entries if row]
        recovered = sum(map(succeeded, retries))
        yield *group, len(entries), len(retries), recovered, (
            recovered / len(retries) if retries else None
        )


def report_call_costs(tables):
    all_calls = [
        (source, rows)
        for source in ("token", "open", "page")
        for rows in calls(tables, source).values()
    ]
    for request_id, request_calls in group_by(
        all_calls, lambda call: call[1][0]["request_id"]
    ).items():
        rows = [row for _, attempts in request_calls for row in attempts]
        times = [row["received_at"] for row in rows]
        latencies = [row["elapsed_ms"] for row in rows]
        total_ms = None if set(latencies) == {None} else sum(filter(None, latencies))
        page_calls = sum(source == "page" for source, _ in request_calls)
        yield request_id, len(request_calls), page_calls, len(rows) - len(
            request_calls
        ), total_ms, min(times), max(times)


def endpoint_outages(tables):
    attempts = sorted(
        replies(tables, "page") + replies(tables, "link"),
        key=lambda row: row["received_at"],
    )
    for endpoint, rows in group_by(attempts, lambda row: origin(row["url"])).items():
        by_minute = group_by(
            rows, lambda row: row["received_at"].replace(second=0, microsecond=0)
        )
        statuses = [
            (minute, [row["status"] for row in minute_rows])
            for minute, minute_rows in by_minute.items()
        ]
        for is_down, window in groupby(
            statuses, lambda entry: all(s is None or s >= 500 for s in entry[1])
        ):
            statuses_by_minute = dict(window)
            failures = sum(statuses_by_minute.values(), [])
            if endpoint and is_down and len(failures) >= 2:
                yield endpoint, min(statuses_by_minute), max(statuses_by_minute), len(
                    failures
                ), failures.count(None)


def next_url(header):
    entries, end_delimiter = [[""]], None
    for char in header or "":
        if end_delimiter is None and char in ",;":
            (entries if char == "," else entries[-1]).append(
                [""] if char == "," else ""
            )
            continue
        entries[-1][-1] += char
        end_delimiter = (
            {"<": ">", '"': '"'}.get(char)
            if end_delimiter is None
            else None if char == end_delimiter else end_delimiter
        )
    url = None
    for target, *parameters in entries:
        if any(
            [part.strip(" ") for part in p.split("=")]
            in (["rel", "next"], ["rel", '"next"'])
            for p in parameters
        ):
            url = target.strip(" ")[1:-1]
    return url


def feed_records(row):
    body = decode(row["body"])
    return None if body is INVALID else body if type(body) is list else [body]


def parse_link_pages(tables):
    for row in replies(tables, "link"):
        records = feed_records(row)
        yield row["url"], row["attempt"], next_url(row["link_header"]), (
            None if records is None else len(records)
        )


def fetch_link_pages(tables):
    for (url,), attempts in calls(tables, "link").items():
        is_connection_error = [
            (row["status"], row["raises"]) == (None, "connection") for row in attempts
        ]
        if all(is_connection_error):
            yield url, "unreachable", len(attempts), None, None, None, None
            continue
        reset_count = is_connection_error.index(False)
        row = attempts[reset_count]
        if succeeded(row) and feed_records(row) is not None:
            yield url, "ok", reset_count, row["attempt"], row["status"], row[
                "link_header"
            ], row["body"]
        else:
            yield url, "failed", reset_count, row["attempt"], row["status"], None, None


def readable_pages(tables):
    fetched = (row for row in fetch_link_pages(tables) if row[1] == "ok")
    return {
        url: (next_url(header), feed_records({"body": body}))
        for url, *_, header, body in fetched
    }


def follow_feed(pages, url):
    visited = {}
    while url in pages and url not in visited:
        visited[url], url = pages[url], pages[url][0]
    return (
        "complete" if url is None else "cycle" if url in visited else "failed"
    ), visited


def feed_pages(tables):
    pages = readable_pages(tables)
    for feed in tables["link_feeds"]:
        outcome, visited = follow_feed(pages, feed["url"])
        for page_seq, (url, (link, records)) in enumerate(visited.items(), 1):
            yield feed["feed_id"], page_seq, url, link, records, outcome


def link_scan(tables):
    return [
        (feed, seq, url, len(records), outcome)
        for feed, seq, url, _, records, outcome in feed_pages(tables)
    ]


def link_page_stream(tables):
    return [
        (feed, seq, url, link, len(records))
        for feed, seq, url, link, records, _ in feed_pages(tables)
    ]


def link_feed_ingest(tables):
    for feed, seq, _, _, records, _ in feed_pages(tables):
        yield from (
            (feed, seq, pos, field(item, "id", of=str), JsonMatcher(item))
            for pos, item in enumerate(records)
        )


def link_chain_ends(tables):
    pages = readable_pages(tables)
    for url in pages:
        outcome, visited = follow_feed(pages, url)
        yield url, outcome, *(
            (None, None) if outcome == "cycle" else (list(visited)[-1], len(visited))
        )


def unreached_link_pages(tables):
    pages = readable_pages(tables)
    visited = {row[2] for row in link_scan(tables)}
    link_targets = {link for link, _ in pages.values()}
    return [
        (url, len(records), url not in link_targets)
        for url, (_, records) in pages.items()
        if url not in visited
    ]


def origin(url):
    scheme, separator, rest = (url or "").partition("://")
    is_absolute = separator and scheme.isascii() and scheme.isalpha()
    return f"{scheme}://{re.split('[/?#]', rest)[0]}".lower() if is_absolute else None


def foreign_link_audit(tables):
    links = {
        ("page", row["url"], href(body, rel))
        for row, body in valid_page_replies(tables)
        for rel in ("next", "last")
    }
    links |= {
        ("link", row["url"], next_url(row["link_header"]))
        for row in tables["link_replies"]
        if succeeded(row)
    }
    return [
        (*row, origin(row[2]))
        for row in links
        if origin(row[1]) and origin(row[2]) not in (None, origin(row[1]))
    ]
