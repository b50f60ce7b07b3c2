"""Checks for plans with approximate or nondeterministic output. Each asserts that the given rows are within bounds."""

import datetime
import math
import statistics
from collections import Counter

from tests.brute_force import calls, records, transactions
from tests.brute_force.common import group_by, landed


def is_within_tolerance(estimate, true_count):
    return abs(estimate - true_count) <= max(2, 0.05 * true_count)


def value_counts(tables):
    by_path = records.group_leaves_by_path(tables).items()
    counts = {
        path: Counter(leaf[5] for leaf in leaves if leaf[5] is not None)
        for path, leaves in by_path
    }
    return {path: values for path, values in counts.items() if values}


def approx_column_cardinality(tables, rows):
    counts = value_counts(tables)
    assert sorted(row[:2] for row in rows) == sorted(
        (path, values.total()) for path, values in counts.items()
    )
    for path, non_null_count, estimate in rows:
        assert 1 <= estimate <= non_null_count and is_within_tolerance(
            estimate, len(counts[path])
        )


def approx_frequent_values(tables, rows):
    counts = value_counts(tables)
    reported = {row[:2] for row in rows}
    assert len(reported) == len(rows)
    for path, values in counts.items():
        non_null_count = values.total()
        assert {
            (path, value)
            for value, count in values.items()
            if 20 * count >= non_null_count
        } <= reported
    for path, value, non_null_count, estimate in rows:
        assert (
            non_null_count == counts[path].total()
            and 25 * counts[path][value] >= non_null_count
        )
        assert abs(estimate - counts[path][value]) <= 0.01 * non_null_count


def approx_index_selectivity(tables, rows):
    published_tables = transactions.build_published_tables(tables)
    expected = {}
    for spec in filter(transactions.is_valid, tables["index_specs"]):
        table = published_tables[spec["table_name"]]
        key_indices = [
            transactions.PUBLISHED[spec["table_name"]].index(key)
            for key in spec["key_columns"]
        ]
        for prefix_len in range(1, len(key_indices) + 1):
            keys = {
                tuple(row[index] for index in key_indices[:prefix_len]) for row in table
            }
            expected[spec["spec_id"], prefix_len] = len(table), len(keys)
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for spec_id, prefix_len, row_count, estimate in rows:
        assert row_count == expected[spec_id, prefix_len][0]
        assert estimate <= row_count and is_within_tolerance(
            estimate, expected[spec_id, prefix_len][1]
        )


def approx_key_ranges(tables, rows):
    keys = sorted(
        (row["account_id"], row["txn_id"]) for row in tables["typed_transactions"]
    )
    ranks = [keys.index(row[1:]) + 1 for row in sorted(rows)]
    assert sorted(row[0] for row in rows) == (list(range(1, 16)) if keys else [])
    assert ranks == sorted(ranks)
    assert all(
        abs(rank - n * len(keys) / 16) <= 0.005 * len(keys) + 1
        for n, rank in enumerate(ranks, 1)
    )


def approx_call_latency(tables, rows):
    latencies = [
        (source, row["received_at"].date(), row["elapsed_ms"])
        for source in calls.CALL_KEYS
        for row in calls.replies(tables, source)
        if None not in (row["status"], row["elapsed_ms"])
    ]
    groups = group_by(sorted(latencies), lambda reply: reply[:2])
    assert sorted(row[:3] for row in rows) == [
        (*group, len(samples)) for group, samples in groups.items()
    ]
    for source, day, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank
                for rank, reply in enumerate(groups[source, day], 1)
                if reply[2] == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def write_keyed(tables, rows):
    columns = "txn_id account_id order_date price.total"
    expected = [
        transactions.select_fields(row, columns) for row in tables["typed_transactions"]
    ]
    assert Counter(row[:4] for row in rows) == Counter(expected)
    files = group_by(
        sorted((row[4], row[1], row[2] or datetime.date.min) for row in rows),
        lambda row: row[0],
    )
    assert list(files) == list(range(len(files)))
    assert all(
        files[file_no - 1][-1][1:] < files[file_no][0][1:]
        for file_no in range(1, len(files))
    )


def report_size_forecast(tables, rows):
    sizes = Counter(key[0] for key, _, _ in landed(tables))
    splits = group_by(
        records.landed_requests(tables),
        lambda run: run["submitted_at"] >= datetime.datetime(2024, 9, 1),
    )
    training = [sizes[run["request_id"]] for run in splits[False]]
    held_out = [(run["request_id"], sizes[run["request_id"]]) for run in splits[True]]
    assert sorted(row[:2] for row in rows) == sorted(held_out)
    assert all(0 <= predicted < math.inf for *_, predicted in rows)
    if min(len(training), len(rows)) >= 200:
        model_error = sum(
            abs(math.log1p(predicted) - math.log1p(actual))
            for _, actual, predicted in rows
        )
        baseline_error = sum(
            abs(math.log1p(statistics.median(training)) - math.log1p(actual))
            for _, actual, _ in rows
        )
        assert model_error <= 0.8 * baseline_error
