"""Tests for the side output tables that plans write in addition to their main result."""

from collections import Counter

import pytest

from pageloom.plans import feeds, files, flattening, merging, replies, reports, requests
from pageloom.sources.tables import RECORD_KEY
from tests.brute_force import calls, records
from tests.brute_force.common import INVALID, JsonMatcher, landed
from tests.checking import assert_same_rows, load_tables, collect_rows


@pytest.fixture
def tables(odd_dir):
    return load_tables(odd_dir)


@pytest.fixture
def side_table(spark, odd_dir, tmp_path):
    def run_and_collect(plan, table, *columns):
        plan(spark, odd_dir, output=f"{tmp_path}/out")
        rows = collect_rows(
            spark.read.parquet(f"{tmp_path}/out/{table}").select(*columns)
        )
        assert rows
        return rows

    return run_and_collect


def test_valid_requests_are_written_to_clean_table(side_table, tables):
    invalid_ids = {request_id for request_id, _ in calls.validate_requests(tables)}
    expected = [
        (row["request_id"],)
        for row in tables["report_requests"]
        if row["request_id"] not in invalid_ids
    ]
    assert_same_rows(
        side_table(requests.validate_requests, "clean", "request_id"), expected
    )


def test_invalid_records_are_quarantined(side_table, tables):
    expected = [
        (*key, row["record"]) for key, value, row in landed(tables) if value is INVALID
    ]
    assert_same_rows(
        side_table(flattening.flatten_leaves, "quarantine", *RECORD_KEY, "record"),
        expected,
    )


def test_records_with_schema_mismatch_are_quarantined(side_table, tables):
    expected = [
        (*key, row["record"])
        for key, value, row in landed(tables)
        if records.typed(value)[-1]
    ]
    assert_same_rows(
        side_table(flattening.parse_typed_records, "quarantine", *RECORD_KEY, "record"),
        expected,
    )


def test_fetched_records_with_schema_mismatch_are_quarantined(side_table, tables):
    complete_reports = (
        pages
        for status, pages in calls.paginate_reports(tables).values()
        if status == "complete"
    )
    fetched_records = [
        record
        for pages in complete_reports
        for body in pages.values()
        for record in body["transactions"]
    ]
    expected = [
        (error, JsonMatcher(record))
        for record in fetched_records
        if (error := records.typed(record)[-1])
    ]
    assert_same_rows(
        side_table(reports.reports_to_flat_table, "quarantine", "problem", "record"),
        expected,
    )


def test_invalid_replies_are_quarantined(side_table, tables):
    expected = [
        (row["url"], row["body"])
        for row in calls.replies(tables, "page")
        if not calls.page(row)
    ]
    assert_same_rows(
        side_table(replies.parse_report_pages, "quarantine", "url", "body"), expected
    )


def test_incomplete_feeds_are_reported(side_table, tables):
    pages = calls.readable_pages(tables)
    feed_statuses = [
        (feed["feed_id"], calls.follow_feed(pages, feed["url"])[0])
        for feed in tables["link_feeds"]
    ]
    expected = [row for row in feed_statuses if row[1] != "complete"]
    assert_same_rows(
        side_table(feeds.link_feed_ingest, "ended_early", "feed_id", "ending"), expected
    )


def test_records_are_renumbered_after_dropping_rebuffered_pages(side_table, tables):
    new_page_numbers = {
        row[:2]: row[-1] for row in records.drop_rebuffered_pages(tables)
    }
    expected = [
        (key[0], new_page_numbers[key[:2]], key[2], row["record"])
        for key, _, row in landed(tables)
        if new_page_numbers[key[:2]]
    ]
    assert_same_rows(
        side_table(merging.drop_rebuffered_pages, "records", *RECORD_KEY, "record"),
        expected,
    )


def test_malformed_csv_rows_are_quarantined(side_table):
    expected = [(3, "wrong_cell_count"), (4, "wrong_cell_count"), (5, "unclosed_quote")]
    assert_same_rows(
        side_table(files.import_csv_exports, "quarantine", "row_no", "problem"),
        expected,
    )


def test_corrupt_json_files_are_reported(side_table):
    assert Counter(
        side_table(files.import_json_exports, "damaged_files", "documents_kept")
    ) == {(1,): 3, (0,): 1}
