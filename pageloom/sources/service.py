"""The web service interface used by jobs, defined as operations on DataFrames of calls.

`LiveService` makes the calls from executor tasks; `RecordedService` replays recorded responses.
Both apply the same rules:

* A report call's outcome comes from its first terminal attempt: 'refused' for a client error, 'ok' for a valid
  response. Server errors, transport errors and invalid bodies are retried, giving 'failed' once retries run out.
* A feed call is retried only after a connection error.
* Report pagination follows `next` links until the page number equals the total. If the page number exceeds the
  total, it fetches the `last` link and stops. It ends as 'complete', 'stopped' (client error) or 'failed'.
* Feed pagination follows `Link` headers. It ends as 'complete', 'cycle' or 'failed'.

Pagination starts from a *position* (a cursor) and returns a new one, so it can always be resumed later.
"""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

# Default retry policy: retries per report call, the delay before each, and the delay after a connection error.
MAX_RETRIES = 3
RETRY_WAIT_SECONDS = 10
RESET_WAIT_SECONDS = 5

MANIFEST_SCHEMA = """request_id BIGINT, api_url STRING, outcome STRING, report_id STRING,
    total_records BIGINT, page_limit BIGINT, total_pages BIGINT, first_url STRING"""
REPORT_PAGE_SCHEMA = """request_id BIGINT, page_seq BIGINT, url STRING,
    current_page BIGINT, total_pages BIGINT, records BIGINT, body STRING"""
FEED_PAGE_SCHEMA = "feed_id BIGINT, page_seq BIGINT, url STRING, next_url STRING, records BIGINT, body STRING"

# `url` is the next URL to fetch, `pages` and `records` are running totals, and `is_last` means that
# pagination stops after `url`. Credentials are sent only to the origin of `api_url` or `feed_url`.
REPORT_POSITION_SCHEMA = """request_id BIGINT, api_url STRING, url STRING, is_last BOOLEAN,
    pages BIGINT, records BIGINT, ending STRING"""
FEED_POSITION_SCHEMA = (
    "feed_id BIGINT, feed_url STRING, url STRING, pages BIGINT, ending STRING"
)


class PaginationResult(NamedTuple):
    """The fetched pages and the final position of each report or feed."""

    pages: DataFrame
    positions: DataFrame


class Service(Protocol):
    wave_size: int | None
    """Batch size: the number of requests a job should run between commits. None if calls are free to repeat."""

    def authorize(self, requests: DataFrame) -> DataFrame:
        """Authenticate each request, returning request_id, outcome, attempt and status. Tokens stay task-local."""

    def open_reports(self, requests: DataFrame) -> DataFrame:
        """Authenticate and open a report per request, returning `MANIFEST_SCHEMA` rows. HTTP 204 maps to 'empty'."""

    def fetch_pages(self, calls: DataFrame) -> DataFrame:
        """Fetch each (request_id, url), adding outcome, attempt, status and, if 'ok', the body.

        Credentials are sent only to the origin of the optional column `api_url`.
        """

    def fetch_link_pages(self, urls: DataFrame) -> DataFrame:
        """Fetch each url, adding outcome, resets, attempt, status and, if 'ok', link_header and body.

        Credentials are sent only to the origin of the optional column `feed_url`.
        """

    def walk_reports(
        self, start_positions: DataFrame, already_read: DataFrame | None = None
    ) -> PaginationResult:
        """Paginate from `REPORT_POSITION_SCHEMA` rows, never fetching a (request_id, url) in `already_read`."""

    def walk_feeds(
        self, start_positions: DataFrame, already_read: DataFrame | None = None
    ) -> PaginationResult:
        """Paginate from `FEED_POSITION_SCHEMA` rows, never fetching a (feed_id, url) in `already_read`.

        Pagination pauses with a null `ending` when the page count reaches the optional column `page_limit`.
        """


def to_manifests(open_results: DataFrame) -> DataFrame:
    """Build `MANIFEST_SCHEMA` rows from each request's `outcome` and decoded `manifest`."""
    return open_results.selectExpr(
        "request_id",
        "api_url",
        "outcome",
        "if(outcome = 'ok', manifest.report_id, NULL) AS report_id",
        "CASE outcome WHEN 'ok' THEN manifest.total_records WHEN 'empty' THEN 0 END AS total_records",
        "if(outcome = 'ok', manifest.page_limit, NULL) AS page_limit",
        "CASE outcome WHEN 'ok' THEN manifest.total_pages WHEN 'empty' THEN 0 END AS total_pages",
        "if(outcome = 'ok', manifest.first_url, NULL) AS first_url",
    )


def initial_report_positions(manifests: DataFrame) -> DataFrame:
    """Return the initial pagination position of each successfully opened report."""
    return manifests.filter("outcome = 'ok'").selectExpr(
        "request_id",
        "api_url",
        "first_url AS url",
        "false AS is_last",
        "0L AS pages",
        "0L AS records",
    )


def initial_feed_positions(feeds: DataFrame) -> DataFrame:
    """Return the initial pagination position of each feed."""
    return feeds.selectExpr(
        "feed_id",
        "url AS feed_url",
        "url",
        "0L AS pages",
        "CAST(NULL AS STRING) AS ending",
    )
