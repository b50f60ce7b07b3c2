"""Replay service calls from tables of recorded responses, using joins and aggregations.

Each row is the response to one attempt of one call; a call with no row gets no response. Bodies are decoded
in the scan stage, so retry resolution and pagination run on narrow rows. Bodies are joined back to their pages
only if the caller uses them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    count,
    expr,
    min_by,
    struct,
    substring_index,
)

from pageloom.functions import json_text as J
from pageloom.operators.chains import PageChainIndex
from pageloom.operators.pages import (
    PAGE_CALL_KEY,
    PAGE_REPLY_KEY,
    SUCCESSFUL_BODY,
    parse_link_pages,
    with_manifest,
    with_page,
)
from pageloom.operators.skew import (
    is_broadcastable,
    salted_join,
    skew_join,
    repartition_by_keys,
)
from pageloom.sources.service import MAX_RETRIES, PaginationResult, to_manifests
from pageloom.sources.tables import read_repartitioned, read_table
from pageloom.storage import materialize

_CONNECTION_ERROR = "status IS NULL AND raises <=> 'connection'"
_FEED_OUTCOME = "if(status < 400 AND records IS NOT NULL, 'ok', 'failed')"
_RECORDS_PER_PAGE = 100

_REPORT_ENDING = """
    CASE WHEN final.outcome = 'refused' THEN 'stopped'
         WHEN final.outcome = 'ok' AND (final.is_last OR final.current_page = final.total_pages) THEN 'complete'
         WHEN final.current_page > final.total_pages AND final.link IS NOT NULL THEN 'complete'
         ELSE 'failed' END"""


@dataclass(frozen=True)
class RecordedService:
    """A `Service` implementation that replays the response tables in `data_dir`.

    With `any_attempt`, a page is returned if any recorded attempt succeeded, simulating a rerun on a later day.
    """

    spark: SparkSession
    data_dir: str
    max_retries: int = MAX_RETRIES
    any_attempt: bool = False
    wave_size: int | None = None

    def authorize(self, requests: DataFrame) -> DataFrame:
        return (
            requests.select("request_id")
            .join(self._sign_ins(), "request_id", "left")
            .fillna({"outcome": "not_run"})
        )

    def open_reports(self, requests: DataFrame) -> DataFrame:
        responses = with_manifest(
            self._within_retries(read_table(self.spark, self.data_dir, "open_replies"))
        )
        outcome_expr = (
            f"if(status <=> 204, 'empty', {_outcome_expr('manifest IS NOT NULL')})"
        )
        open_results = _first_terminal_attempt(
            responses, ["request_id"], outcome_expr, ["manifest"]
        )
        auth_results = self._sign_ins().selectExpr("request_id", "outcome AS sign_in")
        requests_with_auth = requests.select("request_id", "api_url").join(
            auth_results, "request_id", "left"
        )
        overall_outcome_expr = "if(sign_in <=> 'ok', coalesce(outcome, 'failed'), coalesce(sign_in, 'not_run'))"
        return to_manifests(
            requests_with_auth.join(open_results, "request_id", "left").withColumn(
                "outcome", expr(overall_outcome_expr)
            )
        )

    def fetch_pages(self, calls: DataFrame) -> DataFrame:
        return (
            calls.join(self._page_calls(["body"]), PAGE_CALL_KEY, "left")
            .fillna({"outcome": "failed"})
            .selectExpr(
                *PAGE_CALL_KEY,
                "outcome",
                "attempt",
                "status",
                "if(outcome = 'ok', body, NULL) AS body",
            )
        )

    def fetch_link_pages(self, urls: DataFrame) -> DataFrame:
        responses = read_table(self.spark, self.data_dir, "link_replies")
        terminal_attempts = (
            responses.filter(f"NOT ({_CONNECTION_ERROR})")
            .groupBy("url")
            .agg(F.min("attempt").alias("settled"))
        )
        connection_errors = (
            responses.filter(_CONNECTION_ERROR).select("url", "attempt").distinct()
        )
        reset_counts = (
            skew_join(connection_errors, terminal_attempts, ["url"], "left")
            .filter("settled IS NULL OR attempt < settled")
            .groupBy("url")
            .agg(count("*").cast("int").alias("resets"))
        )
        call_results = urls.select("url").join(
            self._link_calls(["link_header", "body"]), "url", "left"
        )
        return call_results.join(reset_counts, "url", "left").selectExpr(
            "url",
            "coalesce(outcome, if(resets IS NULL, 'failed', 'unreachable')) AS outcome",
            "coalesce(resets, 0) AS resets",
            "attempt",
            "status",
            "if(outcome = 'ok', link_header, NULL) AS link_header",
            "if(outcome = 'ok', body, NULL) AS body",
        )

    def walk_reports(
        self, start_positions: DataFrame, already_read: DataFrame | None = None
    ) -> PaginationResult:
        chain_index = self._report_chains
        step_columns = [
            *PAGE_REPLY_KEY,
            "page_seq",
            "outcome",
            "current_page",
            "total_pages",
            "records",
            "link",
        ]
        visited_pages = chain_index.walk(
            start_positions.filter("NOT is_last"), "request_id", already_read
        )

        visited_urls = visited_pages.select(PAGE_CALL_KEY)
        if already_read is not None:
            visited_urls = visited_urls.unionByName(already_read.select(PAGE_CALL_KEY))
        last_pages = (
            visited_pages.filter("current_page > total_pages AND link IS NOT NULL")
            .selectExpr("request_id", "link AS url", "page_seq + 1 AS page_seq")
            .union(
                start_positions.filter("is_last").selectExpr(
                    *PAGE_CALL_KEY, "pages + 1"
                )
            )
            .join(visited_urls, PAGE_CALL_KEY, "anti")
            .join(chain_index.pages, PAGE_CALL_KEY, "left")
        )
        steps = visited_pages.selectExpr(*step_columns, "false AS is_last").union(
            last_pages.selectExpr(*step_columns, "true")
        )
        steps = materialize(steps, "steps")

        summary = steps.groupBy("request_id").agg(
            expr("count(records) AS new_pages"),
            expr("sum(records) AS new_records"),
            expr(
                "max_by(struct(url, is_last, outcome, current_page, total_pages, link), page_seq) AS final"
            ),
        )
        positions = (
            start_positions.drop("ending")
            .join(summary, "request_id", "left")
            .withColumn("ending", expr(_REPORT_ENDING))
            .selectExpr(
                "request_id",
                "api_url",
                """CASE WHEN ending = 'complete' THEN NULL WHEN final.outcome = 'ok' THEN final.link
                        ELSE coalesce(final.url, url) END AS url""",
                "ending != 'complete' AND coalesce(final.is_last, is_last) AS is_last",
                "pages + coalesce(new_pages, 0) AS pages",
                "records + coalesce(new_records, 0) AS records",
                "ending",
            )
        )
        pages = self._with_bodies(
            steps.filter("outcome = 'ok'"), "page_replies", PAGE_REPLY_KEY
        )
        return PaginationResult(
            pages.select(
                "request_id",
                "page_seq",
                "url",
                "current_page",
                "total_pages",
                "records",
                "body",
            ),
            positions,
        )

    def walk_feeds(
        self, start_positions: DataFrame, already_read: DataFrame | None = None
    ) -> PaginationResult:
        chain_index = self.feed_chains
        visited_pages = chain_index.walk(start_positions, "feed_id", already_read)
        summary = visited_pages.groupBy("feed_id").agg(
            expr("max(struct(page_seq, next_url)) AS final")
        )
        paused_expr = (
            "final.page_seq <=> page_limit AND final IS NOT NULL"
            if "page_limit" in start_positions.columns
            else "false"
        )
        end_positions = start_positions.join(summary, "feed_id", "left").selectExpr(
            "feed_id",
            "feed_url",
            "if(final IS NULL, url, final.next_url) AS url",
            "coalesce(final.page_seq, pages) AS pages",
            f"{paused_expr} AS paused",
        )
        # If pagination stopped before a readable page without pausing, that page was already visited (a cycle).
        readable_urls = chain_index.pages.selectExpr("url", "true AS readable")
        end_status_expr = """CASE WHEN url IS NULL THEN 'complete' WHEN paused THEN NULL
                         WHEN readable THEN 'cycle' ELSE 'failed' END"""
        positions = skew_join(end_positions, readable_urls, ["url"], "left").selectExpr(
            "feed_id", "feed_url", "url", "pages", f"{end_status_expr} AS ending"
        )
        pages = self._with_bodies(
            visited_pages, "link_replies", ["url", "attempt"], shared_by="feed_id"
        )
        return PaginationResult(
            pages.select("feed_id", "page_seq", "url", "next_url", "records", "body"),
            positions,
        )

    @cached_property
    def feed_chains(self) -> PageChainIndex:
        """Index of all readable feed pages with their `next_url` and `records`, including pages no feed reaches."""
        readable_pages = self._link_calls(
            ["next_url", "records", "received_at"]
        ).filter("outcome = 'ok'")
        endpoint = substring_index("url", "?", 1)
        return PageChainIndex(
            readable_pages.drop("outcome", "status"),
            scope=[],
            near=[endpoint, "received_at"],
        )

    @cached_property
    def _report_chains(self) -> PageChainIndex:
        call_results = self._page_calls(
            ["current_page", "total_pages", "records", "link"]
        )
        linked_pages = call_results.withColumn(
            "next_url", expr("if(current_page < total_pages, link, NULL)")
        )
        return PageChainIndex(linked_pages, scope=["request_id"], near=["current_page"])

    def _sign_ins(self) -> DataFrame:
        responses = read_table(self.spark, self.data_dir, "token_replies")
        responses = J.with_json_fields(
            responses, SUCCESSFUL_BODY, {"access_token": None}
        )
        responses = responses.withColumn(
            "has_token", J.as_string("_fields.access_token").isNotNull()
        )
        outcome_expr = f"if(attempt BETWEEN 1 AND {self.max_retries + 1}, {_outcome_expr('has_token')}, NULL)"
        return _first_terminal_attempt(
            responses, ["request_id"], outcome_expr, []
        ).fillna({"outcome": "failed"})

    def _page_calls(self, payload_columns: Sequence[str]) -> DataFrame:
        responses = read_repartitioned(self.spark, self.data_dir, "page_replies")
        if self.any_attempt:
            return _first_terminal_attempt(
                with_page(responses),
                PAGE_CALL_KEY,
                "nvl2(current_page, 'ok', NULL)",
                payload_columns,
            )
        outcome_expr = _outcome_expr("current_page IS NOT NULL")
        return _first_terminal_attempt(
            with_page(self._within_retries(responses)),
            PAGE_CALL_KEY,
            outcome_expr,
            payload_columns,
        )

    def _link_calls(self, payload_columns: Sequence[str]) -> DataFrame:
        responses = read_repartitioned(
            self.spark, self.data_dir, "link_replies"
        ).filter(f"NOT ({_CONNECTION_ERROR})")
        return _first_terminal_attempt(
            parse_link_pages(responses), ["url"], _FEED_OUTCOME, payload_columns
        )

    def _within_retries(self, responses: DataFrame) -> DataFrame:
        return responses.filter(f"attempt BETWEEN 1 AND {self.max_retries + 1}")

    def _with_bodies(
        self,
        pages: DataFrame,
        table_name: str,
        join_keys: list[str],
        shared_by: str | None = None,
    ) -> DataFrame:
        """Left join response bodies on a unique key, so Catalyst can eliminate the join when `body` is unused.

        If the page keys are small enough to broadcast, only the matching bodies are shuffled.
        """
        responses = read_table(self.spark, self.data_dir, table_name).filter(
            "status < 400"
        )
        if is_broadcastable(page_keys := pages.select(join_keys)):
            responses = responses.join(broadcast(page_keys), join_keys, "semi")
        bodies = responses.groupBy(*join_keys).agg(any_value("body").alias("body"))
        if shared_by:
            return salted_join(
                pages,
                bodies,
                join_keys,
                [shared_by, "page_seq"],
                _RECORDS_PER_PAGE,
                "left",
            )
        return repartition_by_keys(pages, *join_keys).join(
            bodies.hint("shuffle_merge"), join_keys, "left"
        )


def _outcome_expr(is_valid_expr: str) -> str:
    """Build the SQL expression for a report response's outcome, which is null if the call must be retried."""
    return f"CASE WHEN status BETWEEN 400 AND 499 THEN 'refused' WHEN {is_valid_expr} THEN 'ok' END"


def _first_terminal_attempt(
    responses: DataFrame,
    call_keys: Sequence[str],
    outcome_expr: str,
    payload_columns: Sequence[str],
) -> DataFrame:
    """Return each call's earliest attempt with a non-null outcome, or null fields if there is none."""
    terminal_attempt = min_by(
        struct("outcome", "attempt", "status", *payload_columns),
        expr("nvl2(outcome, attempt, NULL)"),
    )
    outcomes_df = responses.withColumn("outcome", expr(outcome_expr))
    return (
        outcomes_df.groupBy(*call_keys)
        .agg(terminal_attempt.alias("settling"))
        .select(*call_keys, "settling.*")
    )
