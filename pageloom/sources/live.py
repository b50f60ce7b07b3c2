"""Call the live service from executor tasks.

Calls are partitioned across `max_concurrent_calls` tasks with one HTTP session each. Each page chain is fetched
sequentially, since each URL comes from the previous page; pages stream out of the task as they arrive.
Results are materialized before they are returned, because Spark would otherwise repeat the calls for each action.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pageloom.operators.pages import with_manifest
from pageloom.operators.requests import build_requests
from pageloom.operators.tasks import map_rows
from pageloom.sources import service
from pageloom.sources.client import (
    Client,
    Connection,
    CallResult,
    get_body_link,
    parse_next_link,
)
from pageloom.sources.service import PaginationResult
from pageloom.storage import materialize

_CALL_RESULT_SCHEMA = "outcome STRING, attempt INT, status INT"


@dataclass(frozen=True)
class LiveService:
    """A `Service` implementation that makes HTTP calls through a `Connection`."""

    connection: Connection
    wave_size: int | None = 1_000

    def authorize(self, requests: DataFrame) -> DataFrame:
        def authenticate(client: Client, rows: Iterable[dict]) -> Iterator[dict]:
            return (row | _result_to_row(client.sign_in()) for row in rows)

        return self._call(
            self._dealt(requests.select("request_id")),
            authenticate,
            f"request_id BIGINT, {_CALL_RESULT_SCHEMA}",
        )

    def open_reports(self, requests: DataFrame) -> DataFrame:
        def request_reports(client: Client, rows: Iterable[dict]) -> Iterator[dict]:
            return (
                row | _result_to_row(client.open_report(row["url"], row["body"]))
                for row in rows
            )

        schema = (
            f"request_id BIGINT, api_url STRING, {_CALL_RESULT_SCHEMA}, body STRING"
        )
        responses = self._call(
            self._dealt(build_requests(requests, keep=["api_url"])),
            request_reports,
            schema,
        )
        return service.to_manifests(with_manifest(responses))

    def fetch_pages(self, calls: DataFrame) -> DataFrame:
        def fetch(client: Client, rows: Iterable[dict]) -> Iterator[dict]:
            return (
                row | _result_to_row(client.fetch_page(row["url"], row.get("api_url")))
                for row in rows
            )

        return self._call(
            self._dealt(calls),
            fetch,
            f"request_id BIGINT, url STRING, {_CALL_RESULT_SCHEMA}, body STRING",
        )

    def fetch_link_pages(self, urls: DataFrame) -> DataFrame:
        def fetch(client: Client, rows: Iterable[dict]) -> Iterator[dict]:
            return (
                row
                | _result_to_row(
                    client.fetch_link_page(row["url"], row.get("feed_url"))
                )
                for row in rows
            )

        schema = f"url STRING, {_CALL_RESULT_SCHEMA}, link_header STRING, body STRING"
        resets_expr = (
            f"coalesce(attempt - 1, {(self.connection.max_resets or 0) + 1}) AS resets"
        )
        responses = self._call(self._dealt(urls), fetch, schema)
        return responses.selectExpr(
            "url", "outcome", resets_expr, "attempt", "status", "link_header", "body"
        )

    def walk_reports(
        self, start_positions: DataFrame, already_read: DataFrame | None = None
    ) -> PaginationResult:
        return self._walk(
            follow_report,
            "request_id",
            start_positions,
            already_read,
            service.REPORT_PAGE_SCHEMA,
            service.REPORT_POSITION_SCHEMA,
        )

    def walk_feeds(
        self, start_positions: DataFrame, already_read: DataFrame | None = None
    ) -> PaginationResult:
        return self._walk(
            follow_feed,
            "feed_id",
            start_positions,
            already_read,
            service.FEED_PAGE_SCHEMA,
            service.FEED_POSITION_SCHEMA,
        )

    def _walk(
        self,
        paginate: Callable,
        key: str,
        start_positions: DataFrame,
        already_read: DataFrame | None,
        page_ddl: str,
        position_ddl: str,
    ) -> PaginationResult:
        def paginate_partition(client: Client, rows: Iterable[dict]) -> Iterator[dict]:
            seen: set[str] = set()
            for row in rows:
                if row["is_start"]:
                    yield from paginate(client, row, seen)
                    seen = set()
                else:
                    seen.add(row["url"])

        input_df = start_positions.withColumn("is_start", lit(True))
        if already_read is not None:
            visited_urls = already_read.select(key, "url").join(
                start_positions, key, "semi"
            )
            input_df = input_df.unionByName(visited_urls, allowMissingColumns=True)
        sorted_df = input_df.repartition(
            self.connection.max_concurrent_calls, key
        ).sortWithinPartitions(key, "is_start")
        page_schema = StructType.fromDDL(page_ddl)
        position_schema = StructType.fromDDL(position_ddl)
        merged_schema = StructType(
            list(
                {
                    field.name: field for field in [*page_schema, *position_schema]
                }.values()
            )
        )
        results = self._call(sorted_df, paginate_partition, merged_schema.toDDL())
        return PaginationResult(
            results.filter("page_seq IS NOT NULL").select(page_schema.names),
            results.filter("page_seq IS NULL").select(position_schema.names),
        )

    def _dealt(self, calls: DataFrame) -> DataFrame:
        return calls.repartition(
            self.connection.max_concurrent_calls, *calls.columns[:2]
        )

    def _call(
        self,
        calls: DataFrame,
        handler: Callable[[Client, Iterable[dict]], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        connection = self.connection

        def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
            with connection.client() as client:
                yield from handler(client, rows)

        return materialize(
            map_rows(calls, process_partition, schema, bulky="body"), "replies"
        )


def follow_report(client: Client, start: dict, seen: set[str]) -> Iterator[dict]:
    """Yield a report's pages from the position `start`, followed by the position where pagination ended."""
    url = start["url"]
    is_last = start["is_last"]
    pages_read = start["pages"]
    records_read = start["records"]
    end_status = "failed"
    while url is not None and url not in seen:
        result = client.fetch_page(url, start["api_url"])
        if result.outcome != "ok":
            end_status = "stopped" if result.outcome == "refused" else "failed"
            break
        seen.add(url)
        page = result.document
        record_count = len(result.document["transactions"])
        current_page = page["metadata"]["current_page"]
        total_pages = page["metadata"]["total_pages"]
        pages_read = pages_read + 1
        records_read = records_read + record_count
        page_metadata = {
            "page_seq": pages_read,
            "current_page": current_page,
            "total_pages": total_pages,
            "records": record_count,
        }
        yield {
            "request_id": start["request_id"],
            "url": url,
            "body": result.reply.body,
            **page_metadata,
        }
        url = get_body_link(page, "next" if current_page < total_pages else "last")
        if (
            is_last
            or current_page == total_pages
            or (current_page > total_pages and url in seen)
        ):
            url, is_last, end_status = None, False, "complete"
        else:
            is_last = current_page > total_pages and url is not None
    yield start | {
        "url": url,
        "is_last": is_last,
        "pages": pages_read,
        "records": records_read,
        "ending": end_status,
    }


def follow_feed(client: Client, start: dict, seen: set[str]) -> Iterator[dict]:
    """Yield a feed's pages from the position `start`, followed by the position where pagination ended or paused."""
    url = start["url"]
    pages_read = start["pages"]
    end_status = None
    while end_status is None and pages_read != start.get("page_limit"):
        if url in seen:
            end_status = "cycle"
        elif (result := client.fetch_link_page(url, start["feed_url"])).outcome != "ok":
            end_status = "failed"
        else:
            seen.add(url)
            pages_read = pages_read + 1
            next_url = parse_next_link(result.reply.link_header)
            record_count = len(result.document) if type(result.document) is list else 1
            page_metadata = {
                "page_seq": pages_read,
                "url": url,
                "next_url": next_url,
                "records": record_count,
            }
            yield {
                "feed_id": start["feed_id"],
                "body": result.reply.body,
                **page_metadata,
            }
            url = next_url
            end_status = "complete" if next_url is None else None
    yield start | {"url": url, "pages": pages_read, "ending": end_status}


def _result_to_row(result: CallResult) -> dict:
    is_ok = result.outcome == "ok"
    return {
        "outcome": result.outcome,
        "attempt": result.attempt,
        "status": result.reply.status,
        "link_header": result.reply.link_header if is_ok else None,
        "body": result.reply.body if is_ok else None,
    }
