"""Spark data sources backed by the live service, for ad hoc reads of a few reports or feeds.

    register_formats(spark, connection)
    spark.read.format("rest_report").load(api_url=..., start_date=..., end_date=..., lob="air")
    spark.read.format("rest_links").load(url=...)

To read several page chains, one per partition, set the `each` option to a JSON array of option overrides.
Incomplete pagination raises an error unless `on_error` is 'stop'. Every action calls the service again,
so write the pages out once. For a table of requests or feeds, use `LiveService`; for streaming, use `FeedStream`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from pageloom.operators.requests import ALL_LOBS, BODY_FIELDS
from pageloom.sources.client import Client, Connection, get_body_link
from pageloom.sources.live import follow_feed, follow_report
from pageloom.sources.service import FEED_PAGE_SCHEMA, REPORT_PAGE_SCHEMA


def register_formats(spark: SparkSession, connection: Connection) -> None:
    """Register the `rest_report` and `rest_links` data sources in this session, using `connection`."""

    class ReportDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "rest_report"

        def schema(self) -> str:
            return REPORT_PAGE_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return _PaginatedReader(
                connection, _read_report, dict(self.options), schema.names
            )

    class LinksDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "rest_links"

        def schema(self) -> str:
            return FEED_PAGE_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return _PaginatedReader(
                connection, _read_feed, dict(self.options), schema.names
            )

    spark.dataSource.register(ReportDataSource)
    spark.dataSource.register(LinksDataSource)


class _PaginatedReader(DataSourceReader):
    def __init__(
        self,
        connection: Connection,
        paginate: Callable,
        options: dict[str, str],
        columns: list[str],
    ):
        self.connection = connection
        self.walk = paginate
        self.options = options
        self.columns = columns

    def partitions(self) -> list[InputPartition]:
        partition_overrides = json.loads(self.options.get("each", "[{}]"))
        return [
            InputPartition((number, self.options | overrides))
            for number, overrides in enumerate(partition_overrides, 1)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        number, options = partition.value
        with self.connection.client() as client:
            yield from _page_rows(
                self.walk(client, number, options), options, self.columns
            )


def _read_report(
    client: Client, number: int, options: Mapping[str, str]
) -> Iterable[dict]:
    api_url = options["api_url"]
    lob = options.get("lob", ALL_LOBS)
    body = {name: options[name] for name in BODY_FIELDS if name in options}
    if "includes" in body:
        body["includes"] = body["includes"].split(",")
    result = client.open_report(
        api_url if lob == ALL_LOBS else f"{api_url}/{lob}", json.dumps(body)
    )
    if result.outcome != "ok":
        return [
            {
                "pages": 0,
                "ending": "complete" if result.outcome == "empty" else result.outcome,
            }
        ]
    url = get_body_link(
        result.document,
        "next" if result.document["metadata"]["total_pages"] > 1 else "last",
    )
    start = {
        "request_id": number,
        "api_url": api_url,
        "url": url,
        "is_last": False,
        "pages": 0,
        "records": 0,
    }
    return follow_report(client, start, set())


def _read_feed(
    client: Client, number: int, options: Mapping[str, str]
) -> Iterable[dict]:
    start = {
        "feed_id": number,
        "feed_url": options["url"],
        "url": options["url"],
        "pages": 0,
    }
    return follow_feed(client, start, set())


def _page_rows(
    rows: Iterable[dict], options: Mapping[str, str], columns: list[str]
) -> Iterator[tuple]:
    for row in rows:
        if "page_seq" in row:
            yield tuple(row[name] for name in columns)
        elif row["ending"] != "complete" and options.get("on_error") != "stop":
            raise RuntimeError(
                f"a chain ended {row['ending']!r} after {row['pages']} pages"
            )
