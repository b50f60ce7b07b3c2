"""Streaming jobs that process raw responses from the report service."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright, try_divide
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pageloom import storage
from pageloom.commits import MergeOnReadTable
from pageloom.functions.dates import hour_start
from pageloom.functions.urls import host
from pageloom.operators.pages import (
    PAGE_REPLY_KEY,
    explode_records,
    page_items,
    parse_report_pages,
    with_manifest,
    with_page,
)
from pageloom.operators.typed_records import with_record_id
from pageloom.streaming.job import (
    StreamJob,
    deduplicate_stream,
    deduplicate_within_batches,
)

_REPLY_KEY_SCHEMA = "request_id BIGINT, url STRING, attempt INT"
_RECORD_SCHEMA = f"{_REPLY_KEY_SCHEMA}, record_pos INT, current_page BIGINT, record_id STRING, record STRING"

_HEALTH_COUNTS = {
    "attempts": "count(*)",
    "retries": "count_if(attempt > 1)",
    "no_replies": "count_if(status IS NULL)",
    "client_errors": "count_if(status BETWEEN 400 AND 499)",
    "server_errors": "count_if(status >= 500)",
}
_HEALTH_SUMS = _HEALTH_COUNTS | {
    "timed": "count(elapsed_ms)",
    "total_ms": "sum(elapsed_ms)",
}
_HEALTH_SCHEMA = "host STRING, hour_start TIMESTAMP_NTZ, " + ", ".join(
    f"{name} BIGINT" for name in _HEALTH_SUMS
)

_PROGRESS_DELTA_SCHEMA = "request_id BIGINT, pages BIGINT, records BIGINT"
_PROGRESS_SCHEMA = f"{_PROGRESS_DELTA_SCHEMA}, declared STRUCT<attempt: INT, pages: BIGINT, records: BIGINT>"
_PAGE_STATE_SCHEMA = "pages ARRAY<STRUCT<current_page: BIGINT, attempt: INT, url: STRING, records: BIGINT>>"
_PAGES_PER_STATE_LOG2 = 8


class ReportRecordsStream(StreamJob):
    """Append the records of each valid page response exactly once, and quarantine invalid responses with the error."""

    def prepare(self, replies_df: DataFrame) -> DataFrame:
        return deduplicate_stream(replies_df, PAGE_REPLY_KEY)

    def write(self, batch_df: DataFrame, folder: str) -> None:
        parsed_df = parse_report_pages(batch_df).select(
            *PAGE_REPLY_KEY, "status", "error", "current_page", "body"
        )
        with storage.cached(parsed_df):
            records_df = explode_records(
                parsed_df.where("error IS NULL"),
                page_items(),
                [*PAGE_REPLY_KEY, "current_page"],
            )
            with_record_id(records_df).write.parquet(f"{folder}/records")
            parsed_df.where("error IS NOT NULL").drop("current_page").write.parquet(
                f"{folder}/quarantine"
            )

    def read(self) -> DataFrame:
        return self.log.read("records", _RECORD_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.log.read(
            "quarantine", f"{_REPLY_KEY_SCHEMA}, status INT, error STRING, body STRING"
        )


class CallHealthStream(StreamJob):
    """Aggregate attempts, retries, errors and mean response time by host and hour, including all late data."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeOnReadTable(
            self.log, _HEALTH_SCHEMA, _aggregate_hourly_health
        )

    def prepare(self, replies_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            replies_df.select(*PAGE_REPLY_KEY, "received_at", "elapsed_ms", "status"),
            PAGE_REPLY_KEY,
        )

    def write(self, batch_df: DataFrame, folder: str) -> None:
        by_host_hour = batch_df.groupBy(
            host("url").alias("host"), hour_start("received_at").alias("hour_start")
        )
        self.table.stage(
            by_host_hour.agg(
                *(expr(sql).alias(name) for name, sql in _HEALTH_SUMS.items())
            ),
            folder,
        )

    def read(self) -> DataFrame:
        mean_ms = try_divide("total_ms", "timed")
        return self.table.read().select(
            "host", "hour_start", *_HEALTH_COUNTS, mean_ms.alias("mean_ms")
        )


class ReportCompletionStream(StreamJob):
    """Track report completeness as manifests and pages arrive in any order.

    Responses are deduplicated by request and page number, keeping the lowest attempt and breaking ties by URL.
    The selected responses are tracked in state, bucketed by page range to distribute large reports across many
    state keys. Each micro-batch emits only the deltas in each report's page and record counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeOnReadTable(self.log, _PROGRESS_SCHEMA, _aggregate_progress)

    def prepare(
        self, open_replies_df: DataFrame, page_replies_df: DataFrame
    ) -> DataFrame:
        declared_expr = "struct(attempt, manifest.total_pages AS pages, manifest.total_records AS records) AS declared"
        manifests_df = (
            with_manifest(open_replies_df)
            .where("manifest IS NOT NULL")
            .selectExpr("request_id", declared_expr)
        )
        pages_df = (
            with_page(page_replies_df)
            .where("current_page IS NOT NULL")
            .select(*PAGE_REPLY_KEY, "current_page", "records")
        )
        deltas_df = (
            deduplicate_within_batches(
                pages_df, ["request_id", "current_page"], order=["attempt", "url"]
            )
            .withColumn("block", shiftright("current_page", _PAGES_PER_STATE_LOG2))
            .groupBy("request_id", "block")
            .applyInPandasWithState(
                _count_pages,
                _PROGRESS_DELTA_SCHEMA,
                _PAGE_STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return deltas_df.unionByName(manifests_df, allowMissingColumns=True)

    def write(self, batch_df: DataFrame, folder: str) -> None:
        self.table.stage(_aggregate_progress(batch_df), folder)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "request_id",
            "declared.pages AS declared_pages",
            "declared.records AS declared_records",
            "pages",
            "records",
            """CASE WHEN declared IS NULL THEN 'no_manifest'
                    WHEN pages = declared.pages AND records = declared.records THEN 'complete'
                    ELSE 'incomplete' END AS state""",
        )


def _aggregate_hourly_health(hours: DataFrame) -> DataFrame:
    return hours.groupBy("host", "hour_start").agg(
        *(F.sum(name).alias(name) for name in _HEALTH_SUMS)
    )


def _aggregate_progress(progress: DataFrame) -> DataFrame:
    return progress.groupBy("request_id").agg(
        expr("coalesce(sum(pages), 0) AS pages"),
        expr("coalesce(sum(records), 0) AS records"),
        F.min("declared").alias("declared"),
    )


def _count_pages(
    key: tuple[int, int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    pages_by_number = {
        page[0]: tuple(page) for page in (state.get[0] if state.exists else ())
    }
    prev_page_count = len(pages_by_number)
    prev_record_count = sum(page[-1] for page in pages_by_number.values())
    for replies_pdf in arrivals:
        for page in zip(
            *(
                replies_pdf[name].tolist()
                for name in ("current_page", "attempt", "url", "records")
            )
        ):
            pages_by_number[page[0]] = min(page, pages_by_number.get(page[0], page))
    state.update((list(pages_by_number.values()),))
    page_delta = len(pages_by_number) - prev_page_count
    record_delta = (
        sum(page[-1] for page in pages_by_number.values()) - prev_record_count
    )
    yield pd.DataFrame(
        {"request_id": [key[0]], "pages": [page_delta], "records": [record_delta]}
    )
