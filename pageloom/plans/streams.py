"""Plans that replay stored tables through the streaming jobs in micro-batches, with restarts between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pageloom.sources.recorded import RecordedService
from pageloom.sources.service import Service
from pageloom.sources.tables import read_records, read_repartitioned, read_table
from pageloom.storage import scratch_folder
from pageloom.streaming.ingest import FeedStream, RequestStream
from pageloom.streaming.records import (
    ColumnRegistry,
    EvolvingTable,
    FlatCsvStream,
    LatestTransactionsStream,
)
from pageloom.streaming.replies import (
    CallHealthStream,
    ReportCompletionStream,
    ReportRecordsStream,
)

CSV_PATHS = (
    "id",
    "order_date",
    "customer_name",
    "price_total",
    "charges_0_code",
    "note",
)


def link_page_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Ingest all feed pages, stopping and restarting the stream once each feed's first page is fetched."""
    output = output or scratch_folder(spark, "feed-stream")
    service = service or RecordedService(spark, data_dir)
    initial_stream = FeedStream(spark, output, service, pages_per_batch=1)
    initial_stream.subscribe(read_table(spark, data_dir, "link_feeds"))
    initial_stream.catch_up(initial_stream.positions())
    restarted_stream = FeedStream(spark, output, service)
    restarted_stream.drain()
    return restarted_stream.read().drop("body")


def stream_request_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Process requests as they arrive and return the status of each."""
    output = output or scratch_folder(spark, "request-stream")
    service = service or RecordedService(spark, data_dir)
    return RequestStream(spark, output, service).backfill(
        read_table(spark, data_dir, "report_requests")
    )


def stream_report_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate valid page responses and extract their records."""
    job = ReportRecordsStream(spark, output or scratch_folder(spark, "record-stream"))
    return job.backfill(read_repartitioned(spark, data_dir, "page_replies"))


def stream_call_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate attempts, retries, errors and latency by host and hour."""
    job = CallHealthStream(spark, output or scratch_folder(spark, "call-health"))
    return job.backfill(read_table(spark, data_dir, "page_replies").drop("body"))


def stream_report_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track report completion from manifests and pages that may arrive out of order."""
    job = ReportCompletionStream(
        spark, output or scratch_folder(spark, "report-completion")
    )
    return job.backfill(
        read_table(spark, data_dir, "open_replies"),
        read_repartitioned(spark, data_dir, "page_replies"),
    )


def stream_flatten_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    paths: Sequence[str] = CSV_PATHS,
) -> DataFrame:
    """Flatten records to CSV with a fixed header and read them back, with a count of unmapped leaf fields."""
    job = FlatCsvStream(spark, output or scratch_folder(spark, "csv-stream"), paths)
    return job.backfill(read_records(spark, data_dir))


def stream_column_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track when each flattened column was first and last seen, to detect schema drift."""
    job = ColumnRegistry(spark, output or scratch_folder(spark, "column-registry"))
    return job.backfill(read_records(spark, data_dir))


def stream_evolving_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load records into a wide table with schema evolution, adding a column for each new path."""
    job = EvolvingTable(spark, output or scratch_folder(spark, "evolving-table"))
    return job.backfill(read_records(spark, data_dir))


def stream_latest_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest version of each transaction, updated with every micro-batch."""
    job = LatestTransactionsStream(
        spark, output or scratch_folder(spark, "latest-stream")
    )
    return job.backfill(read_records(spark, data_dir))
