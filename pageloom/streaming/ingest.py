"""Streaming jobs that ingest requested reports and paginated feeds from the service.

Micro-batches in both jobs never read the files of completed requests or feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pageloom import storage
from pageloom.commits import CommitLog
from pageloom.jobs.reports import (
    LANDED_PAGES_SCHEMA,
    OUTCOMES_SCHEMA,
    ReportLandingZone,
)
from pageloom.operators.skew import skew_join
from pageloom.sources.service import (
    FEED_PAGE_SCHEMA,
    FEED_POSITION_SCHEMA,
    Service,
    initial_feed_positions,
)
from pageloom.streaming.job import StreamJob, deduplicate_stream

_VISITED_SCHEMA = "feed_id BIGINT, url STRING"


class RequestStream(StreamJob):
    """Open each report and fetch its pages when its request arrives, skipping duplicate requests.

    Request IDs are tracked in Spark's state store. Each micro-batch has its own landing zone and resumes it on replay.
    """

    def __init__(self, spark: SparkSession, folder: str, service: Service):
        super().__init__(spark, folder)
        self.service = service

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        return deduplicate_stream(requests_df, ["request_id"])

    def write(self, batch_df: DataFrame, folder: str) -> None:
        landing_zone = ReportLandingZone(
            self.spark, f"{self.folder}/landing/batch-{self.batch_no:09d}"
        )
        landing_zone.ingest(
            storage.materialize(batch_df, "requests"),
            self.service,
            run_no=self.batch_no + 1,
        )
        landing_zone.outcomes().write.parquet(f"{folder}/status")

    def read(self) -> DataFrame:
        """Return the status table, with one row per request."""
        return self.log.read("status", OUTCOMES_SCHEMA)

    def pages(self) -> DataFrame:
        """Return the raw pages from all micro-batches."""
        page_dirs = storage.glob_paths(
            self.spark, self.folder, "landing/batch-*/commit-*/pages"
        )
        return self.spark.read.schema(LANDED_PAGES_SCHEMA).parquet(*page_dirs)


class FeedStream(StreamJob):
    """Ingest paginated feeds incrementally, resuming from their saved positions after a restart.

    The job consumes its own output through `positions()`. Each micro-batch fetches the next pages of its input
    feeds and commits them together with the updated positions, which trigger the next micro-batch.
    Each feed fetches up to `pages_per_batch` pages or its total so far, whichever is larger, so even very long
    feeds need few batches. To detect pagination cycles, the visited URLs of active feeds are carried forward to
    the next batch. Because the page limit doubles, they number at most twice the pages fetched in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        service: Service,
        pages_per_batch: int = 1_000,
    ):
        super().__init__(spark, f"{folder}/delivered")
        self.subscriptions = CommitLog(spark, f"{folder}/subscribed")
        self.position_files = f"{folder}/*/commit-*/positions"
        self.service = service
        self.pages_per_batch = pages_per_batch

    def subscribe(self, feeds_df: DataFrame) -> None:
        """Subscribe to new feeds (feed_id, url), ignoring existing ones. Can be called while the job is running."""
        subscribed_df = self.subscriptions.read("positions", FEED_POSITION_SCHEMA)
        with self.subscriptions.commit() as folder:
            initial_feed_positions(
                feeds_df.join(subscribed_df, "feed_id", "anti")
            ).write.parquet(f"{folder}/positions")

    def positions(self) -> DataFrame:
        return (
            self.spark.readStream.schema(FEED_POSITION_SCHEMA)
            .parquet(self.position_files)
            .filter("ending IS NULL")
        )

    def drain(self) -> None:
        """Run until every feed has ended."""
        query = self.start(self.positions())
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def write(self, batch_df: DataFrame, folder: str) -> None:
        if batch_df.isEmpty():
            return
        latest_commit = self.log.latest("visited")
        visited_df = self.log.read("visited", _VISITED_SCHEMA, latest_commit)
        start_positions_df = batch_df.withColumn(
            "page_limit", expr(f"pages + greatest(pages, {self.pages_per_batch})")
        )
        fetch_result = self.service.walk_feeds(
            start_positions_df, already_read=visited_df if latest_commit else None
        )
        pages_df = storage.write_table(fetch_result.pages, f"{folder}/pages")
        active_feeds_df = storage.write_table(
            fetch_result.positions, f"{folder}/positions"
        ).filter("ending IS NULL")
        visited_df = visited_df.unionByName(pages_df.select(visited_df.columns))
        skew_join(visited_df, active_feeds_df, ["feed_id"], "semi").write.parquet(
            f"{folder}/visited"
        )

    def read(self) -> DataFrame:
        """Return all pages ingested so far, including their response bodies."""
        return self.log.read("pages", FEED_PAGE_SCHEMA)
