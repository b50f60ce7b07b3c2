"""Plans for feeds paginated with `Link` headers.

Plans that fetch pages call the given `service`, or replay the replies recorded in `data_dir` if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.functions.urls import origin
from pageloom.jobs.feeds import ingest_feeds
from pageloom.operators import pages
from pageloom.operators.call_logs import find_unreached_pages
from pageloom.operators.skew import skew_join
from pageloom.sources.recorded import RecordedService
from pageloom.sources.service import Service, initial_feed_positions
from pageloom.sources.tables import read_repartitioned, read_table
from pageloom.storage import scratch_folder


def parse_link_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next URL from each reply's `Link` header and the record count of its body."""
    parsed_df = pages.parse_link_pages(
        read_repartitioned(spark, data_dir, "link_replies")
    )
    return parsed_df.select("url", "attempt", "next_url", "records").distinct()


def fetch_link_pages(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Fetch each feed URL in the log and return its outcome, retrying only on dropped connections.

    Live calls send credentials only if the URL has the same origin as some feed's start URL.
    """
    urls_df = read_table(spark, data_dir, "link_replies").select("url").distinct()
    if service:
        origins_df = (
            read_table(spark, data_dir, "link_feeds")
            .select(origin("url").alias("origin"))
            .distinct()
        )
        origins_df = origins_df.withColumn("feed_url", origins_df.origin)
        urls_df = skew_join(
            urls_df.withColumn("origin", origin("url")), origins_df, ["origin"], "left"
        ).drop("origin")
    return (service or RecordedService(spark, data_dir)).fetch_link_pages(urls_df)


def link_scan(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Return each feed's pages, numbered in link order, with the reason pagination ended."""
    service = service or RecordedService(spark, data_dir)
    traversal = service.walk_feeds(
        initial_feed_positions(read_table(spark, data_dir, "link_feeds"))
    )
    pages_df = traversal.pages.select("feed_id", "page_seq", "url", "records")
    return skew_join(
        pages_df, traversal.positions.select("feed_id", "ending"), ["feed_id"]
    )


def link_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Ingest the records of all feeds into one table. Writes `records` and `ended_early`."""
    feeds_df = read_table(spark, data_dir, "link_feeds")
    return ingest_feeds(
        feeds_df,
        service or RecordedService(spark, data_dir),
        output or scratch_folder(spark, "feeds"),
    )


def link_chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where pagination would end, and how many pages it would read, if resumed from each readable page."""
    return RecordedService(spark, data_dir).feed_chains.ends()


def unreached_link_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable pages unreachable from any feed, flagging those that recovery should start from."""
    chains = RecordedService(spark, data_dir).feed_chains
    return find_unreached_pages(
        chains.pages, chains.reachable(read_table(spark, data_dir, "link_feeds"))
    )
