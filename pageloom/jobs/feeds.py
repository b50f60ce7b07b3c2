"""Ingest records from feeds that use `Link` header pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pageloom import storage
from pageloom.operators.pages import explode_records, feed_items
from pageloom.operators.typed_records import with_record_id
from pageloom.sources.service import Service, initial_feed_positions


def ingest_feeds(feeds_df: DataFrame, service: Service, output_dir: str) -> DataFrame:
    """Fetch all pages of each feed (feed_id, url), write `<output_dir>/records` and return that table.

    Headers and the bearer token are configured on the service's connection. If a feed fails or hits a pagination
    loop, its earlier pages are kept and it is recorded in `<output_dir>/ended_early` with the reason and URL.
    """
    spark = feeds_df.sparkSession
    fetch_result = service.walk_feeds(initial_feed_positions(feeds_df))
    records_df = with_record_id(
        explode_records(fetch_result.pages, feed_items(), ["feed_id", "page_seq"])
    )
    records_df = records_df.select(
        "feed_id", "page_seq", "record_pos", "record_id", "record"
    )
    with storage.staged(spark, output_dir) as staging_dir:
        records_df.write.parquet(f"{staging_dir}/records")
        fetch_result.positions.filter("ending != 'complete'").write.parquet(
            f"{staging_dir}/ended_early"
        )
    return spark.read.schema(records_df.schema).parquet(f"{output_dir}/records")
