"""Plans that parse and analyze the logged API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pageloom.functions.json_text import kind
from pageloom.operators import call_logs, pages
from pageloom.operators.pages import PAGE_CALL_KEY, PAGE_REPLY_KEY
from pageloom.operators.typed_records import with_record_id
from pageloom.sources.tables import read_repartitioned, read_table
from pageloom.storage import scratch_folder, write_table

SOURCES = ("token", "open", "page", "link")


def parse_report_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each page response's pagination fields and record count, or its error. Writes `pages` and `quarantine`."""
    output = output or scratch_folder(spark, "parsed-pages")
    parsed = pages.parse_report_pages(
        read_repartitioned(spark, data_dir, "page_replies")
    ).selectExpr(
        *(
            *PAGE_REPLY_KEY,
            "error",
            "current_page",
            "total_pages",
            "records",
            "link AS next_url",
        ),
        "nvl2(error, body, NULL) AS body",
    )
    table = write_table(parsed.distinct(), f"{output}/pages")
    table.filter("error IS NOT NULL").select(
        *PAGE_REPLY_KEY, "error", "body"
    ).write.parquet(f"{output}/quarantine")
    return table.drop("body")


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each call's first valid page into records, preserving order and duplicates."""
    records = with_record_id(
        pages.extract_fetched_records(
            read_repartitioned(spark, data_dir, "page_replies")
        )
    )
    return records.select(
        *PAGE_CALL_KEY,
        "record_pos",
        "current_page",
        kind("record").alias("kind"),
        "record_id",
        "record",
    )


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed and newly fetched pages and number them in arrival order."""
    return pages.concat_pages(
        read_table(spark, data_dir, "landed_records"),
        read_repartitioned(spark, data_dir, "page_replies"),
    )


def foreign_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-origin links that could leak the caller's access token to another host if followed unchecked."""
    return call_logs.find_cross_origin_links(
        read_repartitioned(spark, data_dir, "page_replies"),
        read_table(spark, data_dir, "link_replies"),
    )


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry recovery rate for each failure type, to help tune retry limits."""
    return call_logs.compute_retry_recovery(_attempts(spark, data_dir))


def approx_call_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles for each call type, to help tune timeouts."""
    return call_logs.compute_call_latency(_attempts(spark, data_dir))


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outage periods for each host and port, to distinguish network failures from report-specific ones."""
    return call_logs.find_endpoint_outages(_attempts(spark, data_dir, ("page", "link")))


def report_call_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, retries and elapsed time per run, to identify schedules that exhaust a rate limit."""
    return call_logs.compute_report_call_costs(
        _attempts(spark, data_dir, ("token", "open", "page"))
    )


def _attempts(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = SOURCES
) -> DataFrame:
    return call_logs.union_attempts(
        {source: read_table(spark, data_dir, f"{source}_replies") for source in sources}
    )
