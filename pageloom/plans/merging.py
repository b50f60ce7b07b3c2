"""Plans that repair landed reports and merge overlapping ones."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pageloom.functions.dates import is_before
from pageloom.jobs.transactions import LatestTransactions, RefreshedTransactions
from pageloom.operators import completeness, versions
from pageloom.operators.pages import PAGE_CALL_KEY, extract_fetched_records
from pageloom.sources.tables import (
    RECORD_KEY,
    read_distinct_records,
    read_records,
    read_repartitioned,
    read_table,
)
from pageloom.storage import materialize, scratch_folder, write_table


def drop_rebuffered_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the landed pages, flagging duplicates caused by retries. Writes `pages` and the deduplicated `records`."""
    output = output or scratch_folder(spark, "repaired")
    pages = write_table(
        completeness.find_rebuffered_pages(read_records(spark, data_dir)),
        f"{output}/pages",
    )
    completeness.renumber_pages(
        read_distinct_records(spark, data_dir), pages
    ).write.parquet(f"{output}/records")
    return pages


def page_shift_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that appear on multiple pages of one report, e.g. when data shifts during pagination."""
    return completeness.find_page_shift_duplicates(read_records(spark, data_dir))


def upsert_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the landed records, then the fetched records, and return the latest version of each transaction."""
    table = LatestTransactions(
        spark, output or scratch_folder(spark, "latest-transactions")
    )
    table.merge(read_records(spark, data_dir), RECORD_KEY)
    fetched = materialize(
        extract_fetched_records(read_repartitioned(spark, data_dir, "page_replies")),
        "fetched",
    )
    commit_no = table.merge(fetched, [*PAGE_CALL_KEY, "record_pos"])
    action = when(col("commit_no") == lit(commit_no), col("action")).otherwise("kept")
    return table.read().select(
        "record_id", action.alias("action"), "modified_at", "request_id", "price_total"
    )


def refresh_date_ranges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_before: datetime.date = datetime.date(2024, 7, 1),
) -> DataFrame:
    """Run an initial load and a refresh, and return the records. Each report overwrites its requested date range."""
    table = RefreshedTransactions(
        spark, output or scratch_folder(spark, "refreshed-transactions")
    )
    requests = read_table(spark, data_dir, "report_requests")
    records = read_table(spark, data_dir, "landed_records")
    table.refresh(
        requests.filter(is_before("submitted_at", first_load_before)), records
    )
    table.refresh(requests, records)
    return table.read().select(*RECORD_KEY, "account_id", "txn_date", "record_id")


def transaction_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each transaction's version history with validity periods (SCD Type 2). Writes the `history` table."""
    output = output or scratch_folder(spark, "history")
    return write_table(
        versions.transaction_history(read_records(spark, data_dir)), f"{output}/history"
    )


def report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions added, removed or changed between consecutive runs of the same report."""
    requests = read_table(spark, data_dir, "report_requests")
    records = read_table(spark, data_dir, "landed_records")
    return versions.report_diff(requests, records)
