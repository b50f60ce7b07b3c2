"""Check reports for missing or duplicate pages and records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from pageloom.operators.skew import (
    block_id_from_position,
    skew_join,
    with_prefix_sums,
    with_adjacent_value,
)
from pageloom.operators.typed_records import filter_records_with_id
from pageloom.sources.tables import PAGE_KEY, RECORD_KEY
from pageloom.storage import materialize


def reconcile(manifests: DataFrame, pages: DataFrame) -> DataFrame:
    """Compare declared and actual page and record counts per opened report, flagging exact matches as `complete`."""
    page_counts = pages.groupBy("request_id", "current_page").agg(
        count("*").alias("pages"), F.sum("records").alias("records")
    )
    actual_counts = page_counts.groupBy("request_id").agg(
        F.sum("pages").alias("pages_read"),
        count("*").alias("distinct_pages"),
        F.sum("records").alias("records_read"),
    )
    is_complete = "pages_read = declared_pages AND distinct_pages = declared_pages AND records_read = declared_records"
    return (
        manifests.filter("outcome IN ('ok', 'empty')")
        .selectExpr(
            "request_id",
            "total_records AS declared_records",
            "total_pages AS declared_pages",
        )
        .join(actual_counts, "request_id", "left")
        .fillna(0, ["pages_read", "distinct_pages", "records_read"])
        .withColumn("complete", expr(is_complete))
    )


def find_missing_page_ranges(manifests: DataFrame, pages: DataFrame) -> DataFrame:
    """Find the ranges of `current_page` values missing from `pages`, between 1 and each manifest's total.

    Gaps are computed between received page numbers, so a very large declared total adds no cost.
    """
    expected = manifests.filter("outcome = 'ok' AND total_pages > 0").select(
        "request_id", "total_pages"
    )
    received = materialize(
        pages.filter("current_page > 0")
        .select("request_id", "current_page")
        .distinct(),
        "numbers",
    )
    boundaries = (
        skew_join(received, expected, ["request_id"])
        .filter("current_page <= total_pages")
        .unionByName(expected.withColumn("current_page", lit(0)))
    )
    with_next_page = with_adjacent_value(
        boundaries,
        ["request_id"],
        ["current_page"],
        "current_page",
        "next_page",
        block=block_id_from_position("current_page"),
    )
    return (
        with_next_page.withColumn(
            "last_page", expr("coalesce(next_page - 1, total_pages)")
        )
        .filter("last_page > current_page")
        .selectExpr(
            "request_id",
            "current_page + 1 AS first_page",
            "last_page",
            "last_page - current_page AS pages",
        )
    )


def find_rebuffered_pages(records: DataFrame) -> DataFrame:
    """Flag pages that duplicate the previous page number as `is_copy`, and renumber the rest in `clean_seq`.

    Pages are compared by an order-independent 240-bit digest built from the SHA-256 of each record's position
    and text, so the text itself is never shuffled.
    """
    hashed = records.selectExpr(
        *RECORD_KEY, "sha2(concat_ws(':', record_pos, record), 256) AS sha"
    ).distinct()
    xor_exprs = ", ".join(
        f"bit_xor(bigint(conv(substr(sha, {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    )
    pages = hashed.groupBy(*PAGE_KEY).agg(
        count("*").alias("records"), expr(f"array({xor_exprs}) AS digest")
    )
    pages = materialize(pages, "page-digests")
    previous_pages = pages.selectExpr(
        "request_id", "try_add(page_seq, 1) AS page_seq", "digest", "true AS is_copy"
    )
    flagged = pages.join(previous_pages, [*PAGE_KEY, "digest"], "left").fillna(
        {"is_copy": False}
    )
    sum_exprs = {"kept_before": expr("int(NOT is_copy)")}
    return with_prefix_sums(
        flagged,
        ["request_id"],
        ["page_seq"],
        sum_exprs,
        block_id_from_position("page_seq"),
    ).selectExpr(
        *PAGE_KEY,
        "records",
        "is_copy",
        "if(is_copy, NULL, kept_before + 1) AS clean_seq",
    )


def renumber_pages(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Drop records on duplicate pages and apply the new page numbers from `find_rebuffered_pages`."""
    deduplicated_pages = pages.filter("NOT is_copy").select(*PAGE_KEY, "clean_seq")
    return (
        records.join(deduplicated_pages, PAGE_KEY)
        .withColumn("page_seq", col("clean_seq"))
        .drop("clean_seq")
    )


def find_page_shift_duplicates(records: DataFrame) -> DataFrame:
    """Find record IDs that appear on multiple pages of a report, and flag whether all copies are `identical`."""
    hashed = filter_records_with_id(records).selectExpr(
        *RECORD_KEY, "record_id", "unhex(sha2(record, 256)) AS sha"
    )
    page_stats = (
        hashed.distinct()
        .groupBy("request_id", "record_id", "page_seq")
        .agg(
            count("*").alias("copies"),
            F.min("sha").alias("low"),
            F.max("sha").alias("high"),
        )
    )
    return (
        page_stats.groupBy("request_id", "record_id")
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS pages"),
            expr("min(page_seq) AS first_page"),
            expr("max(page_seq) AS last_page"),
            expr("min(low) = max(high) AS identical"),
        )
        .filter("pages > 1")
    )
