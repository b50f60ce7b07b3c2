"""Parse the response bodies of manifests, report pages and feed pages, and explode pages into records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from pageloom.functions import json_text as J
from pageloom.functions.slices import limit_arrow_batch_size
from pageloom.functions.urls import extract_next_link
from pageloom.operators.skew import with_prefix_sums
from pageloom.sources.tables import PAGE_KEY

PAGE_CALL_KEY = ["request_id", "url"]
PAGE_REPLY_KEY = [*PAGE_CALL_KEY, "attempt"]

# Integer fields required under `metadata` for a manifest or page to be well-formed.
MANIFEST_TOTALS = ("total_records", "page_limit", "total_pages")
PAGE_COUNTERS = ("current_page", "total_pages")
# The array field that holds a page's records.
PAGE_RECORDS_FIELD = "transactions"

# Error responses are never parsed.
SUCCESSFUL_BODY = "if(status < 400, body, NULL)"

_LINKS_SHAPE = {"_links": {"next": {"href": None}, "last": {"href": None}}}
_MANIFEST_SHAPE = {
    "report_id": None,
    "metadata": dict.fromkeys(MANIFEST_TOTALS),
    **_LINKS_SHAPE,
}
_PAGE_SHAPE = {
    PAGE_RECORDS_FIELD: [{}],
    "metadata": dict.fromkeys(PAGE_COUNTERS),
    **_LINKS_SHAPE,
}
_IS_ARRAY = r"body RLIKE r'^\s*\['"
_FEED_PAGE_AS_ARRAY = f"if({_IS_ARRAY}, body, concat('[', body, ']'))"


def with_manifest(replies: DataFrame) -> DataFrame:
    """Add a `manifest` struct (report_id, total_records, page_limit, total_pages, first_url), null if malformed.

    `first_url` is the manifest's next link for a multi-page report, and its last link otherwise.
    """
    totals = {
        name: J.as_integer(f"_fields.metadata.{name}") for name in MANIFEST_TOTALS
    }
    required = {"report_id": J.as_string("_fields.report_id"), **totals}
    first_url = when(totals["total_pages"] > 1, _link_href("next")).otherwise(
        _link_href("last")
    )
    fields = [value.alias(name) for name, value in required.items()] + [
        first_url.alias("first_url")
    ]
    manifest = when(reduce(and_, map(isnotnull, required.values())), struct(*fields))
    return J.with_json_fields(replies, SUCCESSFUL_BODY, _MANIFEST_SHAPE).select(
        *replies.columns, manifest.alias("manifest")
    )


def with_page(replies: DataFrame) -> DataFrame:
    """Add the parsed columns of a report page; all are null unless the reply succeeded and is well-formed.

    Adds `current_page`, `total_pages`, the `records` count, `next_href`, `last_href` and the `link` to follow:
    `next_href` before the final page, `last_href` past it. Records are counted but not parsed.
    """
    return parse_report_pages(replies).drop("error")


def page_items() -> Column:
    """Return the records in `body` as JSON strings. The body must be a well-formed page."""
    return J.elements("body", PAGE_RECORDS_FIELD)


def parse_report_pages(replies: DataFrame) -> DataFrame:
    """Add the `with_page` columns, plus an `error` reason for replies without a valid page."""
    fields = {name: J.as_integer(f"_fields.metadata.{name}") for name in PAGE_COUNTERS}
    fields["records"] = expr(f"bigint(array_size(_fields.{PAGE_RECORDS_FIELD}))")
    is_valid = reduce(and_, map(isnotnull, fields.values()))
    fields |= {"next_href": _link_href("next"), "last_href": _link_href("last")}
    link = "CASE WHEN current_page < total_pages THEN next_href WHEN current_page > total_pages THEN last_href END"
    error = """CASE WHEN current_page IS NOT NULL THEN NULL WHEN status IS NULL THEN 'no_reply'
        WHEN status >= 400 THEN 'http_error' WHEN _is_json THEN 'bad_envelope' ELSE 'invalid_json' END"""
    return (
        J.with_json_fields(replies, SUCCESSFUL_BODY, _PAGE_SHAPE)
        .withColumn(
            "_page",
            J.evaluate_once(
                when(is_valid, struct(*(c.alias(name) for name, c in fields.items())))
            ),
        )
        .select(*replies.columns, "_is_json", "_page.*")
        .withColumns({"link": expr(link), "error": expr(error)})
        .drop("_is_json")
    )


def parse_link_pages(replies: DataFrame) -> DataFrame:
    """Add `next_url` from the `Link` header and the `records` count, which is null for an invalid body."""
    record_count = expr(
        f"if({_IS_ARRAY} OR array_size(_fields) = 1, bigint(array_size(_fields)), NULL) AS records"
    )
    parsed_df = J.with_json_fields(replies, _FEED_PAGE_AS_ARRAY, [{}])
    return parsed_df.select(
        *replies.columns,
        extract_next_link("link_header").alias("next_url"),
        record_count,
    )


def feed_items() -> Column:
    """Return the records in a valid feed page `body` as JSON strings. A non-array body is a single record."""
    return J.elements(_FEED_PAGE_AS_ARRAY)


def get_first_valid_pages(replies: DataFrame) -> DataFrame:
    """Return `current_page` and `body` from each call's earliest attempt that returned a valid page."""
    valid_df = with_page(replies).filter("current_page IS NOT NULL")
    first_df = valid_df.groupBy(*PAGE_CALL_KEY).agg(
        expr("min_by(struct(current_page, body), attempt) AS page")
    )
    return first_df.select(*PAGE_CALL_KEY, "page.*")


def explode_records(
    pages: DataFrame, items: Column, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode `items` into one row per record, with a zero-based `record_pos` and the JSON string in `record`."""
    limit_arrow_batch_size(pages.sparkSession)
    return pages.select(*keep_columns, posexplode(items).alias("record_pos", "record"))


def extract_fetched_records(replies: DataFrame) -> DataFrame:
    """Extract the records from each call's first valid page, preserving positions and duplicates."""
    return explode_records(
        get_first_valid_pages(replies), page_items(), [*PAGE_CALL_KEY, "current_page"]
    )


def concat_pages(landed_records: DataFrame, page_replies: DataFrame) -> DataFrame:
    """Union landed and newly fetched pages, assigning `page_no` and the `records_before` offset in arrival order.

    Pages with identical content are not deduplicated, nor are multiple valid replies for the same URL.
    """
    landed_df = landed_records.groupBy(*PAGE_KEY).agg(
        lit("landed").alias("batch"),
        F.min("landed_at").alias("arrived_at"),
        count_distinct("record_pos").alias("records"),
    )
    fetched_df = (
        with_page(page_replies)
        .filter("current_page IS NOT NULL")
        .selectExpr(
            *PAGE_REPLY_KEY,
            "'fetched' AS batch",
            "received_at AS arrived_at",
            "records",
        )
        .distinct()
    )
    numbered_df = with_prefix_sums(
        landed_df.unionByName(fetched_df, allowMissingColumns=True),
        keys=[],
        order=["arrived_at", "request_id", "batch", "page_seq", "url", "attempt"],
        weights={"pages_before": lit(1), "records_before": col("records")},
    )
    return numbered_df.selectExpr(
        "pages_before + 1 AS page_no",
        "batch",
        "request_id",
        "arrived_at",
        "records",
        "records_before",
    )


def _link_href(relation: str) -> Column:
    return J.as_string(f"_fields._links.{relation}.href")
