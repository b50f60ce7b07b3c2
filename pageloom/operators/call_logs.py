"""Analyze call logs for retry effectiveness, response latency and link targets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    to_date,
    try_divide,
)

from pageloom.functions.dates import truncate_to_minute
from pageloom.functions.urls import extract_next_link, origin
from pageloom.operators.pages import with_page
from pageloom.operators.skew import with_prefix_sums
from pageloom.storage import materialize

_CALL_KEY = ["source", "request_id", "url"]
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def union_attempts(replies_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union reply tables into deduplicated attempts without bodies. Calls are keyed by (source, request_id, url)."""

    def select_attempts(source: str, replies: DataFrame) -> DataFrame:
        return replies.select(
            lit(source).alias("source"),
            (
                "request_id"
                if "request_id" in replies.columns
                else lit(0).cast("bigint").alias("request_id")
            ),
            "url" if "url" in replies.columns else lit("").alias("url"),
            *("attempt", "received_at", "elapsed_ms", "status", "raises"),
        )

    return reduce(
        DataFrame.union,
        (select_attempts(*entry) for entry in replies_by_source.items()),
    ).distinct()


def compute_retry_recovery(attempts: DataFrame) -> DataFrame:
    """Count how often failed calls were `retried` and `recovered`, by source, failure type and attempt number."""
    retries = attempts.selectExpr(
        *_CALL_KEY,
        "attempt - 1 AS attempt",
        "coalesce(status < 400, false) AS succeeded",
    )
    return (
        attempts.filter("status IS NULL OR status >= 400")
        .join(retries, [*_CALL_KEY, "attempt"], "left")
        .groupBy(
            "source",
            expr("coalesce(string(status), raises, 'unknown') AS failure"),
            "attempt",
        )
        .agg(
            count("*").alias("failures"),
            count("succeeded").alias("retried"),
            count_if("succeeded").alias("recovered"),
        )
        .withColumn("recovery_rate", try_divide("recovered", "retried"))
    )


def compute_call_latency(attempts: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute daily latency percentiles per source, with a relative rank error of at most 1/`accuracy`."""
    percentiles = percentile_approx("elapsed_ms", list(_PERCENTILES.values()), accuracy)
    daily_stats = (
        attempts.filter("status IS NOT NULL AND elapsed_ms IS NOT NULL")
        .groupBy("source", to_date("received_at").alias("call_date"))
        .agg(count("*").alias("replies"), percentiles.alias("percentiles"))
    )
    percentile_exprs = (
        f"percentiles[{index}] AS {name}" for index, name in enumerate(_PERCENTILES)
    )
    return daily_stats.selectExpr("source", "call_date", "replies", *percentile_exprs)


def find_endpoint_outages(attempts: DataFrame, min_attempts: int = 2) -> DataFrame:
    """Find periods in which every attempt to an origin got a server error or no reply.

    An outage is a sequence of minutes in which all calls failed, with at least `min_attempts` in total.
    Minutes without calls are ignored. Attempts are pre-aggregated by minute, with one prefix-sum block per day.
    """
    minute_stats = (
        attempts.withColumn("origin", origin("url"))
        .filter("origin IS NOT NULL")
        .groupBy("origin", truncate_to_minute("received_at").alias("minute"))
        .agg(
            expr("count_if(status < 500) = 0 AS is_down"),
            expr("count(*) AS attempts"),
            expr("count_if(status IS NULL) AS no_replies"),
        )
    )
    sum_exprs = {"minutes_up_before": expr("int(NOT is_down)")}
    return (
        with_prefix_sums(
            materialize(minute_stats, "minutes"),
            ["origin"],
            ["minute"],
            sum_exprs,
            to_date("minute"),
        )
        .filter("is_down")
        .groupBy("origin", "minutes_up_before")
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.sum("attempts").alias("attempts"),
            F.sum("no_replies").alias("no_replies"),
        )
        .filter(col("attempts") >= min_attempts)
        .drop("minutes_up_before")
    )


def compute_report_call_costs(attempts: DataFrame) -> DataFrame:
    """Compute call and retry counts, total wait time, and first and last reply timestamps per request."""
    calls = attempts.groupBy(*_CALL_KEY).agg(
        count("*").alias("attempts"),
        F.sum("elapsed_ms").alias("elapsed_ms"),
        F.min("received_at").alias("first_reply_at"),
        F.max("received_at").alias("last_reply_at"),
    )
    return calls.groupBy("request_id").agg(
        expr("count(*) AS calls"),
        expr("count_if(source = 'page') AS page_calls"),
        expr("sum(attempts - 1) AS retries"),
        expr("sum(elapsed_ms) AS elapsed_ms"),
        expr("min(first_reply_at) AS first_reply_at"),
        expr("max(last_reply_at) AS last_reply_at"),
    )


def find_cross_origin_links(
    page_replies: DataFrame, link_replies: DataFrame
) -> DataFrame:
    """Find cross-origin links in successful replies. Following one would leak a token to the other origin."""
    body_links = with_page(page_replies.filter("status < 400")).selectExpr(
        "'page' AS source", "url", "explode(array(next_href, last_href)) AS link"
    )
    header_links = link_replies.filter("status < 400").select(
        lit("link"), "url", extract_next_link("link_header")
    )
    links = body_links.union(header_links).withColumn("link_origin", origin("link"))
    return links.filter(col("link_origin") != origin("url")).distinct()


def find_unreached_pages(
    readable_pages: DataFrame, reached_pages: DataFrame
) -> DataFrame:
    """Find readable feed pages that no walk reached. `is_head` flags those that no readable page links to."""
    link_targets = readable_pages.selectExpr(
        "next_url AS url", "false AS is_head"
    ).distinct()
    return (
        readable_pages.select("url", "records")
        .join(reached_pages, "url", "anti")
        .join(link_targets, "url", "left")
        .fillna({"is_head": True})
    )
