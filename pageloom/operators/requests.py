"""Validate report request options and build API calls and export targets from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    isnull,
    lit,
    lower,
    nullif,
    split,
    struct,
    to_json,
    when,
)

from pageloom.functions.dates import parse_strict_date, format_filename_timestamp
from pageloom.operators.skew import skew_join

# Defined by the service API: the wildcard for all lines of business, and the request body fields.
ALL_LOBS = "all"
BODY_FIELDS = (
    "start_date",
    "end_date",
    "includes",
    "report_level",
    "currency_code",
    "locale",
    "date_type",
    "active_records_only",
)
DATE_TYPES = ("order_date", "service_date", "invoice_date")
DEFAULT_DATE_TYPE = "order_date"


def split_includes() -> Column:
    """Split a request's `includes` on commas, preserving whitespace and empty items."""
    return split("includes", ",")


def export_format() -> Column:
    """Return 'csv' if `response_format` is 'csv' (case-insensitive), otherwise 'json'."""
    return expr("if(lower(response_format) = 'csv', 'csv', 'json')")


def build_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the `url` and JSON `body` of each report's initial call. Null options are omitted from the body."""
    fields = [
        split_includes().alias(name) if name == "includes" else name
        for name in BODY_FIELDS
    ]
    return requests.select(
        "request_id",
        *keep,
        concat_ws("/", "api_url", nullif("lob", lit(ALL_LOBS))).alias("url"),
        to_json(struct(*fields), {"ignoreNullFields": "true"}).alias("body"),
    )


def resolve_export_targets(requests: DataFrame, folders: DataFrame) -> DataFrame:
    """Add `export_format`, `format_defaulted`, and either an `error` or the `export_path`.

    A target that ends in a slash or backslash is a folder. It must be listed in `folders`, and the file name
    and submission timestamp are appended to it. The format's extension is always appended.
    """
    is_folder = expr(r"coalesce(right(target_path, 1) IN ('/', '\\'), false)")
    folder_lookup_df = folders.selectExpr(
        "folder AS target_path", "true AS folder_exists"
    ).distinct()
    error = (
        when(expr("coalesce(target_path, '') = ''"), "no_target")
        .when(is_folder & isnull("folder_exists"), "missing_folder")
        .when(is_folder & isnull("file_name"), "no_file_name")
    )
    file_stem = when(
        is_folder, concat("file_name", format_filename_timestamp("submitted_at"))
    ).otherwise("")
    export_columns = {
        "export_format": export_format(),
        "format_defaulted": ~lower("response_format").eqNullSafe(export_format()),
        "error": error,
        "export_path": when(
            error.isNull(), concat("target_path", file_stem, lit("."), export_format())
        ),
    }
    joined_df = skew_join(requests, folder_lookup_df, ["target_path"], "left")
    return joined_df.withColumns(export_columns).drop("folder_exists")


def with_validation_problems(requests: DataFrame) -> DataFrame:
    """Add `problems`, an array naming the validation checks that failed; empty for a valid request."""
    start = parse_strict_date(col("start_date"))
    end = parse_strict_date(col("end_date"))
    checks = {
        "bad_start_date": start.isNull(),
        "bad_end_date": end.isNull(),
        "reversed_range": start > end,
        "odd_lob": ~col("lob").rlike(r"^[a-z]+\z"),
        "odd_includes": exists(
            split_includes(), lambda item: item.rlike(r"^\z|^ | \z")
        ),
        "odd_date_type": ~col("date_type").isin(*DATE_TYPES),
        "odd_active_flag": ~lower("active_records_only").isin("true", "false"),
    }
    failed_checks = array(*(when(failed, name) for name, failed in checks.items()))
    return requests.withColumn("problems", array_compact(failed_checks))


def with_date_range(requests: DataFrame) -> DataFrame:
    """Add `first_day` and `last_day`, default a null `date_type`, and keep requests that cover at least one day."""
    date_columns = {
        "first_day": parse_strict_date(col("start_date")),
        "last_day": parse_strict_date(col("end_date")),
        "date_type": coalesce("date_type", lit(DEFAULT_DATE_TYPE)),
    }
    return requests.withColumns(date_columns).filter("first_day <= last_day")


def find_coverage_gaps(requests: DataFrame) -> DataFrame:
    """Find gaps between the requested date ranges for each account, line of business and date type.

    Requests are first aggregated by start date, so each window partition has at most one row per calendar day.
    """
    group_keys = ["account_id", "lob", "date_type"]
    ranges_df = (
        with_date_range(requests)
        .groupBy(*group_keys, "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    preceding_rows = (
        Window.partitionBy(*group_keys)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.withColumn("covered_to", F.max("last_day").over(preceding_rows))
        .selectExpr(
            *group_keys,
            "date_add(covered_to, 1) AS gap_start",
            "date_sub(first_day, 1) AS gap_end",
            "datediff(first_day, covered_to) - 1 AS days",
        )
        .filter("days > 0")
    )
