"""Infer a flat schema from JSON records: column order, profiles, types and database-safe names.

Records may have arbitrary keys, so paths are kept in a DataFrame that can be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    expr,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    translate,
    when,
)

from pageloom.functions import json_trees
from pageloom.functions.dates import parse_strict_date, parse_strict_timestamp
from pageloom.operators.flatten import flatten_leaves, leaf_paths
from pageloom.operators.skew import skew_join, with_prefix_sums
from pageloom.storage import materialize

# Maximum number of paths with a dedicated column in a wide table. The rest share one overflow column.
MAX_COLUMNS = 1_000
OVERFLOW_COLUMN = "_more"
MAX_NAME_LENGTH = 100

# A column's type is derived from the bitwise OR of its leaves' masks. The double mask includes the bigint bit.
_TYPE_BITS = {
    "void": 0,
    "boolean": 1,
    "bigint": 2,
    "double": 6,
    "date": 8,
    "timestamp": 16,
    "string": 32,
}


def distinct_paths(records: DataFrame) -> DataFrame:
    return leaf_paths(records, key=[]).distinct()


def select_shortest_paths(paths: DataFrame, max_columns: int) -> DataFrame:
    """Select up to `max_columns` of the shortest paths to get dedicated columns in a wide table.

    Trailing elements of long arrays and deeply nested fields have the longest paths, so they overflow first.
    """
    return paths.orderBy(length("path"), "path").limit(max(max_columns, 0))


def discover_columns(records: DataFrame) -> DataFrame:
    """Return each `path` with its `column_pos` in code point order: 'B' before 'a', 'a_10' before 'a_2'."""
    numbered = with_prefix_sums(
        distinct_paths(records), [], ["path"], {"column_pos": lit(1)}
    )
    return numbered.selectExpr("path", "int(column_pos) AS column_pos")


def discover_report_columns(records: DataFrame) -> DataFrame:
    """Return each request's columns, with per-path counts of `records` and non-empty values (`filled`)."""
    path_counts = (
        flatten_leaves(records, key=["request_id"])
        .groupBy("request_id", "path")
        .agg(count("*").alias("records"), expr("count_if(value != '') AS filled"))
    )
    numbered = with_prefix_sums(
        path_counts, ["request_id"], ["path"], {"column_pos": lit(1)}
    )
    return numbered.selectExpr(
        "request_id", "path", "int(column_pos) AS column_pos", "records", "filled"
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each path: record and report counts, leaf counts by JSON type, maximum value length and fill rate."""
    count_exprs = {"records": "count(*)", "first_leaves": "count_if(is_first)"}
    count_exprs |= {
        f"{kind}s": f"count_if(kind = '{kind}')"
        for kind in ("string", "number", "boolean", "null")
    }
    report_stats = (
        _flatten_with_record_marker(records, "request_id")
        .groupBy("path", "request_id")
        .agg(
            expr("max(length(value)) AS max_length"),
            *(expr(sql).alias(name) for name, sql in count_exprs.items()),
        )
    )
    path_stats = report_stats.groupBy("path").agg(
        count("*").alias("reports"),
        F.max("max_length").alias("max_length"),
        *(F.sum(name).alias(name) for name in count_exprs),
    )
    return _with_record_total(path_stats).selectExpr(
        *(
            "path",
            "records",
            "reports",
            "strings",
            "numbers",
            "booleans",
            "nulls",
            "max_length",
        ),
        "(records - nulls) / all_records AS fill_rate",
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest `column_type` that fits all values of each path, and whether it is `nullable`.

    Duplicate records affect neither, so the input needs no deduplication.
    """
    value, type_bits = col("value"), _TYPE_BITS
    fits_bigint = "kind = 'number' AND NOT contains(value, '.') AND try_cast(value AS BIGINT) IS NOT NULL"
    leaf_bits = (
        when(value.isNull(), type_bits["void"])
        .when(expr("kind = 'boolean'"), type_bits["boolean"])
        .when(expr(fits_bigint), type_bits["bigint"])
        .when(expr("kind = 'number'"), type_bits["double"])
        .when(parse_strict_date(value).isNotNull(), type_bits["date"])
        .when(parse_strict_timestamp(value).isNotNull(), type_bits["timestamp"])
        .otherwise(type_bits["string"])
    )
    path_stats = (
        _flatten_with_record_marker(records)
        .groupBy("path")
        .agg(
            bit_or(leaf_bits).alias("bits"),
            count(value).alias("filled"),
            count_if("is_first").alias("first_leaves"),
        )
    )
    when_clauses = " ".join(
        f"WHEN {mask} THEN '{name}'" for name, mask in type_bits.items()
    )
    return _with_record_total(path_stats).selectExpr(
        "path",
        f"CASE bits {when_clauses} ELSE 'string' END AS column_type",
        "filled < all_records AS nullable",
    )


def path_to_identifier(path: Column | str) -> Column:
    """Convert a path to a lowercase ASCII identifier. Different paths may collide."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    sanitized = regexp_replace(
        translate(path, uppercase, uppercase.lower()), "[^a-z0-9]+", "_"
    )
    return left(regexp_replace(sanitized, "^(?![a-z])", "c"), lit(MAX_NAME_LENGTH))


def with_safe_column_names(
    paths: DataFrame, taken: DataFrame | None = None
) -> DataFrame:
    """Add a unique `column_name` that is valid in a case-insensitive database, and the number of `clashes`.

    The first path with a given base name keeps it; later ones get the suffixes `__2`, `__3` and so on.
    Paths in `taken` have precedence, which keeps existing names stable as the schema evolves.
    """
    all_paths = paths.withColumn("is_new", lit(True))
    if taken is not None:
        all_paths = all_paths.unionByName(
            taken.selectExpr("path", "false AS is_new"), allowMissingColumns=True
        )
    all_paths = all_paths.withColumn("base", path_to_identifier("path"))
    ranked_paths = with_prefix_sums(
        all_paths, ["base"], ["is_new", "path"], {"place": lit(1)}
    )
    base_name_counts = ranked_paths.groupBy("base").count()
    return (
        skew_join(ranked_paths, base_name_counts, ["base"])
        .filter("is_new")
        .selectExpr(
            *paths.columns,
            "if(place = 0, base, concat(base, '__', place + 1)) AS column_name",
            "int(count) AS clashes",
        )
    )


def _flatten_with_record_marker(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode leaves, flagging one row per valid record as `is_first`. Records with no leaves get a null-path row."""
    valid_records = records.select(
        *keep_cols, json_trees.leaves("record").alias("leaves")
    ).filter("leaves IS NOT NULL")
    exploded = valid_records.select(
        *keep_cols, posexplode_outer("leaves").alias("place", "leaf")
    )
    return exploded.selectExpr(
        *keep_cols, "leaf.*", "coalesce(place, 0) = 0 AS is_first"
    )


def _with_record_total(path_stats: DataFrame) -> DataFrame:
    materialized = materialize(path_stats, "paths")
    total_records = materialized.select(F.sum("first_leaves")).scalar()
    return materialized.filter("path IS NOT NULL").withColumn(
        "all_records", total_records
    )
