"""Write records, pages and typed rows as JSON Lines, which remains valid across repeated appends."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    lit,
    replace,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from pageloom.functions import json_text as J
from pageloom.functions.json_scanner import to_json_line
from pageloom.sources.tables import PAGE_KEY, RECORD_KEY

_KEY_TYPES = {"request_id": "bigint", "page_seq": "bigint", "record_pos": "int"}


def json_line(json_col: Column | str) -> Column:
    """Remove line breaks from valid JSON and unescape non-ASCII characters, leaving everything else unchanged.

    Only the rare values that contain a Unicode escape are sent to the Python UDF.
    """
    single_line = replace(replace(json_col, lit("\n"), lit("")), lit("\r"), lit(""))
    unescaped = arrow_udf(_unescape, "string")(
        when(contains(json_col, lit("\\u")), single_line)
    )
    return coalesce(unescaped, single_line)


def group_pages(records: DataFrame) -> DataFrame:
    """Group valid records by source page, returning their count as `records` and their JSON array as `page_json`.

    Group size is bounded because each page came from a single response body.
    """
    sorted_records = sort_array(collect_list(struct("record_pos", "record")))["record"]
    pages = records.groupBy(*PAGE_KEY).agg(sorted_records.alias("texts"))
    return pages.selectExpr(
        *PAGE_KEY,
        "bigint(size(texts)) AS records",
        "concat('[', array_join(texts, ','), ']') AS page_json",
    )


def append_records(records: DataFrame, path: str) -> None:
    """Append valid records, one per line, as objects with the record key and the nested `record`."""
    _to_keyed_lines(records, RECORD_KEY, "record", "record").write.mode("append").text(
        path
    )


def append_pages(pages: DataFrame, path: str) -> None:
    """Append pages, one per line, as objects with the page key and the `records` array."""
    _to_keyed_lines(pages, PAGE_KEY, "records", "page_json").write.mode("append").text(
        path
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return _read_keyed_lines(spark, path, RECORD_KEY, "record")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    return _read_keyed_lines(spark, path, PAGE_KEY, "page_json")


def describe_pages(pages: DataFrame) -> DataFrame:
    """Add each page's record count (`records`) and its first and last record IDs, parsed from `page_json`."""
    return J.with_json_fields(pages, "page_json", [{"id": None}]).select(
        *(name for name in pages.columns if name != "page_json"),
        array_size("_fields").cast("bigint").alias("records"),
        J.as_string("try_element_at(_fields, 1).id").alias("first_id"),
        J.as_string("try_element_at(_fields, -1).id").alias("last_id"),
        "page_json",
    )


def append_typed(df: DataFrame, path: str) -> None:
    """Append typed rows, preserving nested structure and writing null fields explicitly."""
    df.write.mode("append").json(path, ignoreNullFields=False)


def read_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def _to_keyed_lines(
    df: DataFrame, key_columns: list[str], field_name: str, json_col: str
) -> DataFrame:
    key_parts = (
        part
        for name in key_columns
        for part in (lit(f'"{name}":'), col(name).cast("string"), lit(","))
    )
    return df.select(
        concat(
            lit("{"), *key_parts, lit(f'"{field_name}":'), json_line(json_col), lit("}")
        )
    )


def _read_keyed_lines(
    spark: SparkSession, path: str, key_columns: list[str], json_col: str
) -> DataFrame:
    """Read each line's keys and JSON payload. The payload is sliced out, not parsed, so it round-trips exactly."""
    split_lines = spark.read.text(path).select(
        split("value", ":", len(key_columns) + 2).alias("pieces")
    )
    key_exprs = (
        f"{_KEY_TYPES[name]}(substring_index(pieces[{i}], ',', 1)) AS {name}"
        for i, name in enumerate(key_columns, 1)
    )
    payload_expr = f"pieces[{len(key_columns) + 1}]"
    return split_lines.selectExpr(
        *key_exprs, f"left({payload_expr}, length({payload_expr}) - 1) AS {json_col}"
    )


def _unescape(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and to_json_line(text) for text in texts.to_pylist()], pa.string()
    )
