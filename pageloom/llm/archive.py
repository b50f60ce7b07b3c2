"""A lossless, content-addressed archive of WARC records, stored as two Parquet tables.

`payloads` stores each distinct payload once, keyed by its SHA-256 `address`. `headers` stores each record's raw
`head`, the `address` of its payload, and `embedded`: whether the record contains the payload or only references it.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
    url_decode,
    url_encode,
    when,
)

from pageloom import storage
from pageloom.llm.frames import (
    nulls_last,
    null_to_empty,
    releasing_shuffles,
    checkpoint_table,
)
from pageloom.llm.warc import build_header_block, get_header_field, sha1_base32

_PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COLD_STORAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "7",
}
_EPOCH = datetime.fromtimestamp(0, UTC)


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime = _EPOCH,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write a new archive with one record per row. The payload is the UTF-8 HTML, or empty if the HTML is null.

    Among rows with identical payloads of at least `min_revisit_bytes`, the one with the smallest id (nulls last)
    becomes the response record and the rest become revisit records. If rows tie, exactly one is the response.
    A null URL is written as `about:blank`, and spaces, tabs and line breaks in URLs are percent-encoded. Other
    columns are ignored, and an empty input produces an empty archive.
    """
    payload = null_to_empty(html_col).cast("binary")
    url = coalesce(nullif(col(url_col), lit("")), lit("about:blank"))
    for unsafe_char in " \t\r\n":
        url = replace(url, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}"))
    row_no = monotonically_increasing_id()
    captures = pages.select(
        struct(
            nulls_last(id_col).alias("id"), url.alias("url"), row_no.alias("row_no")
        ).alias("capture"),
        _content_address(payload),
        sha1_base32(payload).alias("digest"),
        length(payload).alias("bytes"),
    )
    with storage.scratch_scope():
        captures = checkpoint_table(captures, "captures")
        groups = captures.filter(col("bytes") >= min_revisit_bytes).groupBy("address")
        first_captures = groups.agg(
            F.min("capture").alias("first"), count("*").alias("copies")
        ).filter("copies > 1")
        joined = captures.join(
            checkpoint_table(first_captures, "first-captures"), "address", "left"
        )
        joined = joined.withColumn(
            "original", when(col("first") != col("capture"), col("first"))
        )
        headers = joined.select(
            _build_record_head(captured_at),
            "address",
            isnull("original").alias("embedded"),
        )
        _write_archive(headers, pages.select(payload.alias("payload")), path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive of existing records, such as `read_warc` output. Null payloads are treated as empty.

    Columns other than `head` and `payload`, such as a record's position in its file, are stored with the headers.
    """
    filled = records.withColumn("payload", coalesce("payload", lit(b"")))
    headers = filled.withColumns(
        {"address": _content_address(col("payload")), "embedded": lit(True)}
    ).drop("payload")
    _write_archive(headers, filled.select("payload"), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct the original records as `head` and `payload`. A missing or corrupt payload raises an error."""
    headers, payloads = (
        spark.read.parquet(f"{path}/{table}") for table in ("headers", "payloads")
    )
    integrity_error = raise_error(
        concat(lit("the archive has no intact payload "), F.hex("address"))
    )
    verified = when(
        _content_address(col("payload")) == col("address"), col("payload")
    ).otherwise(integrity_error)
    embedded_records = (
        headers.filter("embedded")
        .join(payloads, "address", "left")
        .withColumn("payload", verified)
    )
    reference_records = headers.filter("NOT embedded").withColumn("payload", lit(b""))
    return embedded_records.unionByName(reference_records).drop("address", "embedded")


def list_pages(records: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` for each archived page.

    Size and digest are computed from the payload. A revisit record uses the payload of the response it references.
    """
    record_id = get_header_field("WARC-Record-ID")
    metadata = records.select(
        url_decode(get_header_field(_PAGE_ID_FIELD)).cast(id_type).alias("page_id"),
        get_header_field("WARC-Type").alias("record_type"),
        coalesce(get_header_field("WARC-Refers-To"), record_id).alias("response_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1_base32("payload").alias("payload_digest"),
    )
    metadata = checkpoint_table(metadata, "archived-pages")
    responses = (
        metadata.filter("record_type = 'response'")
        .withColumnRenamed("page_id", "original")
        .drop("record_type")
    )
    resolved = metadata.select("page_id", "record_type", "response_id").join(
        responses, "response_id", "left"
    )
    refers_to = when(col("record_type") == "revisit", col("original"))
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write both archive tables. Payloads are deduplicated by their bytes, so hash collisions can be detected."""
    spark = headers.sparkSession
    with storage.staged(spark, path) as staging, releasing_shuffles(spark):
        distinct_payloads = payloads.distinct().select(
            _content_address(col("payload")), "payload"
        )
        distinct_payloads.write.options(**_COLD_STORAGE_OPTIONS).parquet(
            f"{staging}/payloads"
        )
        if (
            not spark.read.parquet(f"{staging}/payloads")
            .groupBy("address")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ValueError("two different payloads have the same SHA-256 digest")
        headers.write.options(**_COLD_STORAGE_OPTIONS).parquet(f"{staging}/headers")


def _content_address(payload: Column) -> Column:
    return unhex(sha2(payload, 256)).alias("address")


def _build_record_head(captured_at: datetime) -> Column:
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    is_revisit = isnotnull("original")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": col("bytes"),
    }
    http_header = build_header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("capture"),
        "WARC-Date": date,
        "WARC-Target-URI": col("capture.url"),
        _PAGE_ID_FIELD: url_encode(col("capture.id.value").cast("string")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("bytes").cast("long")),
    }
    return (
        concat(build_header_block("WARC/1.1", warc_fields), http_header)
        .cast("binary")
        .alias("head")
    )


def _record_id(capture_col: str) -> Column:
    """Build a name-based UUID, so a revisit record can reference its response without a second join."""
    digest = md5(concat(to_json(capture_col), F.hex("address")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
