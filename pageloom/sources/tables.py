"""Schemas and readers for the standard source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pageloom import storage
from pageloom.operators.skew import skew_join

RECORD_KEY = ["request_id", "page_seq", "record_pos"]
PAGE_KEY = ["request_id", "page_seq"]

_ATTEMPT_SCHEMA = (
    "attempt INT, received_at TIMESTAMP_NTZ, elapsed_ms INT, status INT, raises STRING"
)

SCHEMAS = {
    "report_requests": """
        request_id BIGINT, account_id BIGINT, submitted_at TIMESTAMP_NTZ, api_url STRING, start_date STRING,
        end_date STRING, lob STRING, includes STRING, report_level STRING, currency_code STRING, locale STRING,
        date_type STRING, active_records_only STRING, response_format STRING, target_path STRING, file_name STRING""",
    "token_replies": f"request_id BIGINT, {_ATTEMPT_SCHEMA}, body STRING",
    "open_replies": f"request_id BIGINT, {_ATTEMPT_SCHEMA}, body STRING",
    "page_replies": f"request_id BIGINT, url STRING, {_ATTEMPT_SCHEMA}, body STRING",
    "link_replies": f"url STRING, {_ATTEMPT_SCHEMA}, link_header STRING, body STRING",
    "link_feeds": "feed_id BIGINT, account_id BIGINT, added_at TIMESTAMP_NTZ, url STRING",
    "landed_records": "request_id BIGINT, page_seq BIGINT, record_pos INT, landed_at TIMESTAMP_NTZ, record STRING",
    "typed_transactions": """
        txn_id BIGINT, account_id BIGINT, lob STRING, is_active BOOLEAN,
        order_date DATE, service_date DATE, invoice_date DATE,
        customer STRUCT<name: STRING, segment: STRING, home: STRUCT<city: STRING, country: STRING>>,
        price STRUCT<total: DECIMAL(14,2), tax: DECIMAL(14,2), currency: STRING>,
        charges ARRAY<STRUCT<seq: INT, code: STRING, amount: DECIMAL(14,2)>>,
        tags ARRAY<STRING>, custom MAP<STRING, STRING>, note STRING""",
    "export_files": "file_id BIGINT, file_path STRING, written_at TIMESTAMP_NTZ, content STRING",
    "export_folders": "folder STRING, created_at TIMESTAMP_NTZ",
    "index_specs": """
        spec_id BIGINT, index_name STRING, table_name STRING, key_columns ARRAY<STRING>, if_not_exists BOOLEAN""",
}

_SMALL_BYTES_PER_CORE = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to run CPU-intensive work, such as parsing, on every core.

    Only tables too small to split across the cores are repartitioned. Larger tables are read without a shuffle.
    """
    return _repartition_if_small(read_table(spark, data_dir, name), data_dir, name)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed records, including duplicates."""
    return read_repartitioned(spark, data_dir, "landed_records")


def read_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed records, deduplicated by record key.

    Duplicates are detected from the key columns alone and dropped by a hash of their file path and row index.
    Deduplication therefore shuffles the record text only if there are too many duplicate keys to broadcast.
    """
    records_df = read_table(spark, data_dir, "landed_records")
    hashed_df = records_df.selectExpr(
        "*", "xxhash64(_metadata.file_path, _metadata.row_index) AS place"
    )
    key_counts_df = hashed_df.groupBy(RECORD_KEY).agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    duplicate_keys_df = storage.materialize(
        key_counts_df.filter("copies > 1").drop("copies"), "repeated-keys"
    )
    joined_df = skew_join(
        _repartition_if_small(hashed_df, data_dir, "landed_records"),
        duplicate_keys_df,
        RECORD_KEY,
        "left",
    )
    return joined_df.filter("first IS NULL OR place = first").select(records_df.columns)


def _repartition_if_small(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        storage.size_in_bytes(spark, f"{data_dir}/{name}.parquet")
        < num_cores * _SMALL_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if is_small else df
