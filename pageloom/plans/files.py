"""Plans that write files and read them back, and plans that import legacy export files."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size, when

from pageloom.functions import csv_text, json_trees
from pageloom.functions.dates import is_before
from pageloom.operators.flatten import deduplicate_records, filter_valid_records
from pageloom.operators.requests import resolve_export_targets
from pageloom.operators.typed_records import with_record_id
from pageloom.sinks import csv_files, json_files
from pageloom.sinks.exports import ExportRoot
from pageloom.sources import old_exports
from pageloom.sources.tables import (
    RECORD_KEY,
    read_distinct_records,
    read_records,
    read_repartitioned,
    read_table,
)
from pageloom.storage import materialize, scratch_folder, write_table


def write_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all landed records as one ordered CSV dataset and return its lines."""
    output = output or scratch_folder(spark, "csv")
    csv_files.write_csv(read_records(spark, data_dir), output)
    return csv_files.read_csv_lines(spark, output)


def write_json_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_append_before: datetime.date = datetime.date(2024, 7, 1),
) -> DataFrame:
    """Append the landed records to a JSON Lines folder in two batches and return them with their leaf counts."""
    output = output or scratch_folder(spark, "json-records")
    records = read_table(spark, data_dir, "landed_records")
    in_first_batch = is_before("landed_at", first_append_before)
    for batch in (records.filter(in_first_batch), records.filter(~in_first_batch)):
        json_files.append_records(
            filter_valid_records(deduplicate_records(batch)), output
        )
    written = with_record_id(json_files.read_records(spark, output))
    with_counts = written.withColumn("counts", json_trees.leaf_counts("record"))
    return with_counts.select(*RECORD_KEY, "record_id", "counts.*", "record")


def write_json_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group the landed records by page, write one JSON array per line and summarize the written pages."""
    output = output or scratch_folder(spark, "json-pages")
    json_files.append_pages(_read_landed_pages(spark, data_dir), output)
    return json_files.describe_pages(json_files.read_pages(spark, output))


def write_typed_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the typed transactions losslessly through JSON Lines and return a summary of each."""
    output = output or scratch_folder(spark, "typed-json")
    transactions = read_table(spark, data_dir, "typed_transactions")
    json_files.append_typed(transactions, output)
    return json_files.read_typed(spark, output, transactions.schema).selectExpr(
        *(
            "txn_id",
            "order_date",
            "customer.name AS customer_name",
            "price.total AS price_total",
            "note",
        ),
        "array_size(charges) AS charge_count",
        "array_size(tags) AS tag_count",
        "array_size(map_keys(custom)) AS custom_count",
    )


def rerun_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_batch_before: datetime.date = datetime.date(2024, 7, 1),
) -> DataFrame:
    """Export two batches of scheduled runs and summarize each shared target. CSV runs overwrite; JSON runs append."""
    exports = ExportRoot(spark, output or scratch_folder(spark, "exports"))
    requests, folders = (
        read_table(spark, data_dir, name)
        for name in ("report_requests", "export_folders")
    )
    targets = resolve_export_targets(requests, folders).filter("error IS NULL")
    pages = materialize(
        _read_landed_pages(spark, data_dir).withColumnRenamed("page_json", "body"),
        "pages",
    )
    for batch in (
        targets.filter(is_before("submitted_at", first_batch_before)),
        targets,
    ):
        exports.export(batch, pages)

    cell_count = when(expr("line = ''"), 0).otherwise(
        size(csv_text.split_cells("line"))
    )
    export_stats = (
        exports.read(split_pages=True)
        .groupBy("export_path")
        .agg(
            expr("count_if(row_no > 0) AS records"),
            F.max(when(expr("row_no = 0"), cell_count)).alias("csv_columns"),
        )
    )
    last_run = expr(
        "max(struct(submitted_at, request_id)).request_id AS last_request_id"
    )
    run_stats = (
        exports.runs()
        .groupBy("export_path", "export_format")
        .agg(count("*").alias("runs"), last_run)
    )
    return run_stats.join(export_stats, "export_path")


def import_csv_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import legacy CSV cells using each file's own header. Writes `cells`, and malformed rows to `quarantine`."""
    output = output or scratch_folder(spark, "imported-csv")
    rows = _read_legacy_csv_rows(spark, data_dir, f"{output}/quarantine")
    return write_table(old_exports.explode_csv_cells(rows), f"{output}/cells")


def import_json_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import legacy JSON files, including appended and truncated ones. Writes `records` and `damaged_files`."""
    output = output or scratch_folder(spark, "imported-json")
    files = _read_legacy_json_files(spark, data_dir, f"{output}/damaged_files")
    return write_table(old_exports.json_records(files), f"{output}/records")


def old_exports_to_leaves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten legacy CSV and JSON files into one `leaves` table. Also writes `quarantine` and `damaged_files`."""
    output = output or scratch_folder(spark, "old-leaves")
    json_leaves = old_exports.extract_json_leaves(
        _read_legacy_json_files(spark, data_dir, f"{output}/damaged_files")
    )
    csv_leaves = old_exports.extract_csv_leaves(
        _read_legacy_csv_rows(spark, data_dir, f"{output}/quarantine")
    )
    return write_table(json_leaves.unionByName(csv_leaves), f"{output}/leaves")


def _read_legacy_csv_rows(
    spark: SparkSession, data_dir: str, quarantine_path: str
) -> DataFrame:
    rows = old_exports.parse_csv_rows(
        read_repartitioned(spark, data_dir, "export_files")
    )
    rows.filter("problem IS NOT NULL").select(
        "file_id", "row_no", "problem", "line"
    ).write.parquet(quarantine_path)
    return rows


def _read_legacy_json_files(
    spark: SparkSession, data_dir: str, damaged_files_path: str
) -> DataFrame:
    files = materialize(
        old_exports.parse_json_documents(
            read_repartitioned(spark, data_dir, "export_files")
        ),
        "documents",
    )
    damaged_files = files.filter("file_damaged").selectExpr(
        "file_id", "file_path", "size(documents) AS documents_kept"
    )
    damaged_files.write.parquet(damaged_files_path)
    return files


def _read_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_files.group_pages(
        filter_valid_records(read_distinct_records(spark, data_dir))
    )
