"""Streaming jobs that process landed records.

Late data is never dropped. Jobs that require deduplication store only the record key in Spark's state store.
The others use idempotent aggregations that are unaffected by duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import MapType, StringType, StructType

from pageloom import storage
from pageloom.commits import MergeOnReadTable
from pageloom.operators.columns import (
    MAX_COLUMNS,
    OVERFLOW_COLUMN,
    distinct_paths,
    with_safe_column_names,
    select_shortest_paths,
)
from pageloom.operators.flatten import filter_invalid_records, leaf_paths, pivot_to_wide
from pageloom.operators.versions import IS_VERSION, latest_versions, with_version
from pageloom.sinks import csv_files
from pageloom.sinks.wide_tables import key_paths, to_wide_rows
from pageloom.sources.tables import RECORD_KEY
from pageloom.streaming.job import StreamJob, deduplicate_stream

_KEY_SCHEMA = "request_id BIGINT, page_seq BIGINT, record_pos INT"
_REGISTRY_SCHEMA = "path STRING, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, first_request_id BIGINT"
_LATEST_VERSION_SCHEMA = f"record_id STRING, modified_at TIMESTAMP_NTZ, {_KEY_SCHEMA}, is_active BOOLEAN, record STRING"
_COLUMN_MAPPING_SCHEMA = "path STRING, column_name STRING"


class FlatCsvStream(StreamJob):
    """Append records to CSV files with a fixed header: the record key, `paths` and `other_leaves`."""

    def __init__(self, spark: SparkSession, folder: str, paths: Sequence[str]):
        super().__init__(spark, folder)
        self.paths = paths

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return deduplicate_stream(records_df, RECORD_KEY)

    def write(self, batch_df: DataFrame, folder: str) -> None:
        with storage.cached(batch_df):
            pivot_to_wide(batch_df, self.paths).write.options(
                **csv_files.WRITE_OPTIONS
            ).csv(f"{folder}/csv")
            filter_invalid_records(batch_df).write.parquet(f"{folder}/quarantine")

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(_KEY_SCHEMA)
        for i in range(len(self.paths)):
            schema.add(f"c{i}", "string")
        df = self.log.read(
            "csv",
            schema.add("other_leaves", "integer"),
            file_format="csv",
            **csv_files.READ_OPTIONS,
        )
        return df.toDF(*RECORD_KEY, *self.paths, "other_leaves")


class ColumnRegistry(StreamJob):
    """Track when each flattened path was first and last seen, and the request in which it first appeared."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeOnReadTable(
            self.log, _REGISTRY_SCHEMA, _merge_registry_entries
        )

    def write(self, batch_df: DataFrame, folder: str) -> None:
        grouped_paths = leaf_paths(batch_df, key=["request_id", "landed_at"]).groupBy(
            "path", "request_id"
        )
        entries_df = grouped_paths.agg(
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
        self.table.stage(
            _merge_registry_entries(
                entries_df.withColumnRenamed("request_id", "first_request_id")
            ),
            folder,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LatestTransactionsStream(StreamJob):
    """Upsert the latest version of each transaction. Late-arriving older versions never overwrite newer ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeOnReadTable(self.log, _LATEST_VERSION_SCHEMA, latest_versions)

    def write(self, batch_df: DataFrame, folder: str) -> None:
        versions_df = with_version(batch_df).filter(IS_VERSION)
        self.table.stage(
            latest_versions(
                versions_df.select(StructType.fromDDL(_LATEST_VERSION_SCHEMA).names)
            ),
            folder,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class EvolvingTable(StreamJob):
    """Append records to a wide Parquet table, evolving its schema with a string column for each new path.

    Column names are stable and existing files are never rewritten, so older rows read as null in newer columns.
    Once `max_columns` is reached, additional paths are stored in the overflow map column `_more`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_columns: int = MAX_COLUMNS
    ):
        super().__init__(spark, folder)
        self.max_columns = max_columns

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return deduplicate_stream(records_df, RECORD_KEY)

    def write(self, batch_df: DataFrame, folder: str) -> None:
        mapping_df = self.columns()
        with storage.cached(batch_df):
            unmapped_df = distinct_paths(batch_df).join(mapping_df, "path", "anti")
            new_paths_df = storage.materialize(
                select_shortest_paths(
                    unmapped_df, self.max_columns - mapping_df.count()
                ),
                "new-paths",
            )
            if not new_paths_df.isEmpty():
                new_columns_df = with_safe_column_names(
                    new_paths_df,
                    taken=key_paths(self.spark).union(mapping_df.select("path")),
                )
                mapping_df = mapping_df.union(new_columns_df.select(mapping_df.columns))
            mapping_rows = sorted(
                storage.write_table(mapping_df, f"{folder}/columns").collect()
            )
            to_wide_rows(
                batch_df, mapping_rows, ["string"] * len(mapping_rows)
            ).write.parquet(f"{folder}/rows")
            filter_invalid_records(batch_df).write.parquet(f"{folder}/quarantine")

    def columns(self) -> DataFrame:
        """Return the current mapping from `path` to `column_name`."""
        return self.log.read_latest("columns", _COLUMN_MAPPING_SCHEMA)

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(_KEY_SCHEMA)
        for column in sorted(self.columns().collect()):
            schema.add(column.column_name, "string")
        return self.log.read(
            "rows", schema.add(OVERFLOW_COLUMN, MapType(StringType(), StringType()))
        )


def _merge_registry_entries(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("path").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        expr(
            "min(struct(first_seen, first_request_id)).first_request_id AS first_request_id"
        ),
    )
