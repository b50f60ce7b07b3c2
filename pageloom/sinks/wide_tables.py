"""Store JSON records as one wide Parquet table with inferred types and database-safe column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from pageloom import storage
from pageloom.operators.columns import (
    MAX_COLUMNS,
    OVERFLOW_COLUMN,
    infer_column_types,
    with_safe_column_names,
    select_shortest_paths,
)
from pageloom.operators.flatten import (
    deduplicate_records,
    filter_invalid_records,
    pivot_to_wide,
)
from pageloom.sources.tables import RECORD_KEY

_STORED_TYPES = {"void": "string", "timestamp": "timestamp_ntz"}


def write_inferred_table(
    records: DataFrame, output_dir: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Write `<output_dir>/table`, with one row per valid record and one typed column per JSON path, and return it.

    Paths beyond `max_columns` are stored as strings in the map column `_more`. `<output_dir>/columns` maps every
    other path to its column name, and `<output_dir>/quarantine` holds the invalid records.
    """
    spark = records.sparkSession
    with storage.staged(spark, output_dir) as staging_dir:
        column_mapping = with_safe_column_names(
            select_shortest_paths(infer_column_types(records), max_columns),
            taken=key_paths(spark),
        )
        columns = sorted(
            storage.write_table(column_mapping, f"{staging_dir}/columns").collect(),
            key=lambda column: column.path,
        )
        column_types = [
            _STORED_TYPES.get(column.column_type, column.column_type)
            for column in columns
        ]
        wide_df = to_wide_rows(deduplicate_records(records), columns, column_types)
        wide_df.write.parquet(f"{staging_dir}/table")
        deduplicate_records(filter_invalid_records(records)).write.parquet(
            f"{staging_dir}/quarantine"
        )
    return spark.read.schema(wide_df.schema).parquet(f"{output_dir}/table")


def key_paths(spark: SparkSession) -> DataFrame:
    """Return the record key's column names as reserved paths, so that record fields cannot collide with them."""
    return storage.create_local_df(
        spark, [(name,) for name in RECORD_KEY], "path STRING"
    )


def to_wide_rows(
    records: DataFrame, columns: Sequence[Row], column_types: Sequence[str]
) -> DataFrame:
    """Pivot records to wide format: the record key, `columns` (path, column_name) cast to `column_types`, and `_more`."""
    aliases = [f"c{index}" for index in range(len(columns))]
    pivoted_df = pivot_to_wide(
        records, [column.path for column in columns], names=aliases, keep_others=True
    )
    cast_exprs = (
        f"CAST({alias} AS {data_type})"
        for alias, data_type in zip(aliases, column_types)
    )
    typed_df = pivoted_df.selectExpr(*RECORD_KEY, *cast_exprs, "other_leaves")
    return typed_df.toDF(
        *RECORD_KEY, *(column.column_name for column in columns), OVERFLOW_COLUMN
    )
