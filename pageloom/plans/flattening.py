"""Plans that turn nested records into flat rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pageloom.operators import flatten, nested
from pageloom.operators.typed_records import (
    TRANSACTION_FIELDS,
    flat_column_names,
    with_typed_fields,
)
from pageloom.sinks.wide_tables import write_inferred_table
from pageloom.sources.tables import (
    RECORD_KEY,
    read_distinct_records,
    read_records,
    read_repartitioned,
)
from pageloom.storage import scratch_folder, write_table

WIDE_PATHS = (
    *("id", "lob", "is_active", "order_date", "customer_name", "customer_home_city"),
    *(
        "price_total",
        "price_tax",
        "price_tax_amount",
        "charges_0_code",
        "charges_10_code",
    ),
    *("legs_0_to", "tags_0", "note"),
)


def flatten_leaves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the landed records into (path, kind, value) rows. Writes invalid records to `quarantine`."""
    output = output or scratch_folder(spark, "leaves")
    records = read_distinct_records(spark, data_dir)
    flatten.filter_invalid_records(records).write.parquet(f"{output}/quarantine")
    return flatten.flatten_leaves(records)


def collapse_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed records, omitting array indices from the paths."""
    return flatten.collapse_leaves(read_distinct_records(spark, data_dir))


def widen_leaves(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = WIDE_PATHS
) -> DataFrame:
    """Pivot the landed records to a fixed list of columns."""
    return flatten.pivot_to_wide(read_distinct_records(spark, data_dir), paths)


def split_array_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the top-level arrays of each landed record into child rows."""
    return flatten.explode_array_leaves(read_distinct_records(spark, data_dir))


def path_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find path collisions, where flattening loses a value because two leaves map to the same path."""
    return flatten.find_path_collisions(read_records(spark, data_dir))


def parse_typed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the landed records into typed columns and report schema mismatches. Writes `typed` and `quarantine`."""
    output = output or scratch_folder(spark, "typed-records")
    typed_records = with_typed_fields(
        read_records(spark, data_dir), TRANSACTION_FIELDS
    ).selectExpr(
        *RECORD_KEY,
        *flat_column_names(TRANSACTION_FIELDS),
        "problem",
        "nvl2(problem, record, NULL) AS record",
    )
    table = write_table(typed_records.distinct(), f"{output}/typed")
    table.filter("problem IS NOT NULL").select(
        *RECORD_KEY, "problem", "record"
    ).write.parquet(f"{output}/quarantine")
    return table.drop("record")


def flatten_typed_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the typed transactions and profile each column's completeness. Writes the `wide` table."""
    output = output or scratch_folder(spark, "wide-transactions")
    wide = write_table(
        nested.flatten_columns(
            read_repartitioned(spark, data_dir, "typed_transactions")
        ),
        f"{output}/wide",
    )
    return nested.describe_columns(wide, "txn_id").withColumnRenamed(
        "first_id", "first_txn_id"
    )


def flatten_to_inferred_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all landed records as one wide table with inferred types and database-safe column names."""
    return write_inferred_table(
        read_records(spark, data_dir), output or scratch_folder(spark, "inferred-table")
    )
