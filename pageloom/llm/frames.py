"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    named_struct,
    struct,
    xxhash64,
)

from pageloom import storage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_BYTES_PER_CORE = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, repartitioning only if it is too small to be split across the cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if storage.size_in_bytes(spark, path) < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in this context ends, without waiting for garbage collection."""
    with ExitStack() as stack:
        # Only the context that enabled the setting resets it, so concurrent jobs never leave it enabled.
        if spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "false":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
            stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_CONF, False)
        yield


def checkpoint_table(df: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder. If `lasting`, it outlives the enclosing `scratch_scope`.

    A checkpointed table survives executor loss and has accurate size statistics. Spark broadcasts it in a join
    only if it is small, and otherwise splits skewed partitions, which it cannot do directly after an aggregation.
    """
    with releasing_shuffles(df.sparkSession):
        return storage.materialize(df, label, lasting)


def null_to_empty(text_col: str) -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a deterministic, non-null join key that distinguishes different texts with the same id."""
    return struct(
        col(id_col).alias("id"), xxhash64(null_to_empty(text_col)).alias("text_hash")
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tie-breaker."""
    return xxhash64(*(xxhash64(column(name).cast("string")) for name in df.columns))


def nulls_last(value: Column | str) -> Column:
    """Build a struct that sorts by its `value` field, with nulls last."""
    return named_struct(lit("is_null"), isnull(value), lit("value"), value)


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name
