"""Parquet tables clustered by key, so lookups can use data skipping in place of an index."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, regexp_extract

from pageloom import storage
from pageloom.operators.skew import skew_join

MAX_PUSHED_KEYS = 1_000


def write_keyed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    if_not_exists: bool = False,
    secondary_keys: Sequence[str] = (),
    files: int | None = None,
    deduplicate: bool = False,
) -> bool:
    """Write `df` range-partitioned and sorted by `keys`, one file per range. Returns whether it was written.

    Lookups skip files and row groups using their statistics and a Bloom filter on the first key. Rows with equal
    keys share a file, unless `secondary_keys` adds columns that let a hot key span several files.
    With `deduplicate`, rows are deduplicated on `keys` and `secondary_keys` without an extra shuffle.
    `files` defaults to one per `spark.sql.adaptive.advisoryPartitionSizeInBytes` of input, and at
    least one per core. The table is published atomically.
    """
    spark = df.sparkSession
    if storage.exists(spark, path):
        if if_not_exists:
            return False
        raise FileExistsError(path)
    sort_columns = [*keys, *secondary_keys]
    if files is None:
        df, files = _estimate_file_count(df)
    partitioned = df.repartitionByRange(files, *sort_columns)
    if deduplicate:
        partitioned = partitioned.dropDuplicates(sort_columns)
    bloom_options = {
        f"parquet.bloom.filter.enabled#{keys[0]}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    with storage.staged(spark, path) as staging_dir:
        partitioned.sortWithinPartitions(*sort_columns).write.options(
            **bloom_options, maxRecordsPerFile=0
        ).parquet(staging_dir)
    return True


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed table and add `file_no`, which numbers its files in key order."""
    file_no = regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    return spark.read.parquet(path).withColumn("file_no", file_no)


def lookup_by_key(table: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a keyed table whose `key` occurs in `lookup_df`.

    Small key sets use predicate pushdown, so only matching row groups are read. Large key sets
    would touch most row groups anyway and use a semi join instead.
    """
    keys = storage.materialize(
        lookup_df.select(key).filter(isnotnull(key)).distinct(), "wanted-keys"
    )
    key_rows = keys.take(MAX_PUSHED_KEYS + 1)
    if len(key_rows) <= MAX_PUSHED_KEYS:
        return table.filter(col(key).isin([row[key] for row in key_rows]))
    return skew_join(table, keys, [key], "semi")


def _estimate_file_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return `df` and a file count estimated from its source sizes, materializing it first if a size is unknown."""
    spark = df.sparkSession
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [sources.apply(i).stats().sizeInBytes() for i in range(sources.size())]
    if max(sizes) >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return _estimate_file_count(storage.materialize(df, "unsized"))
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    file_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return df, max(
        math.ceil(sum(sizes) / file_bytes), spark.sparkContext.defaultParallelism
    )
