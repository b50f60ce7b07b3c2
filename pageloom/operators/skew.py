"""Joins and window operations that stay parallel on skewed keys.

A regular window processes each group in a single task. Here each group is split into ordered *blocks*:
one window runs within each block, and a second runs over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from pageloom.storage import materialize

ROWS_PER_TASK = 200_000
_NUMBERS_PER_BLOCK_LOG2 = 16


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into the full number of shuffle partitions, regardless of data size.

    Use for rows that are expensive to process, which adaptive execution would coalesce into a few tasks by size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `left`, which may have hot keys, to `right`, which has few rows per key (inner, left, semi or anti).

    `right` is broadcast if small enough. Otherwise adaptive execution splits skewed partitions, but only if
    both sides come directly from a shuffle. A dummy join key, always 0, forces that shuffle by preventing Spark
    from reusing the partitioning of an upstream aggregation.
    """
    if is_broadcastable(right):
        return left.join(broadcast(right), list(keys), how)
    left, right = (
        side.withColumn("_route", F.hash(*keys) % 1) for side in (left, right)
    )
    return left.join(right, [*keys, "_route"], how).drop("_route")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    fan_out: int,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner or left join, sizing tasks by output when each `left` row may match `fan_out` rows.

    Adaptive execution only considers a join's input size. Here each hot key is split into salt buckets in proportion
    to its size, by hashing `salt_columns`, and only hot-key rows of `right` are replicated. Counting the keys takes
    an extra scan of `left`, unless `key_counts` provides a `count` for every key. A small `right` is broadcast instead.
    """
    if is_broadcastable(right):
        return repartition_by_keys(left, *salt_columns).join(
            broadcast(right), list(keys), how
        )
    counts_df = left.groupBy(*keys).count() if key_counts is None else key_counts
    buckets_df = counts_df.select(
        *keys, expr(f"ceil(count * {fan_out} / {ROWS_PER_TASK}) AS _shares")
    )
    hot_df = materialize(buckets_df.filter("_shares > 1"), "hot-keys")
    buckets = expr("coalesce(_shares, 1)")
    salted_df = skew_join(left, hot_df, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*salt_columns), buckets)
    )
    replicated_df = skew_join(right, hot_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), buckets - 1))
    )
    repartitioned_df = repartition_by_keys(salted_df.drop("_shares"), *keys, "_salt")
    return repartitioned_df.join(
        replicated_df.drop("_shares"), [*keys, "_salt"], how
    ).drop("_salt")


def block_id_from_position(number: Column | str) -> Column:
    """Return the block ID for an integer sort position that is unique within its group."""
    return shiftright(number, _NUMBERS_PER_BLOCK_LOG2)


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weights: dict[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add each weight's exclusive prefix sum within the group. A weight of 1 gives a zero-based row number.

    `block` must be non-decreasing in `order`. If omitted, blocks are assigned by range partitioning.
    """
    blocked_df = _with_block_key(df, keys, order, block)
    block_sums_df = blocked_df.groupBy("_block").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    preceding_blocks = _cross_block_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = struct(
        *(F.sum(name).over(preceding_blocks).alias(name) for name in weights)
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: zeroifnull(f"_carried.{name}")
        + zeroifnull(F.sum(weight).over(preceding_rows))
        for name, weight in weights.items()
    }
    joined_df = blocked_df.join(
        block_sums_df.select("_block", block_offsets.alias("_carried")), "_block"
    )
    return joined_df.withColumns(prefix_sums).drop("_block", "_carried")


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    previous: bool = False,
    block: Column | None = None,
    number: str | None = None,
) -> DataFrame:
    """Add `output_col`, the lead (or lag, if `previous`) of the non-null column `value_col` within each group.

    The result is null at the group boundary. If `number` is given, the same pass adds a one-based row number
    per group in a column of that name.
    """
    shift, boundary_agg = (lag, max_by) if previous else (lead, min_by)
    blocked_df = _with_block_key(df, keys, order, block)
    bounds_df = blocked_df.groupBy("_block").agg(
        boundary_agg(value_col, struct(*order)).alias("_edge"),
        count("*").alias("_rows"),
    )
    cross_block = _cross_block_window(keys)
    in_block = Window.partitionBy("_block").orderBy(*order)
    carry = struct(
        shift("_edge").over(cross_block).alias("edge"),
        F.sum("_rows").over(cross_block).alias("end"),
        "_rows",
    )
    new_columns = {
        output_col: coalesce(shift(value_col).over(in_block), "_carried.edge")
    }
    if number:
        new_columns[number] = expr("_carried.end - _carried._rows") + row_number().over(
            in_block
        )
    joined_df = blocked_df.join(
        bounds_df.select("_block", carry.alias("_carried")), "_block"
    )
    return joined_df.withColumns(new_columns).drop("_block", "_carried")


def _with_block_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column | None
) -> DataFrame:
    if block is None:
        # Range bounds are sampled, so materialize the blocks to keep them consistent across both plan branches.
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            "_block", spark_partition_id()
        )
        df = materialize(partitioned_df, "blocks")
        block = col("_block")
    return df.withColumn("_block", struct(*keys, block.alias("_number")))


def _cross_block_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(struct(*(f"_block.{key}" for key in keys))).orderBy(
        "_block._number"
    )
