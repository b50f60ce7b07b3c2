"""Approximate statistics for choosing keys, indexes and load ranges, using mergeable sketches over all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

from pageloom.operators.indexes import IndexSpec
from pageloom.operators.skew import with_prefix_sums

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and is exact at very low cardinalities.
_APPROX_DISTINCT_EXPR = "hll_sketch_estimate(hll_sketch_agg(xxhash64({}), 14))"
_ROW_IN_PARTITION = "monotonically_increasing_id() & ((1L << 33) - 1)"


def estimate_column_cardinality(leaves: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each path."""
    return (
        leaves.filter("value IS NOT NULL")
        .groupBy("path")
        .agg(
            count("*").alias("filled"),
            expr(_APPROX_DISTINCT_EXPR.format("value")).alias("estimate"),
        )
        .selectExpr(
            "path",
            "filled",
            "greatest(1, least(filled, estimate)) AS distinct_estimate",
        )
    )


def find_frequent_values(
    leaves: DataFrame, support: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Find all values with a relative frequency of at least `support` among their path's non-null values.

    Values with a frequency below `support - tolerance` are never returned. The frequent-items sketch has an error
    of at most 3.5 / capacity of the row count, and is sized to keep that under half the tolerance.
    """
    threshold = support - tolerance / 2
    top_k_expr = f"approx_top_k(value, {int(1 / (support - tolerance)) + 1}, {int(7 / tolerance)})"
    return (
        leaves.filter("value IS NOT NULL")
        .groupBy("path")
        .agg(count("*").alias("filled"), expr(top_k_expr).alias("top"))
        .selectExpr("path", "filled", "inline(top) AS (value, count_estimate)")
        .filter(col("count_estimate") >= col("filled") * threshold)
    )


def estimate_index_selectivity(
    tables: Mapping[str, DataFrame], specs: Sequence[IndexSpec]
) -> DataFrame:
    """Estimate the distinct count of every key prefix of each valid index, in one scan per table."""

    def estimate_for_table(name: str, df: DataFrame) -> DataFrame:
        prefixes = [
            (spec.spec_id, spec.key_columns[:length])
            for spec in specs
            if spec.table_name == name and spec.fits(df.columns)
            for length in range(1, len(spec.key_columns) + 1)
        ]
        # xxhash64 skips nulls, so hash a null indicator along with each column.
        keys = (
            ", ".join(f"isnull(`{column}`), `{column}`" for column in columns)
            for _, columns in prefixes
        )
        row_exprs = [
            f"struct({spec_id}L, {len(columns)}, count(*), least(count(*), {_APPROX_DISTINCT_EXPR.format(key)}))"
            for (spec_id, columns), key in zip(prefixes, keys)
        ]
        row_type = "STRUCT<spec_id: BIGINT, key_length: INT, table_rows: BIGINT, distinct_estimate: BIGINT>"
        estimates_df = df.agg(
            expr(f"CAST(array({', '.join(row_exprs)}) AS ARRAY<{row_type}>) AS found")
        )
        return estimates_df.select(inline("found"))

    return reduce(
        DataFrame.union, (estimate_for_table(*entry) for entry in tables.items())
    )


def estimate_range_bounds(
    df: DataFrame, keys: Sequence[str], num_ranges: int, rank_error: float = 0.004
) -> DataFrame:
    """Return `num_ranges - 1` existing keys that split the table evenly, each within `rank_error` of its target rank.

    `percentile_approx` supports neither composite keys nor exact 64-bit values. Instead, each partition is
    sorted locally and sampled every `step` rows. A key's rank in the merged sample, multiplied by `step`,
    has an error of less than one step per partition, regardless of the data distribution.
    """
    sizes_df = df.groupBy(spark_partition_id()).count()
    num_rows, num_partitions = sizes_df.selectExpr(
        "coalesce(sum(count), 0)", "greatest(count(*), 1)"
    ).first()
    step = max(1, int(rank_error * num_rows / num_partitions))
    sample_df = (
        df.select(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_place", expr(_ROW_IN_PARTITION))
        .filter(f"_place % {step} = 0")
    )
    ranked_df = with_prefix_sums(sample_df, [], keys, {"_before": lit(step)})
    rows_before_boundary = f"(n * {num_rows}L - 1) DIV {num_ranges} DIV {step} * {step}"
    boundaries = f"filter(sequence(0, {num_ranges - 1}), n -> n > 0 AND _before = {rows_before_boundary})"
    return ranked_df.selectExpr(f"explode({boundaries}) AS boundary_no", *keys)
