"""Shard rows along a Hilbert curve to enable file skipping on multiple columns. Uses only built-in functions.

Each dimension is quantised by rank, the cells are ordered along the curve, and the sorted rows are split into
contiguous ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    expr,
    get,
    getbit,
    greatest,
    grouping_id,
    lit,
    octet_length,
    rand,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from pageloom.llm.frames import column, null_to_empty, row_hash, checkpoint_table
from pageloom.operators.skew import get_shuffle_partitions, with_prefix_sums

_MAX_DIMENSIONS = 5
_MAX_BITS = 12
_MIN_SAMPLE_SIZE = 10_000
_SAMPLE_PER_TASK = 20
_OUTPUT_COLUMNS = ("curve_index", "shard", "slot")
_SORT_COLUMNS = ["curve_index", "tie", "origin"]


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Return `docs` with `curve_index`, `shard` (0-based) and `slot` (consecutive from 0 within each shard) added.

    Shards are contiguous ranges of the curve. Each shard's total `size` differs from the mean by at most the size
    of the largest row, with nulls and values below 1 counted as 1. Without `size`, row counts differ by at most one.

    Dimensions may be of any scalar type and are quantised into 2 ** `bits` cells each, with nulls first. Rows
    within a cell are ordered by content hash, so results are deterministic. Skewed cells and heavily duplicated
    rows are split across tasks. Each duplicate row gets its own slot, and empty input returns no rows. Input
    columns with the same names as the three output columns are replaced. The rows are shuffled once.
    """
    if (
        num_shards < 1
        or not 1 <= len(dimensions) <= _MAX_DIMENSIONS
        or not 1 <= bits <= _MAX_BITS
    ):
        raise ValueError(
            f"need at least one shard, 1 to {_MAX_DIMENSIONS} dimensions and 1 to {_MAX_BITS} bits"
        )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    aliases = [f"column_{i}" for i in range(len(passthrough_cols))]
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    rows = docs.select(
        *(
            column(name).alias(alias)
            for name, alias in zip([*passthrough_cols, *dimensions], [*aliases, *axes])
        ),
        row_hash(docs).alias("tie"),
        spark_partition_id().cast("long").alias("origin"),
        greatest(lit(size).cast("long"), lit(1)).alias("size"),
    )
    points = checkpoint_table(rows.drop(*aliases), "points")
    cells = _build_quantisers(points.select(*axes), bits)
    curve_index = hilbert_index(axes, bits)
    rows, points = (
        df.withColumns(cells).withColumn("curve_index", curve_index).drop(*axes)
        for df in (rows, points)
    )
    total_size = points.agg(F.sum("size")).first()[0] or 1
    # Assign each row to the shard that contains the midpoint of its cumulative size range.
    sharded = _sort_with_offsets(rows, points, total_size).withColumn(
        "shard",
        _scaled_floor_ratio("2 * size_before + size", 2 * total_size, num_shards),
    )
    shard_offsets = broadcast(
        sharded.groupBy("shard").agg(F.min("position").alias("first"))
    )  # one row per shard
    return sharded.join(shard_offsets, "shard").select(
        *(col(alias).alias(name) for name, alias in zip(passthrough_cols, aliases)),
        "curve_index",
        "shard",
        expr("position - first AS slot"),
    )


def line_bytes(text_col: str = "text") -> Column:
    """Return the typical document `size`: the text's UTF-8 byte length (0 if null) plus one separator byte."""
    return octet_length(null_to_empty(text_col)).cast("long") + 1


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet partitioned by shard. Each file covers a contiguous curve range, so min/max stats are tight."""
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def hilbert_index(coordinate_cols: Sequence[str], bits: int) -> Column:
    """Return the Hilbert index of the point given by `coordinate_cols`, with `bits` bits per coordinate."""
    num_dims = len(coordinate_cols)
    transitions = expr(
        f"array({', '.join(map(str, _build_transition_table(num_dims)))})"
    )

    def descend(acc: Column, level: Column) -> Column:
        corner = sum(
            shiftleft(getbit(name, level), axis)
            for axis, name in enumerate(coordinate_cols)
        )
        transition = get(transitions, shiftleft(acc["pose"], num_dims) + corner)
        index = shiftleft(acc["index"], num_dims) + transition % (1 << num_dims)
        return struct(
            index.alias("index"), shiftright(transition, num_dims).alias("pose")
        )

    initial_state = struct(lit(0).cast("long").alias("index"), lit(0).alias("pose"))
    return aggregate(sequence(lit(bits - 1), lit(0)), initial_state, descend)["index"]


def _build_transition_table(num_dims: int) -> list[int]:
    """Build a lookup table from (cube orientation, corner) to that sub-cube's orientation and visit order.

    An orientation (`pose`) is the axis along which the curve crosses the cube and the corner where it enters
    (Hamilton, "Compact Hilbert Indices"). In the standard orientation, corners are visited in Gray-code order.
    """
    num_corners = 1 << num_dims
    gray_codes = [rank ^ rank >> 1 for rank in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        return (
            corner << shift % num_dims | corner >> num_dims - shift % num_dims
        ) % num_corners

    transitions = []
    for axis, entry, corner in product(
        range(num_dims), range(num_corners), range(num_corners)
    ):
        rank = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        odd_rank = (rank - 1) | 1
        rotation = (odd_rank ^ odd_rank + 1).bit_length() if rank else 1
        subcube_entry = entry ^ rotate_left(
            gray_codes[odd_rank - 1] if rank else 0, axis + 1
        )
        transitions.append(
            ((axis + rotation) % num_dims * num_corners + subcube_entry) * num_corners
            + rank
        )
    return transitions


def _build_quantisers(points: DataFrame, bits: int) -> dict[str, Column]:
    """Build an expression per column that maps each value to one of 2 ** `bits` quantile cells.

    The cell is determined by the fraction of rows with a smaller value. Ranks are exact and computed from the
    counts of distinct values. Only the minimum value of each cell is collected to the driver.
    """
    axes = points.columns
    grouped_by_axis = points.groupingSets([[axis] for axis in axes], *axes)
    counts = grouped_by_axis.agg(grouping_id().alias("axis"), count("*").alias("rows"))
    ranked = with_prefix_sums(counts, ["axis"], axes, {"below": col("rows")})
    cell = _scaled_floor_ratio("below", points.count() or 1, 1 << bits).alias("cell")
    edges = sorted(
        ranked.groupBy(cell).agg(*(F.min(axis).alias(axis) for axis in axes)).collect()
    )
    return {
        axis: _quantise(axis, [edge for edge in edges if edge[axis] is not None])
        for axis in axes
    }


def _quantise(axis: str, edges: list[Row]) -> Column:
    bin_index = _bisect(lit([edge[axis] for edge in edges]), len(edges), col(axis))
    return get(lit([0, *(edge.cell for edge in edges)]), bin_index)


def _sort_with_offsets(
    rows: DataFrame, points: DataFrame, total_size: int
) -> DataFrame:
    """Sort the rows and add each row's global `position` and `size_before`, the total size of preceding rows."""
    bounds = [
        "array({}L, {}L, {}L)".format(*bound)
        for bound in _compute_partition_bounds(points, total_size)
    ]
    assigned = rows.withColumn(
        "run",
        _bisect(
            expr(f"array({', '.join(bounds)})"), len(bounds), array(*_SORT_COLUMNS)
        ),
    )
    window = (
        Window.partitionBy("run")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_offsets = {
        "position": row_number().over(window) - 1,
        "size_before": F.sum("size").over(window) - col("size"),
    }
    sorted_runs = checkpoint_table(
        assigned.repartitionById(len(bounds) + 1, "run").withColumns(local_offsets),
        "curve-order",
    )

    # `totals` has one row per shuffle partition, which bounds both the unpartitioned window and the broadcast.
    preceding = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = sorted_runs.groupBy("run").agg(
        count("*").alias("position"), F.sum("size").alias("size_before")
    )
    run_offsets = struct(
        *(zeroifnull(F.sum(name).over(preceding)).alias(name) for name in local_offsets)
    ).alias("start")
    joined = sorted_runs.join(broadcast(totals.select("run", run_offsets)), "run")
    return joined.withColumns(
        {name: col("start")[name] + col(name) for name in local_offsets}
    )


def _compute_partition_bounds(
    points: DataFrame, total_size: int
) -> Iterator[list[int]]:
    """Yield the lower bound of each shuffle partition after the first.

    The bounds determine which task sorts a row but never affect its final position. Spark's range partitioner
    balances row counts, which would cause skew because the curve clusters long texts. The bounds therefore come
    from a sample like Spark's, but weighted by row size.
    """
    num_partitions = get_shuffle_partitions(points.sparkSession)
    size_per_sample = total_size / max(
        _MIN_SAMPLE_SIZE, _SAMPLE_PER_TASK * num_partitions
    )
    sample = sorted(
        points.filter(rand(0) * size_per_sample < col("size"))
        .select(*_SORT_COLUMNS, "size")
        .collect()
    )
    current_size = 0
    target_size = (
        sum(max(point.size, size_per_sample) for point in sample) / num_partitions
    )
    for *sort_key, size in sample:
        if current_size >= target_size:
            current_size %= target_size
            yield sort_key
        current_size += max(size, size_per_sample)


def _scaled_floor_ratio(numerator: str, denominator: int, scale: int) -> Column:
    """Compute floor(numerator / denominator * scale) without rounding error or overflow."""
    return expr(f"int(cast({numerator} AS DECIMAL(20)) * {scale} div {denominator})")


def _bisect(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of `sorted_array` that are <= `value` using binary search. Return 0 for a null value."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    strides = [1 << power for power in reversed(range(length.bit_length()))]
    return aggregate(lit(strides), lit(0), advance) if length else lit(0)
