"""Interleave sources by target weight, evenly across the training order, using only built-in Spark functions.

Each source is a stream of documents that is reshuffled every epoch, truncated at the source's token target and
split into fixed-size token blocks. A van der Corput sequence, mapped through the cumulative weights, assigns a
source to each slot of the training order, and a source's n-th slot is joined to its n-th block. Any contiguous range
of the order therefore approximates the target mix. Tokens are delimited by ASCII whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from pageloom.llm.frames import nulls_last, null_to_empty, row_key, checkpoint_table
from pageloom.operators.skew import skew_join, with_prefix_sums

_MIN_LOOKUP_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan. The planning tables contain no document text.

    Attributes:
        rows: One row per input row, with `row_no`, `key` (fields `source` and `document.id`) and `size`.
        sources: One row per source, with `source`, `weight`, `source_size` and `target`.
        order: One row per document segment in a block, with the block's `step` in the training order (consecutive
            from 0), `block_offset`, `row_no`, `key`, `epoch`, `first_token` and `tokens`. Only the last block of a
            source may be partial.
    """

    docs: DataFrame
    key: Column
    rows: DataFrame
    sources: DataFrame
    order: DataFrame

    def usage(self) -> DataFrame:
        """Return token usage per input row: `key`, `source`, `size`, `source_size`, `target` and tokens `taken`."""
        row_usage = _join_sources(self._totals("row_no", "key"), self.sources)
        return row_usage.select(
            "key", "source", "size", "source_size", "target", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, each repeated as many times as it is sampled.

        Texts are never truncated: a document that crosses its source's target is included if at least half of it
        is sampled. Rows with the same id, source and text share their tokens equally. Rows without tokens are dropped.
        """
        repeat_counts = self._totals("key").selectExpr(
            "key", "int(round(try_divide(taken, size))) AS times"
        )
        rows = self.docs.select(struct("*").alias("row"), self.key.alias("key"))
        sampled = skew_join(rows, repeat_counts.filter("times > 0"), ["key"])
        return sampled.select("row", explode(sequence(lit(1), "times"))).select("row.*")

    def _totals(self, *group_cols: str) -> DataFrame:
        combined = self.rows.unionByName(
            self.order.select("row_no", "key", "tokens"), allowMissingColumns=True
        )
        return combined.groupBy(*group_cols).agg(
            F.sum("size").alias("size"), zeroifnull(F.sum("tokens")).alias("taken")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    block_tokens: int = 2048,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of `budget_share` times the corpus token count, capping each source at `max_epochs` epochs.

    `weights` is either a mapping from source to weight (missing sources default to 0) or a sequence that is cycled
    over the sources in sorted order. Null is treated as a separate source and sorts last. Any shortfall from a
    capped source is redistributed to the others by weight, and each target is met to the nearest token.

    Null and blank texts have no tokens, and duplicate rows are counted separately. The mix is deterministic for a
    given `seed` regardless of partitioning, and empty input produces an empty mix. Only the id, text and source
    columns are read. Neither a single source nor the list of sources has to fit in one task, so high-cardinality
    sources, such as one per website, are supported.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if (
        not weight_values
        or min(budget_share, max_epochs, *weight_values) < 0
        or block_tokens < 1
    ):
        raise ValueError(
            "need weights, a budget and epochs that are not negative, and a positive block size"
        )
    key = struct(
        col(source_col).cast("string").alias("source"),
        row_key(id_col, text_col).alias("document"),
    )
    token_count = regexp_count(null_to_empty(text_col), lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )
    rows = docs.select(
        monotonically_increasing_id().alias("row_no"),
        key.alias("key"),
        token_count.alias("size"),
    )
    rows = checkpoint_table(rows, "mix-rows")
    targets = _with_targets(
        _get_weighted_sources(rows, weights), budget_share, max_epochs
    )
    sources = checkpoint_table(
        _with_cumulative_weights(targets, block_tokens), "mix-sources"
    )
    segments = _split_into_blocks(rows, sources, block_tokens, seed)
    order = segments.join(_build_schedule(sources), ["first_point", "block"]).select(
        "step", "block_offset", "row_no", "key", "epoch", "first_token", "tokens"
    )
    return MixPlan(
        docs,
        key,
        rows,
        sources.select("source", "weight", "source_size", "target"),
        order,
    )


def _get_weighted_sources(
    rows: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Return each `source` with its `source_size`, `weight` and range partition id (`range`)."""
    sizes = rows.groupBy(col("key.source").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    partitioned = sizes.withColumn("sort_key", nulls_last("source")).repartitionByRange(
        "sort_key"
    )
    sources = checkpoint_table(
        partitioned.withColumn("range", spark_partition_id()), "mix-sizes"
    )
    if isinstance(weights, Mapping):
        names = array(
            *(struct(lit(name).cast("string").alias("source")) for name in weights)
        )
        weight_index = array_position(names, struct("source")).cast("int")
        return sources.withColumn(
            "weight", get(lit([0.0, *map(float, weights.values())]), weight_index)
        )
    weight = get(lit([*map(float, weights)]), (col("place") % len(weights)).cast("int"))
    return checkpoint_table(
        _with_prefix_sum(sources, "place", lit(1)).withColumn("weight", weight),
        "mix-weights",
    )


def _with_prefix_sum(sources: DataFrame, output_col: str, value: Column) -> DataFrame:
    return with_prefix_sums(
        sources, [], ["sort_key"], {output_col: value}, block=col("range")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's token `target` by water-filling: `level * weight`, capped at the source's limit.

    Each iteration distributes the budget left by capped sources among the rest, which raises the level. This is
    Newton's method on a concave function, so it converges quickly. An iteration collects at most two rows per
    distinct weight.
    """
    limit = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        allocation = col("weight") * level
        grouped = sources.groupBy("weight", (limit <= allocation).alias("is_full"))
        groups = grouped.agg(
            count("*").alias("sources"), F.sum("source_size").alias("size")
        ).collect()
        budget = budget_share * sum(group.size for group in groups)
        remaining_tokens = budget - max_epochs * sum(
            group.size for group in groups if group.is_full
        )
        remaining_weight = math.fsum(
            group.weight * group.sources for group in groups if not group.is_full
        )
        if not remaining_weight or remaining_tokens / remaining_weight <= level:
            return sources.withColumn("target", least(limit, allocation))
        level = remaining_tokens / remaining_weight


def _with_cumulative_weights(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Add cumulative weights, measured in blocks, assigning each source the interval [`first_point`, `end_point`)."""
    num_blocks = expr(f"(quota + {block_tokens - 1}) div {block_tokens}")
    quotas = targets.withColumn("quota", F.round("target").cast("long"))
    return _with_prefix_sum(quotas, "first_point", num_blocks).withColumn(
        "end_point", col("first_point") + num_blocks
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Map each `step` to a source (identified by `first_point`) and a `block` index within that source.

    Scaled by 2 ** bits, the first 2 ** bits van der Corput points are the bit-reversed slot numbers. They form a
    permutation, so each source gets exactly one slot per block; points outside every source's interval are skipped.
    Points are matched to sources with a range join binned on `stretch`, using more bins than sources.
    """
    num_blocks, num_sources = sources.agg(
        zeroifnull(F.max("end_point")), count("*")
    ).first()
    bits = max(1, (num_blocks - 1).bit_length())
    bin_shift = max(0, bits - max(_MIN_LOOKUP_BITS, num_sources.bit_length()))
    point_sql = " + ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {bits - 1 - bit})" for bit in range(bits)
    )
    slots = sources.sparkSession.range(1 << bits).selectExpr(
        "id AS slot", f"{point_sql} AS point"
    )
    source_bins = sources.filter("end_point > first_point").selectExpr(
        "first_point",
        "end_point",
        f"explode(sequence(shiftright(first_point, {bin_shift}), shiftright(end_point - 1, {bin_shift}))) AS stretch",
    )
    candidates = slots.withColumn("stretch", shiftright("point", bin_shift)).join(
        source_bins, "stretch"
    )
    return candidates.filter("first_point <= point AND point < end_point").select(
        _count_earlier_points_below(f"{num_blocks}L", bits).alias("step"),
        "first_point",
        (
            _count_earlier_points_below("end_point", bits)
            - _count_earlier_points_below("first_point", bits)
        ).alias("block"),
    )


def _count_earlier_points_below(bound: str, bits: int) -> Column:
    """Count the slots before `slot` whose point is below `bound`. This ranks slots without sorting a skewed source.

    Each set bit of the slot number represents a run of earlier slots whose points are evenly spaced.
    """
    spacings = ((bit, 1 << bits - bit) for bit in range(bits))
    counts = (
        f"getbit(slot, {bit}) * (({bound} - point % {gap // 2} + {gap - 1}) div {gap})"
        for bit, gap in spacings
    )
    return expr(" + ".join(counts))


def _split_into_blocks(
    rows: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota, and split documents at block boundaries."""
    epoch = expr("explode(sequence(0, int((quota - 1) div source_size))) AS epoch")
    epoch_rows = _join_sources(rows.filter("size > 0"), sources.filter("quota > 0"))
    epoch_rows = epoch_rows.select(
        "row_no", "key", "size", "first_point", "quota", epoch
    )
    shuffled = epoch_rows.withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    with_offsets = with_prefix_sums(
        shuffled, ["first_point"], ["epoch", "draw", "row_no"], {"start": col("size")}
    )
    within_quota = with_offsets.filter("start < quota").withColumn(
        "stop", expr("least(start + size, quota)")
    )
    block = expr(
        f"explode(sequence(start div {block_tokens}, (stop - 1) div {block_tokens}))"
    )
    block_start = col("block") * block_tokens
    segment_start = greatest("start", block_start)
    return within_quota.withColumn("block", block).withColumns(
        {
            "block_offset": segment_start - block_start,
            "first_token": segment_start - col("start"),
            "tokens": least("stop", block_start + block_tokens) - segment_start,
        }
    )


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return rows.join(sources, col("key.source").eqNullSafe(col("source")))
