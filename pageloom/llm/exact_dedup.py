"""Exact deduplication that keeps heavily copied texts out of the shuffle. Built-in functions only.

A Misra-Gries summary names every digest that is too frequent for one task. Those few are counted exactly and
their winners are broadcast, so their copies are settled where they are read. All other digests are shuffled.

Texts are equal if they are identical without their ASCII white space; null, empty and blank texts are thus one
group. Of a group, the row with the longest original text stays, then the smallest id, with a null id last.
If several rows tie in both, exactly one of them stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from pageloom.llm.frames import nulls_last, null_to_empty, row_hash, checkpoint_table
from pageloom.operators.skew import get_shuffle_partitions

_MIN_COUNTERS = 1024
_ROWS_PER_COUNTER = 4
_MERGE_GROUPS = 256


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """One row per input row: its id, `keep_id`, `group_size`, `kept` and `text_sha256` (of the normalised text).

    No other input column is read or returned. `counters` bounds the broadcast and affects only the plan.
    """
    digests = _checkpoint_digests(docs, id_col, text_col)
    judged = digests.join(
        broadcast(_find_heavy_hitters(digests, counters)), "digest", "left"
    )
    group = Window.partitionBy("digest")
    heavy = judged.filter("winner IS NOT NULL")
    light = judged.filter("winner IS NULL").withColumns(
        {"winner": F.min("claim").over(group), "group_size": count("*").over(group)}
    )
    return heavy.unionByName(light).select(
        col("claim.merit.id.value").alias(id_col),
        col("winner.merit.id.value").alias("keep_id"),
        "group_size",
        expr("claim.row_no = winner.row_no AS kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """The rows that stay, with all their columns. Losing copies of a frequent text are never shuffled."""
    winners = _find_heavy_hitters(_checkpoint_digests(docs, id_col, text_col), counters)
    rows = docs.select(
        struct("*").alias("row"),
        _normalized_digest(text_col),
        _dedup_sort_key(id_col, text_col),
        row_hash(docs).alias("tie"),
    )
    left = rows.join(broadcast(winners), "digest", "left").filter(
        "winner IS NULL OR merit = winner.merit"
    )
    place = row_number().over(Window.partitionBy("digest").orderBy("merit", "tie"))
    return left.withColumn("place", place).filter("place = 1").select("row.*")


def misra_gries(df: DataFrame, item: str, counters: int) -> DataFrame:
    """At most `counters` values of `item`, among them all that fill over 1 / (counters + 1) of the rows.

    Blocks of consecutive rows are summarised alone and the summaries are merged in a tree (Agarwal et al.,
    "Mergeable Summaries"): add the counters up, then take from each the largest count that has no room. The
    resulting `count` is too low by at most rows / (counters + 1).
    """
    by_count = Window.partitionBy("block").orderBy(desc("count"))
    whole_block = by_count.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = zeroifnull(nth_value("count", counters + 1).over(whole_block))
    summary = df.select(item, lit(1).alias("count"))
    leaves = expr(f"monotonically_increasing_id() div {_ROWS_PER_COUNTER * counters}")
    for block in (leaves, pmod(xxhash64("block"), _MERGE_GROUPS), col("block") % 1):
        added = (
            summary.withColumn("block", block)
            .repartition("block")
            .groupBy("block", item)
        )
        summary = added.agg(F.sum("count").alias("count")).withColumn(
            "count", col("count") - decrement
        )
        summary = summary.filter("count > 0")
    return summary.drop("block")


def _find_heavy_hitters(digests: DataFrame, counters: int | None) -> DataFrame:
    """The winner and exact size of each frequent group: at most `counters` rows.

    By default no group that is left to the shuffle fills more than half an average shuffle partition.
    """
    counters = counters or max(
        _MIN_COUNTERS, 2 * get_shuffle_partitions(digests.sparkSession)
    )
    candidates = digests.join(
        broadcast(misra_gries(digests, "digest", counters)), "digest", "left_semi"
    )
    verified = candidates.groupBy("digest").agg(
        F.min("claim").alias("winner"), count("*").alias("group_size")
    )
    return checkpoint_table(
        verified.filter(col("group_size") > max(1, digests.count() // (counters + 1))),
        "heavy-digests",
    )


def _checkpoint_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    claim = struct(
        _dedup_sort_key(id_col, text_col), monotonically_increasing_id().alias("row_no")
    )
    return checkpoint_table(
        docs.select(_normalized_digest(text_col), claim.alias("claim")), "digests"
    )


def _normalized_digest(text_col: str) -> Column:
    return unhex(
        sha2(regexp_replace(null_to_empty(text_col), r"[\x20\x09-\x0D]+", ""), 256)
    ).alias("digest")


def _dedup_sort_key(id_col: str, text_col: str) -> Column:
    """Sorts the row that should stay first."""
    return struct(
        (-length(null_to_empty(text_col))).alias("shortness"),
        nulls_last(id_col).alias("id"),
    ).alias("merit")
