"""Detect benchmark contamination in training texts, allowing for substituted, inserted or deleted words.

An item that allows k edits is split into k + 1 segments, so any match contains at least one segment unchanged.
Texts are scanned for the segments, and the window around each hit is verified with Myers' bit-parallel edit
distance. The search is exact: it returns the same matches as a brute-force comparison of every item and text.

Edit distance is measured in words. Case, punctuation and whitespace are ignored, and in scripts written without
spaces each character counts as a word.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, count, islice, pairwise

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    col,
    concat,
    octet_length,
    size,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from pageloom.llm.batches import iter_texts
from pageloom.llm.frames import null_to_empty, checkpoint_table, unique_column_name
from pageloom.operators.skew import with_prefix_sums

# Thai and Lao, kana, and Chinese characters.
_UNSPACED_SCRIPT_RANGES = "฀-໿぀-ヿ㐀-鿿"
_WORD = regex.compile(r"\w+")
_UNSPACED_CHARACTER = regex.compile(f"[{_UNSPACED_SCRIPT_RANGES}]")
_INDEX_PREFIX_WORDS = 3


def with_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    text_col: str = "text",
    output_col: str = "matches",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add `output_col` to `docs`: an array of (`distance`, `item_id`, `item_words`), sorted by ascending distance.

    `items` has columns `item_id` and `text`. An item of n words matches if some span of the text is within
    floor(n * `error_rate`) edits of it. Texts and items that are null or have no words never match. Duplicate items
    are listed once, each row of `docs` is matched independently, and an existing `output_col` is replaced.

    The texts are never shuffled. Items are broadcast in blocks of about `block_bytes`, so a larger benchmark
    takes one pass over the texts per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate is at least 0 and under 1")
    match_schema = (
        StructType()
        .add("distance", "integer")
        .add("item_id", items.schema["item_id"].dataType)
    )
    matches_type = ArrayType(match_schema.add("item_words", "integer"))
    temp_col = unique_column_name(docs, "found")
    annotated = docs.withColumn(temp_col, array().cast(matches_type))
    for block_idx, block in enumerate(_iter_item_blocks(items, block_bytes)):
        block_matches = _apply_match_udf(
            docs.sparkSession,
            null_to_empty(text_col),
            build_benchmark_index(block, error_rate),
            matches_type,
        )
        annotated = (
            checkpoint_table(annotated, "partly-judged") if block_idx else annotated
        ).withColumn(temp_col, concat(temp_col, block_matches))
    annotated = annotated.withColumn(temp_col, array_sort(array_distinct(temp_col)))
    return (
        annotated
        if temp_col == output_col
        else annotated.drop(output_col).withColumnRenamed(temp_col, output_col)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2, text_col: str = "text"
) -> DataFrame:
    """Drop the rows of `docs` that match a benchmark item, preserving all columns. Null and empty texts are kept."""
    matches_col = unique_column_name(docs, "matches")
    return (
        with_benchmark_matches(docs, items, error_rate, text_col, matches_col)
        .where(size(matches_col) == 0)
        .drop(matches_col)
    )


def tokenize(text: str) -> list[str]:
    return _WORD.findall(
        (
            text if text.isascii() else _UNSPACED_CHARACTER.sub(r" \g<0> ", text)
        ).casefold()
    )


def build_benchmark_index(
    items: Iterable[tuple], error_rate: float
) -> tuple[list[tuple], dict[int, dict]]:
    """Return the items as (id, words, max edits) patterns, along with an inverted index of their segments.

    The index maps prefix length, then prefix, to a list of (pattern index, start, end).
    """
    patterns, segment_index = [], {}
    for item_id, text in items:
        if words := list(map(sys.intern, tokenize(text))):
            max_edits = int(len(words) * error_rate)
            for start, end in pairwise(
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                prefix = tuple(words[start : min(end, start + _INDEX_PREFIX_WORDS)])
                segment_index.setdefault(len(prefix), {}).setdefault(prefix, []).append(
                    (len(patterns), start, end)
                )
            patterns.append((item_id, words, max_edits))
    return patterns, segment_index


def find_matching_items(
    words: list[str], patterns: list[tuple], segment_index: dict[int, dict]
) -> Iterator[tuple]:
    """Yield (distance, id, word count) for each item that occurs in `words` within its maximum edit distance."""
    candidate_starts = defaultdict(set)
    for prefix_length, segments_by_prefix in segment_index.items():
        ngrams = zip(*(islice(words, offset, None) for offset in range(prefix_length)))
        for position in compress(count(), map(segments_by_prefix.__contains__, ngrams)):
            for pattern_idx, start, end in segments_by_prefix[
                tuple(words[position : position + prefix_length])
            ]:
                if (
                    words[position : position + end - start]
                    == patterns[pattern_idx][1][start:end]
                ):
                    candidate_starts[pattern_idx].add(position - start)
    for pattern_idx, starts in candidate_starts.items():
        item_id, pattern, max_edits = patterns[pattern_idx]
        windows = _merge_windows(
            (max(0, start - max_edits), start + len(pattern) + max_edits)
            for start in sorted(starts)
        )
        distance = min(
            substring_edit_distance(pattern, words[start:end]) for start, end in windows
        )
        if distance <= max_edits:
            yield distance, item_id, len(pattern)


def substring_edit_distance(pattern: Sequence, text: Iterable) -> int:
    """Return the minimum edit distance between a non-empty `pattern` and any substring of `text` (Myers, 1999).

    Each column of the distance matrix is encoded as two bit vectors marking its positive and negative deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
    return min_distance


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows, given in ascending order, so no word is verified twice for the same item."""
    merged = []
    for start, end in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list]:
    """Collect the items one block at a time. A block may exceed `block_bytes`, by less than its last item's size."""
    items = items.where("text != ''").select("item_id", "text")
    text_bytes = octet_length("text")
    if items.agg(zeroifnull(F.sum(text_bytes))).first()[0] <= block_bytes:
        yield items.collect()
        return
    with_offsets = with_prefix_sums(
        items.distinct(), [], ["item_id", "text"], {"offset": text_bytes}
    )
    blocks = checkpoint_table(
        with_offsets.selectExpr(
            "item_id", "text", f"offset div {block_bytes} AS block"
        ),
        "benchmark-blocks",
    )
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        yield blocks.where(col("block") == block_id).select("item_id", "text").collect()


def _apply_match_udf(
    spark: SparkSession, text: Column, index: tuple, matches_type: DataType
) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    arrow_type = to_arrow_type(matches_type)

    @arrow_udf(matches_type)
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(find_matching_items(tokenize(text), *broadcast_index.value))
                for text in iter_texts(texts)
            ],
            arrow_type,
        )

    return find_matches(text)
