"""Exact substring deduplication across a corpus, using suffix arrays over content-defined shards.

A suffix array only finds duplicates within its own shard, so data is sharded by content. Texts are split into
overlapping pieces such that identical windows always fall in pieces with the same anchor (see `passages`). Anchors
are counted first: a piece whose anchor occurs once cannot contain a duplicate, so its bytes are never shuffled.
All other pieces are shuffled into shards by anchor, and each shard's suffix array identifies the repeated windows.
Hashes are used only for partitioning, so the result is exact.

A passage shared by many documents creates a hot anchor (flagged `crowded`) with too many pieces for one shard.
Those pieces are deduplicated and searched recursively as a separate corpus, using longer anchors that distinguish
the contexts around the passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from pageloom.llm.batches import slice_by_bytes, release_memory_after
from pageloom.llm.frames import null_to_empty, row_key, checkpoint_table
from pageloom.llm.passages import split_by_anchor, find_repeated_spans, shard_by_anchor
from pageloom.operators.skew import repartition_by_keys

_ANCHOR_NARROWING = 16


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 1 << 20,
    pieces_per_anchor: int = 256,
) -> DataFrame:
    """Remove repeated passages and return each row's id, `n_bytes`, `removed` spans and `kept` bytes.

    A byte of the UTF-8 text is removed if it falls in a window of `min_bytes` bytes that also occurs at any other
    position in any text, including overlapping positions. Every copy of a passage is therefore removed. Spans
    (`start`, `end`) are maximal, sorted and end-exclusive. They may split a multi-byte character, so `kept` is binary.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicate rows count as copies
    of each other, while rows that only share an id, or have a null id, are processed separately. No other columns
    are read, and empty input returns no rows. `shard_bytes` and `pieces_per_anchor` limit memory per task and
    never affect the result.
    """
    if min_bytes < 2 or min(shard_bytes, pieces_per_anchor) < 1:
        raise ValueError(
            "a passage has at least two bytes, and a shard has room for at least one piece"
        )
    texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        null_to_empty(text_col).cast("binary").alias("data"),
    )
    search = _RepeatedPassageSearch(min_bytes, shard_bytes, pieces_per_anchor)
    raw_spans = search.repeats(
        texts.withColumn("copies", lit(1).cast("long")), max(1, min_bytes // 4)
    )
    spans = checkpoint_table(_merge_spans(raw_spans), "repeated-spans")
    with_spans = texts.join(spans, "key", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    return with_spans.select(
        col("key.id").alias(id_col),
        length("data").cast("long").alias("n_bytes"),
        "removed",
        _without("data", "removed").alias("kept"),
    )


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    width: int
    shard_bytes: int
    pieces_per_anchor: int

    def repeats(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return spans (`key`, `start`, `end`) covering the repeated passages in `texts` (`key`, `data`, `copies`)."""
        pieces = checkpoint_table(self._outline(texts, anchor_bytes), "pieces")
        anchor_counts = pieces.groupBy("anchor").agg(
            F.sum("sightings").alias("sightings"), count("*").alias("pieces")
        )
        shared_anchors = anchor_counts.filter("sightings > 1").selectExpr(
            "anchor", f"pieces > {self.pieces_per_anchor} AS crowded"
        )
        candidates = checkpoint_table(
            _extract_piece_bytes(
                texts,
                pieces.join(
                    checkpoint_table(shared_anchors, "shared-anchors"), "anchor"
                ),
            ),
            "suspect-pieces",
        )
        spans = self._search_shards(candidates.filter("NOT crowded"))
        hot_pieces = candidates.filter("crowded")
        return (
            spans
            if hot_pieces.isEmpty()
            else spans.unionByName(self._crowded_repeats(hot_pieces, anchor_bytes))
        )

    def _crowded_repeats(self, pieces: DataFrame, anchor_bytes: int) -> DataFrame:
        """Find repeated spans in pieces with hot anchors.

        Only the first of each set of identical pieces is searched, using the set's total `copies`. The others are
        exact duplicates of it and are reported in full.
        """
        span_cols = ["key", "start", "end"]
        grouped = pieces.groupBy("anchor", "data")
        deduplicated = checkpoint_table(
            grouped.agg(
                F.min(struct(*span_cols)).alias("key"), F.sum("copies").alias("copies")
            ),
            "crowded",
        )
        if anchor_bytes < self.width:
            relative_spans = self.repeats(
                deduplicated,
                self.width - (self.width - anchor_bytes) // _ANCHOR_NARROWING,
            )
        else:
            # Each anchor now covers a full window, so its pieces were identical and have been deduplicated to one.
            relative_spans = self._search_shards(
                deduplicated.withColumn("start", lit(0).cast("long"))
            )
        flagged = pieces.selectExpr(*span_cols, "false AS is_first").union(
            deduplicated.selectExpr("key.*", "true")
        )
        duplicates = (
            flagged.groupBy(*span_cols)
            .agg(bool_or("is_first").alias("is_first"))
            .filter("NOT is_first")
        )
        return duplicates.select(*span_cols).union(
            relative_spans.selectExpr("key.key", "key.start + start", "key.start + end")
        )

    def _outline(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Split texts into pieces and return one row of metadata per piece, without its bytes."""
        width = self.width
        output_cols = ["key", "anchor", "start", "end", "sightings"]

        def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                piece_arrays = [
                    (np.full(len(arrays[0]), row), *arrays)
                    for row, data in enumerate(batch["data"])
                    for arrays in split_by_anchor(data.as_py(), width, anchor_bytes)
                ]
                if piece_arrays:
                    rows, anchors, starts, ends, occurrences = map(
                        np.concatenate, zip(*piece_arrays)
                    )
                    copies = batch["copies"].to_numpy()[rows]
                    yield pa.record_batch(
                        [
                            batch["key"].take(rows),
                            anchors,
                            starts,
                            ends,
                            occurrences * copies,
                        ],
                        output_cols,
                    )

        fields_ddl = "anchor BIGINT, start BIGINT, end BIGINT, sightings BIGINT"
        return _map_keyed_batches(
            texts.select("key", "data", "copies"), split_texts, fields_ddl
        )

    def _search_shards(self, pieces: DataFrame) -> DataFrame:
        width, shard_bytes = self.width, self.shard_bytes

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in shard_by_anchor(batches, shard_bytes):
                rows, starts, ends = find_repeated_spans(
                    shard["data"], shard["copies"].to_numpy(), width
                )
                keys = shard["key"].take(rows)
                offsets = shard["start"].to_numpy()[rows]
                yield pa.record_batch(
                    [keys, offsets + starts, offsets + ends], ["key", "start", "end"]
                )

        repartitioned = repartition_by_keys(
            pieces.select("key", "anchor", "start", "data", "copies"), "anchor"
        )
        return _map_keyed_batches(
            repartitioned.sortWithinPartitions("anchor"),
            search_partition,
            "start BIGINT, end BIGINT",
        )


def _extract_piece_bytes(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return each piece with its bytes, once per row of `texts` with a matching key."""

    def slice_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, rows, data = (
                batch["at"].flatten(),
                batch["at"].value_parent_indices(),
                batch["data"].to_pylist(),
            )
            bounds = zip(
                rows.to_numpy(),
                spans.field("start").to_numpy(),
                spans.field("end").to_numpy(),
            )
            slices = pa.array(
                [data[row][start:end] for row, start, end in bounds], pa.binary()
            )
            yield batch.select(["key", "copies"]).take(rows).append_column(
                "at", spans
            ).append_column("data", slices)

    sorted_spans = sort_array(collect_set(struct("start", "end", "anchor", "crowded")))
    spans_by_key = checkpoint_table(
        pieces.groupBy("key").agg(sorted_spans.alias("at")), "wanted-pieces"
    )
    fields_ddl = "copies BIGINT, at STRUCT<start: BIGINT, end: BIGINT, anchor: BIGINT, crowded: BOOLEAN>, data BINARY"
    joined = texts.select("key", "data", "copies").join(spans_by_key, "key")
    return _map_keyed_batches(joined, slice_pieces, fields_ddl).select(
        "key", "copies", "at.*", "data"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted `removed` array per `key`.

    Spans come from different windows of the same text, so they never nest and sorting by start also sorts by end.
    """
    spans_by_key = spans.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    boundaries = spans_by_key.selectExpr(
        "key",
        "filter(spans, (span, i) -> coalesce(get(spans, i - 1).end < span.start, true)).start AS start",
        "filter(spans, (span, i) -> coalesce(span.end < get(spans, i + 1).start, true)).end AS end",
    )
    return boundaries.select("key", arrays_zip("start", "end").alias("removed"))


def _without(data_col: str, spans_col: str) -> Column:
    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(
            (text.as_py() for text in texts), starts.to_pylist(), ends.to_pylist()
        )
        gaps = ((text, zip([0, *ends], [*starts, None])) for text, starts, ends in rows)
        return pa.array(
            [
                b"".join(text[start:end] for start, end in bounds)
                for text, bounds in gaps
            ],
            pa.binary(),
        )

    return remove_spans(data_col, f"{spans_col}.start", f"{spans_col}.end")


def _map_keyed_batches(df: DataFrame, func: Callable, fields_ddl: str) -> DataFrame:
    """Apply `func` to Arrow batches holding a few megabytes of `data`. Its output schema is `key` plus `fields_ddl`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return release_memory_after(
            func(
                batch[rows]
                for batch in batches
                for rows in slice_by_bytes(batch["data"])
            )
        )

    return df.mapInArrow(
        map_partition,
        StructType([df.schema["key"], *StructType.fromDDL(fields_ddl)]).toNullable(),
    )
