"""Task-local helpers for repeated passage detection: split texts into chunks and search a shard for duplicates.

A *window* is any `width` consecutive bytes of a text. Its *anchor* (minimizer) is the minimum hash of its substrings
of `anchor_bytes` bytes, so equal windows have equal anchors. A *chunk* is a run of windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pageloom.llm.batches import ranges, find_run_starts
from pageloom.llm.suffix_arrays import build_plcp_array, build_suffix_array

_WINDOWS_PER_BATCH = 1 << 15
_MAX_MERGED_WINDOWS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_by_anchor(
    data: bytes, width: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Split a text into chunks, yielding batches of (anchor, start, end, anchor occurrence count) arrays."""
    for offset in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_substrings(
            data[offset : offset + _WINDOWS_PER_BATCH + width - 1], anchor_bytes
        )
        anchor_positions = _sliding_argmin(hashes, width - anchor_bytes + 1)
        starts = find_run_starts(anchor_positions)
        anchors = hashes[anchor_positions[starts]].view(np.int64)
        # In periodic text the anchor repeats every few bytes, so merge those runs to limit the number of chunks.
        merged = find_run_starts(anchors, starts // _MAX_MERGED_WINDOWS)
        bounds = offset + np.append(starts[merged], len(anchor_positions))
        yield anchors[merged], bounds[:-1], bounds[1:] + width - 1, np.append(
            merged[1:], len(starts)
        ) - merged


def shard_by_anchor(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup chunks sorted by anchor into shards of about `shard_bytes`, keeping each anchor in a single shard."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        starts = find_run_starts(rows["anchor"].to_numpy())
        bounds = starts[
            find_run_starts(
                np.cumsum(pc.binary_length(rows["data"]).to_numpy())[starts]
                // shard_bytes
            )
        ]
        yield from (rows[start:end] for start, end in zip(bounds, bounds[1:]))
        remainder = [rows[start:] for start in bounds[-1:]]
    yield from remainder


def find_repeated_spans(
    chunks: pa.Array, copy_counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows that occur at least twice in a shard.

    Returns (chunk index, start, end) arrays, with offsets relative to the chunk.

    Chunks are deduplicated and weighted by `copy_counts` before the suffix array is built. Suffixes that start with
    the same window are adjacent in the array and share a prefix of at least `width` bytes. The window is repeated
    if their total weight exceeds 1.
    """
    encoded = chunks.dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = pc.binary_length(encoded.dictionary).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    num_windows = lengths - width + 1
    text = np.append(
        np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.uint8)
        + np.uint16(1),
        np.uint16(0),
    )
    weights = np.zeros(
        len(text), np.uint8
    )  # Stays 0 for windows that cross a chunk boundary
    weights[ranges(offsets, num_windows)] = np.repeat(
        np.bincount(codes, copy_counts).clip(max=2).astype(np.uint8), num_windows
    )

    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        (build_plcp_array(text, suffix_array) < width)[suffix_array]
    )
    is_repeated = np.empty(len(text), bool)
    totals = np.add.reduceat(weights[suffix_array], group_starts, dtype=np.int64)
    is_repeated[suffix_array] = np.repeat(
        totals > 1, np.diff(group_starts, append=len(text))
    )

    starts, stops = (
        np.flatnonzero(np.diff(is_repeated & (weights > 0), prepend=False))
        .reshape(-1, 2)
        .T
    )
    run_offsets = np.searchsorted(starts, np.append(offsets, len(text)))
    run_counts = np.diff(run_offsets)[codes]
    runs = ranges(run_offsets[codes], run_counts)
    chunk_ids = np.repeat(np.arange(len(codes)), run_counts)
    return (
        chunk_ids,
        starts[runs] - offsets[codes[chunk_ids]],
        stops[runs] - offsets[codes[chunk_ids]] + width - 1,
    )


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes, starting from 8-byte words and doubling the hashed length."""
    hashed_length = min(length, 8)
    words = np.ndarray(len(data) - hashed_length + 1, "<u8", data + bytes(8), strides=1)
    hashes = _mix_bits(words << np.uint64(64 - 8 * hashed_length))
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = _mix_bits(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        hashed_length = hashed_length + step
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    return values


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's minimum, comparing the upper 32 bits and taking the leftmost on ties."""
    index_mask = np.uint64(0xFFFFFFFF)
    keys = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        keys = np.minimum(keys[:-step], keys[step:])
        current_size = current_size + step
    return (keys & index_mask).view(np.int64)
