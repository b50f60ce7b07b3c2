"""Build a shard's suffix array and permuted longest common prefix (PLCP) array with NumPy.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009). A suffix is *S-type* if it is smaller than the next
suffix and *L-type* if it is larger. An S-type suffix that follows an L-type one is *leftmost S-type* (LMS). Once
the LMS suffixes are sorted, the order of all other suffixes is induced from them.
"""

from __future__ import annotations

import numpy as np

from pageloom.llm.batches import find_run_starts

_PENDING = -1
_MIN_LOOKAHEAD = 256


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes. `text` must be positive symbols followed by a 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _s_type_mask(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_order, is_group_start = _sort_lms_substrings(
        2 * text.astype(np.int64) + is_s_type, lms_positions
    )
    if not is_group_start.all():
        reduced_text = np.empty(
            len(lms_positions), np.min_scalar_type(np.count_nonzero(is_group_start))
        )
        reduced_text[lms_order] = np.cumsum(is_group_start) - 1
        lms_order = build_suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position in `text`, the LCP length of its suffix and the preceding one in `suffix_array`.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous position. Only the
    remaining, irreducible, values are computed directly (Kärkkäinen, Manzini and Puglisi, 2009), in doubling strides.
    """
    previous = np.empty_like(suffix_array)
    previous[suffix_array] = np.roll(suffix_array, 1)
    irreducible = np.flatnonzero(np.roll(text, 1) != text[previous - 1])
    lengths = np.zeros(len(irreducible), np.int64)
    active = np.flatnonzero(text[irreducible] == text[previous[irreducible]])
    stride = 8
    while len(active):
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(text, (0, stride)), stride
        )
        positions = irreducible[active]
        matched_lengths = lengths[active]
        mismatches = (
            windows[positions + matched_lengths]
            != windows[previous[positions] + matched_lengths]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(active)), first_mismatch]
        lengths[active] += np.where(has_mismatch, first_mismatch, stride)
        active, stride = active[~has_mismatch], 2 * stride
    # Common prefix end offsets are non-decreasing, so a running maximum fills in the reducible values.
    ends = np.arange(len(text))
    ends[irreducible] += lengths
    return np.maximum.accumulate(ends) - np.arange(len(text))


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes by comparing each run of equal symbols with the next run."""
    starts = find_run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _sort_lms_substrings(
    typed_text: np.ndarray, lms_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the LMS substrings, comparing as many symbols per pass as fit in a machine word.

    `typed_text` stores each symbol with its type in the lowest bit, so no substring is a prefix of another. Returns
    the substring indices in sorted order and a mask of those that differ from their predecessor.
    """
    symbol_bits = int(typed_text.max()).bit_length()
    lengths = np.diff(lms_positions, append=len(typed_text) - 1) + 1
    lms_order = np.arange(len(lms_positions))
    tied = np.arange(len(lms_positions))
    is_group_start = np.zeros(len(lms_positions), bool)
    num_compared = 0
    while len(tied):
        keys = np.cumsum(is_group_start[tied])
        positions = lms_positions[lms_order[tied]]
        for _ in range((63 - int(keys[-1]).bit_length()) // symbol_bits):
            keys = keys << symbol_bits | typed_text.take(
                positions + num_compared, mode="clip"
            )
            num_compared += 1
        order = keys.argsort()
        lms_order[tied] = lms_order[tied[order]]
        is_group_start[tied[find_run_starts(keys[order])]] = True
        is_unique = is_group_start[tied] & np.append(is_group_start[tied[1:]], True)
        tied = tied[~is_unique & (lengths[lms_order[tied]] > num_compared)]
    return lms_order, is_group_start


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Sort all suffixes by inducing L-type suffixes from the sorted LMS suffixes, then S-type from L-type."""
    max_symbol = text.max()
    ascending = _scan_buckets(text, ~is_s_type, sorted_lms)
    l_suffixes = ascending[~is_s_type[ascending]]
    # Reversing the alphabet makes the same scan run in descending order. The sentinel is never induced, so seed it.
    descending = _scan_buckets(
        max_symbol - text,
        np.append(is_s_type[:-1], False),
        np.append(l_suffixes[::-1], len(text) - 1),
    )
    return descending[::-1]


def _scan_buckets(
    text: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan left to right, adding each suffix's predecessor to its first symbol's bucket if set in `induce_mask`.

    A bucket holds its induced suffixes followed by its seeds. Slots are processed in batches up to the first
    pending slot, which keeps the scan linear and vectorised.
    """
    bucket_sizes = np.bincount(text[induce_mask], minlength=int(text.max()) + 1)
    seed_sizes = np.bincount(text[seeds], minlength=len(bucket_sizes))
    bucket_heads = np.cumsum(bucket_sizes + seed_sizes) - bucket_sizes - seed_sizes
    slots = np.full(bucket_sizes.sum() + len(seeds), _PENDING)
    slots[np.cumsum(bucket_sizes)[text[seeds]] + np.arange(len(seeds))] = seeds
    # Look up the bucket of each suffix's predecessor. Those outside the mask get `skip_bucket`, which sorts last.
    skip_bucket = len(bucket_sizes)
    predecessor_buckets = np.roll(
        np.where(
            induce_mask, text, np.array(skip_bucket, np.min_scalar_type(skip_bucket))
        ),
        1,
    )
    indices = np.arange(len(slots))
    scanned, lookahead = 0, _MIN_LOOKAHEAD
    while scanned < len(slots):
        batch = slots[scanned : scanned + lookahead]
        if batch[first_pending := batch.argmin()] == _PENDING:
            batch = batch[:first_pending]
        scanned = scanned + len(batch)
        lookahead = max(_MIN_LOOKAHEAD, lookahead // 2, 3 * len(batch))
        buckets = predecessor_buckets.take(batch)
        order = buckets.argsort(kind="stable")[
            : np.count_nonzero(buckets != skip_bucket)
        ]
        buckets = buckets.take(order).astype(np.intp)
        ranks = indices[: len(order)]
        # Each suffix takes its bucket's first free slot or the slot after the previous suffix, whichever is later.
        slots[np.maximum.accumulate(bucket_heads.take(buckets) - ranks) + ranks] = (
            batch.take(order) - 1
        )
        np.add.at(bucket_heads, buckets, 1)
    return slots
