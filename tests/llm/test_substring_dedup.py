import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pageloom.llm.passages import split_by_anchor
from pageloom.llm.substring_dedup import remove_repeated_passages
from pageloom.llm.suffix_arrays import build_plcp_array, build_suffix_array
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def compute_expected_substring_dedup(rows, width):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        data[start : start + width]
        for _, data in texts
        for start in range(len(data) - width + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if window_counts[data[start : start + width]] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )


def assert_dedup_matches_expected(docs_df, rows, width, **options):
    result = remove_repeated_passages(docs_df, width, **options).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )
    assert actual == Counter(compute_expected_substring_dedup(rows, width))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=12), max_size=4), st.integers(1, 60)
)
def test_suffix_and_plcp_arrays_match_brute_force(patterns, repeats):
    text = [symbol for pattern in patterns for symbol in pattern * repeats] + [0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array(np.array(text, np.uint16))
    assert suffix_array.tolist() == expected
    lcp_lengths = [
        len(os.path.commonprefix([text[prev:], text[curr:]]))
        for prev, curr in zip(expected, expected[1:])
    ]
    assert build_plcp_array(np.array(text, np.uint16), suffix_array)[
        suffix_array
    ].tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize(
    "width, anchor_bytes", [(200, 50), (200, 200), (12, 3), (2, 1)]
)
def test_each_window_is_in_one_segment_and_identical_windows_share_an_anchor(
    width, anchor_bytes
):
    data = (
        generate_text(1, 3000)
        + "=" * 999
        + generate_text(2, 3000)
        + generate_text(1, 3000)
    ).encode()
    window_starts, anchor_by_window = [], {}
    for anchor, start, end, _ in (
        segment
        for batch in split_by_anchor(data, width, anchor_bytes)
        for segment in zip(*batch)
    ):
        for position in range(start, end - width + 1):
            window_starts.append(position)
            assert (
                anchor_by_window.setdefault(data[position : position + width], anchor)
                == anchor
            )
    assert window_starts == list(range(len(data) - width + 1))


def test_edge_case_rows_and_boundary_lengths(spark):
    passage = generate_text("passage", 90)
    rows = [
        *make_edge_case_documents(),
        (200, f"<{passage[:200]}>"),
        (201, f"[{passage[:200]}]{passage[220:419]}!"),
        (202, passage[220:419] + "?"),
        (203, "a" * 201),
        (204, "b" * 200),
        (205, "né" * 40_000),
        (206, generate_text("twice", 50) + " | " + generate_text("twice", 50)),
        (207, "ä" + generate_text("cut", 50)),
        (208, "Ĥ" + generate_text("cut", 50)),
    ]
    assert_dedup_matches_expected(
        with_conflicting_columns(documents(spark, rows)), rows, 200, shard_bytes=5000
    )


def test_frequent_passage_is_split_across_shards(spark):
    rows = [
        (
            n,
            generate_text(n, n % 45)
            + generate_text("shared", 70)[n % 3 :]
            + generate_text(-n, n % 40),
        )
        for n in range(150)
    ]
    rows += [(n, "-" * n) for n in range(195, 230)]
    assert_dedup_matches_expected(
        documents(spark, rows), rows, 200, pieces_per_anchor=4
    )


def test_dense_repeats_over_small_alphabet(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices("a\0", k=rng.randint(0, 120)))) for n in range(60)]
    assert_dedup_matches_expected(
        documents(spark, rows), rows, 16, shard_bytes=300, pieces_per_anchor=60
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
