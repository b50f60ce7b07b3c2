import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from pageloom.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from pageloom.storage import create_local_df
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

ROWS = [
    *make_edge_case_documents(),
    *((1000 + n % 50, "very" + " " * (n % 4) + "common") for n in range(200)),
]


def compute_expected_duplicate_labels(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[
            hashlib.sha256(re.sub("[ \t-\r]", "", text or "").encode()).hexdigest()
        ].append((doc_id, text or ""))
    for digest, members in groups.items():
        members.sort(
            key=lambda member: (-len(member[1]), member[0] is None, member[0] or 0)
        )
        yield from (
            (doc_id, members[0][0], len(members), not rank, digest)
            for rank, (doc_id, _) in enumerate(members)
        )


@pytest.mark.parametrize("counters", [1, 4, None])
def test_duplicate_labels_are_independent_of_heavy_hitter_detection(spark, counters):
    docs = with_conflicting_columns(documents(spark, ROWS))
    assert collect_multiset(mark_exact_duplicates(docs, counters=counters)) == Counter(
        compute_expected_duplicate_labels(ROWS)
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs, counters=4)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "digest") == Counter(
        (label[0], "own digest")
        for label in compute_expected_duplicate_labels(ROWS)
        if label[3]
    )


def test_misra_gries_bounds_hold_across_partitions(spark):
    rng, counters = random.Random(5), 9
    items = [int(rng.paretovariate(0.6)) for _ in range(5000)]
    df = create_local_df(spark, [(item,) for item in items], "item BIGINT").repartition(
        7
    )
    summary = dict(misra_gries(df, "item", counters).collect())
    max_error = len(items) / (counters + 1)
    assert 0 < len(summary) <= counters
    assert all(
        count - max_error <= summary.get(item, 0) <= count
        for item, count in Counter(items).items()
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        mark_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )
