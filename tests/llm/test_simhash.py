import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from pageloom.llm.components import connected_components
from pageloom.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from pageloom.storage import create_local_df
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    *make_edge_case_documents(),
    *(
        (300 + n, generate_text("base", 900) + " " + generate_text(n, n % 12))
        for n in range(40)
    ),
    (400, "ONE"),
    (401, "One  Ünd"),
    (402, "one\tÜnd "),
]


def compute_expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    """Return (doc_id, fingerprint, connected component, minimum doc_id in the component) for each row."""
    fingerprints = [(row[0], compute_expected_fingerprint(row[1])) for row in ROWS]
    distinct_fingerprints = {fingerprint for _, fingerprint in fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 2)
    )
    assert max(map(len, components.values())) > 5
    min_ids = {
        component: min(
            (
                doc_id
                for doc_id, fp in fingerprints
                if fp in component and doc_id is not None
            ),
            default=None,
        )
        for component in components.values()
    }
    return [
        (doc_id, fp, components[fp], min_ids[components[fp]])
        for doc_id, fp in fingerprints
    ]


def test_groups_match_all_pairs_comparison(spark, expected):
    rows = group_near_duplicates(
        with_conflicting_columns(documents(spark, ROWS))
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )
    assert actual == Counter(
        (doc_id, fingerprint, min_id) for doc_id, fingerprint, _, min_id in expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark, expected):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "leader") == Counter(
        (min_id, "own leader") for _, min_id in {row[2:] for row in expected}
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    bit_masks = [-(2**63), *(1 << bit for bit in range(0, 63, 8 - distance))]
    fingerprints = {
        sum(mask for mask in bit_masks if rng.random() < 0.5) for _ in range(60)
    }
    edges = find_near_duplicate_edges(
        create_local_df(
            spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
        ),
        distance,
    ).collect()
    expected_pairs = find_near_duplicate_pairs(fingerprints, distance)
    assert set(map(frozenset, edges)) <= set(map(frozenset, expected_pairs))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_pairs
    )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, 1001 + n) for n in range(200)]
        + [(5000, 5000)]
    )
    labels = dict(
        connected_components(
            create_local_df(spark, edges, "a BIGINT, b BIGINT")
        ).collect()
    )
    assert sorted(Counter(labels.values()).values()) == [1, 201, 201]
    assert all(labels[src] == labels[dst] for src, dst in edges)


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        group_near_duplicates(docs_df).count()
        == drop_near_duplicates(docs_df).count()
        == 0
    )
