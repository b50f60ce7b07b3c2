import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pageloom.llm.decontamination import (
    drop_contaminated,
    find_matching_items,
    build_benchmark_index,
    substring_edit_distance,
    with_benchmark_matches,
)
from pageloom.storage import create_local_df
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
WORDS = st.lists(st.sampled_from("abc"), max_size=80)


def compute_expected_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(max_examples=500, deadline=None)
@given(WORDS.filter(bool), WORDS, st.sampled_from([0, 0.1, 0.2, 0.5, 0.9]))
def test_indexed_search_matches_brute_force_edit_distance(item, text, error_rate):
    distance = compute_expected_edit_distance(item, text)
    assert substring_edit_distance(item, text) == distance
    expected = (
        [(distance, 7, len(item))] if distance <= int(len(item) * error_rate) else []
    )
    assert (
        list(
            find_matching_items(
                text, *build_benchmark_index([(7, " ".join(item))], error_rate)
            )
        )
        == expected
    )


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_finds_fuzzy_matches_among_edge_case_rows(spark, block_bytes):
    item_words = generate_text("one item", 20).split()
    long_item = generate_text("another item", 70)
    items = [
        (1, " ".join(item_words)),
        (2, long_item),
        (2, long_item),
        (3, None),
        (4, " ?! "),
        (None, "今天的天气非常好我们去公园"),
    ]
    contaminated_rows = [
        (200, f"{generate_text(1, 40_000)} {', '.join(item_words).upper()}"),
        (
            201,
            " ".join(
                [
                    *item_words[:3],
                    "changed",
                    *item_words[4:9],
                    "added",
                    *item_words[9:15],
                    *item_words[16:],
                    long_item,
                ]
            ),
        ),
        (202, "他说今天的天气非常差我们去公园吧"),
    ]
    clean_rows = [*make_edge_case_documents(), (203, " ".join(item_words[:15]))]
    docs = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    items = create_local_df(spark, items, ITEMS_SCHEMA)
    annotated_df = with_benchmark_matches(docs, items, block_bytes=block_bytes)
    assert sorted(annotated_df.columns) == sorted(docs.columns)
    assert dict(
        annotated_df.filter("size(matches) != 0").select("doc_id", "matches").collect()
    ) == {
        200: [(0, 1, 20)],
        201: [(0, 2, 70), (3, 1, 20)],
        202: [(1, None, 13)],
    }
    decontaminated_df = drop_contaminated(docs, items)
    assert decontaminated_df.dtypes == docs.dtypes
    assert collect_multiset(decontaminated_df, "doc_id", "text") == collect_multiset(
        documents(spark, clean_rows), "doc_id", "text"
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b")]), create_local_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), create_local_df(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
