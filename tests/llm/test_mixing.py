from collections import Counter, defaultdict

import pytest

from pageloom.llm.mixing import mix_sources
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        targets |= {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if targets[name] > max_epochs * sizes[name]
        }
        if not capped:
            break
        targets, budget, uncapped = (
            targets | capped,
            budget - sum(capped.values()),
            uncapped - capped.keys(),
        )
    return targets


@pytest.mark.parametrize(
    "weights, budget_share, max_epochs",
    [
        ((3, 1, 2), 1.5, 2),
        ({"site0": 5, "site3": 0.5, None: 1, "absent": 9}, 0.3, 1),
        ((1, 0), 9, 2.5),
    ],
)
def test_each_source_meets_its_token_target(spark, weights, budget_share, max_epochs):
    rows = make_edge_case_documents()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights_by_source = (
        weights
        if isinstance(weights, dict)
        else dict(zip(sources, weights * len(sources)))
    )
    targets = compute_expected_targets(
        sizes, weights_by_source, budget_share * sizes.total(), max_epochs
    )

    docs = with_conflicting_columns(documents(spark, rows))
    usage = mix_sources(docs, weights, budget_share, max_epochs).usage().collect()
    assert Counter(row.key.document.id for row in usage) == Counter(
        row[0] for row in rows
    )
    for source, target in targets.items():
        source_usage = [row for row in usage if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_usage
        )
        assert sum(row.taken for row in source_usage) == pytest.approx(target, abs=0.5)
        assert all(row.taken <= -(-max_epochs // 1) * row.size for row in source_usage)
        assert sum(row.taken % row.size > 0 for row in source_usage if row.size) <= 1


def test_blocks_are_full_and_sources_are_interleaved_by_weight(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n, generate_text(n, 5 + n % 60), "en", "abc"[n % 3]) for n in range(600)]
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    mix = mix_sources(documents(spark, rows), weights, 1, 2, block_tokens=50)
    blocks = defaultdict(list)
    for segment in mix.order.orderBy("block_offset").collect():
        assert segment.block_offset == sum(
            previous.tokens for previous in blocks[segment.step]
        )
        blocks[segment.step].append(segment)
    assert sorted(blocks) == list(range(len(blocks)))
    assert sum(
        sum(segment.tokens for segment in segments) != 50
        for segments in blocks.values()
    ) <= len(weights)

    steps_by_source = Counter()
    tokens_read = Counter()
    for step, segments in sorted(blocks.items()):
        (source,) = {segment.key.source for segment in segments}
        steps_by_source[source] += 1
        assert all(
            abs(steps_by_source[name] - weight * (step + 1)) < 4
            for name, weight in weights.items()
        )
        for segment in segments:
            assert segment.first_token == tokens_read[segment.row_no, segment.epoch]
            tokens_read[segment.row_no, segment.epoch] += segment.tokens


def test_mixes_thousands_of_sources_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    sizes = {f"site{n}": 1 + n * n % 97 for n in range(5000)} | {
        "hot": 120_000,
        None: 40,
    }
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, (3, 1, 2) * len(sources)))
    targets = compute_expected_targets(sizes, weights, 0.9 * sum(sizes.values()), 2)

    rows = [
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(sizes.items())
    ]
    mix = mix_sources(documents(spark, rows), (3, 1, 2), 0.9, 2, block_tokens=16)
    usage = mix.usage().collect()
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert {row.source: row.taken for row in usage} == pytest.approx(targets, abs=0.5)
    steps = sorted(
        step for step, _ in collect_multiset(mix.order, "step", "key.source")
    )
    assert steps == list(range(sum(-(-row.taken // 16) for row in usage)))


def test_mixing_preserves_whole_documents_and_is_deterministic(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    mix = mix_sources(docs, (3, 1, 2), 0.25, 2)
    mixed_df = mix.documents()
    assert mixed_df.dtypes == docs.dtypes
    assert (
        collect_multiset(mixed_df, "doc_id", "text").keys()
        < collect_multiset(docs, "doc_id", "text").keys()
    )
    copy_counts = collect_multiset(mixed_df, "doc_id")
    typical_doc_usage = mix.usage().filter("key.document.id BETWEEN 5 AND 39").collect()
    assert all(
        copy_counts[row.key.document.id,] == int(row.taken / row.size + 0.5)
        for row in typical_doc_usage
    )
    assert (
        collect_multiset(
            mix_sources(
                documents(spark, make_edge_case_documents(), 1), (3, 1, 2), 0.25, 2
            ).documents(),
            "doc_id",
        )
        == copy_counts
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_tokens_produces_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), (1,))
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [(0, 0)] * len(
        rows
    )
    assert mix.documents().count() == 0
