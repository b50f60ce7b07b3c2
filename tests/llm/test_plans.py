"""Tests for the built-in reports on the sample corpus."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from pageloom.llm import plans, plans_sql
from pageloom.llm.personal_data import KINDS
from tests.llm.corpus import collect_multiset, plan_of
from tests.llm.test_archive import compute_expected_listing
from tests.llm.test_personal_data import compute_expected_plain_spans
from tests.llm.test_sharding import assert_balanced_shards
from tests.llm.test_simhash import compute_expected_fingerprint
from tests.llm.test_substring_dedup import compute_expected_substring_dedup


@pytest.fixture(
    scope="module", params=["sf0.001", pytest.param("sf0.01", marks=pytest.mark.slow)]
)
def data_dir(sample_data, request):
    return f"{sample_data}/{request.param}"


def read_parquet_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(read_parquet_rows(data_dir, "documents", "doc_id", "text"))


@pytest.fixture
def built_ins_only(monkeypatch):
    """Fail the test if any DataFrame it writes or collects requires Python on the executors or a cross join."""
    dfs = []
    original_init = DataFrameWriter.__init__
    original_collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: dfs.append(df) or original_init(writer, df),
    )
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: dfs.append(df) or original_collect(df)
    )
    yield
    assert dfs and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(map(plan_of, dfs))
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_personal_data_spans(spark, data_dir, texts):
    expected = Counter()
    for doc_id, text in texts.items():
        spans = sorted(
            compute_expected_plain_spans(text),
            key=lambda span: (span[1], KINDS.index(span[0])),
        )
        serialized, counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        expected[
            doc_id,
            *(counts[kind] for kind in KINDS),
            sha256(serialized.encode()),
            serialized,
            0,
        ] += 1
    assert collect_multiset(plans.personal_data_spans(spark, data_dir)) == expected


def test_exact_duplicates(spark, data_dir, built_ins_only):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = Counter(connection.sql(plans_sql.EXACT_DUPLICATES).fetchall())
    assert collect_multiset(plans.exact_duplicates(spark, data_dir)) == expected


def test_shard_assignments(spark, data_dir, texts, built_ins_only):
    result_df = plans.shard_assignments(spark, data_dir)
    assert_balanced_shards(result_df, 8, "size")
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded.items()
    )
    assert (
        collect_multiset(
            result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )


def test_benchmark_overlap(spark, data_dir, texts):
    benchmark_rows = read_parquet_rows(data_dir, "benchmark", "text")
    expected = Counter(
        (doc_id, any(item in text for (item,) in benchmark_rows))
        for doc_id, text in texts.items()
    )
    assert (
        collect_multiset(
            plans.benchmark_overlap(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_source_mix(spark, data_dir, texts, built_ins_only):
    rows = plans.source_mix(spark, data_dir).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (doc_id, len(text.split())) for doc_id, text in texts.items()
    )
    target_sizes = {row.source: row.target for row in rows}
    assert sum(target_sizes.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    sampled_sizes = {
        source: sum(row.taken for row in rows if row.source == source)
        for source in target_sizes
    }
    assert sampled_sizes == pytest.approx(target_sizes, abs=0.5)
    assert all(row.taken <= 2 * row.size for row in rows)


def test_language_predictions(spark, data_dir):
    labels = dict(read_parquet_rows(data_dir, "documents", "doc_id", "lang"))
    held_out = plans.language_predictions(spark, data_dir).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.95 * len(
        held_out
    )


def test_repeated_passages(spark, data_dir, texts):
    deduplicated = compute_expected_substring_dedup(texts.items(), 200)
    expected = Counter(
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in deduplicated
    )
    assert collect_multiset(plans.repeated_passages(spark, data_dir)) == expected


def test_near_duplicate_groups(spark, data_dir, texts):
    expected = Counter(
        (doc_id, f"{compute_expected_fingerprint(text):016x}")
        for doc_id, text in texts.items()
    )
    assert (
        collect_multiset(
            plans.near_duplicate_groups(spark, data_dir), "doc_id", "fingerprint"
        )
        == expected
    )


def test_archived_pages(spark, data_dir):
    pages = read_parquet_rows(data_dir, "pages", "page_id", "url", "html")
    assert collect_multiset(plans.archived_pages(spark, data_dir)) == Counter(
        compute_expected_listing(pages, 0)
    )
