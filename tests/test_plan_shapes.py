"""Tests for physical plan properties that matter at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from pageloom.operators import flatten, pages
from pageloom.operators.typed_records import TRANSACTION_FIELDS, with_typed_fields
from pageloom.plans import feeds, files, filtering, flattening, replies, reports
from pageloom.sources import tables
from pageloom.sources.tables import read_repartitioned, read_table
from tests.checking import LARGE_TABLE_CONF, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    configure({**LARGE_TABLE_CONF, "spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(tables, "_SMALL_BYTES_PER_CORE", 0)


@pytest.mark.parametrize(
    "operator",
    [
        flatten.flatten_leaves,
        flatten.collapse_leaves,
        lambda df: flatten.pivot_to_wide(df, ["id"]),
    ],
)
def test_flattening_uses_one_arrow_udf_and_no_shuffle(spark, odd_dir, operator):
    plan = get_physical_plan(
        operator(read_repartitioned(spark, odd_dir, "landed_records"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_parsing_known_fields_avoids_shuffle_and_uses_python_only_as_fallback(
    spark, odd_dir
):
    typed_df = with_typed_fields(
        read_table(spark, odd_dir, "landed_records"), TRANSACTION_FIELDS
    )
    for parsed_df in (
        typed_df,
        pages.parse_report_pages(read_table(spark, odd_dir, "page_replies")),
    ):
        (python_node,) = (
            line
            for line in get_physical_plan(parsed_df).splitlines()
            if "Python" in line
        )
        assert (
            "cut_down(CASE WHEN isnull(_fields" in python_node
            and "Exchange" not in get_physical_plan(parsed_df)
        )


@pytest.fixture
def passes_over(spark, odd_dir, configure, monkeypatch):
    """Return a function that counts the scans and shuffles of a column across a plan, including its writes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "20k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    dfs, original_init = [], DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: dfs.append(df) or original_init(writer, df),
    )

    def find_nodes_with_column(column, node):
        children = node.children()
        if re.search(rf"\b{column}#", node.output().toString()):
            yield node.nodeName().split()[0]
        for index in range(children.size()):
            yield from find_nodes_with_column(column, children.apply(index))

    def count_scans_and_shuffles(plan, column):
        dfs.append(plan(spark, odd_dir))
        node_counts = Counter(
            name
            for df in dfs
            for name in find_nodes_with_column(
                column, df._jdf.queryExecution().executedPlan()
            )
        )
        return node_counts["Scan"], node_counts["Exchange"]

    return count_scans_and_shuffles


@pytest.mark.parametrize(
    ("plan", "column", "scans", "shuffles"),
    [
        (flattening.collapse_leaves, "record", 1, 0),
        (flattening.flatten_leaves, "record", 2, 0),
        (files.write_csv, "record", 2, 1),
        # Tokens and manifests need one scan each. During page deduplication, the body column is named `first`.
        (reports.report_scan, "(body|first)", 4, 1),
        (reports.report_export, "(body|first)", 6, 2),
    ],
)
def test_large_text_columns_have_no_redundant_scans_or_shuffles(
    passes_over, plan, column, scans, shuffles
):
    assert passes_over(plan, column) == (scans, shuffles)


def test_filter_on_parsed_field_does_not_reparse_json(spark, odd_dir):
    parsed_df = pages.with_page(read_table(spark, odd_dir, "page_replies"))
    assert get_physical_plan(parsed_df.filter("records > 0")).count(
        "from_json"
    ) == get_physical_plan(parsed_df).count("from_json")


def test_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(filtering.filter_dates(spark, odd_dir))
    assert "GreaterThanOrEqual(service_date,2024-02-01)" in plan and "note" not in plan
    assert "EqualTo(lob,air)" in get_physical_plan(filtering.filter_lob(spark, odd_dir))


@pytest.mark.parametrize("plan", [replies.retry_yield, feeds.link_scan])
def test_unused_body_column_is_pruned(spark, odd_dir, plan):
    assert "body" not in get_physical_plan(plan(spark, odd_dir))


def test_serve_requests_uses_salted_equi_join_on_date_buckets(spark, odd_dir):
    plan = get_physical_plan(filtering.serve_requests(spark, odd_dir))
    first_join = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "_bucket" in first_join and "_salt" in first_join
    assert "NestedLoop" not in plan and "Cartesian" not in plan
