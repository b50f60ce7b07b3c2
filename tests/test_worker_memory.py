"""Tests that Python worker memory stays bounded regardless of input batch size. All records and tokens are synthetic."""

import inspect
import json
import tracemalloc
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pageloom.functions import json_text as J
from pageloom.functions.slices import SLICE_BYTES, in_slices
from pageloom.operators.pages import explode_records, page_items, parse_report_pages
from pageloom.plans import merging, replies, reports
from tests.checking import assert_same_rows, collect_rows
from tests.odd_tables import (
    API_URL,
    NOON,
    make_manifest_body,
    make_page_body,
    request,
    write_tables,
)

PAGES, RECORDS = range(1, 201), range(40)
# The pages total about 9 MB.
MAX_BYTES = 3 << 20
MAX_SENT_BYTES = 5 << 20
ARROW_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def record(page, place, **fields):
    defaults = {
        "order_date": "2024-04-02",
        "modified_at": "2024-04-02T10:11:12Z",
        "price": {"total": place},
    }
    return json.dumps(
        {"id": f"{page}-{place}", **defaults, "note": "x" * 1_000, **fields}
    )


def write_report(output_dir, **fields):
    """Write the tables for one complete report, setting the given fields on every record."""
    base_reply = {"request_id": 1, "attempt": 1, "received_at": NOON, "status": 200}
    pages = []
    for page in PAGES:
        records = [record(page, pos, **fields) for pos in RECORDS]
        body = make_page_body(records, page, len(PAGES), next=f"{API_URL}/{page + 1}")
        pages.append(base_reply | {"url": f"{API_URL}/{page}", "body": body})
    return write_tables(
        output_dir,
        report_requests=[request(1)],
        token_replies=[base_reply | {"body": '{"access_token":"made-up"}'}],
        open_replies=[
            base_reply
            | {
                "body": make_manifest_body(
                    len(PAGES), len(PAGES) * len(RECORDS), next=f"{API_URL}/1"
                )
            }
        ],
        page_replies=pages,
    )


@pytest.fixture
def peak_bytes(spark, configure, monkeypatch, tmp_path_factory):
    """Track the peak Python object memory of any Arrow function, excluding its input, with one shuffle partition."""
    configure({"spark.sql.shuffle.partitions": "1"})
    metrics_dir = tmp_path_factory.mktemp("peaks")
    dataframe_cls = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = dataframe_cls.mapInArrow

    @contextmanager
    def trace_memory():
        pa.array([""])  # Warm up before tracing: the first call imports pandas
        tracemalloc.start()
        try:
            yield
        finally:
            (metrics_dir / str(tracemalloc.get_traced_memory()[1])).touch()
            tracemalloc.stop()

    def with_memory_tracing(func):
        def iterator_wrapper(batches):
            input_batches = list(batches)
            with trace_memory():
                yield from func(iter(input_batches))

        def batch_wrapper(batch):
            with trace_memory():
                return func(batch)

        return wraps(func)(
            iterator_wrapper if inspect.isgeneratorfunction(func) else batch_wrapper
        )

    def make_traced_udf(func_or_type, sql_type=None):
        return (
            arrow_udf(with_memory_tracing(func_or_type), sql_type)
            if sql_type
            else lambda func: make_traced_udf(func, func_or_type)
        )

    monkeypatch.setattr(F, "arrow_udf", make_traced_udf)
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(df, with_memory_tracing(func), schema),
    )
    return lambda: max(int(file.name) for file in metrics_dir.iterdir())


@pytest.fixture
def no_batch_limit(spark):
    """Reset the session's Arrow batch size limit to Spark's default before and after the test."""
    spark.conf.unset(ARROW_BATCH_LIMIT_KEY)
    yield
    spark.conf.unset(ARROW_BATCH_LIMIT_KEY)


@pytest.fixture
def largest_batch(no_batch_limit, configure, monkeypatch, tmp_path_factory):
    """Track the size in bytes of the largest JSON batch Spark sends to a worker, with one shuffle partition."""
    configure({"spark.sql.shuffle.partitions": "1"})
    metrics_dir = tmp_path_factory.mktemp("batches")

    def record_batch_size(batch):
        (metrics_dir / str(batch.nbytes)).touch()
        return batch

    monkeypatch.setattr(
        J, "in_slices", lambda batches: in_slices(map(record_batch_size, batches))
    )
    return lambda: max(int(file.name) for file in metrics_dir.iterdir())


def test_slices_preserve_rows_in_order_and_exceed_limit_only_for_single_rows():
    texts = [
        None,
        "",
        *(f"{n}é" * 500 for n in range(900)),
        "x" * 2 * SLICE_BYTES,
        None,
        "last",
    ]
    slices = list(
        in_slices(
            [pa.array(texts), pa.array([], pa.string()), pa.array(texts).slice(5)]
        )
    )
    assert [
        text for batch_slice in slices for text in batch_slice.to_pylist()
    ] == texts + texts[5:]
    assert [
        len(batch_slice) for batch_slice in slices if batch_slice.nbytes > SLICE_BYTES
    ] == [1, 1]


def test_extracts_multiple_arrays_in_one_select(spark):
    page_df = spark.range(1).select(lit('{"a":[1.0],"b":["x",[]]}').alias("body"))
    assert collect_rows(
        page_df.select(J.elements("body", "a"), J.elements("body", "b"))
    ) == [(["1.0"], ['"x"', "[]"])]


def test_explode_records_uses_bounded_memory(spark, tmp_path, peak_bytes):
    result_df = replies.explode_records(spark, write_report(tmp_path)).select(
        "current_page", "record_pos", "record"
    )
    assert_same_rows(
        collect_rows(result_df),
        [(page, pos, record(page, pos)) for page in PAGES for pos in RECORDS],
    )
    assert peak_bytes() < MAX_BYTES


def test_json_export_uses_bounded_memory(spark, tmp_path, peak_bytes):
    result_df = reports.report_to_json(spark, write_report(tmp_path)).select(
        "page_seq", "page_json"
    )
    expected = [
        (page, f"[{','.join(record(page, pos) for pos in RECORDS)}]") for page in PAGES
    ]
    assert_same_rows(collect_rows(result_df), expected)
    assert peak_bytes() < MAX_BYTES


def test_upsert_with_schema_mismatch_uses_bounded_memory(spark, tmp_path, peak_bytes):
    merged_df = merging.upsert_transactions(
        spark, write_report(tmp_path, price="unknown")
    )
    expected = [
        (f"{page}-{pos}", "inserted", None) for page in PAGES for pos in RECORDS
    ]
    assert_same_rows(
        collect_rows(merged_df.select("record_id", "action", "price_total")), expected
    )
    assert peak_bytes() < MAX_BYTES


def test_flat_table_type_conversion_uses_bounded_memory(spark, tmp_path, peak_bytes):
    flat_df = reports.reports_to_flat_table(
        spark, write_report(tmp_path, customer="unknown")
    )
    expected = [
        (page, pos, f"{page}-{pos}", None, pos) for page in PAGES for pos in RECORDS
    ]
    assert (
        sorted(
            flat_df.select(
                "page_seq", "record_pos", "id", "customer_name", "price_total"
            ).collect()
        )
        == expected
    )
    assert peak_bytes() < MAX_BYTES


def test_flat_table_batch_size_is_bounded(spark, tmp_path, largest_batch):
    flat_df = reports.reports_to_flat_table(spark, write_report(tmp_path))
    expected = [(page, pos, f"{page}-{pos}", pos) for page in PAGES for pos in RECORDS]
    assert (
        sorted(flat_df.select("page_seq", "record_pos", "id", "price_total").collect())
        == expected
    )
    assert largest_batch() < MAX_SENT_BYTES


@pytest.mark.parametrize("count", [200, 800])
def test_explode_batch_size_stays_bounded_as_page_count_grows(
    spark, largest_batch, count
):
    body = make_page_body([record(1, pos) for pos in RECORDS], 1, 1)
    records_df = explode_records(
        spark.range(count, numPartitions=1).withColumn("body", lit(body)),
        page_items(),
        [],
    )
    counts_df = records_df.groupBy("record_pos", "record").count()
    assert_same_rows(
        collect_rows(counts_df), [(pos, record(1, pos), count) for pos in RECORDS]
    )
    assert largest_batch() < MAX_SENT_BYTES


def test_batch_size_is_bounded_for_malformed_pages(spark, largest_batch):
    # Truncate a synthetic page to produce invalid JSON.
    body = make_page_body([record(1, pos) for pos in RECORDS], 1, 1)[:-9]
    pages_df = spark.range(len(PAGES), numPartitions=1).withColumns(
        {"status": lit(200), "body": lit(body)}
    )
    assert collect_rows(parse_report_pages(pages_df).groupBy("error").count()) == [
        ("invalid_json", len(PAGES))
    ]
    assert largest_batch() < MAX_SENT_BYTES


def test_existing_session_batch_limit_is_preserved(spark, no_batch_limit):
    spark.conf.set(ARROW_BATCH_LIMIT_KEY, "32m")
    explode_records(spark.range(1).withColumn("body", lit("{}")), page_items(), [])
    assert spark.conf.get(ARROW_BATCH_LIMIT_KEY) == "32m"
