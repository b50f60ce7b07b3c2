"""Helpers for running plans and comparing their output with expected rows."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from pageloom.cli import get_plans
from pageloom.sources.tables import SCHEMAS
from tests.brute_force import calls, estimates, records, transactions
from tests.brute_force.common import JsonMatcher

# Exercise large-table code paths on small inputs: no broadcast joins, no partition coalescing, small Arrow batches.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@cache
def load_tables(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_plans(request, spark, data_dir):
    """Run the plans used by the module's selected tests and return (columns, rows) futures keyed by plan name.

    Plans run concurrently because small ones spend most of their time waiting on the Spark scheduler.
    """
    plans = get_plans()

    def run_plan(name):
        df = plans[name](spark, data_dir)
        return df.columns, collect_rows(df)

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    plan_names = dict.fromkeys(
        test.callspec.params["plan"]
        for test in module_tests
        if "plan" in test.fixturenames
    )
    with ThreadPoolExecutor(4, initializer=SparkSession.builder.getOrCreate) as pool:
        return {name: pool.submit(run_plan, name) for name in plan_names}


def get_physical_plan(df):
    """Return the physical plan as a string. If `df` has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_rows(actual, expected):
    """Assert multiset equality, comparing floats to 12 significant digits and JSON strings by parsed value."""
    expected = list(expected)
    json_indices = {
        index
        for row in expected
        for index, cell in enumerate(row)
        if isinstance(cell, JsonMatcher)
    }

    def normalize_cell(index, cell):
        if index in json_indices and isinstance(cell, str):
            cell = JsonMatcher(json.loads(cell))
        return f"{cell:.12g}" if isinstance(cell, float) else repr(cell)

    def to_multiset(rows):
        return Counter(
            tuple(normalize_cell(*cell) for cell in enumerate(row)) for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    surplus = sorted(actual_counts - expected_counts)
    missing = sorted(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_brute_force(plan_name, rows, data_dir):
    tables = load_tables(data_dir)
    if hasattr(estimates, plan_name):
        getattr(estimates, plan_name)(tables, rows)
        return
    (module,) = (
        module
        for module in (calls, records, transactions)
        if hasattr(module, plan_name)
    )
    assert_same_rows(rows, getattr(module, plan_name)(tables))
