"""Compare one plan of each kind with its brute-force reference, using the large-table code paths."""

import pytest

from pageloom.sources import tables
from tests.checking import (
    LARGE_TABLE_CONF,
    assert_matches_brute_force,
    run_plans,
    session_settings,
)

PLANS = [
    "flatten_leaves",
    "report_to_csv",
    "link_feed_ingest",
    "serve_requests",
    "report_diff",
    "write_csv",
]


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    with session_settings(
        spark, LARGE_TABLE_CONF
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "_SMALL_BYTES_PER_CORE", 0)
        return run_plans(request, spark, odd_dir)


@pytest.mark.parametrize("plan", PLANS)
def test_plan_equals_brute_force(plan, results, odd_dir):
    assert_matches_brute_force(plan, results[plan].result()[1], odd_dir)
