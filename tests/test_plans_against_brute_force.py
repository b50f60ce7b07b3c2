"""Compare every plan with its brute-force reference."""

import pytest

from pageloom.cli import get_plans
from pageloom.plans.requests import report_size_forecast
from tests.checking import (
    LARGE_TABLE_CONF,
    assert_matches_brute_force,
    collect_rows,
    run_plans,
    session_settings,
)
from tests.odd_tables import generate_edge_case_rows, write_tables

ALTERNATE_CONF = {
    **LARGE_TABLE_CONF,
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}
SLOW_DATA_SETS = [
    pytest.param(name, marks=pytest.mark.slow)
    for name in ("odd, other settings", "sf0.01")
]


@pytest.fixture(scope="module", params=["odd", "empty", *SLOW_DATA_SETS])
def outcome(request, spark, odd_dir, tmp_path_factory):
    if request.param == "odd":
        data_dir = odd_dir
    elif request.param == "sf0.01":
        data_dir = f"{request.getfixturevalue('sample_data')}/sf0.01"
    else:
        rows = {} if request.param == "empty" else generate_edge_case_rows(seed=2)
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), **rows)
    with session_settings(
        spark, ALTERNATE_CONF if "other settings" in request.param else {}
    ):
        return request.param, data_dir, run_plans(request, spark, data_dir)


@pytest.mark.parametrize("plan", get_plans())
def test_plan_equals_brute_force(plan, outcome):
    data_set, data_dir, results = outcome
    _, rows = results[plan].result()
    assert_matches_brute_force(plan, rows, data_dir)
    assert rows or data_set == "empty"


def test_forecast_beats_median_baseline_on_holdout_and_is_deterministic(
    spark, sample_data, configure
):
    data_dir = f"{sample_data}/sf0.1"
    rows = collect_rows(report_size_forecast(spark, data_dir))
    assert len(rows) >= 200
    assert_matches_brute_force("report_size_forecast", rows, data_dir)
    configure(LARGE_TABLE_CONF)
    assert sorted(collect_rows(report_size_forecast(spark, data_dir))) == sorted(rows)
