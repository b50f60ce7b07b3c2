import pytest

from pageloom import cli
from pageloom.sources.recorded import RecordedService
from tests.checking import assert_matches_brute_force, collect_rows


def test_list_prints_every_plan_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(cli.get_plans())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_output_tables_and_saves_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "run",
            "validate_requests",
            odd_dir,
            "--output",
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {"clean", "flagged"}
    assert_matches_brute_force(
        "validate_requests",
        collect_rows(spark.read.parquet(f"{tmp_path}/result")),
        odd_dir,
    )


def test_set_option_converts_values_to_parameter_types(spark, odd_dir, tmp_path):
    date_range_args = ["--set", "start=2024-04-02", "--set", "end=2024-04-02"]
    cli.main(
        [
            "run",
            "filter_dates",
            odd_dir,
            *date_range_args,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert {
        str(row.txn_date) for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {"2024-04-02"}


def test_output_option_is_rejected_for_plan_without_outputs(odd_dir, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["run", "filter_lob", odd_dir, "--output", str(tmp_path)])


def test_connection_settings_are_loaded_from_file(
    spark, odd_dir, tmp_path, monkeypatch
):
    connections = []

    def make_recorded_service(connection):
        connections.append(connection)
        return RecordedService(spark, odd_dir)

    monkeypatch.setattr(cli, "LiveService", make_recorded_service)
    (tmp_path / "service.toml").write_text(
        'timeout_seconds = 9\n[headers]\nAccept = "application/json"\n'
    )
    options = [
        "--connection",
        f"{tmp_path}/service.toml",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["run", "link_feed_ingest", odd_dir, *options])
    assert [(conn.timeout_seconds, conn.headers) for conn in connections] == [
        (9, {"Accept": "application/json"})
    ]
    assert_matches_brute_force(
        "link_feed_ingest",
        collect_rows(spark.read.parquet(f"{tmp_path}/out/records")),
        odd_dir,
    )
