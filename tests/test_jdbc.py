"""Tests for JDBC publishing to an embedded database and for other SQL dialects. The credentials are fake."""

import pytest
from pageloom.sinks.jdbc import Database, SqlServer, configured_database, publish
from pageloom.storage import create_local_df
from tests.checking import collect_rows


@pytest.fixture(scope="module")
def database(spark):
    with configured_database(spark) as embedded_db:
        yield embedded_db


@pytest.fixture
def people(spark):
    return spark.range(0, 50, 1, 3).selectExpr(
        "id", "nullif(repeat('é ', int(id % 4)), 'é ') AS name"
    )


@pytest.fixture
def cluster(spark, monkeypatch):
    """Patch the session to report a local-cluster master (separate executor processes on the same machine)."""
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    return spark


def test_key_too_long_to_index_is_rejected_before_load(database, spark):
    with pytest.raises(ValueError, match="'name' of 'essays' can't be indexed"):
        database.load(
            spark.sql("SELECT repeat('x', 40000) AS name"), "essays", ["name"]
        )
    assert database.columns("essays") == []


def test_upsert_keeps_latest_version_and_rolls_back_on_failure(
    database, spark, monkeypatch
):
    def upsert(*rows):
        database.upsert(
            create_local_df(spark, rows, "id STRING, day INT, place INT"),
            "latest",
            "id",
            ["day", "place"],
        )
        return sorted(collect_rows(database.read("latest", "id", ["b"])))

    def fail_after_delete(self, *statements):
        original_execute(
            self,
            *(
                (statements[0], "NOT A STATEMENT")
                if statements[0].startswith("DELETE")
                else statements
            ),
        )

    initial_rows = [("a", 2, 2), ("b", 2, 2)]
    updates = [("a", 2, 3), ("b", 1, 9), ("longer", 0, 0)]
    original_execute = Database.execute
    assert upsert(*initial_rows) == initial_rows
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Syntax error"):
        patch.setattr(Database, "execute", fail_after_delete)
        upsert(*updates)
    assert upsert() == initial_rows
    assert (
        upsert(*updates)
        == upsert(*initial_rows)
        == [updates[0], initial_rows[1], updates[2]]
    )
    assert database.indexes("latest") == {"by_key@latest": ["id"]}


def test_load_is_retried_when_rows_are_duplicated(database, people, monkeypatch):
    original_count = Database.count
    tables_with_duplicates = []

    def count_after_task_retry(self, table):
        if not tables_with_duplicates:
            tables_with_duplicates.append(table)
            self.execute(
                f'INSERT INTO "{table}" SELECT * FROM "{table}" WHERE "id" < 9'
            )
        return original_count(self, table)

    monkeypatch.setattr(Database, "count", count_after_task_retry)
    database.load(people, "retried")
    assert database.count("retried") == 50
    assert database.columns(tables_with_duplicates[0]) == []


def test_settings_are_passed_through_and_repr_hides_password(spark):
    session = spark.newSession()
    for name, value in {
        "url": "jdbc:sqlserver://db.invalid",
        "password": "made-up",
        "encrypt": "true",
    }.items():
        session.conf.set(f"spark.pageloom.jdbc.{name}", value)
    with configured_database(session) as database:
        assert database.properties == {"password": "made-up", "encrypt": "true"}
        assert isinstance(database.dialect, SqlServer) and "made-up" not in repr(
            database
        )
