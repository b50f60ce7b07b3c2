"""Durable tables stay consistent across crashes, restarts and replays."""

import datetime
import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pageloom import storage
from pageloom.commits import CommitLog, MergeOnReadTable
from pageloom.jobs.reports import ReportLandingZone
from pageloom.jobs.transactions import LatestTransactions, RefreshedTransactions
from pageloom.sources.client import Reply
from pageloom.sources.live import LiveService
from pageloom.sources.tables import RECORD_KEY, SCHEMAS, read_table
from pageloom.streaming.ingest import FeedStream, RequestStream
from pageloom.streaming.records import EvolvingTable, FlatCsvStream
from tests.checking import collect_rows
from tests.fake_service import (
    AUTH_URL,
    ScriptedService,
    make_feed_page_reply,
    make_token_reply,
    page_url,
    make_three_page_report,
)
from tests.odd_tables import API_URL, NOON, request, write_tables


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the commit with the given number fail once, after all of its tables are written."""
    original_move, commits_to_fail = storage.move, []

    def move_or_crash(spark, source, target):
        if commits_to_fail and target.endswith(f"commit-{commits_to_fail[0]:09d}"):
            commits_to_fail.clear()
            raise SimulatedCrash("stopped before the commit")
        original_move(spark, source, target)

    monkeypatch.setattr(storage, "move", move_or_crash)
    return commits_to_fail.append


@pytest.fixture
def files_read(monkeypatch):
    """Track the input files of every DataFrame that is written."""
    files = set()
    original_init = DataFrameWriter.__init__

    def tracking_init(writer, df):
        files.update(df.inputFiles())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", tracking_init)
    return files


def landed(spark, request_id, *records):
    rows = [
        (request_id, 1, pos, NOON, json.dumps(record))
        for pos, record in enumerate(records)
    ]
    return storage.create_local_df(spark, rows, SCHEMAS["landed_records"])


def make_record_version(record_id, day):
    return {"id": record_id, "modified_at": f"2024-03-{day:02d}T00:00:00Z"}


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    folder = storage.scratch_folder(spark, "x")
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    outer_df = storage.materialize(spark.range(1), "before")
    with storage.scratch_scope():
        scoped_df = storage.materialize(spark.range(1), "inside")
        persistent_df = storage.materialize(spark.range(1), "lasting", lasting=True)
    assert [
        storage.exists(spark, df.inputFiles()[0])
        for df in (outer_df, scoped_df, persistent_df)
    ] == [True, False, True]


def test_merge_on_read_table_is_consistent_across_snapshots(spark, tmp_path):
    log = CommitLog(spark, f"{tmp_path}/with space, and comma")
    table = MergeOnReadTable(
        log,
        "id BIGINT, n BIGINT",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        3,
    )
    for _ in range(7):
        with log.commit() as folder:
            table.stage(spark.range(2).selectExpr("id", "1L AS n"), folder)
    assert log.numbers("snapshot") == [3, 6]
    assert table.unmerged().count() == 4
    assert sorted(collect_rows(table.read())) == [(0, 7), (1, 7)]


def test_uncommitted_pages_are_invisible_and_retry_does_not_reopen_report(
    spark, tmp_path, stop_before_commit
):
    fake_service = ScriptedService(tmp_path, make_three_page_report())
    requests = read_table(
        spark, write_tables(tmp_path, report_requests=[request(1)]), "report_requests"
    )
    landing = ReportLandingZone(spark, f"{tmp_path}/landing")
    service = LiveService(fake_service.connection())
    stop_before_commit(2)
    with pytest.raises(SimulatedCrash):
        landing.ingest(requests, service)
    assert (
        landing.manifests().count(),
        landing.pages().count(),
        landing.outcomes().count(),
    ) == (1, 0, 0)

    landing.ingest(requests, service)
    calls = fake_service.calls()
    landing.ingest(requests, service)
    assert landing.pages().count() == 3 and landing.log.numbers() == [1, 2]
    assert (
        len(fake_service.calls()) == len(calls)
        and sum(call.url == API_URL for call in calls) == 1
    )


def test_restart_repeats_only_uncommitted_batch_of_live_calls(
    spark, tmp_path, stop_before_commit
):
    lobs = ["air", "car", "fees", "hotel", "rail"]
    fake_service = ScriptedService(
        tmp_path,
        {
            AUTH_URL: [make_token_reply()],
            **{f"{API_URL}/{lob}": [Reply(204)] for lob in lobs},
        },
    )
    data_dir = write_tables(
        tmp_path, report_requests=[request(n, lob=lob) for n, lob in enumerate(lobs)]
    )
    landing = ReportLandingZone(spark, f"{tmp_path}/landing")
    service = LiveService(fake_service.connection(), wave_size=2)
    stop_before_commit(2)
    with pytest.raises(SimulatedCrash):
        landing.open(read_table(spark, data_dir, "report_requests"), service)
    landing.open(read_table(spark, data_dir, "report_requests"), service)
    assert [
        sum(call.url == f"{API_URL}/{lob}" for call in fake_service.calls())
        for lob in lobs
    ] == [1, 1, 2, 2, 1]
    assert landing.manifests().count() == len(lobs)


def test_later_batch_does_not_rescan_completed_requests(spark, tmp_path, files_read):
    fake_service = ScriptedService(tmp_path, make_three_page_report())
    requests = read_table(
        spark,
        write_tables(tmp_path, report_requests=[request(1), request(2)]),
        "report_requests",
    )
    job = RequestStream(
        spark, f"{tmp_path}/job", LiveService(fake_service.connection())
    )
    for batch_df in (requests.filter("request_id = 1"), requests):
        existing_files = {file.as_uri() for file in tmp_path.glob("job/**/*.parquet")}
        files_read.clear()
        batch_df.write.mode("append").parquet(f"{tmp_path}/in")
        job.catch_up(spark.readStream.schema(requests.schema).parquet(f"{tmp_path}/in"))
    assert (
        existing_files
        and any(tmp_path.as_uri() in file for file in files_read)
        and not existing_files & files_read
    )
    assert sorted(collect_rows(job.read())) == [
        (n, "complete", "r3", 3, 3) for n in (1, 2)
    ]
    assert (
        job.pages().count() == 6
        and sum(call.url == API_URL for call in fake_service.calls()) == 2
    )


def test_later_batch_does_not_rescan_completed_feeds(spark, tmp_path, files_read):
    fake_service = ScriptedService(
        tmp_path, {page_url(n): [make_feed_page_reply(n)] for n in (1, 2)}
    )
    job = FeedStream(spark, f"{tmp_path}/job", LiveService(fake_service.connection()))
    for feed_id in (1, 2):
        job.subscribe(
            storage.create_local_df(
                spark, [(feed_id, page_url(feed_id))], "feed_id BIGINT, url STRING"
            )
        )
        files_read.clear()
        job.drain()
    delivered_files = [file for file in files_read if "/delivered/commit-" in file]
    assert (
        spark.read.schema("feed_id BIGINT")
        .parquet(*delivered_files)
        .filter("feed_id = 1")
        .isEmpty()
    )
    assert sorted(collect_rows(job.read().select("feed_id"))) == [(1,), (2,)]


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, stop_before_commit):
    table = LatestTransactions(spark, str(tmp_path))
    table.merge(
        landed(spark, 1, make_record_version("A", 2), make_record_version("B", 2)),
        RECORD_KEY,
    )
    batch_df = landed(
        spark,
        2,
        make_record_version("A", 3),
        make_record_version("B", 2),
        make_record_version("C", 1),
        {"id": "no time"},
    )
    stop_before_commit(2)
    with pytest.raises(SimulatedCrash):
        table.merge(batch_df, RECORD_KEY)
    assert sorted(collect_rows(table.read().select("record_id", "request_id"))) == [
        ("A", 1),
        ("B", 1),
    ]

    assert [table.merge(batch_df, RECORD_KEY) for _ in range(2)] == [2, None]
    assert sorted(collect_rows(table.read().select("record_id", "request_id"))) == [
        ("A", 2),
        ("B", 1),
        ("C", 2),
    ]
    assert collect_rows(table.quarantine().select("record")) == [('{"id": "no time"}',)]


def test_refresh_is_order_independent_and_idempotent(spark, tmp_path):
    later_request = request(
        2, start_date="2024-04-10", submitted_at=NOON + datetime.timedelta(1)
    )
    requests = read_table(
        spark,
        write_tables(tmp_path, report_requests=[request(1), later_request]),
        "report_requests",
    )
    older_df = landed(
        spark,
        1,
        {"order_date": "2024-04-01"},
        {"order_date": "2024-04-11"},
        {"order_date": "2024-05-01"},
    )
    table = RefreshedTransactions(spark, f"{tmp_path}/table")
    for batch_df in (
        landed(spark, 2, {"order_date": "2024-04-20"}),
        older_df,
        older_df,
    ):
        table.refresh(requests, batch_df)
    assert sorted(collect_rows(table.read().select(RECORD_KEY))) == [
        (1, 1, 0),
        (2, 1, 0),
    ]
    assert collect_rows(table.quarantine().select(RECORD_KEY)) == [(1, 1, 2)]
    assert table.log.numbers() == [1, 2]


def test_batch_replayed_after_commit_updates_state_without_duplicates(spark, tmp_path):
    class CrashAfterCommitStream(FlatCsvStream):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise SimulatedCrash("stopped after the commit")

    landed(spark, 1, {"id": "A"}).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(SCHEMAS["landed_records"]).parquet(
        f"{tmp_path}/in"
    )
    with pytest.raises(Exception, match="stopped after the commit"):
        CrashAfterCommitStream(spark, f"{tmp_path}/job", ["id"]).catch_up(stream)
    landed(spark, 1, {"id": "A"}, {"id": "B"}).write.mode("append").parquet(
        f"{tmp_path}/in"
    )
    job = FlatCsvStream(spark, f"{tmp_path}/job", ["id"])
    job.catch_up(stream)
    assert sorted(collect_rows(job.read().select("id"))) == [("A",), ("B",)]
    assert "RocksDB" in (tmp_path / "job/_checkpoint/offsets/0").read_text()


def test_interrupted_backfill_completes_on_rerun(spark, tmp_path, stop_before_commit):
    records = landed(spark, 1, *({"id": str(number)} for number in range(6))).coalesce(
        1
    )
    job = FlatCsvStream(spark, str(tmp_path), ["id"])
    stop_before_commit(1)
    with pytest.raises(Exception, match="stopped before the commit"):
        job.backfill(records, batches=2)
    assert job.read().count() == 3
    assert sorted(row.id for row in job.backfill(records, batches=2).collect()) == list(
        "012345"
    )


def test_schema_evolution_preserves_column_names(spark, tmp_path):
    job = EvolvingTable(spark, f"{tmp_path}/job")
    for request_id, record in enumerate(
        [{"note": "first"}, {"Note": "second", "note": "again"}]
    ):
        landed(spark, request_id, record).write.mode("append").parquet(f"{tmp_path}/in")
        job.catch_up(
            spark.readStream.schema(SCHEMAS["landed_records"]).parquet(f"{tmp_path}/in")
        )
    notes = job.read().select("request_id", "note", "note__2")
    assert sorted(collect_rows(notes)) == [(0, "first", None), (1, "again", "second")]


def test_feed_stream_resumes_pagination_and_fetches_each_page_once(spark, tmp_path):
    fake_service = ScriptedService(
        tmp_path,
        {page_url(n): [make_feed_page_reply(n, n % 4 + 1)] for n in range(1, 5)},
    )
    feeds = storage.create_local_df(
        spark, [(1, page_url(1))], "feed_id BIGINT, url STRING"
    )

    def make_job():
        stream = FeedStream(
            spark,
            f"{tmp_path}/job",
            LiveService(fake_service.connection()),
            pages_per_batch=3,
        )
        stream.subscribe(feeds)
        return stream

    first_job = make_job()
    first_job.catch_up(first_job.positions())
    assert first_job.read().count() == 3
    make_job().drain()
    assert sorted(collect_rows(first_job.read().select("page_seq", "url"))) == [
        (n, page_url(n)) for n in range(1, 5)
    ]
    assert len(fake_service.calls()) == 4
