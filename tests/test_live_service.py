"""Live calls made from executor tasks match the recorded service, given the same responses."""

import json

import pytest

from pageloom.jobs.reports import ReportLandingZone, export_reports
from pageloom.plans import feeds, reports
from pageloom.sources.client import Reply
from pageloom.sources.formats import register_formats
from pageloom.sources.live import LiveService
from pageloom.sources.recorded import RecordedService
from pageloom.sources.service import initial_feed_positions, initial_report_positions
from pageloom.sources.tables import read_table
from tests.brute_force import calls
from tests.checking import assert_same_rows, load_tables, collect_rows
from tests.fake_service import (
    AUTH_URL,
    ScriptedService,
    make_feed_page_reply,
    make_token_reply,
    page,
    page_url,
    make_three_page_report,
)
from tests.odd_tables import (
    API_URL,
    NOON,
    generate_edge_case_rows,
    request,
    write_tables,
)

REPORT_PARAMS = {
    "api_url": API_URL,
    "start_date": "2024-04-01",
    "end_date": "2024-04-30",
}


def assert_live_matches_recorded(live_df, recorded_df):
    assert live_df.dtypes == recorded_df.dtypes
    assert_same_rows(collect_rows(live_df), collect_rows(recorded_df))


@pytest.fixture(scope="module")
def twins(spark, tmp_path_factory):
    """Build a live and a recorded service from the same responses.

    Each request gets unique URLs, since a live call carries no request ID.
    """
    rows = generate_edge_case_rows(seed=5)
    for reply in {
        id(row): row for row in rows["open_replies"] + rows["page_replies"]
    }.values():
        base_url = f"https://reports.invalid/{reply['request_id']}/"
        reply["url"] = base_url + reply.get("url", "")
        reply["body"] = (reply.get("body") or "").replace(
            '"href": "', f'"href": "{base_url}'
        )
    request_ids = range(1, 101)
    rows["report_requests"] = [
        request(n, api_url=f"https://reports.invalid/{n}/") for n in request_ids
    ]
    rows["token_replies"] = [
        {
            "request_id": n,
            "attempt": 1,
            "received_at": NOON,
            **make_token_reply()._asdict(),
        }
        for n in request_ids
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("twins"), **rows)

    replies = {AUTH_URL: [make_token_reply()]}
    for source in ("open", "page", "link"):
        for call_key, attempts in calls.calls(load_tables(data_dir), source).items():
            url = (
                f"https://reports.invalid/{call_key[0]}/"
                if source == "open"
                else call_key[-1]
            )
            replies[url] = [Reply(*map(row.get, Reply._fields)) for row in attempts]
    live = LiveService(
        ScriptedService(tmp_path_factory.mktemp("calls"), replies).connection()
    )
    return (
        live,
        RecordedService(spark, data_dir),
        lambda name: read_table(spark, data_dir, name),
    )


def test_auth_manifests_and_report_pagination_match_recorded(twins):
    live, recorded, load_table = twins
    assert_live_matches_recorded(
        live.authorize(load_table("report_requests")),
        recorded.authorize(load_table("report_requests")),
    )
    manifests = live.open_reports(load_table("report_requests"))
    assert_live_matches_recorded(
        manifests, recorded.open_reports(load_table("report_requests"))
    )
    live_result = live.walk_reports(initial_report_positions(manifests))
    assert {row.ending for row in live_result.positions.collect()} == {
        "complete",
        "stopped",
        "failed",
    }
    for live_df, recorded_df in zip(
        live_result, recorded.walk_reports(initial_report_positions(manifests))
    ):
        assert_live_matches_recorded(live_df, recorded_df)


def test_single_page_fetches_match_recorded(twins):
    live, recorded, load_table = twins
    page_calls = load_table("page_replies").select("request_id", "url").distinct()
    urls = load_table("link_replies").select("url").distinct()
    assert_live_matches_recorded(
        live.fetch_pages(page_calls), recorded.fetch_pages(page_calls)
    )
    is_reachable = "outcome != 'unreachable'"
    assert_live_matches_recorded(
        live.fetch_link_pages(urls).filter(is_reachable),
        recorded.fetch_link_pages(urls).filter(is_reachable),
    )


def test_feed_pagination_matches_recorded(spark, twins, tmp_path):
    _, recorded, load_table = twins
    fetched_pages = calls.fetch_link_pages(load_tables(recorded.data_dir))
    final_replies = {
        url: [Reply(status, body, link_header)]
        for url, *_, status, link_header, body in fetched_pages
    }
    live = LiveService(ScriptedService(tmp_path, final_replies).connection())
    start_positions = initial_feed_positions(load_table("link_feeds"))
    limited_positions = start_positions.selectExpr("*", "2L AS page_limit")
    first_result = live.walk_feeds(limited_positions)
    resume_args = first_result.positions.filter("ending IS NULL"), first_result.pages
    for live_df, recorded_df in zip(
        first_result + live.walk_feeds(*resume_args),
        recorded.walk_feeds(limited_positions) + recorded.walk_feeds(*resume_args),
    ):
        assert_live_matches_recorded(live_df, recorded_df)


def test_export_is_idempotent_skips_bad_targets_and_stores_no_secrets(spark, tmp_path):
    fake_service = ScriptedService(tmp_path, make_three_page_report())
    valid_request = request(
        1, target_path="out/a", response_format="CSV", includes="a, b"
    )
    data_dir = write_tables(
        tmp_path, report_requests=[valid_request, request(2, target_path="gone/")]
    )
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("report_requests", "export_folders")
    ]
    for _ in range(2):
        outcomes = export_reports(
            *inputs, LiveService(fake_service.connection()), f"{tmp_path}/root"
        )
        assert sorted(collect_rows(outcomes)) == [
            (1, "complete", 3, 3, "csv", "out/a.csv"),
            (2, "bad_target", 0, 0, "json", None),
        ]

    (open_call,) = [call for call in fake_service.calls() if call.url == API_URL]
    assert json.loads(open_call.body) == {
        "start_date": "2024-04-01",
        "end_date": "2024-04-30",
        "includes": ["a", " b"],
    }
    assert sum(call.method == "GET" for call in fake_service.calls()) == 3
    assert [
        file.read_text() for file in tmp_path.glob("root/exports/out/a.csv/*/part-*")
    ] == ["id\nT1\nT2\nT3\n"]
    stored_rows = [
        spark.read.parquet(str(file)).collect()
        for file in (tmp_path / "root").rglob("part-*.parquet")
    ]
    assert "made-up" not in repr(stored_rows)


def test_resume_fetches_only_missing_pages(spark, tmp_path_factory):
    failing_service = ScriptedService(
        tmp_path_factory.mktemp("broken"),
        make_three_page_report() | {page_url(2): [Reply(404)]},
    )
    healthy_service = ScriptedService(
        tmp_path_factory.mktemp("mended"), make_three_page_report()
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"), report_requests=[request(1)]
    )
    landing = ReportLandingZone(spark, f"{data_dir}/landing")
    landing.ingest(
        read_table(spark, data_dir, "report_requests"),
        LiveService(failing_service.connection()),
    )
    landing.resume(LiveService(healthy_service.connection()), run_no=2)
    assert [call.url for call in healthy_service.calls()] == [
        AUTH_URL,
        page_url(2),
        page_url(3),
    ]
    assert sorted(collect_rows(landing.pages().select("page_seq", "run_no"))) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert collect_rows(landing.outcomes()) == [(1, "complete", "r3", 3, 3)]


def test_rest_report_data_source(spark, tmp_path):
    replies = make_three_page_report() | {
        f"{API_URL}/rail": [Reply(204)],
        f"{API_URL}/car": [Reply(403)],
    }
    register_formats(spark, ScriptedService(tmp_path, replies).connection())

    def read_reports(*lobs, **options):
        requests_json = json.dumps([{"lob": lob} for lob in lobs])
        return spark.read.format("rest_report").load(
            each=requests_json, **REPORT_PARAMS, **options
        )

    pages = read_reports("rail", "all").select("request_id", "page_seq", "body")
    assert collect_rows(pages) == [(2, n, page(n).body) for n in (1, 2, 3)]
    assert read_reports("car", "all", on_error="stop").count() == 3
    with pytest.raises(Exception, match="ended 'refused'"):
        read_reports("car").collect()


def test_rest_links_data_source(spark, tmp_path):
    replies = {
        page_url(n): [make_feed_page_reply(n, n + 1 if n < 5 else None)]
        for n in range(1, 6)
    }
    register_formats(spark, ScriptedService(tmp_path, replies).connection())
    pages = spark.read.format("rest_links").load(url=page_url(1))
    assert collect_rows(pages.select("page_seq", "url")) == list(enumerate(replies, 1))


def test_fetching_urls_does_not_leak_credentials_to_other_hosts(spark, tmp_path):
    urls = [page_url(1), "https://other.invalid/1"]
    data_dir = write_tables(
        tmp_path,
        report_requests=[request(1)],
        link_feeds=[{"feed_id": 1, "url": page_url(2)}],
        page_replies=[{"request_id": 1, "url": url} for url in urls]
        + [{"request_id": 2, "url": urls[1]}],
        link_replies=[{"url": url} for url in urls],
    )
    fake_service = ScriptedService(
        tmp_path, {AUTH_URL: [make_token_reply()], **dict.fromkeys(urls, [page(1)])}
    )
    service = LiveService(
        fake_service.connection(
            bearer_token_env="TEST_FEED_TOKEN", headers={"X-Key": "made-up-key"}
        )
    )
    for plan in (reports.fetch_pages, feeds.fetch_link_pages):
        assert {
            row.outcome for row in plan(spark, data_dir, service=service).collect()
        } == {"ok"}
    assert [
        call.url for call in fake_service.calls() if "made-up" in repr(call.headers)
    ] == [page_url(1)] * 2
