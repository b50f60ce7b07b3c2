"""Plans that fetch reports: authenticate, open, paginate, land and export.

Each plan calls the given `service`, or replays the responses recorded in `data_dir` if none is provided.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, when

from pageloom.functions.dates import is_before
from pageloom.jobs.reports import ReportLandingZone, export_reports, write_flat_table
from pageloom.operators import completeness
from pageloom.operators.pages import PAGE_CALL_KEY, with_page
from pageloom.operators.requests import export_format
from pageloom.operators.skew import skew_join
from pageloom.operators.typed_records import with_record_id
from pageloom.sinks.exports import ExportRoot
from pageloom.sinks.json_files import describe_pages
from pageloom.sources.recorded import RecordedService
from pageloom.sources.service import Service, initial_report_positions
from pageloom.sources.tables import PAGE_KEY, read_repartitioned, read_table
from pageloom.storage import scratch_folder, write_table


def authorize_requests(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Authenticate each run with its client credentials and return the outcome and attempt number."""
    return (service or RecordedService(spark, data_dir)).authorize(
        _read_requests(spark, data_dir)
    )


def open_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Open each report and return its manifest (report ID, declared totals, first URL), persisted to avoid reopening."""
    landing = ReportLandingZone(spark, output or scratch_folder(spark, "reports"))
    landing.open(
        _read_requests(spark, data_dir), service or RecordedService(spark, data_dir)
    )
    return landing.manifests().drop("api_url")


def fetch_pages(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Run each logged page call under the retry policy and return its outcome, with the response body on success.

    A live call sends the token only if its URL has the same origin as its request's `api_url`.
    """
    calls = read_table(spark, data_dir, "page_replies").select(PAGE_CALL_KEY).distinct()
    if service:
        calls = skew_join(
            calls,
            _read_requests(spark, data_dir).select("request_id", "api_url"),
            ["request_id"],
            "left",
        )
    return (service or RecordedService(spark, data_dir)).fetch_pages(calls)


def report_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Return each opened report's pages in link order, with its final pagination status. Lands the raw pages."""
    pages = _ingest_all_reports(
        spark, data_dir, output or scratch_folder(spark, "reports"), service
    ).pages_with_ending()
    return pages.select(
        *PAGE_KEY, "url", "current_page", "total_pages", "records", "ending"
    )


def report_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Run the end-to-end report job for every request, from validating its target to writing CSV or JSON."""
    return export_reports(
        _read_requests(spark, data_dir),
        read_table(spark, data_dir, "export_folders"),
        service or RecordedService(spark, data_dir),
        output or scratch_folder(spark, "report-export"),
    )


def deliver_named_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
    first_run_before: datetime.date = datetime.date(2024, 12, 9),
) -> DataFrame:
    """Export two batches to the same root and return the CSV rows and JSON records at each export path."""
    output, service = output or scratch_folder(
        spark, "named-exports"
    ), service or RecordedService(spark, data_dir)
    requests = _read_requests(spark, data_dir)
    folders = read_table(spark, data_dir, "export_folders")
    in_first_run = is_before("submitted_at", first_run_before)
    first_run, second_run = (
        export_reports(requests.filter(cond), folders, service, output)
        for cond in (in_first_run, ~in_first_run)
    )
    paths = first_run.union(second_run).filter("export_path IS NOT NULL")
    lines = ExportRoot(spark, f"{output}/exports").read(paths, split_pages=True)
    is_csv = col("export_path").endswith(".csv")
    rows = lines.withColumns(
        {"line": when(is_csv, col("line")), "record": when(~is_csv, col("line"))}
    )
    return with_record_id(rows).select(
        "export_path", "row_no", "location", "line", "record_id", "record"
    )


def report_to_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Flatten and export each CSV report with its own header, and return the lines read back from its files."""
    return _export_by_request(spark, data_dir, "csv", output, service).select(
        "request_id", "row_no", "line"
    )


def report_to_json(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Export each JSON report as one array per page and summarize the written pages. Unknown formats default to JSON."""
    lines = _export_by_request(spark, data_dir, "json", output, service)
    return describe_pages(
        lines.selectExpr("request_id", "row_no AS page_seq", "line AS page_json")
    )


def reports_to_flat_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
    start: datetime.date = datetime.date(2024, 4, 1),
    end: datetime.date = datetime.date(2024, 9, 30),
) -> DataFrame:
    """Write one flat, typed table of the transactions in complete reports, filtered to an order date range."""
    output = output or scratch_folder(spark, "flat-table")
    return write_flat_table(
        _ingest_all_reports(spark, data_dir, f"{output}/landing", service),
        start,
        end,
        output,
    )


def report_ingest_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
    stop_at: datetime.date = datetime.date(2024, 12, 9),
) -> DataFrame:
    """Run a partial ingestion and two restarts, and return the landed pages. The second restart is a no-op."""
    output = output or scratch_folder(spark, "reports")
    service = service or RecordedService(spark, data_dir)
    requests = _read_requests(spark, data_dir)
    for run_no, batch in enumerate(
        [requests.filter(is_before("submitted_at", stop_at)), requests, requests], 1
    ):
        ReportLandingZone(spark, output).ingest(batch, service, run_no)
    return (
        ReportLandingZone(spark, output)
        .pages()
        .select(*PAGE_KEY, "url", "records", "run_no")
    )


def resume_broken_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Resume failed pagination without reopening the reports, and return the newly fetched pages."""
    landing = _ingest_all_reports(
        spark, data_dir, output or scratch_folder(spark, "reports"), service
    )
    landing.resume(
        service or RecordedService(spark, data_dir, any_attempt=True), run_no=2
    )
    return (
        landing.pages_with_ending()
        .filter("run_no = 2")
        .select(*PAGE_KEY, "url", "records", "ending")
    )


def reconcile_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Reconcile each manifest's declared totals with the pages fetched from that manifest. Writes `completeness`."""
    output = output or scratch_folder(spark, "reconciled")
    service = service or RecordedService(spark, data_dir)
    landing = ReportLandingZone(spark, f"{output}/landing")
    landing.open(_read_requests(spark, data_dir), service)
    manifests = landing.manifests()
    pages = service.walk_reports(initial_report_positions(manifests)).pages
    return write_table(
        completeness.reconcile(manifests, pages), f"{output}/completeness"
    )


def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the page ranges that no logged attempt returned, so they can be refetched."""
    pages = with_page(read_repartitioned(spark, data_dir, "page_replies"))
    return completeness.find_missing_page_ranges(open_reports(spark, data_dir), pages)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")


def _ingest_all_reports(
    spark: SparkSession, data_dir: str, folder: str, service: Service | None
) -> ReportLandingZone:
    landing = ReportLandingZone(spark, folder)
    landing.ingest(
        _read_requests(spark, data_dir), service or RecordedService(spark, data_dir)
    )
    return landing


def _export_by_request(
    spark: SparkSession,
    data_dir: str,
    file_format: str,
    output: str | None,
    service: Service | None,
) -> DataFrame:
    """Export the reports of one format, each to a target named after its request, and read the lines back."""
    output = output or scratch_folder(spark, f"reports-{file_format}")
    runs = (
        _read_requests(spark, data_dir)
        .withColumn("export_format", export_format())
        .filter(col("export_format") == file_format)
        .withColumn("export_path", concat_ws(".", "request_id", "export_format"))
    )
    landing = ReportLandingZone(spark, f"{output}/landing")
    exports = ExportRoot(spark, f"{output}/exports")
    landing.ingest(runs, service or RecordedService(spark, data_dir))
    landing.export(runs, exports)
    return exports.read().withColumn(
        "request_id", expr("bigint(substring_index(export_path, '.', 1))")
    )
