"""Ingest reports exactly once into a landing zone, then export them or write them as a flat table."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct

from pageloom.commits import CommitLog
from pageloom.operators.filters import filter_dates
from pageloom.operators.pages import PAGE_RECORDS_FIELD, explode_records, page_items
from pageloom.operators.requests import resolve_export_targets
from pageloom.operators.skew import skew_join, with_prefix_sums
from pageloom.operators.typed_records import (
    TRANSACTION_FIELDS,
    flat_column_names,
    with_typed_fields,
)
from pageloom.sinks.exports import ExportRoot
from pageloom.sources.service import (
    MANIFEST_SCHEMA,
    REPORT_PAGE_SCHEMA,
    REPORT_POSITION_SCHEMA,
    Service,
    initial_report_positions,
)
from pageloom.sources.tables import PAGE_KEY, RECORD_KEY
from pageloom.storage import materialize, scratch_scope

LANDED_PAGES_SCHEMA = f"{REPORT_PAGE_SCHEMA}, run_no INT"
OUTCOMES_SCHEMA = (
    "request_id BIGINT, outcome STRING, report_id STRING, pages BIGINT, records BIGINT"
)
EXPORTABLE_CONDITION = "outcome IN ('complete', 'stopped') AND records > 0"


class ReportLandingZone:
    """A landing folder that stores the manifests, raw pages and pagination positions of fetched reports.

    Manifests are committed before any page is fetched, and pages are committed atomically with their positions.
    After an interruption, the next run never reopens an ingested report or exposes or duplicates partial writes.
    API calls are committed in batches of the service's `wave_size`, so an interruption or a lost task repeats at
    most one batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = CommitLog(spark, folder)

    def open(self, requests: DataFrame, service: Service) -> None:
        """Open the reports that have no manifest yet."""
        for batch in _iter_request_batches(
            self._without(requests, "manifests"), service.wave_size
        ):
            with scratch_scope(), self.log.commit() as folder:
                service.open_reports(batch).write.parquet(f"{folder}/manifests")

    def ingest(self, requests: DataFrame, service: Service, run_no: int = 1) -> None:
        """Open and paginate the report of every request with no outcome yet, tagging new pages with `run_no`."""
        self.open(requests, service)
        self._walk(
            self._without(initial_report_positions(self.manifests()), "positions"),
            service,
            run_no,
        )

    def resume(self, service: Service, run_no: int) -> None:
        """Resume pagination of incomplete reports from their saved URLs."""
        incomplete = self.positions().filter("ending != 'complete' AND url IS NOT NULL")
        self._walk(incomplete, service, run_no, already_read=self.pages())

    def manifests(self) -> DataFrame:
        return self.log.read("manifests", MANIFEST_SCHEMA)

    def pages(self) -> DataFrame:
        return self.log.read("pages", LANDED_PAGES_SCHEMA)

    def positions(self) -> DataFrame:
        """Return the latest pagination position for each request."""
        positions = self.log.read(
            "positions", f"{REPORT_POSITION_SCHEMA}, commit_no BIGINT"
        )
        if len(self.log.numbers("positions")) > 1:
            latest = max_by(struct(*positions.columns[1:]), "commit_no")
            positions = (
                positions.groupBy("request_id")
                .agg(latest.alias("latest"))
                .select("request_id", "latest.*")
            )
        return positions.drop("commit_no")

    def pages_with_ending(self) -> DataFrame:
        return skew_join(
            self.pages(),
            self.positions().select("request_id", "ending"),
            ["request_id"],
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome, page count and record count of each finished request.

        The outcome is the pagination `ending` if there is one, otherwise the result of opening the report.
        """
        joined = self.manifests().join(self.positions(), "request_id", "left")
        return joined.filter("outcome != 'ok' OR ending IS NOT NULL").selectExpr(
            "request_id",
            "coalesce(ending, outcome) AS outcome",
            "report_id",
            "coalesce(pages, 0) AS pages",
            "coalesce(records, 0) AS records",
        )

    def export(self, runs: DataFrame, exports: ExportRoot) -> None:
        """Export the `runs` whose report ended as `complete` or `stopped` and has at least one record."""
        exportable = (
            self.positions()
            .withColumnRenamed("ending", "outcome")
            .filter(EXPORTABLE_CONDITION)
        )
        exports.export(
            runs.join(exportable, "request_id", "semi"),
            self.pages(),
            PAGE_RECORDS_FIELD,
        )

    def _without(self, df: DataFrame, table: str) -> DataFrame | None:
        """Anti-join `df` with `table` on `request_id`. Return None if an earlier run left nothing to process."""
        if not self.log.latest(table):
            return df
        remaining = df.join(
            self.log.read(table, "request_id BIGINT"), "request_id", "anti"
        )
        return None if remaining.isEmpty() else remaining

    def _walk(
        self,
        start_positions: DataFrame | None,
        service: Service,
        run_no: int,
        already_read: DataFrame | None = None,
    ) -> None:
        for batch in _iter_request_batches(start_positions, service.wave_size):
            commit_no = self.log.next_number()
            with scratch_scope(), self.log.commit(commit_no) as folder:
                pages, positions = service.walk_reports(batch, already_read)
                pages.withColumn("run_no", lit(run_no)).write.parquet(f"{folder}/pages")
                positions.withColumn(
                    "commit_no", lit(commit_no).cast("bigint")
                ).write.parquet(f"{folder}/positions")


def _iter_request_batches(
    df: DataFrame | None, batch_size: int | None
) -> Iterator[DataFrame]:
    """Split `df` into batches of `batch_size` rows in `request_id` order, or one batch if `batch_size` is None."""
    if df is None or batch_size is None:
        return iter([] if df is None else [df])
    numbered = materialize(
        with_prefix_sums(df, [], ["request_id"], {"_place": lit(1)}), "waves"
    )
    offsets = range(0, numbered.count(), batch_size)
    return (
        numbered.filter(col("_place").between(offset, offset + batch_size - 1)).drop(
            "_place"
        )
        for offset in offsets
    )


def export_reports(
    requests: DataFrame, folders: DataFrame, service: Service, output_root: str
) -> DataFrame:
    """Run the report job end to end: validate targets, authenticate, open, paginate, and export as CSV or JSON.

    `folders` lists the target folders that exist. Returns one row per request with its outcome and, if it was
    exported, its `export_path`. Reruns are incremental and only fetch and export new data.
    """
    spark = requests.sparkSession
    targets = resolve_export_targets(requests, folders)
    valid_targets = targets.filter("error IS NULL")
    landing = ReportLandingZone(spark, f"{output_root}/landing")
    landing.ingest(valid_targets, service)
    landing.export(valid_targets, ExportRoot(spark, f"{output_root}/exports"))
    return targets.join(landing.outcomes(), "request_id", "left").selectExpr(
        "request_id",
        "nvl2(error, 'bad_target', outcome) AS outcome",
        "coalesce(pages, 0) AS pages",
        "coalesce(records, 0) AS records",
        "export_format",
        f"if({EXPORTABLE_CONDITION}, export_path, NULL) AS export_path",
    )


def write_flat_table(
    landing: ReportLandingZone, start: datetime.date, end: datetime.date, folder: str
) -> DataFrame:
    """Parse the records of complete reports and write those with an order date in range to `<folder>/transactions`.

    The output is partitioned by line of business, and each `lob_folder=<lob>` partition can be read on its own.
    Values that are not safe folder names share `lob_folder=_other`. Invalid records go to `<folder>/quarantine`.
    """
    pages = landing.pages_with_ending().filter("ending = 'complete'")
    typed = with_typed_fields(
        explode_records(pages, page_items(), PAGE_KEY), TRANSACTION_FIELDS
    )
    columns = [*RECORD_KEY, *flat_column_names(TRANSACTION_FIELDS)]
    typed = materialize(
        typed.selectExpr(*columns, "problem", "nvl2(problem, record, NULL) AS record"),
        "typed",
    )
    typed.filter("problem IS NOT NULL").select(
        *RECORD_KEY, "problem", "record"
    ).write.parquet(f"{folder}/quarantine")
    valid_records = filter_dates(typed.filter("problem IS NULL"), start, end).select(
        columns
    )
    by_lob = valid_records.withColumn(
        "lob_folder", expr(r"if(lob RLIKE r'^[a-z]{1,64}\z', lob, '_other')")
    )
    by_lob.write.partitionBy("lob_folder").parquet(f"{folder}/transactions")
    return (
        typed.sparkSession.read.schema(by_lob.schema)
        .parquet(f"{folder}/transactions")
        .select(columns)
    )
