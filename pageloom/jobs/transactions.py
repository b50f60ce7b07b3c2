"""Merge overlapping reports into one table, by upserting on transaction id or by overwriting date ranges.

Both strategies write only a batch's changes and commit them atomically, so an interrupted run leaves the
previous table readable. Both are idempotent: reapplying a batch is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, to_json, when

from pageloom.commits import CommitLog, MergeOnReadTable
from pageloom.operators.date_ranges import join_ranges
from pageloom.operators.flatten import deduplicate_records
from pageloom.operators.requests import DATE_TYPES, with_date_range
from pageloom.operators.skew import skew_join
from pageloom.operators.typed_records import with_typed_fields
from pageloom.operators.versions import IS_VERSION, latest_versions, with_version
from pageloom.sources.tables import RECORD_KEY
from pageloom.storage import materialize, write_table

_VERSIONS_SCHEMA = """record_id STRING, modified_at TIMESTAMP_NTZ, request_id BIGINT, price_total DOUBLE, record STRING,
    action STRING, commit_no BIGINT"""

_SCHEDULE_KEY = ["account_id", "lob", "date_type"]
_SCHEDULE_SCHEMA = "account_id BIGINT, lob STRING, date_type STRING"
_RANGES_SCHEMA = f"{_SCHEDULE_SCHEMA}, request_id BIGINT, submitted_at TIMESTAMP_NTZ, first_day DATE, last_day DATE"
_DAYS_SCHEMA = f"{_SCHEDULE_SCHEMA}, request_id BIGINT, txn_date DATE"
_DATED_RECORDS_SCHEMA = (
    f"{_DAYS_SCHEMA}, page_seq BIGINT, record_pos INT, record_id STRING, record STRING"
)


class LatestTransactions:
    """A table of the latest version of each transaction, including its full record."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = CommitLog(spark, folder)
        self.table = MergeOnReadTable(
            self.log, _VERSIONS_SCHEMA, lambda df: latest_versions(df, tie_breakers=[])
        )

    def merge(self, records: DataFrame, key_cols: Sequence[str]) -> int | None:
        """Upsert records with a new id or a strictly later version. Return the commit number, or None for a no-op.

        `key_cols` identifies the batch's records and breaks ties among them. Records that are not valid
        versions are quarantined exactly once.
        """
        # Group invalid records by origin, so a single pass both selects candidates and drops duplicates.
        origin = when(expr(f"NOT ({IS_VERSION})"), to_json(struct(*key_cols)))
        parsed = latest_versions(
            with_version(records).withColumn("origin", origin),
            key_cols,
            ["record_id", "origin"],
        )
        commit_no = self.log.next_number()
        parsed = materialize(parsed, "candidates")
        candidates = parsed.filter("origin IS NULL")
        existing = (
            self.table.unmerged()
            .groupBy("record_id")
            .agg(F.max("modified_at").alias("stored_at"))
        )
        changes = (
            candidates.join(existing, "record_id", "left")
            .filter("stored_at IS NULL OR modified_at > stored_at")
            .selectExpr(
                *("record_id", "modified_at", "request_id", "price_total", "record"),
                "nvl2(stored_at, 'updated', 'inserted') AS action",
                f"{commit_no}L AS commit_no",
            )
        )
        rejected = parsed.filter("origin IS NOT NULL").select("origin", "record")
        rejected = rejected.join(self.quarantine(), "origin", "anti")
        if commit_no > 1:
            changes = materialize(changes, "changes")
            if changes.isEmpty() and rejected.isEmpty():
                return None
        with self.log.commit(commit_no) as folder:
            self.table.stage(changes, folder)
            rejected.write.parquet(f"{folder}/quarantine")
        return commit_no

    def read(self) -> DataFrame:
        """Return one row per id, with the `action` and `commit_no` of the merge that last changed it."""
        return self.table.read()

    def quarantine(self) -> DataFrame:
        return self.log.read("quarantine", "origin STRING, record STRING")


class RefreshedTransactions:
    """A table of records with no usable key, where each request overwrites its date range within its schedule.

    A schedule is an (account, line of business, date type) combination. Records are append-only. A batch
    rewrites only the much smaller index of active (request, day) pairs, which is joined to the records on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = CommitLog(spark, folder)

    def refresh(self, requests: DataFrame, records: DataFrame) -> None:
        """Apply the requests that have records and have not been applied yet. Requests may arrive out of order.

        Records without a valid date inside their request's range are quarantined.
        """
        applied = self.log.read("ranges", _RANGES_SCHEMA)
        pending = requests.join(
            records.select("request_id").distinct(), "request_id"
        ).join(applied, "request_id", "anti")
        valid_ranges = (
            with_date_range(pending)
            .filter(col("date_type").isin(*DATE_TYPES))
            .select(applied.columns)
        )
        ranges = materialize(
            pending.select("request_id").join(valid_ranges, "request_id", "left"),
            "ranges",
        )
        if ranges.isEmpty():
            return
        deduplicated = deduplicate_records(skew_join(records, ranges, ["request_id"]))
        date_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in DATE_TYPES)
        dated_records = with_typed_fields(
            deduplicated, {"id": "string", **dict.fromkeys(DATE_TYPES, "date")}
        ).selectExpr(
            *(*_SCHEDULE_KEY, *RECORD_KEY, "record", "id AS record_id"),
            f"CASE date_type {date_cases} END AS txn_date",
            "if(txn_date BETWEEN first_day AND last_day, 'counted', 'quarantined') AS status",
        )
        with self.log.commit() as folder:
            dated_records.write.partitionBy("status").parquet(folder)
            accepted = (
                self.log.spark.read.schema(f"{_DAYS_SCHEMA}, status STRING")
                .parquet(folder)
                .filter("status = 'counted'")
            )
            days = (
                self._live_days()
                .unionByName(accepted.drop("status"))
                .drop("request_id")
                .distinct()
            )
            all_ranges = applied.unionByName(write_table(ranges, f"{folder}/ranges"))
            _get_latest_request_per_day(
                materialize(days, "days"), all_ranges
            ).write.parquet(f"{folder}/live_days")

    def read(self) -> DataFrame:
        records = self.log.read("status=counted", _DATED_RECORDS_SCHEMA)
        live_days = self._live_days()
        return skew_join(records, live_days, ["request_id", "txn_date"], "semi")

    def quarantine(self) -> DataFrame:
        return self.log.read("status=quarantined", _DATED_RECORDS_SCHEMA).select(
            *RECORD_KEY, "txn_date", "record"
        )

    def _live_days(self) -> DataFrame:
        return self.log.read_latest("live_days", _DAYS_SCHEMA)


def _get_latest_request_per_day(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the latest request covering each of `days`, even if that request returned no records for the day."""
    latest_run = F.max(struct("submitted_at", "request_id")).alias("run")
    distinct_ranges = ranges.groupBy(*_SCHEDULE_KEY, "first_day", "last_day").agg(
        latest_run
    )
    matched = join_ranges(
        days,
        distinct_ranges,
        _SCHEDULE_KEY,
        "txn_date",
        spread_by=[*_SCHEDULE_KEY, "txn_date"],
    )
    return matched.groupBy(*_SCHEDULE_KEY, "txn_date").agg(
        F.max("run")["request_id"].alias("request_id")
    )
