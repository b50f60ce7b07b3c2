"""Plans for report requests: API payloads, export targets, validation, coverage gaps and size forecasts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from pageloom.functions.dates import is_before
from pageloom.operators import forecast, requests
from pageloom.sources.tables import RECORD_KEY, read_table
from pageloom.storage import materialize, scratch_folder, write_table


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL and JSON body of the API call that opens each report."""
    return requests.build_requests(read_table(spark, data_dir, "report_requests"))


def resolve_export_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's export format and path, or an error if its target is invalid."""
    targets = requests.resolve_export_targets(
        read_table(spark, data_dir, "report_requests"),
        read_table(spark, data_dir, "export_folders"),
    )
    return targets.select(
        "request_id", "export_format", "format_defaulted", "error", "export_path"
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate request options before any API call is made and return one row per problem.

    Writes valid requests to the `clean` table and invalid requests to `flagged`.
    """
    output = output or scratch_folder(spark, "validated-requests")
    validated = requests.with_validation_problems(
        read_table(spark, data_dir, "report_requests")
    )
    validated.filter("size(problems) = 0").drop("problems").write.parquet(
        f"{output}/clean"
    )
    flagged = write_table(validated.filter("size(problems) > 0"), f"{output}/flagged")
    return flagged.select("request_id", explode("problems").alias("problem"))


def request_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges that each account's scheduled reports missed, for backfilling."""
    return requests.find_coverage_gaps(read_table(spark, data_dir, "report_requests"))


def report_size_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime.date = datetime.date(2024, 9, 1),
) -> DataFrame:
    """Train on reports submitted before `train_before` and return predicted and actual record counts for the rest.

    Writes the trained model to the `model` table and uses it for scoring.
    """
    output = output or scratch_folder(spark, "size-forecast")
    record_keys = (
        read_table(spark, data_dir, "landed_records").select(RECORD_KEY).distinct()
    )
    record_counts = record_keys.groupBy("request_id").agg(
        count("*").alias("actual_records")
    )
    labeled = materialize(
        read_table(spark, data_dir, "report_requests").join(
            record_counts, "request_id"
        ),
        "sized-requests",
    )
    is_train = is_before("submitted_at", train_before)
    model = write_table(forecast.train(labeled.filter(is_train)), f"{output}/model")
    return forecast.predict(labeled.filter(~is_train), model).select(
        "request_id", "actual_records", "predicted_records"
    )
