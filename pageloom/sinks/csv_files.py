"""Write JSON records as one flattened CSV dataset. See `targets` for the directory layout."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pageloom import storage
from pageloom.functions.csv_text import CsvRecordFormatter
from pageloom.functions.json_scanner import INVALID
from pageloom.functions.json_trees import create_tree_scanner
from pageloom.operators.columns import distinct_paths
from pageloom.operators.flatten import deduplicate_records
from pageloom.operators.tasks import map_rows
from pageloom.sinks.targets import FILE_BYTES, FILES, Targets
from pageloom.sources.tables import RECORD_KEY

# For Spark's built-in CSV writer, whose defaults would trim values, escape with a backslash, and quote '' and '#'.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "comment": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "lineSep": "\n"}


def write_csv(records: DataFrame, target: str, file_bytes: int = FILE_BYTES) -> None:
    """Overwrite `target` with the deduplicated valid records. Columns are the sorted union of their flattened paths.

    Each file includes the header, and file name order matches record key order. The number of paths is unbounded
    because each task reads them from a table instead of the DataFrame schema. The JSON text is shuffled once.
    """
    spark = records.sparkSession
    targets = Targets(storage.as_uri(spark, target), file_bytes)
    run_dir = f"run={datetime.now(UTC):%Y_%m_%d-%H_%M_%S}-{uuid.uuid4().hex[:12]}"
    distinct_paths(records).write.parquet(f"{target}/{run_dir}/_paths")

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        formatter = CsvRecordFormatter(
            pq.read_table(f"{targets.uri}/{run_dir}/_paths")["path"].to_pylist()
        )
        trees = map(create_tree_scanner().decode, (row["record"] for row in rows))
        lines = ((formatter.row(tree), 1) for tree in trees if tree is not INVALID)
        return targets.write(
            "",
            f"{run_dir}/part-{TaskContext.get().partitionId():09d}-{{}}.csv",
            formatter.header,
            lines,
        )

    partitioned = records.select(*RECORD_KEY, "record").repartitionByRange(*RECORD_KEY)
    sorted_records = deduplicate_records(partitioned).sortWithinPartitions(*RECORD_KEY)
    files = map_rows(sorted_records.select("record"), write_partition, FILES)
    placeholder = storage.create_local_df(spark, [(None, None, None)], FILES)
    targets.point_to(files.union(placeholder).withColumn("location", lit("")), ["file"])


def read_csv_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read the dataset's rows as text. The header appears once, at `row_no` 0, followed by the rows in file order."""
    root_location = storage.create_local_df(spark, [("",)], "location STRING")
    return Targets(storage.as_uri(spark, target)).read(root_location).drop("location")
