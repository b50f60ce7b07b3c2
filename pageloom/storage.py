"""Shared scratch storage and file system utilities.

Intermediate results are written under `spark.checkpoint.dir` so that they survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the session's shared checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pageloom-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/pageloom/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Materialize `df` as a temporary Parquet table to truncate its lineage.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives Spark accurate size statistics
    for join planning. The table is deleted when the enclosing `scratch_scope` exits. If there is no
    scope or `lasting` is true, it is deleted when the application exits.
    """
    path = scratch_folder(df.sparkSession, label)
    materialized_df = write_table(df, path)
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    if (scope := _scratch_scope.get()) and not lasting:
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this context on exit, so they don't accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the context. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a column list. Raise `ValueError` if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def create_local_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame, such as a column list, as a local relation embedded in the query plan."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, which resolves to the same location in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return quote(fs.makeQualified(hadoop_path).toUri().toString(), safe="%/:@").rstrip(
        "/"
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Fetch all paths as a single "{a,b}" string to avoid several Py4J calls per path.
    apache = spark._jvm.org.apache
    serialized_paths = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return sorted(re.split(r",(?=[\w+.-]+:/)", serialized_paths[1:-1]))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename the `source` directory to `target`, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to `path` only if the block succeeds."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    staging_dir = f"{parent}{separator}_staging/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    yield staging_dir
    fs.mkdirs(hadoop_path)  # Ensure the directory exists even if nothing was written.
    move(spark, staging_dir, path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
