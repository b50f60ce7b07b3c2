"""Base class and helpers for streaming jobs. Each micro-batch is committed once, so replays are idempotent."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from pageloom import storage
from pageloom.commits import CommitLog
from pageloom.operators.skew import get_shuffle_partitions

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_within_batches(
    stream_df: DataFrame, key_columns: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each Arrow batch, keeping the first row per key when sorted by `order`.

    Stateful streaming operators have no map-side combine. Deduplicating before the shuffle prevents a hot key
    from overloading a single task.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = (
                batch.sort_by([(name, "ascending") for name in order])
                if order
                else batch
            )
            indexed_keys = pa.table(sorted_batch.select(key_columns)).append_column(
                "_row", pa.array(range(len(batch)), pa.int64())
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield sorted_batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_partition, stream_df.schema)


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row per key, regardless of how late duplicates arrive. Only the keys are stored in state."""
    return deduplicate_within_batches(stream_df, key_columns).dropDuplicates(
        list(key_columns)
    )


class StreamJob(ABC):
    """Base class for jobs that store their output and checkpoint in `folder` and resume from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log = CommitLog(spark, folder)
        self.batch_no: int | None = None

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan, including any stateful operators."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, folder: str) -> None:
        """Write a micro-batch's output tables to its commit directory."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the latest commit."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.log:
            # The output is already committed, but Spark only saves a batch's state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        self.batch_no = batch_id
        with storage.scratch_scope(), self.log.commit(batch_id) as folder:
            self.write(batch_df, folder)

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, passing `trigger` to `DataStreamWriter.trigger`. By default, batches run back to back."""
        writer = self.prepare(*streams).writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
        with _state_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def backfill(self, *tables: DataFrame, batches: int = 3) -> DataFrame:
        """Stream static tables through the job and return its output. Call again to resume an interrupted run.

        Rows are split round-robin into `batches` input batches. The job stops after each and restarts from its
        checkpoint, like a scheduled job. Batches are not ordered by event time, so later ones include late data.
        """
        input_dirs = [f"{self.folder}/_inbox/{i}" for i in range(len(tables))]
        streams = []
        for source_df, input_dir in zip(tables, input_dirs):
            if not storage.exists(self.spark, f"{input_dir}/waiting"):
                batched_df = source_df.withColumn(
                    "delivery", monotonically_increasing_id() % batches
                )
                with storage.staged(self.spark, f"{input_dir}/waiting") as staging_dir:
                    batched_df.write.partitionBy("delivery").parquet(staging_dir)
            streams.append(
                self.spark.readStream.schema(source_df.schema).parquet(
                    f"{input_dir}/arrived-*"
                )
            )
        for batch_index in range(batches):
            for input_dir in input_dirs:
                for partition_dir in storage.glob_paths(
                    self.spark, input_dir, f"waiting/delivery={batch_index}"
                ):
                    storage.move(
                        self.spark, partition_dir, f"{input_dir}/arrived-{batch_index}"
                    )
            self.catch_up(*streams)
        return self.read()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default unset configs to a RocksDB state store and enough shuffle partitions to use all cores."""
    defaults = {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": get_shuffle_partitions(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
