"""Limit Arrow batch sizes and process batches in smaller slices to bound task memory.

By default Spark sends thousands of rows per batch. For full pages, that is tens of megabytes, and several times more
as Python objects. With slicing, only one slice's decoded values or results need to be in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 18

_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batch = pa.Array | pa.RecordBatch


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit batches sent to Python workers to `BATCH_BYTES`, unless the session already sets a limit.

    Slicing doesn't free the underlying batch, and a worker holds one batch while receiving the next. The setting is
    left on the session because Spark reads it only when a DataFrame is evaluated.
    """
    if spark.conf.get(_BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONF, BATCH_BYTES)


def in_slices(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield slices of at most `SLICE_BYTES`, preserving row order. An oversized row gets its own slice.

    Unused pool memory is released at the end, since workers are reused and would otherwise retain their peak usage.
    """
    for batch in batches:
        yield from _split_batch(batch)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _split_batch(batch: Batch) -> Iterator[Batch]:
    if len(batch) <= 1 or batch.nbytes <= SLICE_BYTES:
        yield batch
    else:
        midpoint = len(batch) // 2
        yield from _split_batch(batch.slice(0, midpoint))
        yield from _split_batch(batch.slice(midpoint))
