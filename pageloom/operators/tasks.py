"""Work that has to run inside a task, such as calling a service or writing a named file."""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pageloom.functions.slices import SLICE_BYTES, in_slices

_BATCH_ROWS = 4_096
_BUFFER_BYTES = 1 << 18


def map_rows(
    df: DataFrame,
    work: Callable[[Iterator[dict]], Iterator[dict]],
    ddl: str,
    bulky: str = "",
) -> DataFrame:
    """Stream each partition's rows through `work`. Results leave in batches bounded by the text column `bulky`."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, characters = [], 0
        for result in work(
            row for rows in in_slices(batches) for row in rows.to_pylist()
        ):
            results.append(result)
            characters += len(result.get(bulky) or "")
            if characters >= SLICE_BYTES or len(results) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(results, schema)
                results, characters = [], 0
        yield pa.RecordBatch.from_pylist(results, schema)

    return df.mapInArrow(run, ddl)


def open_file(uri: str, *names: str) -> io.BufferedReader:
    """The bytes of the file at `uri`, or at the given names below it."""
    file_system, root = FileSystem.from_uri(uri)
    return io.BufferedReader(
        file_system.open_input_stream(posixpath.join(root, *names), None), _BUFFER_BYTES
    )


@contextmanager
def create_file(uri: str, *names: str) -> Iterator[pa.NativeFile]:
    """A stream to a hidden file that gets its name only when the block has succeeded, so a lost task leaves no half."""
    file_system, root = FileSystem.from_uri(uri)
    path = posixpath.join(root, *names)
    unfinished = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    file_system.create_dir(posixpath.dirname(path))
    with file_system.open_output_stream(unfinished, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(unfinished, path)
