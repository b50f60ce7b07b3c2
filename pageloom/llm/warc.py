"""Read and write WARC 1.1 files as DataFrames with one row per record.

A record is stored in two binary columns: `head` holds the WARC header, plus the HTTP header for HTTP messages, and
`payload` holds the rest of the content block. Concatenating them and appending two CRLFs reproduces the exact record.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sha1,
    substring_index,
    transform,
    translate,
)

from pageloom import storage
from pageloom.llm.frames import releasing_shuffles
from pageloom.operators.tasks import create_file, map_rows, open_file

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)
_HTTP_CONTENT = re.compile(rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE)
_BLANK_LINE = re.compile(rb"\n\r?\n|\Z")
_BASE32_TRANSLATION = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def build_header_block(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header block terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit("\r\n\r\n"))


def get_header_field(name: str, head_col: str = "head") -> Column:
    """Extract a WARC header field by case-insensitive name, or null if it is missing or empty."""
    warc_header = substring_index(col(head_col).cast("string"), "\r\n\r\n", 1)
    return nullif(
        regexp_extract(warc_header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def sha1_base32(payload: Column | str) -> Column:
    """Compute the Base32 SHA-1 digest conventional in WARC headers. Five hex digits map to four Base32 digits."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{5}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 4, "0")), ""
    )
    return translate(digits, *_BASE32_TRANSLATION)


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Atomically write a new directory with one `.warc.gz` file per non-empty partition.

    Each record is a separate gzip member, as indexing tools expect.
    """
    with storage.staged(
        records.sparkSession, output_dir
    ) as staging_dir, releasing_shuffles(records.sparkSession):
        uri = storage.as_uri(records.sparkSession, staging_dir)

        def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
            filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            if first_row := next(rows, None):
                with create_file(uri, filename) as stream:
                    for row in chain([first_row], rows):
                        stream.write(
                            gzip.compress(
                                row["head"] + (row["payload"] or b"") + _RECORD_END,
                                6,
                                mtime=0,
                            )
                        )
                yield {"file": filename}

        map_rows(
            records.select("head", "payload"), write_partition, "file STRING"
        ).write.format("noop").mode("append").save()


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of plain or gzipped WARC files into `file`, `record_no` (0-based), `head` and `payload`.

    Files are streamed, so a task holds a few megabytes or one record at a time. A corrupt file raises an error.
    """

    def read_partition(file_rows: Iterator[dict]) -> Iterator[dict]:
        for uri in (row["file_path"] for row in file_rows):
            with open_file(uri) as stream:
                decompressed = (
                    gzip.GzipFile(fileobj=stream)
                    if stream.peek().startswith(_GZIP_MAGIC)
                    else stream
                )
                for record_no, (head, payload) in enumerate(
                    _iter_records(decompressed, uri)
                ):
                    yield {
                        "file": uri,
                        "record_no": record_no,
                        "head": head,
                        "payload": payload,
                    }

    files = (
        spark.read.format("binaryFile").load(input_dir).select("_metadata.file_path")
    )
    return map_rows(
        files,
        read_partition,
        "file STRING, record_no BIGINT, head BINARY, payload BINARY",
        bulky="payload",
    )


def _iter_records(stream: BinaryIO, uri: str) -> Iterator[tuple[bytes, bytes]]:
    while version_line := stream.readline():
        lines = [version_line]
        while version_line.startswith(b"WARC/") and lines[-1].rstrip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"{uri} has a malformed or incomplete record that starts {header[:200]!r}"
            )
        http_header_end = (
            _BLANK_LINE.search(block).end() if _HTTP_CONTENT.search(header) else 0
        )
        yield header + block[:http_header_end], block[http_header_end:]
