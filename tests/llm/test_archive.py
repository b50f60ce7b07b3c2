"""Tests for WARC archiving. All pages and records are synthetic, and some are intentionally corrupt."""

import base64
import gzip
import hashlib
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pageloom.llm.archive import (
    archive_pages,
    archive_records,
    list_pages,
    read_archive,
)
from pageloom.llm.warc import read_warc, write_warc
from pageloom.storage import create_local_df
from tests.llm.corpus import collect_multiset, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
ROWS = [
    *((50 - n, f"https://example.com/{n}", "<p>the same page</p>") for n in range(30)),
    (
        1,
        "https://example.com/a b\r\nWARC-Type: forged",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0",
    ),
    (2, None, None),
    (3, "", ""),
    (4, "https://example.com/twice", "<p>a repeated row</p>"),
    (4, "https://example.com/twice", "<p>a repeated row</p>"),
    (None, "https://example.com/no-id", "<p>a repeated row</p>"),
    (None, "https://example.com/no-id", "<p>alone</p>"),
    (5, "https://example.com/long", generate_text(1, 200_000)),
]


def compute_expected_listing(rows, min_revisit_bytes):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", first_id) if is_revisit else ("response", None)
        )


def record(fields, block):
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


@pytest.mark.parametrize("rows, min_revisit_bytes", [(ROWS, 0), (ROWS, 21), ([], 0)])
def test_pages_round_trip_through_valid_warc_files(
    spark, tmp_path, rows, min_revisit_bytes
):
    archive_dir = str(tmp_path / "archive")
    warc_dir = tmp_path / "warc files"
    pages = with_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA).repartition(3)
    )
    archive_pages(pages, archive_dir, min_revisit_bytes=min_revisit_bytes)
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == len(
        {html or "" for _, _, html in rows}
    )
    write_warc(read_archive(spark, archive_dir), str(warc_dir))
    assert collect_multiset(list_pages(read_warc(spark, str(warc_dir)))) == Counter(
        compute_expected_listing(rows, min_revisit_bytes)
    )

    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in warc_dir.glob("*.warc.gz")
    )
    record_ids = set()
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and fields["WARC-Type"] in ("response", "revisit")
            and "WARC-Date" in fields
        )
        assert re.fullmatch(
            r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
            fields["WARC-Record-ID"],
        )
        record_ids.add(fields["WARC-Record-ID"])
        assert rest[int(fields["Content-Length"]) :].startswith(b"\r\n\r\n")
        data = rest[int(fields["Content-Length"]) + 4 :]
    assert len(record_ids) == len(rows)


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256))
    response_fields = (
        b"WARC-Type:response\r\nCONTENT-TYPE: application/http;msgtype=response"
    )
    records = [
        record(
            b"WARC-Type: warcinfo\r\nX-Folded: one\r\n\ttwo \xff",
            b"software: none\r\n\r\nmore",
        ),
        record(response_fields, b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n" + image),
        record(response_fields, b"HTTP/1.0 200 OK\nX: 2\n\n" + image),
        record(b"WARC-Type: metadata", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records))
    (tmp_path / "in/members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive_records(read_warc(spark, str(tmp_path / "in")), str(tmp_path / "archive"))
    assert pq.read_table(tmp_path / "archive/payloads").num_rows == 3
    restored_df = (
        read_archive(spark, str(tmp_path / "archive"))
        .repartition(1)
        .sortWithinPartitions("file", "record_no")
    )
    write_warc(restored_df, str(tmp_path / "out"))
    assert [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    ] == [b"".join(records * 2)]


def test_read_archive_raises_on_corrupt_payload(spark, tmp_path):
    archive_pages(
        create_local_df(spark, ROWS[:1], PAGES_SCHEMA), str(tmp_path / "archive")
    )
    (tmp_path / "damaged").mkdir()
    payloads = pq.read_table(tmp_path / "archive/payloads").set_column(
        1, "payload", pa.array([b"changed"])
    )
    pq.write_table(payloads, tmp_path / "damaged/payloads")
    pq.write_table(
        pq.read_table(tmp_path / "archive/headers"), tmp_path / "damaged/headers"
    )
    with pytest.raises(Exception, match="no intact payload"):
        read_archive(spark, str(tmp_path / "damaged")).collect()


@pytest.mark.parametrize(
    "content",
    [b"not an archive", record(b"WARC-Type: resource", b"body")[:-6], b"WARC/1.1\r\nX"],
)
def test_malformed_warc_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "cut.warc").write_bytes(content)
    with pytest.raises(
        Exception, match="cut.warc has a malformed or incomplete record"
    ):
        read_warc(spark, str(tmp_path)).collect()
