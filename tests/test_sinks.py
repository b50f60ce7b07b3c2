"""Tests for the on-disk output of the file sinks."""

import datetime
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pageloom.sinks import csv_files, json_files, keyed
from pageloom.sinks.wide_tables import write_inferred_table
from pageloom.sources.tables import read_table
from pageloom.storage import create_local_df
from pageloom.streaming.records import EvolvingTable
from tests.checking import assert_same_rows, get_physical_plan, collect_rows

RECORDS = [
    '{"id":1,"note":"say \\"hi\\", Zoë","tags":["a","b"]}',
    '{"id":2,"note":null}',
    '{"id":3,"Z":" x ","note":""}',
    "{}",
]
RUNS_SCHEMA = "request_id BIGINT, submitted_at TIMESTAMP_NTZ, export_path STRING, export_format STRING"
PAGES_SCHEMA = "request_id BIGINT, page_seq BIGINT, records BIGINT, body STRING"


def records(spark, texts):
    rows = [(1, 1, pos, text) for pos, text in enumerate(texts)][::-1]
    return create_local_df(
        spark, rows, "request_id BIGINT, page_seq BIGINT, record_pos INT, record STRING"
    )


def read_part_files(directory):
    return [
        file.read_bytes().decode()
        for file in sorted(Path(directory).glob("part-*"))
        if file.stat().st_size
    ]


def read_current_files(target_dir):
    """Read the files listed in the `_current` manifest, as an external tool would without this library."""
    names = [
        line.split("\t")[0]
        for line in (target_dir / "_current").read_text().splitlines()
    ]
    return [(target_dir / name).read_bytes().decode() for name in names]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (
            RECORDS,
            'Z,id,note,tags_0,tags_1\n,1,"say ""hi"", Zoë",a,b\n,2,,,\n x ,3,,,\n,,,,\n',
        ),
        (['{"a":null}', '{"a":""}', "{}", '{"a":"#\\r"}'], 'a\n""\n""\n""\n"#\r"\n'),
        (["null", '"#1"'], '""\n""\n#1\n'),
        (["{}", "[]"], "\n\n\n"),
    ],
)
def test_csv_output_matches_expected_bytes(spark, tmp_path, texts, expected):
    csv_files.write_csv(records(spark, texts), str(tmp_path))
    assert read_current_files(tmp_path) == [expected]
    lines = sorted(collect_rows(csv_files.read_csv_lines(spark, str(tmp_path))))
    assert lines == list(enumerate(expected.split("\n")[:-1]))


def test_csv_part_files_are_ordered_and_replaced_on_overwrite(spark, tmp_path):
    target_dir = tmp_path / "é 100%"
    csv_files.write_csv(
        records(spark, [f'{{"n":{n}}}' for n in range(100, 200)]),
        str(target_dir),
        file_bytes=20,
    )
    assert max(map(len, read_current_files(target_dir))) == 22
    assert read_current_files(target_dir) == read_part_files(
        next(target_dir.glob("run=*"))
    )
    lines = sorted(collect_rows(csv_files.read_csv_lines(spark, str(target_dir))))
    assert lines == list(enumerate(["n", *map(str, range(100, 200))]))
    csv_files.write_csv(records(spark, ['{"m":1}']), str(target_dir))
    assert read_current_files(target_dir) == ["m\n1\n"]
    csv_files.write_csv(records(spark, ["cut {"]), str(target_dir))
    assert (
        read_current_files(target_dir) == []
        and csv_files.read_csv_lines(spark, str(target_dir)).count() == 0
    )


def test_sinks_write_large_array_without_data_loss(spark, tmp_path):
    records_df = records(spark, [json.dumps(list(range(10_001)))])
    expected = sorted(map(str, range(10_001)))
    csv_files.write_csv(records_df, f"{tmp_path}/csv")
    assert read_current_files(tmp_path / "csv") == [f"{','.join(expected)}\n" * 2]
    streamed_df = EvolvingTable(spark, f"{tmp_path}/stream").backfill(
        records_df, batches=1
    )
    for df in (
        streamed_df,
        write_inferred_table(records_df, f"{tmp_path}/wide", max_columns=10),
    ):
        (row,) = df.collect()
        assert sorted(map(str, [*row[3:-1], *row["_more"].values()])) == expected


def test_json_lines_are_nested_unescaped_and_appended(spark, tmp_path):
    for text in [
        '{\n"a": "\\u00e9\\ud83e\\uddf3 \\\\u00e9\\u0022\\n",\r\n"b": null}',
        "[]",
    ]:
        json_files.append_records(records(spark, [text]), str(tmp_path))
    prefix = '{"request_id":1,"page_seq":1,"record_pos":0,"record":'
    assert sorted(read_part_files(tmp_path)) == [
        prefix + "[]}\n",
        prefix + '{"a": "é🧳 \\\\u00e9\\u0022\\n","b": null}}\n',
    ]


def test_typed_json_round_trip_is_lossless(spark, odd_dir, tmp_path):
    transactions = read_table(spark, odd_dir, "typed_transactions")
    json_files.append_typed(transactions, str(tmp_path))
    assert_same_rows(
        collect_rows(json_files.read_typed(spark, str(tmp_path), transactions.schema)),
        collect_rows(transactions),
    )
    assert all(
        list(json.loads(line)) == transactions.columns
        for line in read_part_files(tmp_path)[0].split("\n")[:-1]
    )


def export(exports, request_id, day, path, *pages):
    run = (request_id, datetime.datetime(2024, 1, day), path, path.rpartition(".")[2])
    rows = [
        (request_id, seq, len(page), json.dumps(page))
        for seq, page in enumerate(pages, 1)
    ]
    exports.export(
        create_local_df(exports.spark, [run], RUNS_SCHEMA),
        create_local_df(exports.spark, rows, PAGES_SCHEMA),
    )


def test_keyed_file_count_scales_with_data_size(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    num_files = 3 * spark.sparkContext.defaultParallelism
    keyed.write_keyed(
        spark.range(1024 * num_files).selectExpr("hash(id) AS key"),
        f"{tmp_path}/keyed",
        ["key"],
    )
    keys_by_file = [
        pq.read_table(file)["key"].to_pylist()
        for file in sorted(tmp_path.glob("keyed/part-*"))
    ]
    assert len(keys_by_file) == num_files and all(
        max(low) < min(high) for low, high in zip(keys_by_file, keys_by_file[1:])
    )
    assert keyed.write_keyed(
        spark.createDataFrame([(1,)], "key INT"), f"{tmp_path}/of unknown size", ["key"]
    )


def test_keyed_files_are_sorted_disjoint_and_written_once(spark, tmp_path):
    path = f"{tmp_path}/keyed"
    df = spark.range(1_000).selectExpr("nullif(hash(id) % 20, 0) AS key", "id")
    assert keyed.write_keyed(df, path, ["key"], files=4)
    files = sorted(Path(path).glob("part-*"))
    keys_by_file = [
        [-99 if key is None else key for key in pq.read_table(file)["key"].to_pylist()]
        for file in files
    ]
    assert len(keys_by_file) == 4 and sum(keys_by_file, []) == sorted(
        sum(keys_by_file, [])
    )
    assert all(low[-1] < high[0] for low, high in zip(keys_by_file, keys_by_file[1:]))

    assert not keyed.write_keyed(df.limit(1), path, ["key"], if_not_exists=True)
    with pytest.raises(FileExistsError):
        keyed.write_keyed(df, path, ["key"])
    assert sorted(Path(path).glob("part-*")) == files
    assert_same_rows(
        collect_rows(keyed.read_keyed(spark, path).drop("file_no")), collect_rows(df)
    )


@pytest.mark.parametrize(
    ("wanted", "is_pushed"), [(20, True), (keyed.MAX_PUSHED_KEYS + 1, False)]
)
def test_lookup_pushes_down_small_key_sets_and_joins_large_ones(
    spark, tmp_path, wanted, is_pushed
):
    keyed.write_keyed(spark.range(3_000), f"{tmp_path}/keyed", ["id"])
    result_df = keyed.lookup_by_key(
        keyed.read_keyed(spark, f"{tmp_path}/keyed"), spark.range(wanted), "id"
    )
    assert result_df.count() == wanted
    assert ("PushedFilters: [In(id" in get_physical_plan(result_df)) == is_pushed


def test_inferred_table_has_typed_columns_with_unique_names(spark, tmp_path):
    texts = [
        '{"A":1,"a":"2024-03-01","request id":true,"9":1.5}',
        '{"9":2,"t":"2024-03-01T10:11:12Z"}',
        "cut {",
    ]
    df = write_inferred_table(records(spark, texts), f"{tmp_path}/wide")
    expected = {
        "c9": "double",
        "a": "bigint",
        "a__2": "date",
        "request_id__2": "boolean",
        "t": "timestamp_ntz",
    }
    assert df.dtypes[3:] == [*expected.items(), ("_more", "map<string,string>")]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/wide/quarantine").select("record")
    ) == [("cut {",)]
