from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from pageloom.llm.sharding import (
    hilbert_index,
    hilbert_shards,
    line_bytes,
    write_shards,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

DIMENSIONS = ["source", "lang", "n_chars"]


def assert_balanced_shards(sharded_df, num_shards, size_expr="1"):
    rows = sorted(
        sharded_df.selectExpr(
            "shard", "slot", "curve_index", f"{size_expr} AS size"
        ).collect()
    )
    counts = Counter(row.shard for row in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert all(prev.curve_index <= curr.curve_index for prev, curr in pairwise(rows))
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(
        abs(size - sum(shard_sizes) / num_shards) < max(row.size for row in rows)
        for size in shard_sizes
    )


@pytest.mark.parametrize("width, bits", [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, width, bits):
    axes = [f"x{axis}" for axis in range(width)]
    grid_df = spark.range(1 << width * bits).selectExpr(
        *(
            f"shiftright(id, {bits * i}) % {1 << bits} AS {axis}"
            for i, axis in enumerate(axes)
        )
    )
    points = sorted(grid_df.select(hilbert_index(axes, bits), *axes).collect())
    assert [point[0] for point in points] == list(range(1 << width * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(points)
    )


def test_sharding_preserves_edge_case_rows_and_is_deterministic(spark):
    rows = make_edge_case_documents() + [(7, "the same row", "en", "web")] * 30
    docs_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = hilbert_shards(
        docs_df.withColumn("Shard", docs_df.lang), DIMENSIONS, 8
    )
    assert sharded_df.dtypes == [
        *docs_df.dtypes,
        ("curve_index", "bigint"),
        ("shard", "int"),
        ("slot", "bigint"),
    ]
    assert collect_multiset(sharded_df, "doc_id", "text", "tie") == collect_multiset(
        docs_df, "doc_id", "text", "tie"
    )
    assert_balanced_shards(sharded_df, 8)
    reruns = [
        hilbert_shards(documents(spark, rows, num_partitions), DIMENSIONS, 8)
        for num_partitions in (1, 5)
    ]
    assert collect_multiset(reruns[0]) == collect_multiset(reruns[1])


def test_shards_and_tasks_are_balanced_by_bytes_when_curve_sorts_by_length(spark):
    docs_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id) AS n", "repeat('é', int(n * n / 9000)) AS text"
    )
    sharded_df = hilbert_shards(docs_df, ["n"], 5, line_bytes())
    assert_balanced_shards(sharded_df, 5, "octet_length(text) + 1")
    task_sizes = [
        pq.read_table(file, columns=["size"])["size"].to_numpy().sum()
        for file in sharded_df.inputFiles()
    ]
    assert len(task_sizes) > 1 and max(task_sizes) < 1.1 * min(task_sizes)


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    points_df = spark.range(4096).selectExpr(
        "exp(id % 64) AS skewed", "date_add('2024-01-01', int(id div 64)) AS day"
    )
    sharded_df = hilbert_shards(points_df, ["skewed", "day"], 16)
    assert_balanced_shards(sharded_df, 16)
    write_shards(sharded_df, str(tmp_path / "shards"))
    row_groups = {
        path: pq.read_metadata(path).row_group(0)
        for path in tmp_path.rglob("*.parquet")
    }
    for column_index, value in enumerate(points_df.filter("id = 1300").first()):
        file_stats = {
            path: row_group.column(column_index).statistics
            for path, row_group in row_groups.items()
        }
        assert (
            len(
                {
                    path.parent
                    for path, stats in file_stats.items()
                    if stats.min <= value <= stats.max
                }
            )
            == 4
        )


def test_fewer_rows_than_shards(spark):
    assert_balanced_shards(
        hilbert_shards(documents(spark, [(None, None, None, None)] * 3), DIMENSIONS, 8),
        8,
    )
    assert hilbert_shards(documents(spark, []), DIMENSIONS, 8).count() == 0
