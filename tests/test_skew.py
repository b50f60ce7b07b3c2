"""Tests that skew-safe operators match standard Spark results on large-table code paths and split hot keys."""

import bisect
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, spark_partition_id

from pageloom.operators import skew, sketches
from pageloom.operators.chains import PageChainIndex
from pageloom.storage import create_local_df
from tests.brute_force.calls import follow_feed
from tests.checking import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(LARGE_TABLE_CONF)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and some have a null key."""
    return spark.range(4_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_standard_join_and_splits_partitions_after_aggregation(
    spark, lopsided, configure, how
):
    aqe_conf = {
        "advisoryPartitionSizeInBytes": "2k",
        "skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    aqe_conf |= {
        "skewJoin.skewedPartitionFactor": "2",
        "forceOptimizeSkewedJoin": "false",
    }
    configure({f"spark.sql.adaptive.{name}": value for name, value in aqe_conf.items()})
    right_df = spark.range(60).groupBy(expr("id % 30 AS key")).count()
    joined_df = skew.skew_join(lopsided, right_df, ["key"], how)
    assert_same_rows(joined_df.collect(), lopsided.join(right_df, "key", how).collect())
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, lopsided, how):
    right_df = spark.range(60).selectExpr("id % 30 AS key", "id AS label")
    joined_df = skew.salted_join(
        lopsided, right_df, ["key"], ["id"], skew.ROWS_PER_TASK // 50, how
    )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(lopsided.join(right_df, "key", how))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided):
    joined_df = skew.salted_join(
        lopsided, spark.range(50).toDF("key"), ["key"], ["id"], skew.ROWS_PER_TASK // 20
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salted_join_splits_any_number_of_hot_keys(spark):
    left_df = spark.range(240_000).selectExpr("id", "id % 12000 AS key")
    right_df = spark.range(12_000).toDF("key")
    joined_df = skew.salted_join(left_df, right_df, ["key"], ["id"], skew.ROWS_PER_TASK)
    partitions_per_key = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partitions_per_key.filter("count > 1").count() == 12_000


def test_joins_broadcast_only_small_tables(spark, lopsided, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    for num_rows, is_small in [(10, True), (10_000, False)]:
        right_df = spark.range(num_rows).toDF("key")
        assert (
            "_salt"
            in get_physical_plan(
                skew.salted_join(lopsided, right_df, ["key"], ["id"], 10)
            )
        ) != is_small
        assert (
            "Broadcast"
            in get_physical_plan(skew.skew_join(lopsided, right_df, ["key"]))
        ) == is_small


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("block", [None, "id DIV 100"])
def test_block_windows_match_standard_windows(lopsided, keys, block):
    block = block and expr(block)
    window = Window.partitionBy(*keys).orderBy("id")
    result_df = skew.with_prefix_sums(
        lopsided, keys, ["id"], {"before": col("id")}, block
    )
    result_df = skew.with_adjacent_value(
        result_df, keys, ["id"], "id", "next", block=block
    )
    result_df = skew.with_adjacent_value(
        result_df,
        keys,
        ["id"],
        "id",
        "previous",
        previous=True,
        block=block,
        number="n",
    )
    expected_cols = [
        F.sum("id").over(window) - col("id"),
        lead("id").over(window),
        lag("id").over(window),
    ]
    assert_same_rows(
        collect_rows(result_df),
        collect_rows(lopsided.select("*", *expected_cols, row_number().over(window))),
    )


@pytest.mark.parametrize("near", ["place", "hash(url)"])
def test_chain_traversal_across_partitions_with_and_without_locality(spark, near):
    rng = random.Random(3)
    links = {n: n + 1 for n in range(300)} | {150: None, 299: 220, 400: 400, 401: 999}
    links |= {n: rng.randrange(n) for n in range(300, 340)}
    pages = {
        f"u{n}": (None if target is None else f"u{target}", [])
        for n, target in links.items()
    }
    rows = [(url, next_url, int(url[1:])) for url, (next_url, _) in pages.items()]
    chain_index = PageChainIndex(
        create_local_df(spark, rows, "url STRING, next_url STRING, place INT"),
        [],
        [expr(near)],
    )
    traversals = {url: follow_feed(pages, url) for url in [*pages, "unknown"]}

    start_urls = ["u0", "u0", "u151", "u260", "u339", "u400", "u401", "unknown"]
    starts_df = create_local_df(
        spark,
        [(n, url, 0) for n, url in enumerate(start_urls)],
        "walk INT, url STRING, pages BIGINT",
    )
    expected = [
        (n, seq, url)
        for n, start_url in enumerate(start_urls)
        for seq, url in enumerate(traversals[start_url][1], 1)
    ]
    assert_same_rows(
        collect_rows(
            chain_index.walk(starts_df, "walk").select("walk", "page_seq", "url")
        ),
        expected,
    )
    assert_same_rows(
        collect_rows(chain_index.reachable(starts_df).select("url")),
        {row[2:] for row in expected},
    )

    del traversals["unknown"]
    expected_ends = [
        (
            (url, stop_reason, None, None)
            if stop_reason == "cycle"
            else (url, stop_reason, list(visited)[-1], len(visited))
        )
        for url, (stop_reason, visited) in traversals.items()
    ]
    assert_same_rows(collect_rows(chain_index.ends()), expected_ends)


def test_range_bounds_stay_within_tolerance_with_sparse_summary(spark):
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 5, hash(id) % 40) AS account", "xxhash64(id) AS id"
    )
    keys = sorted(map(tuple, df.collect()))
    boundaries = sorted(
        collect_rows(sketches.estimate_range_bounds(df, ["account", "id"], 16))
    )
    assert [row[0] for row in boundaries] == list(range(1, 16))
    for boundary_index, *key in boundaries:
        assert (
            abs(bisect.bisect(keys, tuple(key)) - boundary_index * len(keys) / 16)
            <= 0.004 * len(keys) + 1
        )


def test_value_sketches_stay_within_error_bounds_when_capacity_is_exceeded(spark):
    value_expr = "CASE WHEN id % 1000 < 50 THEN 'five' WHEN id % 1000 < 89 THEN 'under four' ELSE string(id) END AS value"
    leaves_df = spark.range(200_000).selectExpr("'p' AS path", value_expr)
    ((_, value_count, frequent_value, estimated_count),) = collect_rows(
        sketches.find_frequent_values(leaves_df)
    )
    assert (value_count, frequent_value) == (200_000, "five") and abs(
        estimated_count - 10_000
    ) <= 2_000
    assert sketches.estimate_column_cardinality(
        leaves_df
    ).first().distinct_estimate == pytest.approx(182_202, rel=0.05)
