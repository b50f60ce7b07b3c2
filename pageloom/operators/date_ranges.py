"""Join rows to the date ranges that contain them, avoiding a Cartesian product within each join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr

from pageloom.operators.skew import salted_join, skew_join
from pageloom.storage import materialize

_DAYS_PER_BUCKET_LOG2 = 4
_RANGES_PER_ROW = 100


def join_ranges(
    df: DataFrame,
    ranges: DataFrame,
    join_keys: Sequence[str],
    date_col: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join on `join_keys` where `date_col` is between the range's `first_day` and `last_day`, inclusive.

    Dates are bucketed to make this an equi-join. Each range is exploded only into the non-empty buckets for
    its key. That list is bounded by the calendar, so an open-ended range costs no more than the data it
    covers. Hot buckets are salted by `spread_by`.
    """
    bucketed_rows = df.filter(f"{date_col} IS NOT NULL").withColumn(
        "_bucket", expr(_bucket(date_col))
    )
    counts = materialize(
        bucketed_rows.groupBy(*join_keys, "_bucket").count(), "bucket-sizes"
    )
    non_empty_buckets = counts.groupBy(*join_keys).agg(
        collect_list("_bucket").alias("_buckets")
    )
    overlapping_buckets = f"filter(_buckets, b -> b BETWEEN {_bucket('first_day')} AND {_bucket('last_day')})"
    bucketed_ranges = (
        skew_join(ranges, non_empty_buckets, join_keys)
        .withColumn("_bucket", explode(expr(overlapping_buckets)))
        .drop("_buckets")
    )
    joined = salted_join(
        bucketed_rows,
        bucketed_ranges,
        [*join_keys, "_bucket"],
        spread_by,
        key_counts=counts,
        fan_out=_RANGES_PER_ROW,
    )
    return joined.filter(f"{date_col} BETWEEN first_day AND last_day").drop("_bucket")


def _bucket(date_col: str) -> str:
    return f"shiftright(unix_date({date_col}), {_DAYS_PER_BUCKET_LOG2})"
