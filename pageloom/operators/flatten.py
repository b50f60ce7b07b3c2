"""Flatten JSON records with an unknown schema.

Every function takes rows with JSON text in `record`, identified by the `key` columns. Flattening invalid JSON
yields no rows. Apart from `find_path_collisions`, flattening needs no shuffle, so it also works on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, inline, max_by, min_by, posexplode

from pageloom.functions import json_text as J
from pageloom.functions import json_trees
from pageloom.sources.tables import RECORD_KEY


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by record key. Rows that share a key are assumed to be identical."""
    return records.dropDuplicates(RECORD_KEY)


def filter_valid_records(records: DataFrame) -> DataFrame:
    return (
        J.with_json_fields(records, "record", {})
        .filter("_is_json")
        .select(records.columns)
    )


def filter_invalid_records(records: DataFrame) -> DataFrame:
    return (
        J.with_json_fields(records, "record", {})
        .filter("NOT _is_json")
        .select(records.columns)
    )


def flatten_leaves(records: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Return one row per leaf with its `path` (keys and 0-based indices joined by '_'), `kind` and `value`.

    Nulls count as leaves; empty objects and arrays do not. If several leaves share a path, the last is kept.
    """
    return records.select(*key, inline(json_trees.leaves("record")))


def leaf_paths(records: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Return only the leaf paths. Cheaper than `flatten_leaves` because it skips kinds and values."""
    return records.select(*key, explode(json_trees.leaf_paths("record")).alias("path"))


def collapse_leaves(records: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Flatten to `path`, `item_pos` and `value`, omitting array indices so that long arrays add no paths.

    Objects in an array share its path, and the last one wins. Scalars in an array form one list under just
    the nearest key, indexed by `item_pos`, which is -1 for a standalone value.
    """
    return records.select(*key, inline(json_trees.collapsed_leaves("record")))


def explode_array_leaves(
    records: DataFrame, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Explode top-level arrays into one row per element leaf: `array_name`, `element_pos`, `path`, `value`."""
    return records.select(*key, inline(json_trees.array_leaves("record")))


def pivot_to_wide(
    records: DataFrame,
    paths: Sequence[str],
    key: Sequence[str] = RECORD_KEY,
    names: Sequence[str] | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Pivot to one row per record, with a string column per path and a count of unselected paths in `other_leaves`.

    `names` sets the column names and defaults to the paths. With `keep_others`, `other_leaves` is instead a map
    of the unselected paths to their values, so no value is lost.
    """
    row_struct = json_trees.cells("record", paths, keep_others)
    parsed = records.select(*key, row_struct.alias("_row")).filter("_row IS NOT NULL")
    cell_exprs = [f"_row.cells[{index}]" for index in range(len(paths))]
    wide_df = parsed.selectExpr(*key, *cell_exprs, "_row.other_leaves")
    return wide_df.toDF(*key, *(paths if names is None else names), "other_leaves")


def find_path_collisions(
    records: DataFrame, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Find paths where flattening loses a value, with the number of colliding `leaves` and the first and kept values.

    Only records with a collision are shuffled, and duplicate records are counted once.
    """
    leaf_arrays = records.select(
        *key, json_trees.leaves("record", keep_shadowed=True).alias("leaves")
    )
    return (
        leaf_arrays.filter("size(array_distinct(leaves.path)) < size(leaves)")
        .select(*key, posexplode("leaves").alias("place", "leaf"))
        .distinct()
        .groupBy(*key, "leaf.path")
        .agg(
            count("*").cast("int").alias("leaves"),
            min_by("leaf.value", "place").alias("first_value"),
            max_by("leaf.value", "place").alias("kept_value"),
        )
        .filter("leaves > 1")
    )
