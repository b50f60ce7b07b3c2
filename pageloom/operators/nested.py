"""Flatten structs, arrays and maps into a wide table, preserving data types."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    map_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from pageloom.operators.columns import MAX_COLUMNS, OVERFLOW_COLUMN
from pageloom.operators.skew import with_prefix_sums
from pageloom.storage import create_local_df


class _Node(NamedTuple):
    path: str
    value: Column
    data_type: DataType


def flatten_columns(df: DataFrame, max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Flatten nested columns into one column per scalar, in schema order.

    Each column is named after its path: field names, map keys and array indexes joined by '_'. Structs are
    expanded from the schema alone. Arrays and maps need one scan per nesting level to find their maximum lengths
    and keys. If two scalars share a path, the last non-null value is used. Spark can't store names that differ
    only in case, so later ones are suffixed with `__2`, `__3` and so on, and their original path is stored in
    the column metadata; see `column_paths`.

    If expanding all indexes and keys would exceed `max_columns`, the remaining scalars go into a trailing
    overflow column, `_more`, as an array of (`path`, `type`, `value` as a string).
    """
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    nodes = [
        _Node(field.name, col(f"c{index}"), field.dataType)
        for index, field in enumerate(df.schema)
    ]
    overflow = []
    while True:
        nodes = [leaf for node in nodes for leaf in _expand_structs(node)]
        scalar_count = sum(
            not isinstance(node.data_type, (ArrayType, MapType)) for node in nodes
        )
        if scalar_count == len(nodes):
            overflow_columns = (
                [concat(*overflow).alias(OVERFLOW_COLUMN)] if overflow else []
            )
            return positional_df.select(*_alias_columns(nodes), *overflow_columns)
        nodes, level_overflow = _expand_collections(
            positional_df, nodes, max(0, max_columns - scalar_count)
        )
        overflow += level_overflow


def column_paths(wide_df: DataFrame) -> list[str]:
    """Return the original path of each column in a flattened table, excluding `_more`."""
    scalar_fields = (
        field for field in wide_df.schema if not isinstance(field.dataType, ArrayType)
    )
    return [field.metadata.get("path", field.name) for field in scalar_fields]


def describe_columns(wide_df: DataFrame, id_column: str) -> DataFrame:
    """Return each path's exact name, rank in code point order, type, non-null count and lowest ID with a value."""
    paths = column_paths(wide_df)
    ranks = {path: rank for rank, path in enumerate(sorted(paths))}
    profile_df = create_local_df(
        wide_df.sparkSession,
        [
            (index, path, ranks[path], wide_df.schema[index].dataType.simpleString())
            for index, path in enumerate(paths)
        ],
        "place INT, column_name STRING, column_pos INT, column_type STRING",
    )
    positional_df = wide_df.toDF(
        *(f"c{index}" for index in range(len(wide_df.columns)))
    )
    row_id = f"c{paths.index(id_column)} AS id"
    non_null_indexes = ", ".join(
        f"if(c{index} IS NULL, -1, {index})" for index in range(len(paths))
    )
    counts_df = (
        positional_df.selectExpr(
            row_id, f"explode(array_remove(array({non_null_indexes}), -1)) AS place"
        )
        .groupBy("place")
        .agg(count("*").alias("filled"), F.min("id").alias("first_id"))
    )
    profile_df = (
        profile_df.join(counts_df, "place", "left").fillna({"filled": 0}).drop("place")
    )
    if len(paths) == len(wide_df.columns):
        return profile_df
    overflow_df = (
        positional_df.selectExpr(
            row_id, f"inline(c{len(paths)}) AS (column_name, column_type, value)"
        )
        .groupBy("column_name", "column_type")
        .agg(
            count("value").alias("filled"),
            expr("min(nvl2(value, id, NULL)) AS first_id"),
        )
    )
    combined_df = profile_df.drop("column_pos").unionByName(overflow_df)
    ranked_df = with_prefix_sums(
        combined_df, [], ["column_name"], {"column_pos": lit(1)}
    )
    return ranked_df.withColumn("column_pos", col("column_pos").cast("int")).select(
        profile_df.columns
    )


def _expand_structs(node: _Node) -> list[_Node]:
    if not isinstance(node.data_type, StructType):
        return [node]
    fields = [
        _Node(f"{node.path}_{field.name}", node.value[field.name], field.dataType)
        for field in node.data_type
    ]
    return [leaf for field in fields for leaf in _expand_structs(field)]


def _expand_collections(
    df: DataFrame, nodes: list[_Node], max_elements: int
) -> tuple[list[_Node], list[Column]]:
    """Expand each array and map into its elements, scanning once to find the distinct indexes and keys.

    Expands at most `max_elements`, lowest indexes and shortest keys first. Returns the expanded nodes and
    the overflow columns that hold any remaining elements.
    """
    key_arrays = {}
    for index, node in enumerate(nodes):
        if isinstance(node.data_type, ArrayType):
            key_arrays[index] = transform(
                node.value, lambda _, position: position
            ).cast("array<string>")
        elif isinstance(node.data_type, MapType):
            key_arrays[index] = map_keys(node.value).cast("array<string>")
    key_map = create_map(
        *(
            part
            for index, key_array in key_arrays.items()
            for part in (lit(index), key_array)
        )
    )
    keys_df = df.select(explode(key_map).alias("place", "labels")).selectExpr(
        "place", "explode(labels)"
    )
    key_rows = (
        keys_df.distinct().orderBy(length("col"), "col", "place").take(max_elements + 1)
    )
    keys = defaultdict(list)
    for index, element_key in key_rows[:max_elements]:
        keys[index].append(element_key)

    expanded, overflow = [], []
    for index, (path, value, data_type) in enumerate(nodes):
        if isinstance(data_type, ArrayType):
            expanded += [
                _Node(f"{path}_{i}", get(value, i), data_type.elementType)
                for i in range(len(keys[index]))
            ]
        elif isinstance(data_type, MapType):
            cast_map = value.cast(MapType(StringType(), data_type.valueType))
            for key in sorted(keys[index]):
                expanded.append(
                    _Node(
                        f"{path}_{key}",
                        try_element_at(cast_map, lit(key)),
                        data_type.valueType,
                    )
                )
        else:
            expanded.append(nodes[index])
        if index in key_arrays and len(key_rows) > max_elements:
            overflow.append(
                _scalar_entries(lit(path), value, data_type, skip=keys[index])
            )
    return expanded, overflow


def _scalar_entries(
    path: Column, value: Column, data_type: DataType, skip: Sequence[str] = ()
) -> Column:
    """Return an array of (path, type, value) for the scalars in `value`, excluding the indexes or keys in `skip`."""

    def child_entries(key: Column | str, child: Column, child_type: DataType) -> Column:
        return _scalar_entries(concat_ws("_", path, lit(key)), child, child_type)

    if isinstance(data_type, StructType):
        return concat(
            *(
                child_entries(field.name, value[field.name], field.dataType)
                for field in data_type
            )
        )
    if isinstance(data_type, ArrayType):
        entries = transform(
            value,
            lambda item, position: struct(position.alias("key"), item.alias("value")),
        )
        child_type = data_type.elementType
    elif isinstance(data_type, MapType):
        entries, child_type = map_entries(value), data_type.valueType
    else:
        sql_type = lit(data_type.simpleString())
        return array(
            struct(
                path.alias("path"),
                sql_type.alias("type"),
                value.cast("string").alias("value"),
            )
        )
    remaining = F.filter(
        coalesce(entries, array()),
        lambda entry: ~entry["key"].cast("string").isin(list(skip)),
    )
    return flatten(
        transform(
            remaining,
            lambda entry: child_entries(entry["key"], entry["value"], child_type),
        )
    )


def _alias_columns(nodes: list[_Node]) -> list[Column]:
    nodes_by_path = defaultdict(list)
    for node in nodes:
        nodes_by_path[node.path].insert(0, node)
    reserved_names = {path.lower() for path in nodes_by_path}
    name_counts = Counter()
    columns = []
    for path, path_nodes in nodes_by_path.items():
        same_type = len({node.data_type for node in path_nodes}) == 1
        values = [
            node.value if same_type else node.value.cast("string")
            for node in path_nodes
        ]
        value = coalesce(*values) if len(values) > 1 else values[0]
        lower_path = path.lower()
        name_counts[lower_path] += 1
        if name_counts[lower_path] == 1:
            columns.append(value.alias(path))
            continue
        while f"{lower_path}__{name_counts[lower_path]}" in reserved_names:
            name_counts[lower_path] += 1
        columns.append(
            value.alias(f"{path}__{name_counts[lower_path]}", metadata={"path": path})
        )
    return columns
