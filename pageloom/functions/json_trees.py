"""Arrow UDFs for flattening and profiling JSON records with an unknown schema.

Spark's built-ins can't recurse, and they sort VARIANT keys and reformat numbers, so arbitrary-depth traversal
in document order runs in Python. Each UDF maps a JSON string to one value, or to null if the string is not
exactly one strict JSON value. Exploding, grouping and sorting are left to Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from pageloom.functions.json_scanner import INVALID, JsonScanner

# Integer literals are kept as bytes so they stay exact and distinct from strings.
_KINDS = {
    str: "string",
    bytes: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_KINDS |= {dict: "object", list: "array"}
_LITERALS = {True: "true", False: "false", None: None}

_TEXT, _INT = pa.string(), pa.int32()
# Convert results to Arrow in small chunks to limit the live objects Python's garbage collector has to scan.
_RECORDS_PER_CHUNK = 64


def leaves(json_col: Column | str, keep_shadowed: bool = False) -> Column:
    """Flatten a record's scalars into an array of (path, kind, value).

    Paths join keys and array indices with '_'. When paths collide, only the last leaf is returned,
    unless `keep_shadowed` is set, in which case all leaves are returned in document order.
    """

    def extract_leaves(tree: Any) -> list:
        scalars = (
            iter_scalars(tree) if keep_shadowed else dict(iter_scalars(tree)).items()
        )
        return [
            (
                (path, "string", value)
                if type(value) is str
                else (path, _KINDS[type(value)], format_scalar(value))
            )
            for path, value in scalars
        ]

    return _apply_record_udf(
        extract_leaves, _rows(path=_TEXT, kind=_TEXT, value=_TEXT), json_col
    )


def leaf_paths(json_col: Column | str) -> Column:
    """Return the record's distinct leaf paths."""
    return _apply_record_udf(
        lambda tree: list(dict(iter_scalars(tree))), pa.list_(_TEXT), json_col
    )


def leaf_counts(json_col: Column | str) -> Column:
    """Return a struct counting distinct leaf paths (`leaves`) and those with null values (`null_leaves`)."""

    def count_leaves(tree: Any) -> tuple:
        values = list(dict(iter_scalars(tree)).values())
        return len(values), values.count(None)

    return _apply_record_udf(
        count_leaves, pa.struct({"leaves": _INT, "null_leaves": _INT}), json_col
    )


def cells(
    json_col: Column | str, paths: Sequence[str], keep_others: bool = False
) -> Column:
    """Return a struct of `cells` (the values at `paths`) and `other_leaves` (the number of remaining paths).

    With `keep_others`, `other_leaves` is instead a map from those paths to their values, or null if there are none.
    """
    index_by_path = {path: index for index, path in enumerate(paths)}
    if len(index_by_path) != len(paths):
        raise ValueError("a path is listed twice")

    def extract_cells(tree: Any) -> tuple:
        row = [None] * len(index_by_path)
        scalars = dict(iter_scalars(tree))
        for path in scalars.keys() & index_by_path.keys():
            row[index_by_path[path]] = format_scalar(scalars.pop(path))
        return row, (
            [(path, format_scalar(value)) for path, value in scalars.items()] or None
            if keep_others
            else len(scalars)
        )

    other_leaves_type = pa.map_(_TEXT, _TEXT) if keep_others else _INT
    return _apply_record_udf(
        extract_cells,
        pa.struct({"cells": pa.list_(_TEXT), "other_leaves": other_leaves_type}),
        json_col,
    )


def array_leaves(json_col: Column | str) -> Column:
    """Flatten each element of the top-level array fields, returning (array_name, element_pos, path, value) structs."""

    def flatten_arrays(tree: Any) -> list:
        return [
            (name, element_pos, path, format_scalar(value))
            for name, array in (tree.items() if type(tree) is dict else ())
            if type(array) is list
            for element_pos, element in enumerate(array)
            for path, value in dict(iter_scalars(element)).items()
        ]

    return _apply_record_udf(
        flatten_arrays,
        _rows(array_name=_TEXT, element_pos=_INT, path=_TEXT, value=_TEXT),
        json_col,
    )


def collapsed_leaves(json_col: Column | str) -> Column:
    """Return an array of (path, item_pos, value), omitting array indices from paths. item_pos is -1 outside arrays."""

    def collapse_leaves(tree: Any) -> list:
        # Traverse in reverse document order, so `setdefault` keeps the last occurrence of each path.
        items_by_path, stack = {}, [("", "", tree)]
        while stack:
            path, key, node = stack.pop()
            if type(node) is dict:
                stack += [
                    (f"{path}_{name}" if path else name, name, child)
                    for name, child in node.items()
                ]
            elif type(node) is list:
                stack += [
                    (path, key, child) for child in node if type(child) in (dict, list)
                ]
                if items := [
                    child for child in node if type(child) not in (dict, list)
                ]:
                    items_by_path.setdefault(key, enumerate(items))
            else:
                items_by_path.setdefault(path, ((-1, node),))
        return [
            (path, item_pos, format_scalar(value))
            for path, items in items_by_path.items()
            for item_pos, value in items
        ]

    return _apply_record_udf(
        collapse_leaves, _rows(path=_TEXT, item_pos=_INT, value=_TEXT), json_col
    )


def node_counts(json_col: Column | str) -> Column:
    """Count nodes by location and JSON type, returning an array of (location, kind, nodes).

    Locations start at '$' and append '.key' for an object field or '[]' for an array element.
    """

    def count_nodes(tree: Any) -> list:
        counts = Counter(
            [(location, type(node)) for location, node in _collect_nodes(tree)]
        )
        return [
            (location, _KINDS[node_type], count)
            for (location, node_type), count in counts.items()
        ]

    return _apply_record_udf(
        count_nodes, _rows(location=_TEXT, kind=_TEXT, nodes=pa.int64()), json_col
    )


def array_lengths(json_col: Column | str) -> Column:
    """Return an array of (location, length), with one entry per array in the record."""

    def get_array_lengths(tree: Any) -> list:
        return [
            (location, len(node))
            for location, node in _collect_nodes(tree)
            if type(node) is list
        ]

    return _apply_record_udf(
        get_array_lengths, _rows(location=_TEXT, length=_INT), json_col
    )


def page_paths(page: Column | str, array_key: str | None = None) -> Column:
    """Return the distinct leaf paths across all records in a page.

    A page is either a JSON array or an object with an array at `array_key`.
    """

    def collect_paths(tree: Any) -> list:
        return list(
            {
                path: None
                for record in (tree[array_key] if array_key else tree)
                for path, _ in iter_scalars(record)
            }
        )

    return _apply_record_udf(collect_paths, pa.list_(_TEXT), page)


def create_tree_scanner() -> JsonScanner:
    """Create a scanner whose output is compatible with `iter_scalars` and `format_scalar`."""
    return JsonScanner(parse_float=float)


def iter_scalars(tree: Any) -> Iterator[tuple[str, Any]]:
    """Iterate over the (path, scalar) pairs of a decoded record in document order."""
    top_level = (
        tree.items()
        if type(tree) is dict
        else enumerate(tree) if type(tree) is list else [("", tree)]
    )
    paths = []
    values = []
    prefix = ""
    stack = [(0, iter(top_level))]
    while stack:
        for key, child in stack[-1][1]:
            child_type = type(child)
            if child_type is dict or child_type is list:
                stack.append(
                    (
                        len(prefix),
                        iter(child.items()) if child_type is dict else enumerate(child),
                    )
                )
                prefix = f"{prefix}{key}_"
                break
            paths.append(f"{prefix}{key}")
            values.append(child)
        else:
            prefix = prefix[: stack.pop()[0]]
    return zip(paths, values)


def _collect_nodes(tree: Any) -> list[tuple[str, Any]]:
    nodes = [("$", tree)]
    for location, node in nodes:
        if type(node) is dict:
            nodes += [(f"{location}.{key}", child) for key, child in node.items()]
        elif type(node) is list:
            nodes += [(f"{location}[]", child) for child in node]
    return nodes


def format_scalar(value: Any) -> str | None:
    """Format a scalar as a string. Floats use their shortest decimal form, with a fractional part and no exponent."""
    if type(value) is str:
        return value
    if type(value) is bytes:
        return value.decode()
    if type(value) is not float:
        return _LITERALS[value]
    float_repr = repr(value)
    if "e" not in float_repr:
        return float_repr
    return (
        f"{Decimal(float_repr):f}"
        if "e-" in float_repr
        else f"{Decimal(float_repr):f}.0"
    )


def _rows(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(fields))


def _apply_record_udf(
    transform: Callable, result_type: pa.DataType, json_col: Column | str
) -> Column:
    def transform_batch(batch: pa.Array) -> pa.Array:
        decode, chunks = create_tree_scanner().decode, []
        for start in range(0, len(batch) or 1, _RECORDS_PER_CHUNK):
            trees = map(decode, batch.slice(start, _RECORDS_PER_CHUNK).to_pylist())
            chunks.append(
                pa.array(
                    [None if tree is INVALID else transform(tree) for tree in trees],
                    result_type,
                )
            )
        return pa.concat_arrays(chunks)

    # Marked nondeterministic only to stop Catalyst from duplicating the UDF call during predicate pushdown.
    return arrow_udf(
        transform_batch, from_arrow_type(result_type)
    ).asNondeterministic()(json_col)
