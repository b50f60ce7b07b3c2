"""Extract known fields from raw JSON of any size or depth, enforcing strict syntax but tolerating schema mismatches.

`from_json` handles the common case. It ignores anything after the first value, so a sentinel is appended, which
parses as the second element only if the input held exactly one value. It also rejects valid JSON with very deep
nesting, very long keys or values that don't match the schema. Only these rejected inputs fall back to
`json_scanner`, which validates them and prunes them to the requested fields.

JSON inputs are passed as column names or SQL expressions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    isnull,
    lit,
    transform,
    when,
)

from pageloom.functions.json_scanner import INVALID, JsonScanner
from pageloom.functions.slices import in_slices, limit_arrow_batch_size

# A random name prevents input data from spoofing the wrapper or the sentinel.
_INTERNAL_PREFIX = f"own{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": f"{_INTERNAL_PREFIX}_damaged",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# A shape is a minimal schema: None for a scalar, a dict of shapes for an object, or a list of one shape for an array.
Shape = dict | list | None


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so it is evaluated once per row instead of being recomputed in each downstream filter."""
    return explode(array(value))


def shape_from_paths(paths: Iterable[str]) -> dict:
    """Build an object shape with scalar fields at the given dotted paths."""
    shape: dict = {}
    for *parents, name in (path.split(".") for path in paths):
        node = shape
        for parent in parents:
            node = node.setdefault(parent, {})
        node[name] = None
    return shape


def with_json_fields(
    df: DataFrame, json_expr: str, shape: dict | list[dict]
) -> DataFrame:
    """Add `_is_json` (whether `json_expr` is exactly one strict JSON value) and `_fields` (the value parsed as `shape`).

    Scalars are parsed as VARIANT for use with the `as_*` functions. Objects and arrays that are missing or have the
    wrong type are null, including `_fields` itself. For duplicate keys, the last value is used.
    """

    @arrow_udf("string")
    def prune_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in in_slices(batches):
            values = map(JsonScanner().decode, batch.drop_null().to_pylist())
            pruned = pa.array(
                [
                    None if value is INVALID else _pruned(value, shape)
                    for value in values
                ],
                pa.string(),
            )
            yield pc.replace_with_mask(
                pa.nulls(len(batch), pa.string()), batch.is_valid(), pruned
            )

    limit_arrow_batch_size(df.sparkSession)
    parsed_df = df.withColumn(
        "_fields", evaluate_once(_parse_json(expr(json_expr), shape))
    )
    validated_df = parsed_df.withColumn(
        "_pruned",
        prune_json.asNondeterministic()(when(isnull("_fields"), expr(json_expr))),
    )
    output_columns = {
        "_is_json": expr("_fields IS NOT NULL OR _pruned IS NOT NULL"),
        "_fields": coalesce("_fields", _parse_json(col("_pruned"), shape)),
    }
    return validated_df.withColumns(output_columns).drop("_pruned")


def is_present(scalar: str) -> Column:
    """Check that a scalar from `with_json_fields` is neither missing nor JSON null."""
    return expr(f"{scalar} IS NOT NULL AND NOT is_variant_null({scalar})")


def as_string(scalar: str) -> Column:
    """Return the decoded value of a JSON string, or null for any other type."""
    return expr(f"if(schema_of_variant({scalar}) = 'STRING', string({scalar}), NULL)")


def as_boolean(scalar: str) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return expr(
        f"CASE to_json({scalar}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def as_integer(scalar: str) -> Column:
    """Return the value of a JSON integer literal that fits in 64 bits, or null otherwise."""
    return expr(f"if(schema_of_variant({scalar}) = 'BIGINT', bigint({scalar}), NULL)")


def as_number(scalar: str, sql_type: str) -> Column:
    """Cast a JSON number to DOUBLE or DECIMAL (rounding half away from zero); null for other types or on overflow."""
    number_text = f"if(schema_of_variant({scalar}) = 'DOUBLE', string({scalar}), to_json({scalar}))"
    return expr(f"try_cast({number_text} AS {sql_type})")


def kind(json_expr: str) -> Column:
    """Return the JSON type of a value from `elements`: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    return expr(
        f"""CASE left({json_expr}, 1) WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""
    )


def elements(json_expr: str, array_key: str | None = None) -> Column:
    """Return the raw JSON of each element in a valid array, or in the array at `array_key` of a valid object.

    Uses `JsonScanner` because Spark's parser reformats numbers and rejects deeply nested elements.
    """

    @arrow_udf("array<string>")
    def extract_elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split_array = JsonScanner().elements
        for batch in in_slices(batches):
            yield pa.array(
                [text and split_array(text, array_key) for text in batch.to_pylist()],
                pa.list_(pa.string()),
            )

    # Marked nondeterministic only to stop Catalyst from duplicating the UDF call during predicate pushdown.
    return extract_elements.asNondeterministic()(expr(json_expr))


def _parse_json(json_col: Column, shape: dict | list[dict]) -> Column:
    """Parse a single JSON value, returning null on trailing content, a syntax error or a schema mismatch."""
    is_array = isinstance(shape, list)
    extended_shape = (shape[0] if is_array else shape) | {_INTERNAL_PREFIX: None}
    extended_shape, sentinel = (
        ([extended_shape], [{_INTERNAL_PREFIX: True}])
        if is_array
        else (extended_shape, {_INTERNAL_PREFIX: True})
    )
    wrapped = concat(
        lit(f'{{"{_INTERNAL_PREFIX}":['), json_col, lit(f",{json.dumps(sentinel)}]}}")
    )
    parsed = from_json(
        wrapped,
        f"{_INTERNAL_PREFIX} {_shape_to_sql_type([extended_shape])}, {_INTERNAL_PREFIX}_damaged STRING",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_single_value(wrapper: Column) -> Column:
        second_element = get(wrapper[_INTERNAL_PREFIX], 1)
        is_sentinel = (get(second_element, 0) if is_array else second_element)[
            _INTERNAL_PREFIX
        ].isNotNull()
        return when(
            is_sentinel & wrapper[f"{_INTERNAL_PREFIX}_damaged"].isNull(),
            get(wrapper[_INTERNAL_PREFIX], 0),
        )

    # Bind the parsed value to a lambda variable so it is evaluated only once.
    return transform(array(parsed), unwrap_single_value)[0]


def _shape_to_sql_type(shape: Shape) -> str:
    if isinstance(shape, dict):
        fields = (
            f"`{name.replace('`', '``')}`: {_shape_to_sql_type(child)}"
            for name, child in shape.items()
        )
        return f"STRUCT<{', '.join(fields)}>"
    return "VARIANT" if shape is None else f"ARRAY<{_shape_to_sql_type(shape[0])}>"


def _pruned(value: Any, shape: Shape) -> str:
    """Serialize `value` to JSON, keeping only the fields in `shape` that have the expected structure."""
    if shape is None:
        # When a scalar field holds a container, only its presence matters, so emit a placeholder.
        return (
            "[]"
            if type(value) in (dict, list)
            else value.decode() if type(value) is bytes else json.dumps(value)
        )
    if type(value) is not type(shape):
        return "null"
    if type(shape) is list:
        return f"[{','.join(_pruned(item, shape[0]) for item in value)}]"
    return f"{{{','.join(f'{json.dumps(name)}:{_pruned(value.get(name), child)}' for name, child in shape.items())}}}"
