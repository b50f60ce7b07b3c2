"""Parse JSON records against a declared schema, reporting type mismatches instead of failing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, nullif, when

from pageloom.functions import json_text as J
from pageloom.functions.dates import parse_strict_date, parse_strict_timestamp

TRANSACTION_FIELDS = {
    "id": "string",
    "lob": "string",
    "is_active": "boolean",
    "order_date": "date",
    "customer.name": "string",
    "price.total": "decimal(14,2)",
    "price.currency": "string",
}


def flat_column_names(fields: Mapping[str, str]) -> list[str]:
    return [path.replace(".", "_") for path in fields]


def with_typed_fields(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add a column of the given SQL type for each dotted path in `fields`, plus a `problem` column.

    Missing and null fields become null and are not reported. A value with the wrong JSON type or format, such as
    a quoted number, also becomes null, and its column name is listed in `problem`. If the record is not a JSON
    object, `problem` is 'invalid_json' or 'not_object'.
    """
    scalars = {
        name: "_fields.`" + path.replace(".", "`.`") + "`"
        for name, path in zip(flat_column_names(fields), fields)
    }
    columns = {
        name: _cast_json_scalar(scalars[name], sql_type)
        for name, sql_type in zip(scalars, fields.values())
    }
    mismatches = (
        when(isnull(name) & J.is_present(scalars[name]), name)
        for name in sorted(columns)
    )
    problem = (
        when(isnotnull("_fields"), nullif(concat_ws(",", *mismatches), lit("")))
        .when(col("_is_json"), "not_object")
        .otherwise("invalid_json")
    )
    parsed_df = J.with_json_fields(records, "record", J.shape_from_paths(fields))
    return (
        parsed_df.withColumns(columns)
        .withColumn("problem", problem)
        .drop("_fields", "_is_json")
    )


def with_record_id(records: DataFrame) -> DataFrame:
    """Add `record_id`: the top-level id of a JSON object if it is a string, else null."""
    parsed_df = J.with_json_fields(records, "record", {"id": None})
    return parsed_df.withColumn("record_id", J.as_string("_fields.id")).drop(
        "_fields", "_is_json"
    )


def filter_records_with_id(records: DataFrame) -> DataFrame:
    """Add `record_id` and drop the records where it is null."""
    return with_record_id(records).filter("record_id IS NOT NULL")


def _cast_json_scalar(scalar: str, sql_type: str) -> Column:
    match sql_type:
        case "string":
            return J.as_string(scalar)
        case "boolean":
            return J.as_boolean(scalar)
        case "date":
            return parse_strict_date(J.as_string(scalar))
        case "timestamp_ntz":
            return parse_strict_timestamp(J.as_string(scalar))
        case "int" | "bigint":
            return J.as_integer(scalar).try_cast(sql_type)
        case _ if sql_type.startswith(("double", "decimal")):
            return J.as_number(scalar, sql_type)
    raise ValueError(f"no JSON reading is defined for {sql_type}")
