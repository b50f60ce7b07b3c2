"""Parse legacy CSV and JSON exports from single-machine runs, given as rows of `file_id` and `content`."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    element_at,
    expr,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from pageloom.functions import csv_text
from pageloom.functions import json_text as J
from pageloom.functions.json_scanner import JsonScanner, skip_whitespace
from pageloom.operators.flatten import flatten_leaves
from pageloom.operators.pages import explode_records
from pageloom.operators.typed_records import with_record_id

_LEAF_COLUMNS = [
    "file_id",
    "record_no",
    "path",
    "export_format",
    "record_id",
    "kind",
    "value",
]
_DOCUMENTS_TYPE = pa.struct(
    {"documents": pa.list_(pa.string()), "file_damaged": pa.bool_()}
)


def parse_csv_rows(files: DataFrame) -> DataFrame:
    """Parse each CSV file into data rows with `row_no`, `line`, `cells`, the file's `header` and any `problem`."""
    lines_df = files.where("endswith(file_path, '.csv')").select(
        "file_id", J.evaluate_once(csv_text.split_rows("content")).alias("lines")
    )
    header = transform(csv_text.split_cells(get("lines", 0)), csv_text.unquote)
    parse_error = when(
        csv_text.has_unclosed_quote(element_at("cells", -1)), "unclosed_quote"
    ).when(size("cells") != size("header"), "wrong_cell_count")
    return (
        lines_df.withColumn("header", J.evaluate_once(header))
        .select("file_id", "header", posexplode("lines").alias("row_no", "line"))
        .where("row_no > 0")
        .withColumn("cells", J.evaluate_once(csv_text.split_cells("line")))
        .withColumns({"row_no": col("row_no").cast("bigint"), "problem": parse_error})
    )


def explode_csv_cells(rows: DataFrame) -> DataFrame:
    """Explode valid rows into their non-empty cells, unquoted but otherwise unchanged."""
    raw_cells = rows.where("problem IS NULL").select(
        "*", posexplode("cells").alias("column_pos", "written")
    )
    return raw_cells.where("""written NOT IN ('', '""')""").select(
        "file_id",
        "row_no",
        "column_pos",
        get("header", "column_pos").alias("column_name"),
        csv_text.unquote(col("written")).alias("cell"),
    )


def parse_json_documents(files: DataFrame) -> DataFrame:
    """Split each JSON file into its leading valid `documents`, setting `file_damaged` if other content follows.

    Files can hold concatenated documents, because each rerun appended a new one (an array of pages).
    """
    split_udf = arrow_udf(
        _split_documents, from_arrow_type(_DOCUMENTS_TYPE)
    ).asNondeterministic()
    parsed_df = files.where("endswith(file_path, '.json')").select(
        "file_id", "file_path", split_udf("content").alias("parts")
    )
    return parsed_df.select("file_id", "file_path", "parts.*")


def json_records(files: DataFrame) -> DataFrame:
    """Explode `parse_json_documents` output into records, numbered by `doc_no`, `page_seq` and `record_pos`."""
    file_columns = ["file_id", "file_damaged"]
    pages = (
        files.select(
            *file_columns, posexplode("documents").alias("doc_pos", "document")
        )
        .select(
            *file_columns,
            "doc_pos",
            posexplode(J.elements("document")).alias("page_pos", "page"),
        )
        .withColumns({"doc_no": expr("doc_pos + 1"), "page_seq": expr("page_pos + 1L")})
    )
    return with_record_id(
        explode_records(
            pages, J.elements("page"), [*file_columns, "doc_no", "page_seq"]
        )
    ).select(
        "file_id",
        "doc_no",
        "page_seq",
        "record_pos",
        "record_id",
        "file_damaged",
        "record",
    )


def extract_json_leaves(files: DataFrame) -> DataFrame:
    """Flatten the records in `parse_json_documents` output into leaves. `record_no` starts at 1 in each file."""

    @arrow_udf("array<string>")
    def extract_records(file_documents: pa.Array) -> pa.Array:
        split_array = JsonScanner().elements
        file_pages = (
            [page for document in documents for page in split_array(document)]
            for documents in file_documents.to_pylist()
        )
        return pa.array(
            [
                [record for page in pages for record in split_array(page)]
                for pages in file_pages
            ],
            pa.list_(pa.string()),
        )

    records = files.select(
        "file_id", posexplode(extract_records("documents")).alias("place", "record")
    )
    numbered_records = with_record_id(records).withColumns(
        {"record_no": expr("place + 1L"), "export_format": lit("json")}
    )
    return flatten_leaves(
        numbered_records, ["file_id", "record_no", "export_format", "record_id"]
    ).select(_LEAF_COLUMNS)


def extract_csv_leaves(rows: DataFrame) -> DataFrame:
    """Convert the non-empty cells of valid `parse_csv_rows` rows to the schema of `extract_json_leaves`.

    For duplicate column names, the rightmost non-empty cell is kept. Legacy exports wrote booleans as True and
    False. The original type of any other cell cannot be inferred, so its `kind` is null.
    """
    valid_rows = rows.where("problem IS NULL").withColumn(
        "texts", transform("cells", csv_text.unquote)
    )
    leaf_expr = """if(text IN ('True', 'False'), named_struct('path', name, 'kind', 'boolean', 'value', lower(text)),
        named_struct('path', name, 'kind', string(NULL), 'value', text))"""
    reversed_leaves_expr = f"reverse(filter(zip_with(header, texts, (name, text) -> {leaf_expr}), cell -> cell.value != ''))"
    leaves_df = valid_rows.withColumn(
        "filled", J.evaluate_once(expr(reversed_leaves_expr))
    ).withColumn("names", J.evaluate_once(col("filled.path")))
    return leaves_df.selectExpr(
        "file_id",
        "row_no AS record_no",
        "'csv' AS export_format",
        "get(filled, int(array_position(names, 'id')) - 1).value AS record_id",
        "inline(filter(filled, (cell, place) -> array_position(names, cell.path) = place + 1))",
    ).select(_LEAF_COLUMNS)


def _split_documents(contents: pa.Array) -> pa.Array:
    scanner = JsonScanner()

    def split_content(content: str) -> tuple[list[str], bool]:
        documents, end = [], 0
        while (start := skip_whitespace(content, end)) < len(content):
            try:
                pages, end = scanner.value_at(content, start)
            except ValueError:
                return documents, True
            if type(pages) is not list or any(type(page) is not list for page in pages):
                return documents, True
            documents.append(content[start:end])
        return documents, False

    return pa.array(
        [split_content(content or "") for content in contents.to_pylist()],
        _DOCUMENTS_TYPE,
    )
