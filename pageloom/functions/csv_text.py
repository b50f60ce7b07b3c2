"""Parse and format CSV in string columns, for files with different schemas that can't share a reader or writer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

from pageloom.functions.json_trees import iter_scalars, format_scalar

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'


def split_rows(content: Column | str) -> Column:
    """Split CSV content into rows, stripping CRLF or LF terminators. Quoted line breaks are preserved."""
    return regexp_extract_all(
        content, lit(rf"\G(?!\z)({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"), 1
    )


def split_cells(row: Column | str) -> Column:
    """Split a row into raw cells, preserving quotes."""
    return regexp_extract_all(concat(lit(","), row), lit(f",({_CELL})"), 1)


def has_unclosed_quote(cell: Column) -> Column:
    """Check whether the cell starts with a quote that is never closed."""
    return cell.rlike(rf'^"{_QUOTED_CONTENT}\z')


def unquote(cell: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Text after the closing quote is kept unchanged."""
    quoted_pattern = rf'(?s)^"({_QUOTED_CONTENT})"?(.*)'
    unescaped = replace(regexp_extract(cell, quoted_pattern, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'), concat(unescaped, regexp_extract(cell, quoted_pattern, 2))
    ).otherwise(cell)


class CsvRecordFormatter:
    """Formats decoded records as CSV rows within a task, with one column per path, sorted by code point."""

    def __init__(self, paths: Iterable[str]):
        self._places = {path: index for index, path in enumerate(sorted(paths))}
        self.header = _format_row(list(map(_quote_cell, self._places)))

    def row(self, record: Any) -> str:
        cells = [""] * len(self._places)
        for path, value in iter_scalars(record):
            cells[self._places[path]] = (
                _quote_cell(value) if type(value) is str else format_scalar(value) or ""
            )
        return _format_row(cells)


def join_multiline_rows(lines: Iterable[str]) -> Iterator[str]:
    """Reassemble multiline rows written by `CsvRecordFormatter`, joining lines until their quotes are balanced."""
    buffered_lines, quote_count = [], 0
    for line in lines:
        buffered_lines.append(line)
        if (quote_count := quote_count + line.count('"')) % 2 == 0:
            yield "\n".join(buffered_lines)
            buffered_lines = []


def _quote_cell(cell: str) -> str:
    needs_quotes = "," in cell or '"' in cell or "\n" in cell or "\r" in cell
    return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell


def _format_row(cells: list[str]) -> str:
    """Join cells with commas. A single empty cell is quoted to distinguish it from a row with no cells."""
    return '""' if cells == [""] else ",".join(cells)
