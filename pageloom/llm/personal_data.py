"""Detect and redact PII: email addresses, IPv4 addresses, card numbers and phone numbers, including obfuscated forms.

Each text is scanned as is, then again after the transducers deobfuscate it. Spans from the second pass are mapped
back to offsets in the original text. No shuffle is required, and runtime is linear in the text length.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from pageloom.llm.batches import iter_texts
from pageloom.llm.transducers import deobfuscate

KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOP_LEVEL_DOMAIN = re.compile(r"\.[A-Za-z]{2,}+\Z")
# Excludes email false positives such as "Visit us at example.com" and "look at the dot com boom".
_ORDINARY_PHRASE = re.compile(
    r"[A-Za-z]++ at (?:[A-Za-z0-9.-]++|(?:a|an|the|this|that|each|every) dot .+)"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def with_personal_data(
    docs: DataFrame, text_col: str = "text", output_col: str = "spans"
) -> DataFrame:
    """Add or replace `output_col` with an array of PII spans (`kind`, `start`, `end`, `disguised`).

    Offsets are in code points of the original text, with `end` exclusive. Spans are sorted by start, kind and end.
    Spans of different kinds may overlap, and an obfuscated span may contain a plain one. Null and empty texts have
    no spans. Rows are processed independently, so ids and duplicates do not affect the result.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(text) for text in iter_texts(texts)], _SPANS_TYPE)

    return docs.withColumn(output_col, find_spans_udf(col(text_col).cast("string")))


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a tag such as `[EMAIL]`, preserving nulls. Overlapping spans use the first span's tag."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact(text) for text in iter_texts(texts)],
            pa.string(),
            mask=texts.is_null(),
        )

    return docs.withColumn(text_col, redact_udf(col(text_col).cast("string")))


def find_spans(text: str) -> list[Span]:
    """Return all plain PII spans, plus obfuscated spans not contained in a plain span of the same kind."""
    plain_spans = {kind: [] for kind in KINDS}
    for span in _find_identifiers(text):
        plain_spans[span.kind].append(span)
    spans = [span for kind_spans in plain_spans.values() for span in kind_spans]
    for span in _find_obfuscated_identifiers(text):
        prev_index = (
            bisect_right(plain_spans[span.kind], span.start, key=attrgetter("start"))
            - 1
        )
        if prev_index < 0 or plain_spans[span.kind][prev_index].end < span.end:
            spans.append(span)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _find_obfuscated_identifiers(text: str) -> Iterator[Span]:
    rewrites = deobfuscate(text)
    for kind, start, end, _ in _find_identifiers(rewrites[-1].text) if rewrites else ():
        if kind == "email" and not _TOP_LEVEL_DOMAIN.search(
            rewrites[-1].text, start, end
        ):
            continue
        for rewrite in reversed(rewrites):
            start, end = rewrite.source_span(start, end)
        if not _ORDINARY_PHRASE.fullmatch(text, start, end):
            yield Span(kind, start, end, disguised=True)


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind. Matches that fail validation are dropped, not retried."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Match the domain first, then scan backwards for the local part, to keep runtime linear on very long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in candidate.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(candidate) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15


def _redact(text: str) -> str:
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
