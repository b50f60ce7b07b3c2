"""Strict JSON scanning in Python tasks, with no limit on nesting depth or on key, string or number length.

This is the source of truth for JSON validity: any input Spark's parser rejects is revalidated here.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from typing import Any

INVALID = Ellipsis

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_SURROGATE_ESCAPES = re.compile(
    r"(\\\\|\\u(?i:d[89ab]..)\\u(?i:d[c-f]..))|\\u(?i:d[89a-f][0-9a-f]{2})"
)
_NON_ASCII_ESCAPES = re.compile(
    r"\\\\|(\\ud[89ab]..\\ud[c-f]..|\\u(?!00[0-7]|d[89a-f])....)", re.IGNORECASE
)
_CLOSING_BRACKETS = {list: "]", dict: "}"}


class JsonScanner:
    """Decodes JSON. By default, numeric literals are kept as bytes so they stay exact and distinct from strings."""

    def __init__(
        self, parse_int: Callable = str.encode, parse_float: Callable = str.encode
    ):
        self._decoder = json.JSONDecoder(
            parse_int=parse_int,
            parse_float=parse_float,
            parse_constant=_reject_constant,
        )

    def decode(self, text: str | None) -> Any:
        """Decode `text`, returning `INVALID` unless it contains exactly one JSON value.

        Unpaired surrogates, which UTF-8 can't encode, are replaced with '?' to match Spark's parser.
        """
        text = text or ""
        if "\\u" in text:
            text = _SURROGATE_ESCAPES.sub(lambda match: match[1] or "?", text)
        try:
            value, end = self.value_at(text, skip_whitespace(text, 0))
        except ValueError:
            return INVALID
        return (
            value
            if end == len(text) or skip_whitespace(text, end) == len(text)
            else INVALID
        )

    def value_at(self, text: str, start: int) -> tuple[Any, int]:
        """Return the value at `start` and its end offset. Raise ValueError if no valid value starts there."""
        try:
            return self._decoder.raw_decode(text, start)
        except RecursionError:
            return self._deep_value_at(text, start)

    def elements(self, text: str, array_key: str | None = None) -> list[str]:
        """Return the raw JSON of each element in a valid array, or in the array at `array_key` of a valid object."""
        position = skip_whitespace(text, 0)
        if array_key is None:
            return self._elements_at(text, position)[0]
        raw_elements = []
        while text[position] != "}":
            key, position = self._key_at(text, skip_whitespace(text, position + 1))
            if key == array_key and text[position] == "[":
                raw_elements, position = self._elements_at(text, position)
            else:
                _, position = self.value_at(text, position)
            position = skip_whitespace(text, position)
        return raw_elements

    def _elements_at(self, text: str, position: int) -> tuple[list[str], int]:
        raw_elements = []
        while (
            text[position] != "]"
            and text[position := skip_whitespace(text, position + 1)] != "]"
        ):
            _, end = self.value_at(text, position)
            raw_elements.append(text[position:end])
            position = skip_whitespace(text, end)
        return raw_elements, position + 1

    def _key_at(self, text: str, start: int) -> tuple[str, int]:
        """Return the object key at `start` and the start offset of its value."""
        if text.startswith('"', start):
            key, end = self._decoder.raw_decode(text, start)
            if text.startswith(":", colon_pos := skip_whitespace(text, end)):
                return key, skip_whitespace(text, colon_pos + 1)
        raise ValueError(f"no member at {start}")

    def _deep_value_at(self, text: str, position: int) -> tuple[Any, int]:
        """Parse a value like `value_at`, using an explicit stack to avoid the recursion limit."""
        root = []
        stack = [root]
        while True:
            parent = stack[-1]
            key, position = (
                self._key_at(text, position)
                if type(parent) is dict
                else (None, position)
            )
            if text.startswith(("[", "{"), position):
                value = [] if text[position] == "[" else {}
                position = position + 1
                stack.append(value)
            else:
                value, position = self._decoder.raw_decode(text, position)
            if key is None:
                parent.append(value)
            else:
                parent[key] = value
            while (container := stack[-1]) is not root:
                position = skip_whitespace(text, position)
                if not text.startswith(_CLOSING_BRACKETS[type(container)], position):
                    break
                stack.pop()
                position += 1
            else:
                return root[0], position
            if container:
                if not text.startswith(",", position):
                    raise ValueError(f"no comma at {position}")
                position = skip_whitespace(text, position + 1)


def skip_whitespace(text: str, position: int) -> int:
    return _WHITESPACE.match(text, position).end()


def to_json_line(text: str) -> str:
    """Remove line breaks from valid JSON and unescape non-ASCII characters, leaving everything else unchanged."""
    text = text.replace("\n", "").replace("\r", "")
    return _NON_ASCII_ESCAPES.sub(
        lambda match: json.loads(f'"{match[1]}"') if match[1] else match[0], text
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
