"""Undo common identifier obfuscations while tracking character offsets back to the source text.

A transducer takes a text and yields sorted, non-overlapping (start, end, replacement) edits.
"""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import pairwise

Edit = tuple[int, int, str]

# Cyrillic letters, Greek letters and punctuation, mapped to the ASCII characters they resemble.
_HOMOGLYPHS = {
    **dict(zip("авсԁеһіјкӏморԛѕтԝху", "abcdehijklmopqstwxy", strict=True)),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY", strict=True)),
    **dict(zip("αεικορτυνχ", "aeikoptuvx", strict=True)),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ", strict=True)),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("·。｡∙", "."),
}
# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
# The words for "@" and "." in the same languages.
_AT_NAMES = "at|ät|arobase|arroba"
_DOT_NAMES = "dot|punkt|point|punto"

_ESCAPE = re.compile(
    r"%[2-7][0-9A-Fa-f]|&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|[A-Za-z]{2,31});"
)
_UNUSUAL_CHARACTER = re.compile(r"[^\x00-\x7f\xc0-\xff]")
_DIGIT_NAME = re.compile(rf"\b(?:{'|'.join(_DIGITS)})\b")
_NUMBER_GAP = re.compile(r"[ ,.()-]{1,3}")
_NUMERAL_BEFORE = re.compile(r"(?:[0-9+]|plus)[ .()-]{0,3}\Z")
_NUMERAL_AFTER = re.compile(r"[ .()-]{1,3}[0-9]")
_PLUS = re.compile(r"plus(?<!\wplus) ?(?=[0-9])")
_BRACKETED_SIGN = re.compile(
    rf"[(\[{{<] ?(?:({_AT_NAMES}|@)|{_DOT_NAMES}|\.) ?[)\]}}>] {{0,3}}"
)
_SPELLED_DOT = re.compile(r"dot(?<=\w([ _-])dot)\1(?=\w)")
_SPELLED_AT = re.compile(
    r"(?:at(?<=\w[ _-]at)|@(?<=\w @))[ _-](?=[a-z0-9-]{1,63}+\.[a-z0-9])"
)


class Rewrite:
    """The result of applying one transducer's edits, with an offset mapping back to the source text."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._starts: list[int] = []
        self._origins: list[tuple[int, int, int]] = []
        parts, source_offset, output_offset = [], 0, 0
        for start, end, replacement in edits:
            parts += source[source_offset:start], replacement
            self._starts.append(output_offset + start - source_offset)
            output_offset = self._starts[-1] + len(replacement)
            source_offset = end
            self._origins.append((output_offset, start, end))
        self.text = "".join([*parts, source[source_offset:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of `text` back to its span in the source text."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self._starts, position) - 1
        replacement_end, source_start, source_end = (
            self._origins[edit_index] if edit_index >= 0 else (0, 0, 0)
        )
        if position < replacement_end:
            return source_start, source_end
        source_position = source_end + position - replacement_end
        return source_position, source_position + 1


def deobfuscate(text: str) -> list[Rewrite]:
    """Apply the transducers in sequence and return a `Rewrite` for each one that produced edits."""
    rewrites = []
    for transducer in (
        escapes,
        homoglyphs,
        bracketed_signs,
        spelled_dots,
        spelled_digits,
        spelled_plus,
        spelled_ats,
    ):
        if edits := list(transducer(text)):
            rewrites.append(Rewrite(text, edits))
            text = rewrites[-1].text
    return rewrites


def escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references such as `&#64;` and `&commat;`, and percent-encoded ASCII such as `%40`."""
    for match in _ESCAPE.finditer(text):
        decoded = (
            chr(int(match[0][1:], 16))
            if match[0].startswith("%")
            else html.unescape(match[0])
        )
        if len(decoded) == 1:
            yield *match.span(), decoded


def homoglyphs(text: str) -> Iterator[Edit]:
    """Normalise homoglyphs, compatibility forms and non-ASCII digits to ASCII, and remove invisible characters."""
    for match in _UNUSUAL_CHARACTER.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            replacement = ""
        elif character.isdecimal():
            replacement = str(unicodedata.decimal(character))
        else:
            replacement = _HOMOGLYPHS.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield *match.span(), replacement


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Replace `[at]`, `(dot)`, `[.]` and similar forms, including surrounding spaces, with `@` or `.`."""
    prev_end = 0
    for match in _BRACKETED_SIGN.finditer(_lower_preserving_offsets(text)):
        yield prev_end + len(text[prev_end : match.start()].rstrip(" ")), match.end(), (
            "@" if match[1] else "."
        )
        prev_end = match.end()


def spelled_dots(text: str) -> Iterator[Edit]:
    """Replace a spelled-out dot with `.`, as in `example dot com` and `example_DOT_com`."""
    return _replace_with_leading_separator(_SPELLED_DOT, text, ".")


def spelled_ats(text: str) -> Iterator[Edit]:
    """`ann at example.com` and `ann @ example.com`, but only before a domain."""
    return _replace_with_leading_separator(_SPELLED_AT, text, "@")


def spelled_plus(text: str) -> Iterator[Edit]:
    return (
        (*match.span(), "+")
        for match in _PLUS.finditer(_lower_preserving_offsets(text))
    )


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert digit words, e.g. `four one one` to `411`. An isolated word is converted only between numerals."""
    lowered = _lower_preserving_offsets(text)
    matches = list(_DIGIT_NAME.finditer(lowered))
    gaps = [
        None,
        *(
            _NUMBER_GAP.fullmatch(lowered, left.end(), right.start())
            for left, right in pairwise(matches)
        ),
        None,
    ]
    for match, (gap_before, gap_after) in zip(matches, pairwise(gaps)):
        start, end = match.span()
        inside_number = _NUMERAL_AFTER.match(lowered, end) and _NUMERAL_BEFORE.search(
            lowered, max(0, start - 7), start
        )
        if gap_before or gap_after or inside_number:
            yield start, (
                gap_after.end() if gap_after and "." not in gap_after[0] else end
            ), _DIGITS[match[0]]


def _replace_with_leading_separator(
    pattern: re.Pattern, text: str, replacement: str
) -> Iterator[Edit]:
    prev_end = 0
    for match in pattern.finditer(_lower_preserving_offsets(text)):
        yield max(prev_end, match.start() - 1), match.end(), replacement
        prev_end = match.end()


def _lower_preserving_offsets(text: str) -> str:
    """Lower-case `text` without changing offsets. Dotted capital I is the only letter whose lower case is longer."""
    return text.replace("İ", "I").lower()
