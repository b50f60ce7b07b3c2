"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pageloom.llm.personal_data import (
    find_spans,
    redact_personal_data,
    with_personal_data,
)
from pageloom.llm.transducers import Rewrite
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    plan_of,
    generate_text,
    with_conflicting_columns,
)


def compute_expected_plain_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return {
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    }


FRAGMENTS = [
    *"a@.-+ 019(İ２",
    "b.c",
    "255",
    "256",
    "1.2.3.4",
    "4111111111111111",
    "555 0100",
    " at ",
    "[dot]",
    "one ",
]
FRAGMENTS += ["%40", "&#46;", "&shy;", "&#0;", "&#9999999;", "&unknown;"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_and_all_spans_are_in_bounds(text):
    spans = find_spans(text)
    assert {
        span[:3] for span in spans if not span.disguised
    } == compute_expected_plain_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert len({span[:3] for span in spans}) == len(spans)


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "ann [at] example [dot] com"),
        ("email", "ann(AT)example(DOT)com"),
        ("email", "ann dot lee at example dot com"),
        ("email", "ann.42 at mail.example.com"),
        ("email", "ann_at_example_dot_com"),
        ("email", "ann @ example.com"),
        ("email", "аnn@exаmple.cоm"),
        ("email", "ann＠exam​ple．com"),
        ("email", "oﬃce@example.com"),
        ("email", "ann (arroba) example (punto) com"),
        ("email", "ann[ÄT]example[Punkt]com"),
        ("email", "ann%40example.com"),
        ("email", "&#97;nn&commat;exam&shy;ple&#x2E;co&#109;"),
        ("email", "ann&#xFF20;ex&#1072;mple.com"),
        ("phone", "%2B1%20202%20555%200143"),
        ("phone", "+1&nbsp;202&nbsp;555&nbsp;0143"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("card", "four one one one " + "1111 " * 2 + "one one one one"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "٤" + "١" * 15),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "+1 202 555 zero 143"),
        ("phone", "+49 drei null fünf fünf fünf null eins zwei drei"),
        ("phone", "+𝟏 202‑555‑0143"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, disguise):
    text = f"İ ﬁ 😀 one two three, x [dot] y: {disguise}; the end"
    matches = [
        (span.kind, text[span.start : span.end])
        for span in find_spans(text)
        if span.disguised
    ]
    assert matches == [(kind, disguise)]


@pytest.mark.parametrize(
    "text",
    [
        "visit us at example.com",
        "look at the dot com boom",
        "they worked at a dot com",
        "meet at 10.30 or at one",
        "stop at some point in time",
        "one or two of the nine",
        "a dot here",
        "R&amp;D is up 20%40 times",
        generate_text(1, 5000),
    ],
    ids=lambda text: text[:25],
)
def test_ordinary_text_has_no_spans(text):
    assert find_spans(text) == []


def test_words_adjacent_to_plain_identifiers_add_no_spans():
    spans = find_spans(
        "mail at ann.lee@example.com or at 192.0.2.1, call +1 202 555 0143 un jour"
    )
    assert [(span.kind, span.disguised) for span in spans] == [
        ("email", False),
        ("ip", False),
        ("phone", False),
    ]


def test_rewrite_maps_offsets_across_expansions_contractions_and_deletions():
    rewrite = Rewrite("aXbbbYc", [(1, 2, "123"), (2, 5, "4"), (5, 6, "")])
    assert rewrite.text == "a1234c"
    assert [rewrite.source_span(n, n + 1) for n in range(6)] == [
        (0, 1),
        (1, 2),
        (1, 2),
        (1, 2),
        (2, 5),
        (6, 7),
    ]


@pytest.mark.parametrize(
    "unit",
    ["a", "7", "7.", "a@", "+1", " ", "one ", "a at ", "[at] ", "%40", "&#55;", "&a"],
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 200_000)
    assert time.process_time() - start_time < 10


def test_detection_preserves_edge_case_rows_and_columns_without_shuffle(spark):
    long_text = generate_text(2, 50_000) + " ann (at) example.org"
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), (500, long_text)])
    )
    annotated_df = with_personal_data(docs.withColumn("spans", docs.text))
    assert annotated_df.columns == [*docs.columns, "spans"]
    assert annotated_df.count() == docs.count()
    (matched_row,) = annotated_df.filter("spans IS NULL OR size(spans) > 0").collect()
    assert (matched_row.doc_id, matched_row.spans) == (
        500,
        [("email", len(long_text) - 20, len(long_text), True)],
    )
    assert "Exchange" not in plan_of(with_personal_data(spark.range(3), "id"))
    assert with_personal_data(documents(spark, [])).count() == 0


def test_detection_handles_invalid_utf8(spark):
    invalid_utf8_df = spark.sql(
        "SELECT concat(string(x'ff'), ' ann@example.com') AS text"
    )
    assert with_personal_data(invalid_utf8_df).select("spans").first().spans == [
        ("email", 2, 17, False)
    ]


def test_redaction(spark):
    rows = [(1, "to аnn@example.com from 192.0.2.1."), (2, None), (3, "")]
    redacted_df = redact_personal_data(documents(spark, rows))
    assert collect_multiset(redacted_df, "text").keys() == {
        ("to [EMAIL] from [IP].",),
        (None,),
        ("",),
    }
