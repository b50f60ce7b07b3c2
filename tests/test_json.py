"""Tests for strict JSON parsing and flattening in Spark, against hand-computed results and Python's decoder."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, isnotnull, posexplode

from pageloom.functions import json_text as J
from pageloom.functions import json_trees
from pageloom.functions.json_scanner import JsonScanner
from pageloom.operators.flatten import (
    collapse_leaves,
    flatten_leaves,
    filter_valid_records,
)
from pageloom.operators.nested import column_paths, describe_columns, flatten_columns
from pageloom.operators.typed_records import with_record_id, with_typed_fields
from pageloom.plans import feeds, files, replies, reports
from pageloom.sources.client import Reply
from pageloom.sources.tables import read_table
from pageloom.storage import create_local_df
from tests.brute_force.common import (
    INVALID,
    JsonMatcher,
    decode,
    field,
    flatten_json,
    kind,
    spell,
)
from tests.checking import assert_same_rows, collect_rows
from tests.fake_service import ScriptedService, make_token_reply
from tests.odd_tables import (
    NOON,
    INVALID_JSON,
    EDGE_CASE_JSON,
    make_manifest_body,
    make_page_body,
    request,
    write_tables,
)

# Each case is (record, expected leaves, expected leaves without array indices).
FLATTEN_CASES = [
    (
        '{"who":{"name":"Zoë"},"tags":[],"meta":{}}',
        {"who_name": "Zoë"},
        {"who_name": "Zoë"},
    ),
    (
        '{"legs":[{"to":"AMS","gate":"B"},{"to":"LIS","seat":null}]}',
        {
            "legs_0_to": "AMS",
            "legs_0_gate": "B",
            "legs_1_to": "LIS",
            "legs_1_seat": None,
        },
        {"legs_to": "LIS", "legs_gate": "B", "legs_seat": None},
    ),
    ('{"m":[[1,2],[3]]}', {"m_0_0": "1", "m_0_1": "2", "m_1_0": "3"}, {"m": ["3"]}),
    (
        '{"v":[1,null,{"k":true}]}',
        {"v_0": "1", "v_1": None, "v_2_k": "true"},
        {"v_k": "true", "v": ["1", None]},
    ),
    ('{"a":{"b":1},"a_b":2}', {"a_b": "2"}, {"a_b": "2"}),
    ('{"a_b":2,"a":{"b":1}}', {"a_b": "1"}, {"a_b": "1"}),
    ('{"":{"x":1},"y":{"":2}}', {"_x": "1", "y_": "2"}, {"x": "1", "y_": "2"}),
    ('[5,{"k":6}]', {"0": "5", "1_k": "6"}, {"k": "6", "": ["5"]}),
    ('{"p":{"t":["x"]},"q":{"t":["y"]}}', {"p_t_0": "x", "q_t_0": "y"}, {"t": ["y"]}),
    ("12.50", {"": "12.5"}, {"": "12.5"}),
    ("1e3", {"": "1000.0"}, {"": "1000.0"}),
    ('"half \\ud83e"', {"": "half ?"}, {"": "half ?"}),
]

_TEXTS = st.text('a_ "\\[]{},1é🧳\n', max_size=4)
_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | _TEXTS
)
_KEYS = st.sampled_from("ab") | _TEXTS
VALUES = st.recursive(
    _SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_KEYS, children, max_size=3),
)


def make_records_df(spark, texts):
    return create_local_df(spark, list(enumerate(texts)), "n INT, record STRING")


def test_flatten_and_collapse_return_expected_leaves(spark):
    records = make_records_df(spark, [case[0] for case in FLATTEN_CASES])
    flattened = [{} for _ in FLATTEN_CASES]
    collapsed = [{} for _ in FLATTEN_CASES]
    for n, path, _, value in flatten_leaves(records, ["n"]).collect():
        flattened[n][path] = value
    for n, path, item_pos, value in collapse_leaves(records, ["n"]).collect():
        collapsed[n][path] = (
            value if item_pos == -1 else [*collapsed[n].get(path, []), value]
        )
    assert list(zip(flattened, collapsed)) == [case[1:] for case in FLATTEN_CASES]


def make_nested_json(depth, inner="1"):
    return '{"id":"A","d":' + "[" * depth + inner + "]" * depth + "}"


# Records that exceed Spark's or Python's parser limits, mapped to the path of their second leaf.
DEEPLY_NESTED_CASES = {
    make_nested_json(depth): "d" + "_0" * depth for depth in (990, 1_100, 9_990, 12_000)
}
DEEPLY_NESTED_CASES[f'{{"id":"A","{"k" * 60_000}":1}}'] = "k" * 60_000


def test_records_beyond_parser_limits_are_validated_and_flattened(spark):
    records = make_records_df(spark, DEEPLY_NESTED_CASES)
    expected_leaves = [
        (n, *leaf)
        for n, path in enumerate(DEEPLY_NESTED_CASES.values())
        for leaf in (("id", "A"), (path, "1"))
    ]
    assert_same_rows(
        collect_rows(flatten_leaves(records, ["n"]).drop("kind")), expected_leaves
    )
    assert collect_rows(
        with_record_id(filter_valid_records(records)).select("record_id")
    ) == [("A",)] * len(DEEPLY_NESTED_CASES)
    invalid_df = make_records_df(
        spark,
        [
            f'{{"id":{make_nested_json(50_000)},"n":{"7" * 200_000}}}',
            make_nested_json(12_000)[:-2] + "}",
        ],
    )
    assert collect_rows(
        with_typed_fields(invalid_df, {"id": "string"}).select("problem")
    ) == [("id",), ("invalid_json",)]


def test_records_beyond_parser_limits_are_fetched_exploded_and_exported(
    spark, tmp_path
):
    texts = [*DEEPLY_NESTED_CASES, "7" * 5_000]
    reply = {"attempt": 1, "received_at": NOON, "status": 200}
    bodies = {
        "token": make_token_reply().body,
        "open": make_manifest_body(1, 6, last="u"),
        "page": make_page_body(texts, 1, 1),
    }
    data_dir = write_tables(
        tmp_path,
        report_requests=[
            request(1, response_format="csv"),
            request(2, response_format="json"),
        ],
        link_feeds=[{"feed_id": 1, "url": "u"}],
        link_replies=[reply | {"url": "u", "body": f"[{','.join(texts)}]"}],
        export_files=[
            {"file_id": 1, "file_path": "a.json", "content": f"[[{','.join(texts)}]]"}
        ],
        **{
            f"{name}_replies": [
                reply | {"request_id": n, "url": "u", "body": body} for n in (1, 2)
            ]
            for name, body in bodies.items()
        },
    )
    for plan in (
        replies.explode_records,
        feeds.link_feed_ingest,
        files.import_json_exports,
    ):
        assert set(
            collect_rows(plan(spark, data_dir).select("record_pos", "record"))
        ) == set(enumerate(texts))
    assert collect_rows(reports.report_to_json(spark, data_dir)) == [
        (2, 1, 6, "A", None, f"[{','.join(texts)}]")
    ]
    header, *rows = (
        line.split(",")
        for *_, line in sorted(collect_rows(reports.report_to_csv(spark, data_dir)))
    )
    cells = [{name: cell for name, cell in zip(header, row) if cell} for row in rows]
    assert cells == [
        *({"id": "A", path: "1"} for path in DEEPLY_NESTED_CASES.values()),
        {"": texts[-1]},
    ]
    with ScriptedService(
        tmp_path, {"u": [Reply(200, bodies["page"])]}
    ).connection().client() as client:
        assert client.fetch_page("u", home=None).outcome == "ok"


def generate_corrupted_records():
    """Return variants of a valid synthetic record with a deletion, substitution or truncation at each position."""
    valid_json = (
        '{"a":"x\\"y","b":{"a":[1.5e3,true,{"k":null}]},"c":[{"a":-1},"z",[ ],{}]}'
    )
    texts = [
        valid_json[:pos] + replacement + valid_json[pos + 1 :]
        for pos in range(len(valid_json))
        for replacement in ["", *'"\\,:{}[]0 x']
    ]
    return texts + [valid_json[:pos] for pos in range(len(valid_json))]


def test_iterative_scanner_matches_recursive_scanner(monkeypatch):
    texts = [*generate_corrupted_records(), *EDGE_CASE_JSON, *INVALID_JSON]
    expected = [JsonScanner().decode(text) for text in texts]
    monkeypatch.setattr(JsonScanner, "value_at", JsonScanner._deep_value_at)
    assert repr([JsonScanner().decode(text) for text in texts]) == repr(expected)


def test_array_elements_are_extracted_verbatim(spark):
    items = [text.strip() for text in EDGE_CASE_JSON]
    page = f' {{ "a" : [1], "b":"]", "\\u0061" : [ {" , ".join(items)} ] , "c": {{"a": []}} }} '
    pages = make_records_df(spark, [page, '{"a":[ ]}', None])
    assert collect_rows(pages.select(J.elements("record", "a"))) == [
        (items,),
        ([],),
        (None,),
    ]


def test_spark_matches_python_on_corrupted_records(spark):
    texts = generate_corrupted_records()
    parsed_df = J.with_json_fields(
        make_records_df(spark, texts),
        "record",
        {"a": None, "b": {"a": None}, "c": [{}]},
    )
    actual_df = parsed_df.select(
        *(
            "n",
            "_is_json",
            json_trees.leaf_paths("record").isNotNull(),
            isnotnull("_fields"),
        ),
        *(
            J.as_string("_fields.a"),
            J.is_present("_fields.b.a"),
            array_size("_fields.c"),
        ),
    )
    expected = []
    for n, value in enumerate(map(decode, texts)):
        items = field(value, "c", of=list)
        is_valid = value is not INVALID
        fields = (
            field(value, "a", of=str),
            field(value, "b", "a") is not None,
            None if items is None else len(items),
        )
        expected.append((n, is_valid, is_valid, type(value) is dict, *fields))
    assert_same_rows(collect_rows(actual_df), expected)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(values=st.lists(VALUES, min_size=40, max_size=40), escaped=st.booleans())
def test_arbitrary_json_is_flattened_parsed_and_exploded(spark, values, escaped):
    records = make_records_df(
        spark, [json.dumps(value, ensure_ascii=escaped) for value in values]
    )
    expected_leaves = [
        (n, path, kind(leaf), spell(leaf))
        for n, v in enumerate(values)
        for path, leaf in flatten_json(v).items()
    ]
    assert_same_rows(collect_rows(flatten_leaves(records, ["n"])), expected_leaves)

    parsed_df = J.with_json_fields(records, "record", J.shape_from_paths(["a", "b.a"]))
    fields_df = parsed_df.select(
        "n",
        J.as_string("_fields.a"),
        J.as_boolean("_fields.a"),
        J.as_string("_fields.b.a"),
    )
    expected_fields = [
        (
            n,
            field(value, "a", of=str),
            field(value, "a", of=bool),
            field(value, "b", "a", of=str),
        )
        for n, value in enumerate(values)
    ]
    assert_same_rows(collect_rows(fields_df), expected_fields)

    elements_df = make_records_df(
        spark, [json.dumps(values, ensure_ascii=escaped)]
    ).select(posexplode(J.elements("record")))
    expected_elements = [
        (n, JsonMatcher(value), kind(value)) for n, value in enumerate(values)
    ]
    assert_same_rows(
        collect_rows(elements_df.withColumn("kind", J.kind("col"))), expected_elements
    )


def test_flatten_columns_expands_nested_collections(spark):
    schema = "`a.b` ARRAY<MAP<INT, STRUCT<x: ARRAY<DOUBLE>>>>, s STRUCT<t: INT>, s_t STRING, m MAP<STRING, INT>"
    rows = [
        ([{7: ([1.5],)}, {7: ([],), 8: ([2.5, 3.5],)}], (1,), None, {"K": 1, "k": 2}),
        (None, (2,), "late", None),
    ]
    wide_df = flatten_columns(spark.createDataFrame(rows, schema))
    assert column_paths(wide_df) == [
        "a.b_0_7_x_0",
        "a.b_1_8_x_0",
        "a.b_1_8_x_1",
        "s_t",
        "m_K",
        "m_k",
    ]
    assert wide_df.columns[-2:] == ["m_K", "m_k__2"]
    assert collect_rows(wide_df) == [
        (1.5, 2.5, 3.5, "1", 1, 2),
        (None, None, None, "late", None, None),
    ]


def test_flatten_columns_preserves_values_beyond_max_columns(spark, odd_dir):
    wide_df = flatten_columns(
        spark.sql("SELECT sequence(1, 10001) AS a"), max_columns=5
    )
    ((*cells, overflow),) = wide_df.collect()
    assert cells == [1, 2, 3, 4, 5] and overflow == [
        (f"a_{n}", "int", str(n + 1)) for n in range(5, 10_001)
    ]
    transactions = read_table(spark, odd_dir, "typed_transactions")
    capped_df, full_df = (
        describe_columns(flatten_columns(transactions, limit), "txn_id")
        for limit in (20, 1_000)
    )
    assert_same_rows(collect_rows(capped_df), collect_rows(full_df))
