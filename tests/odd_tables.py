"""Small test tables of edge-case rows. All data, including tokens and malformed text, is synthetic."""

import datetime
import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pageloom.sources.tables import SCHEMAS

API_URL = "https://reports.invalid/v1"
NOON = datetime.datetime(2024, 3, 10, 12)

EDGE_CASE_TEXTS = ["", " x ", 'say "hi", Zoë', 'end" ', "a\\", '\\" b', "1\r\n2\n3\r"]
EDGE_CASE_TEXTS += ["#1", "[7]", "true", "12", "🧳\u2028", "\t"]
EDGE_CASE_JSON = [
    '{"id":1,"who":{"name":"Zoë","home":{"city":"Köln"}}}',
    '{"legs":[{"to":"AMS","gate":"B"},{"to":"LIS","seat":null}]}',
    '{"m":[[1,2],[3]],"v":[1,"x",null,{"k":true},[],{"v":2}]}',
    '{"id":"E","tags":[],"meta":{},"request_id":"mine","page seq":2}',
    '{"a":{"b":1},"a_b":2,"c_0":null,"c":[3]}',
    '{"a_b":2,"a":{"b":1},"a_b":3}',
    '{"":{"x":1,"":{"y":[1]}},"y":{"":2}}',
    '{"a.b":1,"A":2,"a":3,"Note":"N","back`tick":1,"say \\"x\\"":2," pad ":3,"x,y":4,"l\\nf":5,"ｚ":6,"𝓏":7,"İ":8}',
    '{"p":{"tags":["x"]},"q":{"tags":["y","z"]},"s":"{\\"k\\":1}"}',
    '{"big":731405928617340059281,"edge":9223372036854775807,"n":[12.50,1e3,2.5E-7,1e22,-0.0,31415926.50]}',
    '{"id":"A","id":{"k":1,"k":2},"price":{"total":1},"price":5,"customer":"{\\"name\\":\\"x\\"}"}',
    '{"id":"\\u0022 q\\u00e9\\ud83e\\uddf3\\/\\\\u00e9"," id":"spaced","end":true,"values":[1],"damaged":"x"}',
    '{"day":"2024-02-29","at":"2024-03-10T02:30:00Z","never":null,"flag":false}',
    ' \r\n{\n  "id" : "W",\t"lob" : [ "air" ] }\n',
    '{"id":1e400,"tiny":-1e-400}',
    '{"id":"P","order_date":"2024-04-02","price":{"total":2.67499999999999999999}}',
    '{"id":"P ","modified_at":"2024-03-10T01:30:00Z","price":{"total":-1e400}}',
    "1e400",
    '{"deep":' + '[{"d":' * 20 + "1" + "}]" * 20 + "}",
    *[
        "{}",
        "[]",
        "7",
        "null",
        "true",
        '""',
        '"{\\"id\\":\\"A\\"}"',
        '"[]"',
        '"end"',
        '[5,{"k":6}]',
        '[{"id":"A"}]',
    ],
]
INVALID_JSON = [
    *[
        None,
        "",
        " ",
        "<html>",
        '{"id":"A"',
        '{"id":"A"} x',
        '{"id":"A"}{"id":"B"}',
        '{"id":"A"},{"end":true}',
        "1,2",
    ],
    *[
        "{'id':'A'}",
        '{"id":"A",}',
        '{"id":"A","n":NaN}',
        '{"id":"A","n":01}',
        '{"id":"a\nb"}',
        '{"id":"a\\qb"}',
    ],
    *[
        '{"id":"A","x":"\\q"}',
        '{"id":"A","price":{"total":tru}}',
        '{}],"x":[1',
        '1,"end"]}',
        "\ufeff{}",
        "[1,]",
        "+1",
    ],
    *['{"id":"x"}],"found":[{"id":"smuggled"}', "{}],[{}", "[{}],[{}]"],
]
EDGE_CASE_DATES = [
    "2024-02-30",
    "17/03/2024",
    "",
    "2024-3-1",
    "2024-03-01\n",
    "0000-01-01",
    " 2024-03-01",
    "２０２４-03-01",
]
EDGE_CASE_TIMESTAMPS = [
    "yesterday",
    "2024-03-01T24:00:00Z",
    "2024-02-30T01:00:00Z",
    "2024-03-01T10:11:12",
    5,
    None,
]
EDGE_CASE_TOTALS = [
    19.125,
    -0.005,
    1.005,
    1e3,
    "12.5",
    999999999999.995,
    10**20,
    None,
    [1],
]
EDGE_CASE_DATE_TYPES = ["", "ORDER_DATE", "invoice_date"]
TARGET_PATHS = ["out/", "desk\\", "out/a.csv", "../é %2F"]
LINK_HEADER_TEMPLATES = [
    '<{}>; rel="next"',
    '<https://feed.invalid/0>; rel="prev", <{}> ; title="a, b; rel=prev" ;rel = next',
    '<https://feed.invalid/0>; rel=next,<{}>;rel="next";type="x", <https://feed.invalid/1>; rel="next-archive"',
    '<{}>; rel=next, <https://feed.invalid/2>; title=", <https://feed.invalid/3>; rel=next"; rel=last',
]
HEADERS_WITHOUT_NEXT_LINK = [
    None,
    "",
    '<https://feed.invalid/1>; title="next"; rel="first"',
    '<u>; rel="next prev", <v>; REL=next',
]


def write_tables(folder, **rows_by_table):
    """Write every standard table to `folder` as Parquet. Omitted tables are empty, and missing fields are null."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def request(request_id, **overrides):
    defaults = {
        "api_url": API_URL,
        "start_date": "2024-04-01",
        "end_date": "2024-04-30",
        "lob": "all",
    }
    return {
        "request_id": request_id,
        "account_id": 1,
        "submitted_at": NOON,
        **defaults,
        **overrides,
    }


def links(**hrefs):
    return {name: {"href": href} for name, href in hrefs.items() if href is not None}


def make_manifest_body(total_pages, total_records, **hrefs):
    metadata = {
        "total_records": total_records,
        "page_limit": 3,
        "total_pages": total_pages,
    }
    return json.dumps(
        {"report_id": f"r{total_pages}", "metadata": metadata, "_links": links(**hrefs)}
    )


def make_page_body(records, current_page, total_pages, **hrefs):
    envelope = json.dumps(
        {
            "metadata": {"current_page": current_page, "total_pages": total_pages},
            "_links": links(**hrefs),
        }
    )
    return f' {envelope[:-1]},\n"transactions": [{",".join(records)}]}}'


def generate_edge_case_rows(seed=1):
    """Generate rows for every table. The output is deterministic for a given seed."""
    generator = _RowGenerator(seed)
    rows_by_table = {
        "report_requests": generator.requests(),
        "landed_records": generator.landed_records(),
    }
    rows_by_table |= (
        generator.report_replies()
        | generator.feeds()
        | {"typed_transactions": generator.transactions()}
    )
    for name in (
        "landed_records",
        "token_replies",
        "open_replies",
        "page_replies",
        "link_replies",
    ):
        rows_by_table[name] += generator.choices(
            rows_by_table[name], k=len(rows_by_table[name]) // 6
        )
        generator.shuffle(rows_by_table[name])
    return rows_by_table | {
        "export_folders": [{"folder": "out/"}, {"folder": "desk\\"}],
        "export_files": _make_export_files(),
        "index_specs": _make_index_specs(),
    }


class _RowGenerator(random.Random):
    def mostly(self, default, *alternatives, share=0.85):
        return default if self.random() < share else self.choice(alternatives)

    def day(self, num_days=40):
        return datetime.date(2024, 3, 20) + datetime.timedelta(self.randrange(num_days))

    def moment(self):
        month = self.choice([1, 3, 3, 6, 7, 8, 9, 12, 12])
        day = self.choice([1, 9, 10])
        minute = self.choice([0, 59])
        microsecond = self.choice([0, 999_000])
        return datetime.datetime(2024, month, day, 2, minute, 0, microsecond)

    def record(self):
        if self.random() < 0.2:
            return self.choice(EDGE_CASE_JSON)
        total = self.mostly(self.choice([12.5, 7]), *EDGE_CASE_TOTALS)
        record = {
            "id": self.mostly(
                self.choice("ABCDEFGHIJ") + self.choice("123"),
                "PENDING",
                "",
                "12",
                12,
                None,
            ),
            "lob": self.mostly("air", "", "Air", None, True),
            "is_active": self.mostly(True, False, "true", 1, None),
            "order_date": self.mostly(str(self.day()), *EDGE_CASE_DATES, 20240401),
            "service_date": str(self.day()),
            "modified_at": self.mostly(
                f"2024-03-{self.choice([10, 11, 31])}T0{self.randrange(4)}:30:00Z",
                *EDGE_CASE_TIMESTAMPS,
            ),
            "customer": self.mostly(
                {"name": self.choice(EDGE_CASE_TEXTS)},
                "x",
                None,
                [{"name": "x"}],
                {"name": {}},
            ),
            "price": {
                "total": total,
                "tax": self.choice([1.5, {"amount": 1.5}]),
                "currency": "EUR",
            },
            "charges": [{"code": self.choice(EDGE_CASE_TEXTS)}]
            * self.mostly(1, 0, 2, 11),
            "note": self.choice([*EDGE_CASE_TEXTS, None]),
        }
        sampled_fields = {
            name: value for name, value in record.items() if self.random() < 0.95
        }
        return json.dumps(
            sampled_fields,
            ensure_ascii=self.random() < 0.3,
            indent=self.mostly(None, 1),
        )

    def requests(self):
        rows = []
        for request_id in range(1, 101):
            start = self.day()
            end = start + datetime.timedelta(self.choice([-1, 0, 2, 6, 25]))
            query_options = {
                "account_id": self.mostly(1, 2, 3, share=0.6),
                "start_date": self.mostly(str(start), *EDGE_CASE_DATES, "1999-01-01"),
                "end_date": self.mostly(str(end), "", "2030-12-31"),
                "lob": self.mostly(
                    self.choice(["all", "air"]), "ALL", "hotel ", "", 'a/"b'
                ),
                "includes": self.choice(
                    [None, "customer,charges", "customer, charges", "", "charges,"]
                ),
                "locale": self.choice([None, "", "fr_\tFé\\"]),
                "date_type": self.mostly(
                    self.choice([None, "order_date", "service_date"]),
                    *EDGE_CASE_DATE_TYPES,
                ),
                "active_records_only": self.choice(
                    [None, "TRUE", "false", "yes", " true"]
                ),
            }
            output_options = {
                "submitted_at": self.moment(),
                "response_format": self.choice(
                    ["csv", "CSV", "Csv", "json", "JSON", " csv", "xml", None]
                ),
                "target_path": self.mostly(
                    self.choice(TARGET_PATHS), None, "", "gone/", "x" * 300
                ),
                "file_name": self.mostly("tx", None, "", "relevé *"),
            }
            prior_request = (
                self.choice(rows[-4:]) if rows and self.random() < 0.4 else {}
            )
            rows.append(
                request(0, **query_options)
                | prior_request
                | output_options
                | {"request_id": request_id}
            )
        return rows

    def landed_records(self):
        record_pool = [self.record() for _ in range(150)]
        pages = {
            (900, 1): EDGE_CASE_JSON,
            (900, 2): INVALID_JSON,
            (900, 70_000): ["{}"],
        }
        pages |= {(61, 1): ["{}", "[]"], (62, 1): ["null", "7"]}
        for request_id in range(1, 61):
            page = []
            for page_seq in sorted(
                self.sample([1, 2, 3, 4, 5, 201], self.randint(1, 5))
            ):
                new_page = [
                    self.mostly(self.choice(record_pool), *INVALID_JSON, share=0.93)
                    for _ in range(self.randint(1, 5))
                ]
                page = pages[request_id, page_seq] = (
                    self.mostly(new_page, page, page[:-1], page[::-1], share=0.6)
                    or new_page
                )
        return [
            dict(
                request_id=request_id,
                page_seq=page_seq,
                record_pos=2 * pos,
                landed_at=self.moment(),
                record=record,
            )
            for (request_id, page_seq), records in pages.items()
            for pos, record in enumerate(records)
        ]

    def attempts(self, request_key, success_response, invalid_bodies, failure_rate):
        failures = [
            {"status": status, "body": success_response.get("body")}
            for status in (401, 429, 500, 503)
        ]
        failures += [
            {"raises": name}
            for name in ("connection", "connection", "connection", "timeout", None)
        ]
        failures += [
            {"status": 200, "body": body}
            for body in (self.choice(invalid_bodies), self.choice(INVALID_JSON))
        ]
        responses = self.choices(
            failures, k=self.mostly(0, 1, 1, 2, 4, share=1 - failure_rate)
        )
        responses += [success_response] * self.mostly(
            1, 0, 2, share=1 - failure_rate / 3
        )
        timings = (
            {
                "received_at": self.moment(),
                "elapsed_ms": self.mostly(self.randrange(900), None),
            }
            for _ in responses
        )
        return [
            request_key | response | next(timings) | {"attempt": attempt}
            for attempt, response in enumerate(responses, 1)
        ]

    def report_replies(self):
        token_responses = []
        open_responses = []
        page_responses = []
        invalid_pages = [
            make_page_body([], current_page, 1) for current_page in ("1", 1.0, 2**63)
        ] + ['{"transactions":"[]"}', "[]"]
        for request_id in range(15, 104):
            request_key, num_pages = {"request_id": request_id}, self.choice(
                [1, 1, 2, 3, 4, 9]
            )
            prefixes = f"{API_URL}/p?n=", "HTTPS://Other.invalid:8/", "/p"
            urls = [
                f"{self.mostly(*prefixes, share=0.95)}{index}"
                for index in range(num_pages)
            ]
            page_records = [
                [self.record() for _ in range(self.choice([0, 1, 3]))] for _ in urls
            ]
            reported_pages = self.mostly(num_pages, 0, num_pages + 2, 2**63 - 1)
            manifest = make_manifest_body(
                reported_pages,
                sum(map(len, page_records)),
                next=self.mostly(urls[0], None, 5),
                last=urls[-1],
            )
            open_response = self.mostly(
                {"status": 201, "body": manifest}, {"status": 204}, share=0.93
            )
            token_responses += self.attempts(
                request_key,
                {"status": 200, "body": '{"access_token":"t"}'},
                ['{"access_token":1}'],
                0.2,
            )
            open_responses += self.attempts(
                request_key,
                open_response,
                [manifest.replace(f'"r{reported_pages}"', "5"), "{}"],
                0.2,
            )
            for page_number, (url, records) in enumerate(zip(urls, page_records), 1):
                next_url = self.mostly(
                    (*urls, None)[page_number],
                    None,
                    self.choice(urls),
                    "nowhere",
                    share=0.92,
                )
                last_url = self.mostly(urls[-1], None, urls[0], "nowhere", share=0.6)
                body = make_page_body(
                    records,
                    self.mostly(page_number, num_pages + 1, num_pages + 1, 1),
                    num_pages,
                    next=next_url,
                    last=last_url,
                )
                page_responses += self.attempts(
                    request_key | {"url": url},
                    {"status": 200, "body": body},
                    invalid_pages,
                    0.3,
                )
        return {
            "token_replies": token_responses,
            "open_replies": open_responses,
            "page_replies": page_responses,
        }

    def feeds(self):
        urls = [
            f"https://feed{self.mostly('', '2')}.invalid/{n // 10}?n={n}&f=a,b;c"
            for n in range(150)
        ]
        responses = []
        for index, url in enumerate(urls):
            next_url = self.mostly(
                urls[(index + 1) % 150],
                self.choice(urls),
                urls[index - 2],
                url,
                "/relative",
                "",
            )
            header = self.mostly(
                self.choice(LINK_HEADER_TEMPLATES).format(next_url),
                *HEADERS_WITHOUT_NEXT_LINK,
                share=0.93,
            )
            body = self.mostly(
                f" [{','.join(self.record() for _ in range(self.randrange(3)))}]",
                *EDGE_CASE_JSON,
                share=0.6,
            )
            responses += self.attempts(
                {"url": url},
                {"status": 200, "link_header": header, "body": body},
                ["[1"],
                0.15,
            )
        start_urls = [
            *self.choices(urls, k=40),
            urls[0],
            urls[0],
            "https://feed.invalid/unrecorded",
        ]
        feeds = [
            {"feed_id": feed_id, "added_at": NOON, "url": url}
            for feed_id, url in enumerate(start_urls)
        ]
        unreachable = {
            "url": "https://down.invalid/",
            "attempt": 1,
            "received_at": NOON,
            "raises": "connection",
        }
        return {
            "link_replies": [*responses, unreachable, unreachable | {"attempt": 2}],
            "link_feeds": feeds,
        }

    def transactions(self):
        def nullable(value):
            return self.mostly(value, None)

        def make_amount():
            return nullable(
                Decimal(self.choice(["0.00", "-0.01", "12.50", "999999999999.99"]))
            )

        def make_text():
            return nullable(self.choice(EDGE_CASE_TEXTS))

        def make_charge(seq):
            return nullable({"seq": seq, "code": make_text(), "amount": make_amount()})

        def make_custom_fields():
            return nullable(
                [
                    (key, make_text())
                    for key in self.sample(custom_keys, self.randrange(3))
                ]
            )

        custom_keys = [
            "Project",
            "project",
            "project__2",
            "dept.code",
            "部署",
            "",
            "a`b",
            "${x}",
        ]
        return [
            {
                "txn_id": 2**62 + 7 * index,
                "account_id": self.mostly(1, 2, 4, share=0.6),
                "lob": nullable(
                    self.choice(["air", "air", "all", "ALL", "hotel ", ""])
                ),
                "is_active": nullable(self.random() < 0.7),
                **{
                    name: nullable(self.day(60))
                    for name in ("order_date", "service_date", "invoice_date")
                },
                "customer": nullable(
                    {"name": make_text(), "home": nullable({"city": make_text()})}
                ),
                "price": nullable(
                    {
                        "total": make_amount(),
                        "tax": make_amount(),
                        "currency": make_text(),
                    }
                ),
                "charges": nullable(
                    [make_charge(seq) for seq in range(self.choice([0, 1, 11]))]
                ),
                "tags": nullable([make_text() for _ in range(self.randrange(3))]),
                "custom": [("unset", None)] if index == 5 else make_custom_fields(),
                "note": "long é" * 6_000 if index == 3 else make_text(),
            }
            for index in range(120)
        ]


def _make_export_files():
    document = "[\n [" + ",\n  ".join(EDGE_CASE_JSON) + "],\n [],\n [null]\n]"
    json_files = [
        document,
        document + document,
        f"[] \n{document}\n",
        document + document[:-9],
    ]
    json_files += ["[[1]][2][[3]]", "[[1]][[NaN]]"]
    csv_files = [
        ',"a,b","q""",Note\r\n1,"x\r\ny","""",True\r\n,"", x ,\\\r\n1,2\r\n\r\na"b,c\rd,"e"f,"cut\r\n',
        'only\n""\n\nlast',
        "a,b\r\n1,",
        'id,x,id,x\r\n1,False,2,\r\n"True",true,"",y\r\n',
        '"cut header\r\n1\r\n',
    ]
    files = [("a.csv.json", content) for content in [*json_files, "{}", " ", "", None]]
    files += [("a.json.csv", content) for content in [*csv_files, "", None]] + [
        ("a.CSV", "a\n1\n")
    ]
    return [
        {"file_id": file_id, "file_path": path, "written_at": NOON, "content": content}
        for file_id, (path, content) in enumerate(files)
    ]


def _make_index_specs():
    specs = [
        ("ix", "txn_flat", ["account_id", "order_date"], True),
        ("ix", "txn_charges", ["code", "amount"], None),
        ("ix", "txn_flat", ["nope"], True),
        ("ix", "txn_flat", ["lob"], None),
        ("IX", "txn_flat", ["account_id", "order_date"], False),
        ("IX", "txn_flat", ["lob"], False),
        ("ix ", "txn_flat", ["lob", "is_active"], False),
        ('"; DROP TABLE [x]; --é', "txn_flat", ["customer_name"], True),
        ("long" * 50, "txn_flat", ["price_total"], True),
        ("", "txn_flat", ["txn_id"], True),
        *[
            ("bad", "txn_flat", keys, True)
            for keys in ([], ["lob", "lob"], ["LOB"], ["lob", None])
        ],
        *[
            ("bad", table, ["txn_id"], True)
            for table in ("TXN_FLAT", "txn%", "", "SYSTABLES")
        ],
    ]
    columns = ("index_name", "table_name", "key_columns", "if_not_exists")
    return [
        dict(zip(columns, spec), spec_id=spec_id) for spec_id, spec in enumerate(specs)
    ][::-1]
