"""Reference implementations for filtering, flattening and publishing typed transactions."""

from tests.brute_force import calls
from tests.brute_force.common import date, field, group_by

SCALAR_TYPES = {
    "txn_id": "bigint",
    "account_id": "bigint",
    "is_active": "boolean",
    "seq": "int",
}
SCALAR_TYPES |= dict.fromkeys(calls.DATE_TYPES, "date") | dict.fromkeys(
    ("total", "tax", "amount"), "decimal(14,2)"
)
SECTIONS = """customer.name customer.segment customer.home.city customer.home.country
    price.total price.tax price.currency"""
PUBLISHED = {
    "txn_flat": [
        "txn_id",
        "account_id",
        "lob",
        "is_active",
        "order_date",
        "customer_name",
        "price_total",
    ],
    "txn_charges": ["txn_id", "charge_pos", "code", "amount"],
}


def select_fields(row, paths):
    return tuple(field(row, *path.split(".")) for path in paths.split())


def size(collection):
    return None if collection is None else len(collection)


def filter_dates(tables):
    for date_col in calls.DATE_TYPES:
        for row in tables["typed_transactions"]:
            if row[date_col] and date("2024-02-01") <= row[date_col] <= date(
                "2024-04-30"
            ):
                yield date_col, *select_fields(row, f"txn_id {date_col} account_id lob")


def filter_lob(tables):
    for lob in ("air", "all", "ALL"):
        rows = (
            row for row in tables["typed_transactions"] if lob in ("all", row["lob"])
        )
        yield from ((lob, *select_fields(row, "txn_id lob account_id")) for row in rows)


def filter_active(tables):
    for flag in ("TRUE", "false", "yes"):
        rows = (
            row
            for row in tables["typed_transactions"]
            if flag != "TRUE" or row["is_active"]
        )
        yield from (
            (flag, *select_fields(row, "txn_id is_active account_id")) for row in rows
        )


def select_included_sections(tables):
    return [
        select_fields(row, f"txn_id account_id order_date {SECTIONS}")
        for row in tables["typed_transactions"]
    ]


def serve_requests(tables):
    txns_by_account = group_by(
        tables["typed_transactions"], lambda row: row["account_id"]
    )
    for request in tables["report_requests"]:
        start = date(request["start_date"])
        end = date(request["end_date"])
        date_col = calls.date_type(request)
        sections = (request["includes"] or "").split(",")
        active_only = (request["active_records_only"] or "").lower()
        for row in (
            txns_by_account[request["account_id"]]
            if start and end and date_col in calls.DATE_TYPES
            else ()
        ):
            in_range = row[date_col] and start <= row[date_col] <= end
            if (
                in_range
                and request["lob"] in ("all", row["lob"])
                and (active_only != "true" or row["is_active"])
            ):
                customer = (
                    field(row, "customer", "name") if "customer" in sections else None
                )
                num_charges = size(row["charges"]) if "charges" in sections else None
                yield request["request_id"], *select_fields(
                    row, f"txn_id {date_col} price.total"
                ), customer, num_charges


def flatten_typed_columns(tables):
    def to_nested_dicts(row):
        indexed_arrays = {
            name: dict(enumerate(row[name] or ())) for name in ("charges", "tags")
        }
        return row | indexed_arrays | {"custom": dict(row["custom"] or ())}

    rows = list(map(to_nested_dicts, tables["typed_transactions"]))
    static_paths = (
        f"txn_id account_id lob is_active {' '.join(calls.DATE_TYPES)} note {SECTIONS}"
    )
    paths = {tuple(path.split(".")) for path in static_paths.split()}
    paths |= {
        ("charges", pos, name)
        for row in rows
        for pos in row["charges"]
        for name in ("seq", "code", "amount")
    }
    paths |= {
        (name, key) for row in rows for name in ("tags", "custom") for key in row[name]
    }
    for ordinal, (name, path) in enumerate(
        sorted(("_".join(map(str, path)), path) for path in paths)
    ):
        txn_ids = [row["txn_id"] for row in rows if field(row, *path) is not None]
        column_type = (
            "string" if path[0] == "custom" else SCALAR_TYPES.get(path[-1], "string")
        )
        yield name, ordinal, column_type, len(txn_ids), min(txn_ids, default=None)


def write_typed_json(tables):
    for row in tables["typed_transactions"]:
        sizes = map(size, select_fields(row, "charges tags custom"))
        yield *select_fields(
            row, "txn_id order_date customer.name price.total note"
        ), *sizes


def publish_with_single_index(tables):
    for row in tables["typed_transactions"]:
        yield select_fields(
            row, "txn_id account_id order_date customer.name price.total note"
        )


def build_published_tables(tables):
    rows = tables["typed_transactions"]
    flat = [
        select_fields(
            row, "txn_id account_id lob is_active order_date customer.name price.total"
        )
        for row in rows
    ]
    charges = [
        (row["txn_id"], pos, *select_fields(charge, "code amount"))
        for row in rows
        for pos, charge in enumerate(row["charges"] or ())
    ]
    return {"txn_flat": flat, "txn_charges": charges}


def is_valid(spec):
    keys = spec["key_columns"]
    columns = PUBLISHED.get(spec["table_name"], ())
    return (
        bool(keys)
        and len(set(keys)) == len(keys)
        and all(key in columns for key in keys)
    )


def publish_indexed_tables(tables):
    published_tables = build_published_tables(tables)
    existing_indexes = set()
    for spec in sorted(tables["index_specs"], key=lambda spec: spec["spec_id"]):
        qualified_name = spec["table_name"], spec["index_name"]
        if qualified_name in existing_indexes:
            action = "skipped" if spec["if_not_exists"] else "duplicate"
        elif is_valid(spec):
            action = "created"
            existing_indexes.add(qualified_name)
        else:
            action = "invalid"
        yield spec["spec_id"], *qualified_name, action, size(
            published_tables.get(spec["table_name"])
        )
