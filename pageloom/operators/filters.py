"""Apply report request options to typed transactions, mirroring the server-side behavior."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pageloom.operators.date_ranges import join_ranges
from pageloom.operators.nested import flatten_columns
from pageloom.operators.requests import (
    ALL_LOBS,
    DATE_TYPES,
    DEFAULT_DATE_TYPE,
    split_includes,
    with_date_range,
)


def filter_dates(
    transactions: DataFrame,
    start: datetime.date,
    end: datetime.date,
    date_type: str = DEFAULT_DATE_TYPE,
) -> DataFrame:
    """Keep rows where the column named by `date_type` is between `start` and `end`, inclusive."""
    return transactions.filter(col(date_type).between(start, end))


def filter_lob(transactions: DataFrame, lob: str) -> DataFrame:
    """Filter by exact match on line of business. Only lowercase 'all' disables the filter."""
    return transactions if lob == ALL_LOBS else transactions.filter(col("lob") == lob)


def filter_active(transactions: DataFrame, active_only: str | None) -> DataFrame:
    """Keep only active rows if `active_only` is 'true' (case-insensitive); otherwise return all rows."""
    return (
        transactions.filter("is_active")
        if (active_only or "").lower() == "true"
        else transactions
    )


def select_includes(
    transactions: DataFrame, base_cols: Sequence[str], includes: str | None
) -> DataFrame:
    """Select and flatten the base columns and the sections in the comma-separated `includes`, matched exactly."""
    sections = [
        name for name in (includes or "").split(",") if name in transactions.columns
    ]
    return flatten_columns(transactions.select(*dict.fromkeys([*base_cols, *sections])))


def serve_requests(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """Evaluate all requests in one join, returning a row per request and matching transaction in its account.

    Each transaction is expanded per date type, once for its own line of business and once for 'all', so
    that every option except the active flag is part of the join key.
    """
    request_options = (
        with_date_range(requests)
        .withColumn("sections", split_includes())
        .selectExpr(
            *("request_id", "account_id", "lob", "date_type", "first_day", "last_day"),
            "lower(active_records_only) <=> 'true' AS active_only",
            "array_contains(sections, 'customer') AS wants_customer",
            "array_contains(sections, 'charges') AS wants_charges",
        )
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in DATE_TYPES)
    expanded_txns = transactions.selectExpr(
        *("txn_id", "account_id", "lob", "is_active"),
        "price.total AS price_total",
        "customer.name AS customer_name",
        "array_size(charges.seq) AS charge_count",
        f"stack({len(DATE_TYPES)}, {stack_args}) AS (date_type, txn_date)",
    ).withColumn(
        "lob",
        expr(
            f"explode(array_distinct(array('{ALL_LOBS}', coalesce(lob, '{ALL_LOBS}'))))"
        ),
    )
    return (
        join_ranges(
            expanded_txns,
            request_options,
            ["account_id", "lob", "date_type"],
            "txn_date",
            spread_by=["txn_id"],
        )
        .filter("is_active OR NOT active_only")
        .selectExpr(
            *("request_id", "txn_id", "txn_date", "price_total"),
            "if(wants_customer, customer_name, NULL) AS customer_name",
            "if(wants_charges, charge_count, NULL) AS charge_count",
        )
    )
