"""Plans that apply request options to the typed transactions."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pageloom.operators import filters
from pageloom.operators.requests import DATE_TYPES
from pageloom.sources.tables import read_table

BASE_COLUMNS = ("txn_id", "account_id", "order_date")


def filter_dates(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = datetime.date(2024, 2, 1),
    end: datetime.date = datetime.date(2024, 4, 30),
) -> DataFrame:
    """Filter transactions to a date range, once for each date type."""
    transactions = read_table(spark, data_dir, "typed_transactions")

    def filter_by_date_type(date_type: str) -> DataFrame:
        filtered = filters.filter_dates(transactions, start, end, date_type)
        return filtered.select(
            "txn_id", col(date_type).alias("txn_date"), "account_id", "lob"
        )

    return _union_by_option("date_type", DATE_TYPES, filter_by_date_type)


def filter_lob(
    spark: SparkSession, data_dir: str, lobs: Sequence[str] = ("air", "all", "ALL")
) -> DataFrame:
    """Filter transactions by each line-of-business option."""
    transactions = read_table(spark, data_dir, "typed_transactions").select(
        "txn_id", "lob", "account_id"
    )
    return _union_by_option(
        "lob_param", lobs, lambda lob: filters.filter_lob(transactions, lob)
    )


def filter_active(
    spark: SparkSession, data_dir: str, flags: Sequence[str] = ("TRUE", "false", "yes")
) -> DataFrame:
    """Filter transactions by each value of the active-only flag."""
    transactions = read_table(spark, data_dir, "typed_transactions").select(
        "txn_id", "is_active", "account_id"
    )
    return _union_by_option(
        "flag", flags, lambda flag: filters.filter_active(transactions, flag)
    )


def select_includes(
    spark: SparkSession,
    data_dir: str,
    includes: str = "customer, charges,price,fares,price",
) -> DataFrame:
    """Select each transaction's base columns and the flattened sections listed in `includes`."""
    return filters.select_includes(
        read_table(spark, data_dir, "typed_transactions"), BASE_COLUMNS, includes
    )


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests from the typed transactions in a single batch."""
    return filters.serve_requests(
        read_table(spark, data_dir, "report_requests"),
        read_table(spark, data_dir, "typed_transactions"),
    )


def _union_by_option(
    label_col: str, options: Sequence[str], filter_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the results for all options, labelled by option. Each branch pushes its filter down to its own scan."""
    return reduce(
        DataFrame.union,
        (
            filter_fn(option).select(lit(option).alias(label_col), "*")
            for option in options
        ),
    )
