"""Bulk-load tables into a relational database and index them.

Executors load the rows in parallel. Driver-side connections handle only catalog checks, DDL and in-database SQL.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from pageloom.operators.indexes import IndexSpec
from pageloom.storage import scratch_folder

SETTINGS_PREFIX = "spark.pageloom.jdbc."

_LOAD_ATTEMPTS = 3
_MIN_KEY_WIDTH = 64
_INDEX_ALIASES = "pageloom_index_aliases"
_log = logging.getLogger(__name__)


class Dialect:
    """Default SQL dialect, based on PostgreSQL, where index names must be unique within a schema."""

    max_name_bytes = 63
    max_key_text = 2_692

    def quote(self, name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    def stored_index_name(self, table: str, index: str) -> str:
        name = f"{index}@{table}"
        within_limit = len(name.encode()) <= self.max_name_bytes
        return (
            name
            if within_limit
            else f"ix_{hashlib.sha256(name.encode()).hexdigest()[:40]}"
        )

    def create_index(self, spec: IndexSpec) -> str:
        name = self.quote(self.stored_index_name(spec.table_name, spec.index_name))
        return f"CREATE INDEX {name} ON {self.quote(spec.table_name)} ({', '.join(map(self.quote, spec.key_columns))})"

    def publish(
        self,
        staging: str,
        table: str,
        columns: Sequence[str],
        widths: Mapping[str, int],
    ) -> list[str]:
        """Return the statements that promote `staging` to `table` and make the string columns in `widths` indexable."""
        return [f"ALTER TABLE {self.quote(staging)} RENAME TO {self.quote(table)}"]


class SqlServer(Dialect):
    max_key_text = 4_000

    def quote(self, name: str) -> str:
        return "[" + name.replace("]", "]]") + "]"

    def stored_index_name(self, table: str, index: str) -> str:
        return index

    def publish(
        self,
        staging: str,
        table: str,
        columns: Sequence[str],
        widths: Mapping[str, int],
    ) -> list[str]:
        alter_prefix = f"ALTER TABLE {self.quote(staging)} ALTER COLUMN"
        alter_statements = [
            f"{alter_prefix} {self.quote(name)} NVARCHAR({width}) NULL"
            for name, width in widths.items()
        ]
        new_name = table.replace("'", "''")
        return [*alter_statements, f"EXEC sp_rename N'{staging}', N'{new_name}'"]


class Derby(Dialect):
    max_name_bytes = 128
    max_key_text = 32_672

    def publish(
        self,
        staging: str,
        table: str,
        columns: Sequence[str],
        widths: Mapping[str, int],
    ) -> list[str]:
        source = self.quote(staging)
        target = self.quote(table)
        if not widths:
            return [f"RENAME TABLE {source} TO {target}"]
        # Spark stores strings as CLOB, which Derby can neither index nor alter, so copy the rows to a new table.
        select_exprs = [
            (
                f"CAST({quoted} AS VARCHAR({widths[name]})) AS {quoted}"
                if name in widths
                else quoted
            )
            for name, quoted in zip(columns, map(self.quote, columns))
        ]
        query = f"SELECT {', '.join(select_exprs)} FROM {source}"
        return [
            f"CREATE TABLE {target} AS {query} WITH NO DATA",
            f"INSERT INTO {target} {query}",
            f"DROP TABLE {source}",
        ]


@dataclass(frozen=True)
class Database:
    """A JDBC database. `properties` (credentials, encryption and so on) are passed through and never printed."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 10_000

    @property
    def dialect(self) -> Dialect:
        return {"sqlserver": SqlServer, "derby": Derby}.get(
            self.url.split(":")[1].lower(), Dialect
        )()

    def load(
        self, df: DataFrame, table: str, key_columns: Collection[str] = ()
    ) -> None:
        """Load `df` into a new `table` whose `key_columns` can be indexed.

        Rows are written to a staging table first. A task that is lost just after committing is retried and
        would insert duplicates, so the staging table is published only if its row count matches `df`.
        Raises ValueError before loading if a key column contains a string too long for the database to index.
        """
        if self.columns(table):
            raise ValueError(f"table {table!r} exists already")
        string_keys = [
            name
            for name, sql_type in df.dtypes
            if sql_type == "string" and name in key_columns
        ]
        row_count, *max_lengths = df.agg(
            F.count("*"), *(F.max(octet_length(df[name])) for name in string_keys)
        ).first()
        widths = {
            name: max(length or 0, _MIN_KEY_WIDTH)
            for name, length in zip(string_keys, max_lengths)
        }
        for name, width in widths.items():
            if width > (limit := self.dialect.max_key_text):
                raise ValueError(
                    f"{name!r} of {table!r} can't be indexed: it has a text of {width} bytes, over {limit}"
                )
        for _ in range(_LOAD_ATTEMPTS):
            staging = f"staging_{uuid.uuid4().hex}"
            writer = df.write.options(
                batchsize=self.batch_size, numPartitions=self.max_connections
            )
            writer.jdbc(
                self.url, self.dialect.quote(staging), properties=dict(self.properties)
            )
            if self.count(staging) == row_count:
                self.execute(*self.dialect.publish(staging, table, df.columns, widths))
                return
            self.execute(f"DROP TABLE {self.dialect.quote(staging)}")
        raise RuntimeError(f"could not load exactly {row_count} rows into {table!r}")

    def upsert(
        self, df: DataFrame, table: str, key: str, version_columns: Sequence[str]
    ) -> None:
        """Upsert `df`, which must be unique on `key`, into `table`, creating it if needed and preserving its indexes.

        A row replaces the existing one only if its non-null `version_columns` are greater, compared in order. Rows
        are staged in parallel and merged in one transaction, so the upsert is atomic and idempotent.
        """
        is_new_table = not self.columns(table)
        load_table = table if is_new_table else f"changes_{uuid.uuid4().hex}"
        self.load(df, load_table, [key])
        self.apply_indexes(
            [
                IndexSpec("by_key", name, [key], if_not_exists=True)
                for name in {table, load_table}
            ]
        )
        if is_new_table:
            return
        quote = self.dialect.quote
        target = quote(table)
        source = quote(load_table)
        columns = ", ".join(map(quote, df.columns))
        keys_match = f"{source}.{quote(key)} = {target}.{quote(key)}"
        is_newer = "1 = 0"
        for name in map(quote, reversed(version_columns)):
            is_newer = f"({source}.{name} > {target}.{name} OR {source}.{name} = {target}.{name} AND {is_newer})"
        try:
            self.execute(
                f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {source} WHERE {keys_match} AND {is_newer})",
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source} "
                f"WHERE NOT EXISTS (SELECT 1 FROM {target} WHERE {keys_match})",
            )
        finally:
            self.execute(f"DROP TABLE {source}")

    def read(
        self, table: str, partition_column: str, boundaries: Iterable[float | str] = ()
    ) -> DataFrame:
        """Read a table with one connection per range, splitting a non-null integer or string column at `boundaries`."""
        column = self.dialect.quote(partition_column)
        bounds = list(map(_sql_literal, sorted(boundaries)))
        lower = [f"{column} >= {bound}" for bound in bounds]
        upper = [f"{column} < {bound}" for bound in bounds]
        predicates = [
            f"{low} AND {high}"
            for low, high in zip(["1 = 1", *lower], [*upper, "1 = 1"])
        ]
        properties = {
            **self.properties,
            "fetchsize": str(self.batch_size),
            "preferTimestampNTZ": "true",
        }
        return self.spark.read.jdbc(
            self.url,
            self.dialect.quote(table),
            predicates=predicates,
            properties=properties,
        )

    def count(self, table: str) -> int:
        # COUNT(*) returns a 32-bit integer in some databases and could overflow.
        return int(
            self._query(
                f"SELECT SUM(CAST(1 AS BIGINT)) FROM {self.dialect.quote(table)}", 1
            )[0][0]
            or 0
        )

    def columns(self, table: str) -> list[str]:
        """Return the columns of the table with exactly this name, or an empty list if it does not exist."""
        with self._connect() as connection:
            result_set = connection.getMetaData().getColumns(
                None, connection.getSchema(), table, None
            )
            return [
                column
                for table_name, column in _fetch_string_rows(
                    result_set, "TABLE_NAME", "COLUMN_NAME"
                )
                if table_name == table
            ]

    def indexes(self, table: str) -> dict[str, list[str]]:
        """Return a mapping from stored index name to key columns for each index on the table."""
        index_columns = defaultdict(list)
        with self._connect() as connection:
            result_set = connection.getMetaData().getIndexInfo(
                None, connection.getSchema(), table, False, True
            )
            for index, column in _fetch_string_rows(
                result_set, "INDEX_NAME", "COLUMN_NAME"
            ):
                if index is not None:
                    index_columns[index].append(column)
        if self.columns(_INDEX_ALIASES):
            aliases = self._query(
                f"SELECT * FROM {self.dialect.quote(_INDEX_ALIASES)}", 3
            )
            index_columns |= {
                alias: index_columns[index]
                for table_name, alias, index in aliases
                if table_name == table and index in index_columns
            }
        return dict(index_columns)

    def create_index(self, spec: IndexSpec) -> None:
        """Create the index without checking the catalog."""
        self.execute(self.dialect.create_index(spec))

    def apply_indexes(self, specs: Sequence[IndexSpec]) -> list[str]:
        """Create each index in order, unless its table has one with that name. A bad spec doesn't block the others.

        Returns one status per spec: 'created', 'skipped' (the index exists and `if_not_exists` is set),
        'duplicate', 'invalid' (no such table or columns) or 'failed' (the database rejected the statement).
        """
        columns = {
            table: self.columns(table) for table in {spec.table_name for spec in specs}
        }
        existing_indexes = {
            (table, index)
            for table in columns
            if columns[table]
            for index in self.indexes(table)
        }

        def apply_spec(spec: IndexSpec) -> str:
            index_id = spec.table_name, self.dialect.stored_index_name(
                spec.table_name, spec.index_name
            )
            if index_id in existing_indexes:
                return "skipped" if spec.if_not_exists else "duplicate"
            if not spec.fits(columns[spec.table_name]):
                return "invalid"
            try:
                self.create_index(spec)
            except Py4JJavaError as error:
                _log.warning(
                    "index %r was rejected: %s",
                    spec.index_name,
                    error.java_exception.getMessage(),
                )
                return "failed"
            self._record_if_folded(spec)
            existing_indexes.add(index_id)
            return "created"

        return [apply_spec(spec) for spec in specs]

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _record_if_folded(self, spec: IndexSpec) -> None:
        """Record the new index name in the alias table if Derby reused an existing index on the same columns."""
        indexes = self.indexes(spec.table_name)
        name = self.dialect.stored_index_name(spec.table_name, spec.index_name)
        matching_index = min(
            (
                index
                for index, columns in indexes.items()
                if columns == list(spec.key_columns)
            ),
            default=None,
        )
        if matching_index and name not in indexes:
            alias_table = self.dialect.quote(_INDEX_ALIASES)
            create = f"CREATE TABLE {alias_table} (table_name VARCHAR(128), alias VARCHAR(128), index_name VARCHAR(128))"
            insert = f"INSERT INTO {alias_table} VALUES ({', '.join(map(_sql_literal, (spec.table_name, name, matching_index)))})"
            self.execute(
                *([insert] if self.columns(_INDEX_ALIASES) else [create, insert])
            )

    def _query(self, query: str, num_columns: int) -> list[tuple]:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            return _fetch_string_rows(
                jdbc_statement.executeQuery(query), *range(1, num_columns + 1)
            )

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def publish(
    database: Database, tables: Mapping[str, DataFrame], specs: Sequence[IndexSpec]
) -> list[str]:
    """Load any missing tables, then apply the index specs in order. Returns the status of each spec."""
    for table, df in tables.items():
        if not database.columns(table):
            valid_specs = [
                spec
                for spec in specs
                if spec.table_name == table and spec.fits(df.columns)
            ]
            key_columns = {
                column for spec in valid_specs for column in spec.key_columns
            }
            database.load(df, table, key_columns)
    return database.apply_indexes(specs)


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """The database that `spark.pageloom.jdbc.url` names; other settings with that prefix are its properties.

    Without a URL, a local session gets a new embedded Derby database, which only its own process can see.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if url := settings.pop("url", None):
        yield Database(spark, url, settings)
        return
    location = urlparse(scratch_folder(spark, "database"))
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if not is_local_mode or location.scheme not in ("", "file"):
        raise ValueError(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:{location.path}"
    Database(spark, f"{url};create=true", settings).execute()
    try:
        yield Database(spark, url, settings)
    finally:
        # Derby signals a clean shutdown by throwing an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};shutdown=true", settings).execute()


def _sql_literal(value: float | str) -> str:
    return (
        "'" + value.replace("'", "''") + "'"
        if isinstance(value, str)
        else str(int(value))
    )


def _fetch_string_rows(result_set, *columns: str | int) -> list[tuple]:
    with closing(result_set):
        return [
            tuple(result_set.getString(column) for column in columns)
            for _ in iter(result_set.next, False)
        ]
