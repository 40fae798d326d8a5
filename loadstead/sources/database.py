"""Target tables in a relational database, accessed over JDBC.

Spark commits JDBC writes per partition, so an interrupted job leaves a partial write and a retried task can insert
duplicates. Every write is therefore validated against the staged row count before it is accepted.

Each append target has a single-row `<table>_state` table holding its state and a version number. An append increments
the version in the same transaction as its insert, which detects concurrent writers (optimistic locking).
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from loadstead.session import make_temp_path
from loadstead.sources.staging import Columns, Staged, create_empty_df
from loadstead.sources.store import (
    MAX_WRITE_ATTEMPTS,
    MissingRowsFn,
    Store,
    WriteConflictError,
)

# Session configs with this prefix are JDBC options: url, user, password and any other option Spark supports.
SETTINGS_PREFIX = "spark.loadstead.database."

FINGERPRINT_SUFFIX = "_sha"

_DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "batchsize": "5000",
    "fetchsize": "5000",
    "preferTimestampNTZ": "true",
}
_TABLE_NAME = re.compile(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", re.ASCII)
_SECRET_OPTION = re.compile("url|user|password|secret|token", re.IGNORECASE)
_SERIALIZABLE = 8
_STATE_COLUMNS = [("version", "bigint"), ("state", "string")]


class DatabaseError(RuntimeError):
    """A database operation failed. Connection settings are redacted from the message, so it is safe to log."""


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"{table!r} is not a plain table name")
    return table


def _get_fingerprint_columns(columns: Columns) -> list[str]:
    return [name for name, _ in columns if name.lower().endswith(FINGERPRINT_SUFFIX)]


class Database(Store):
    """A database configured through Spark JDBC options. `numPartitions` caps the connections per table."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self._options = {
            **_DEFAULT_OPTIONS,
            **{name: str(value) for name, value in options.items()},
        }

    def create(self, tables: Iterable[str], columns: Columns) -> None:
        """Create any tables that do not exist yet.

        String columns use the database's unbounded text type to avoid truncation. Fingerprint columns use varchar
        so that the database can compare them.
        """
        column_types = ", ".join(
            f"{name} varchar(64)" for name in _get_fingerprint_columns(columns)
        )
        options = {"createTableColumnTypes": column_types} if column_types else {}
        with self._redacted():
            for table in tables:
                self._writer(create_empty_df(self.spark, columns), table).options(
                    **options
                ).save(mode="ignore")

    def read(self, table: str) -> DataFrame:
        """Read the table in parallel, range-partitioned on its fingerprint or else its first date or integer column."""
        with self._redacted():
            unpartitioned_df = self._reader(table).load()
            if fingerprint_columns := _get_fingerprint_columns(unpartitioned_df.dtypes):
                ranges = self._hex_ranges(fingerprint_columns[0])
                return self.spark.read.jdbc(
                    self._options["url"],
                    table,
                    predicates=ranges,
                    properties=self._options,
                )
            candidates = [
                name
                for name, dtype in unpartitioned_df.dtypes
                if dtype in ("date", "int", "bigint")
            ]
            if not candidates:
                return unpartitioned_df
            column = self._quoted(candidates[:1])
            low, high = self._first_row(
                f"select min({column}), max({column}) from {table}"
            )
            if low == high:
                return unpartitioned_df
            return (
                self._reader(table)
                .options(partitionColumn=candidates[0], lowerBound=low, upperBound=high)
                .load()
            )

    def columns(self, table: str) -> Columns:
        """Return the table's column names and types."""
        with self._redacted():
            return self._reader(table).load().dtypes

    def count(self, table: str) -> int:
        """Return the row count, computed in the database."""
        return int(
            self._first_row(f"select count(*) from {_validate_table_name(table)}")[0]
        )

    def state(self, table: str) -> dict:
        return self._versioned_state(table)[1]

    def truncate(self, table: str) -> None:
        # Spark's "truncate" option silently drops and recreates the table for unrecognized JDBC dialects.
        self.columns(table)
        self._execute(f"truncate table {table}")

    def fill(self, table: str, staged: Staged) -> None:
        expected_count = staged.read().count()
        for _ in range(MAX_WRITE_ATTEMPTS):
            is_complete = False
            try:
                self._insert(staged, table)
                is_complete = self.count(table) == expected_count
            finally:
                if not is_complete:
                    self.truncate(table)
            if is_complete:
                return
        raise WriteConflictError(
            f"{table} did not end up with the {expected_count} rows that were written to it"
        )

    def _new_folder(self) -> str:
        return make_temp_path(self.spark, "database")

    def _try_append(self, table: str, missing_rows_fn: MissingRowsFn) -> Staged:
        """Load a staging table from the executors, then insert its rows into the target in a single transaction."""
        existing_df = self.read(table)
        version, state = self._versioned_state(table)
        with self._redacted():
            missing_df = missing_rows_fn(existing_df, state)
            if missing_df is None:
                return Staged(self.spark, existing_df.dtypes)
            staged = self.stage(missing_df)
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        source_columns = self._quoted(name for name, _ in staged.columns)
        names_by_lowercase = {name.lower(): name for name in existing_df.columns}
        target_columns = self._quoted(
            names_by_lowercase.get(name.lower(), name) for name, _ in staged.columns
        )
        self.create([staging_table], staged.columns)
        try:
            self._insert(staged, staging_table)
            if self.count(staging_table) != staged.read().count():
                raise WriteConflictError(f"a task stored its rows for {table} twice")
            with self._transaction() as statement:
                self._advance_state(statement.getConnection(), table, version, state)
                statement.executeLargeUpdate(
                    f"insert into {table} ({target_columns}) select {source_columns} from {staging_table}"
                )
        finally:
            self._execute(f"drop table {staging_table}")
        return staged

    def _versioned_state(self, table: str) -> tuple[int, dict]:
        """Return the table's version and state.

        An empty table has no state, so a table that was truncated or recreated externally gets a full reload.
        """
        with self._transaction() as statement:
            statement.setMaxRows(1)
            has_rows = statement.executeQuery(
                f"select 1 from {_validate_table_name(table)}"
            ).next()
        self.create([f"{table}_state"], _STATE_COLUMNS)
        state_columns = self._quoted(name for name, _ in _STATE_COLUMNS)
        with self._transaction() as statement:
            result = statement.executeQuery(
                f"select {state_columns} from {table}_state"
            )
            if result.next():
                return result.getLong(1), (
                    json.loads(result.getString(2)) if has_rows else {}
                )
            statement.execute(
                f"insert into {table}_state ({state_columns}) values (0, '{{}}')"
            )
        return 0, {}

    def _advance_state(self, connection, table: str, version: int, state: dict) -> None:
        version_col, state_col = (self._quoted([name]) for name, _ in _STATE_COLUMNS)
        statement = connection.prepareStatement(
            f"update {table}_state set {version_col} = {version + 1}, {state_col} = ? where {version_col} = {version}"
        )
        statement.setString(1, json.dumps(state))
        if not statement.executeUpdate():
            raise WriteConflictError(f"{table} has another writer")

    def _reader(self, table: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self._options, dbtable=_validate_table_name(table)
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            **self._options, dbtable=_validate_table_name(table)
        )

    def _insert(self, staged: Staged, table: str) -> None:
        with self._redacted():
            self._writer(staged.read(), table).save(mode="append")

    def _hex_ranges(self, column_name: str) -> list[str]:
        """Build predicates that split a hex digest column into equal ranges, also covering nulls and non-hex values."""
        column = self._quoted([column_name])
        num_partitions = int(self._options["numPartitions"])
        bounds = [
            f"'{i * 16**4 // num_partitions:04x}'" for i in range(1, num_partitions)
        ]
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"{column} >= {low} and {column} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{column} < {bounds[0]} or {column} is null",
            *inner_ranges,
            f"{column} >= {bounds[-1]}",
        ]

    def _quoted(self, names: Iterable[str]) -> str:
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self._options["url"])
        return ", ".join(dialect.quoteIdentifier(name) for name in names)

    def _execute(self, sql: str) -> None:
        with self._transaction() as statement:
            statement.execute(sql)

    def _first_row(self, sql: str) -> list[str | None]:
        with self._transaction() as statement:
            result = statement.executeQuery(sql)
            result.next()
            return [
                result.getString(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            if name != "url" and name not in _DEFAULT_OPTIONS:
                properties.setProperty(name, value)
        with self._redacted():
            connection = java.sql.DriverManager.getConnection(
                self._options["url"], properties
            )
            try:
                connection.setAutoCommit(False)
                connection.setTransactionIsolation(_SERIALIZABLE)
                yield connection.createStatement()
                connection.commit()
            finally:
                with suppress(Py4JJavaError):
                    connection.rollback()
                connection.close()

    @contextmanager
    def _redacted(self) -> Iterator[None]:
        """Re-raise errors from the block with the URL and credentials redacted."""
        try:
            yield
        except (DatabaseError, WriteConflictError):
            raise
        except Exception as error:
            message = str(error)
            secrets = [
                value
                for name, value in self._options.items()
                if value and _SECRET_OPTION.search(name)
            ]
            for secret in sorted(secrets, key=len, reverse=True):
                message = message.replace(secret, "***")
            raise DatabaseError(message) from None


def get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC options from the session config."""
    settings = spark.sparkContext.getConf().getAll() + list(spark.conf.getAll.items())
    keys = {key for key, _ in settings if key.startswith(SETTINGS_PREFIX)}
    return {key.removeprefix(SETTINGS_PREFIX): spark.conf.get(key) for key in keys}


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured for the session, falling back to an in-memory one that is dropped on exit.

    The fallback uses the embedded Derby that ships with Spark. It opens no port and is visible only within its own
    process, so it is only suitable for trial runs in local mode.
    """
    options = get_jdbc_options(spark)
    if options:
        yield Database(spark, options)
        return
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"executors cannot reach an in-process database: set {SETTINGS_PREFIX}url"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, {"url": url})
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
