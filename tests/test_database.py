"""Test JDBC targets against an embedded in-memory Derby database."""

import traceback

import pytest
from pyspark.sql import functions as F

from loadstead.sources.database import (
    SETTINGS_PREFIX,
    Database,
    DatabaseError,
    get_jdbc_options,
)
from tests.support import assert_same_rows


def populate_table(database, df):
    database.create(["things"], df.dtypes)
    database.fill("things", database.stage(df))
    return database.read("things")


@pytest.mark.parametrize(
    "column",
    [
        "sha2(string(id), 256) as row_sha",
        "date_add(date'2024-01-01', nullif(int(id), 3)) as day",
    ],
)
def test_read_returns_all_rows_in_balanced_partitions(spark, database, column):
    df = spark.range(400).selectExpr(column)
    stored_df = populate_table(database, df)
    assert_same_rows(stored_df, df)
    partition_sizes = [
        row["count"]
        for row in stored_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 80


def test_text_is_stored_unchanged(spark, database):
    df = spark.sql(
        "select explode(array(null, '', ' a ', 'é😀', repeat('long ', 20000))) as notes"
    )
    assert_same_rows(populate_table(database, df), df)


def test_truncate_preserves_table_definition(spark, database):
    database._execute('create table things ("id" bigint primary key)')
    database.fill("things", database.stage(spark.range(3)))
    database.truncate("things")
    assert database.count("things") == 0
    with pytest.raises(DatabaseError, match="duplicate key"):
        database.fill(
            "things", database.stage(spark.range(4).selectExpr("least(id, 2) as id"))
        )
    assert database.count("things") == 0


@pytest.mark.parametrize("how", ["fill", "append"])
def test_task_retry_does_not_duplicate_target_rows(spark, database, monkeypatch, how):
    original_insert = database._insert

    def insert_twice(df, table):
        monkeypatch.undo()
        original_insert(df, table)
        original_insert(df, table)

    monkeypatch.setattr(database, "_insert", insert_twice)
    database.create(["things"], [("id", "bigint")])
    if how == "fill":
        database.fill("things", database.stage(spark.range(5)))
    else:
        database.append_missing("things", lambda stored_df, state: spark.range(5))
    assert_same_rows(database.read("things"), spark.range(5))


def test_errors_do_not_leak_connection_settings(spark):
    # Dummy credentials for this test.
    options = {
        "url": "jdbc:nowhere://db.invalid/x?password=made-up-secret",
        "password": "made-up-secret",
    }
    with pytest.raises(DatabaseError) as exc_info:
        Database(spark, options).count("things")
    traceback_text = "".join(traceback.format_exception(exc_info.value))
    assert "made-up-secret" not in traceback_text and "db.invalid" not in traceback_text


def test_rejects_sql_injection_in_table_names(database):
    for operation in (database.read, database.count, database.truncate):
        with pytest.raises((ValueError, DatabaseError), match="not a plain table name"):
            operation("things; drop table others")


def test_jdbc_options_are_read_from_session_config(spark):
    session = spark.newSession()
    session.conf.set(f"{SETTINGS_PREFIX}url", "jdbc:nowhere:x")
    # Dummy password for this test.
    session.conf.set(f"{SETTINGS_PREFIX}password", "made-up")
    assert get_jdbc_options(session) == {"url": "jdbc:nowhere:x", "password": "made-up"}


def test_append_does_not_count_target_rows(spark, database, monkeypatch):
    original_count = database.count
    counted_tables = []
    monkeypatch.setattr(
        database,
        "count",
        lambda table: counted_tables.append(table) or original_count(table),
    )
    database.create(["things"], [("id", "bigint")])
    database.append_missing("things", lambda stored_df, state: spark.range(5))
    assert (
        counted_tables
        and "things" not in counted_tables
        and original_count("things") == 5
    )
