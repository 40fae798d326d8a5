"""Helpers to build small source datasets and compare results with reference SQL. All generated rows are synthetic."""

import inspect
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loadstead import schemas
from loadstead.operators.routing import Routes
from loadstead.schemas import RawTable
from loadstead.sources.staging import to_ddl

JAN, FEB, MAR, APR = (datetime(2024, month, 28, 20) for month in (1, 2, 3, 4))

ROUTES = Routes(
    "vertical",
    {
        "Bank": "bank_timesheet",
        "SOC-ISO": "soc_iso_timesheet",
        "US CSP": "us_csp_timesheet",
    },
)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def make_arrow_table(table: RawTable, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the raw table's schema, filling missing columns with null."""
    schema = pa.schema(
        [(field.target, ARROW_TYPES[field.type]) for field in table.stamped_mapping]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: RawTable, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), to_ddl(table.dtypes))


def write_source(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all raw tables as Parquet. `vertical_routes` defaults to `ROUTES`; other omitted tables are empty."""
    routes = [
        {"report_vertical": value, "table_name": table}
        for value, table in ROUTES.table_by_value.items()
    ]
    rows_by_table.setdefault("vertical_routes", routes)
    folder.mkdir(parents=True, exist_ok=True)
    for table in schemas.RAW_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def read_raw_rows(source: str, table: RawTable) -> list[dict]:
    return pq.read_table(f"{source}/{table.name}.parquet").to_pylist()


def run_sql(source: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in schemas.RAW_TABLES:
        connection.read_parquet(f"{source}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.sql(statement)


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, dict):
        return _comparable(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_comparable, value))
    return value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of normalised tuples."""
    return Counter(
        map(_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def sql_file(query: Callable) -> Path:
    """Return the path of the reference SQL file stored next to the query's module."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def assert_matches_sql(spark: SparkSession, query: Callable, source: str) -> None:
    actual = query(spark, source)
    expected = run_sql(source, sql_file(query).read_text())
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def corrupt_input_files(df: DataFrame) -> None:
    """Corrupt the DataFrame's input files so a test can verify that they are not read again."""
    for file in df.inputFiles():
        Path.from_uri(file).write_text("made unreadable for the test")


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
