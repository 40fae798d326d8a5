"""Readers for the raw zone. A *source* is either a directory containing `<table>.parquet` or `catalog:<database>`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loadstead.functions.columns import quoted
from loadstead.operators.mapping import OnError, apply_mapping
from loadstead.operators.routing import Routes
from loadstead.operators.versions import get_latest_rows
from loadstead.schemas import (
    EXTRACTED_AT,
    LANDED_AT,
    TIMESHEET_ENTRIES,
    VERTICAL_ROUTES,
    RawTable,
)

CATALOG_PREFIX = "catalog:"


def scan(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a raw table without applying a column mapping."""
    if source.startswith(CATALOG_PREFIX):
        return spark.read.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table_name}")
    return spark.read.parquet(f"{source.rstrip('/')}/{table_name}.parquet")


def read_raw(
    spark: SparkSession,
    source: str,
    table: RawTable,
    single_extract: bool = False,
    on_error: OnError = "fail",
) -> DataFrame:
    """Read a raw table's mapped columns in their declared order and types, followed by its ingestion timestamp.

    Fails if a column is missing. Extract tables must have `extracted_at` unless `single_extract` is set, in which
    case they must not. The timesheet's `landed_at` is optional, since only jobs that select a row version need it.
    """
    df = scan(spark, str(source), table.name)
    has_timestamp = table.stamp in map(str.lower, df.columns)
    if table.stamp == EXTRACTED_AT:
        if single_extract and has_timestamp:
            raise ValueError(
                f"{table.name} has {EXTRACTED_AT}, so it cannot be read as a single extract"
            )
        has_timestamp = not single_extract
    return apply_mapping(
        df, table.stamped_mapping if has_timestamp else table.mapping, on_error
    )


def read_routes(
    spark: SparkSession, source: str, table: RawTable = VERTICAL_ROUTES
) -> Routes:
    """Read the mapping from each vertical to its reporting table."""
    return Routes.from_rows(read_raw(spark, source, table), "vertical")


def read_current_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest version of each time entry by `landed_at`."""
    return get_latest_rows(
        read_raw(spark, source, TIMESHEET_ENTRIES), ["time_entry_id"], [LANDED_AT]
    )


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under the given name."""
    for name, df in views.items():
        df.createOrReplaceTempView(quoted(name))
