"""Reconcile the vertical tables in any target store against their source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.fingerprint import row_shape
from loadstead.operators.routing import Routes, summarise_tables
from loadstead.plans.personal_data import TIMESHEET_DATA
from loadstead.plans.verticals import refresh_afresh, stored_rows
from loadstead.schemas import TIMESHEET_ENTRIES, VERTICAL_COLUMNS
from loadstead.sources.raw import read_raw, read_routes
from loadstead.sources.store import Store


def _checksum() -> Column:
    """Build an aggregate that sums row hashes. It is independent of row order but sensitive to duplicates."""
    return F.sum(
        F.xxhash64(*VERTICAL_COLUMNS, row_shape(VERTICAL_COLUMNS)).cast("decimal(28,0)")
    )


def verify_tables(entries_df: DataFrame, routes: Routes, target: Store) -> DataFrame:
    """Return `source_rows`, `stored_rows` and a `status` per route: "verified", "count_differs" or "values_differ".

    Each side is scanned once and aggregated to a count and checksum per table, so only aggregates are shuffled.
    Truncated text, nulls converted to empty strings, substituted rows and erased values that have reappeared are all
    reported as "values_differ".
    """
    by_table = TIMESHEET_DATA.allowed_in(
        target, entries_df.filter(routes.is_routed())
    ).groupBy(routes.destination())
    expected_df = by_table.agg(
        F.count("*").alias("source_rows"), _checksum().alias("source_sum")
    )
    actual_df = summarise_tables(
        stored_rows(routes, target), routes.tables, _checksum().alias("stored_sum")
    )
    status = (
        F.when(F.col("source_rows") != F.col("row_count"), "count_differs")
        .when(F.col("source_sum") != F.col("stored_sum"), "values_differ")
        .otherwise("verified")
    )
    joined_df = actual_df.join(expected_df, "table_name", "left").fillna(
        0, "source_rows"
    )
    return joined_df.select(
        "table_name",
        "source_rows",
        F.col("row_count").alias("stored_rows"),
        status.alias("status"),
    )


def vertical_table_verification(
    spark: SparkSession, source: str, target: Store | None = None
) -> DataFrame:
    """Verify a target's vertical tables against the timesheet. If no target is given, verify a trial refresh."""
    entries_df = read_raw(spark, source, TIMESHEET_ENTRIES)
    routes = read_routes(spark, source)
    return verify_tables(
        entries_df, routes, target or refresh_afresh(entries_df, routes)
    )
