"""Audit and quarantine the unrouted timesheet rows that the vertical refresh silently drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.text import is_blank, loose_form
from loadstead.operators.frames import create_small_df, union_by_name
from loadstead.operators.routing import Routes
from loadstead.schemas import LANDED_AT, TIMESHEET_ENTRIES
from loadstead.sources.raw import read_raw, read_routes
from loadstead.sources.warehouse import Warehouse

QUARANTINE_TABLE = "timesheet_unrouted"


def route_report(spark: SparkSession, source: str) -> DataFrame:
    """Report row and entry counts and the destination table per `vertical`, including routes with no rows."""
    entries_df = read_raw(spark, source, TIMESHEET_ENTRIES)
    routes = read_routes(spark, source)
    entry_counts_df = entries_df.groupBy("vertical", "time_entry_id").count()
    route_values_df = create_small_df(
        spark, [[value] for value in routes.table_by_value], "vertical string"
    )
    counts_df = (
        union_by_name([entry_counts_df, route_values_df])
        .groupBy("vertical")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.count("time_entry_id").alias("entry_count"),
        )
    )
    row_share = F.coalesce(
        F.try_divide("row_count", entries_df.agg(F.count("*")).scalar()), F.lit(0.0)
    )
    return counts_df.select(
        "vertical",
        routes.destination(),
        "row_count",
        "entry_count",
        row_share.alias("row_share"),
    )


def explain_unrouted(entries_df: DataFrame, routes: Routes) -> DataFrame:
    """Return unrouted rows with a `reason`, plus a `suggested_table` if the normalized value matches a route."""
    unrouted_df = entries_df.filter(~routes.is_routed()).withColumn(
        "loose", loose_form(routes.column)
    )
    suggestion = F.when(is_blank(routes.column), F.lit(None).cast("string"))
    for table, value in sorted(
        (table, value) for value, table in routes.table_by_value.items()
    ):
        suggestion = suggestion.when(F.col("loose") == loose_form(F.lit(value)), table)
    reason = (
        F.when(is_blank(routes.column), "missing")
        .when(suggestion.isNull(), "unknown")
        .otherwise("misspelled")
    )
    return unrouted_df.select(
        *entries_df.columns, reason.alias("reason"), suggestion.alias("suggested_table")
    )


def unrouted_entries(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Quarantine unrouted rows and return the row count for each quarantined entry version."""
    unrouted_df = explain_unrouted(
        read_raw(spark, source, TIMESHEET_ENTRIES), read_routes(spark, source)
    )
    target = target or Warehouse.scratch(spark, QUARANTINE_TABLE)
    quarantine_df = target.replace(QUARANTINE_TABLE, unrouted_df)
    by_version = quarantine_df.groupBy(
        "time_entry_id", LANDED_AT, "vertical", "reason", "suggested_table"
    )
    return by_version.agg(F.count("*").alias("row_count"))
