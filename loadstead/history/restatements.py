"""Track restatements of monthly hours after month-end close, which a full refresh silently overwrites."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstead.functions.text import AMOUNT, read_quantity, total
from loadstead.operators.versions import get_latest_rows
from loadstead.schemas import LANDED_AT, TIMESHEET_ENTRIES
from loadstead.sources.raw import read_raw, read_routes


def hours_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile hours at month-end close with current hours, per vertical table and work month.

    `late_hours` come from entries that first landed after the month ended. `corrected_hours` is the remaining difference:
    entries that arrived on time but whose hours, date or vertical changed later.

    Only an entry's latest version in each month is needed, so window partitions stay small however often it is resent.
    """
    entries = read_raw(spark, source, TIMESHEET_ENTRIES)
    routes = read_routes(spark, source)
    versions = entries.withColumn(
        "since", F.trunc(F.col(LANDED_AT).cast("date"), "month")
    )
    window = Window.partitionBy("time_entry_id").orderBy("since")
    month_end_versions = get_latest_rows(
        versions, ["time_entry_id", "since"], [LANDED_AT]
    ).select(
        routes.column,
        F.trunc("date", "month").alias("work_month"),
        read_quantity("hours").alias("hours"),
        "since",
        F.lead("since").over(window).alias("until"),
        F.min("since").over(window).alias("first_landed"),
    )
    monthly_totals = (
        month_end_versions.filter(routes.is_routed() & F.col("work_month").isNotNull())
        .filter("until is null or (since <= work_month and until > work_month)")
        .groupBy(routes.destination(), "work_month")
        .agg(
            total(F.expr("if(since <= work_month, hours, null)")).alias(
                "hours_at_close"
            ),
            total(F.expr("if(first_landed > work_month, hours, null)")).alias(
                "late_hours"
            ),
            total(F.expr("if(until is null, hours, null)")).alias("hours_now"),
        )
    )
    corrected_hours = (
        F.expr("hours_now - hours_at_close - late_hours")
        .cast(AMOUNT)
        .alias("corrected_hours")
    )
    return monthly_totals.select(
        "table_name",
        "work_month",
        "hours_at_close",
        "late_hours",
        corrected_hours,
        "hours_now",
    )
