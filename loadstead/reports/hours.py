"""Reports on booked hours. Time entries are deduplicated to their latest landed version."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.text import AMOUNT, folded, read_quantity, total
from loadstead.operators.extracts import latest_extract
from loadstead.operators.frames import create_small_df, union_by_name
from loadstead.operators.joins import lookup_join
from loadstead.schemas import MEMBER_LIST
from loadstead.sources.raw import read_current_entries, read_raw, read_routes

# Default six-month period to check for missing timesheets.
FIRST_WEEK = date(2024, 1, 1)
WEEK_COUNT = 26


def read_dated_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Read the current entries with `hours` parsed as a number, dropping rows without a date or parseable hours."""
    return (
        read_current_entries(spark, source)
        .withColumn("hours", read_quantity("hours"))
        .dropna(subset=["date", "hours"])
    )


def vertical_hours_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up entry counts, member counts and hours by table, month and work type.

    `group_level` is the number of dimensions a row is grouped by.
    """
    routes = read_routes(spark, source)
    dimensions = ("table_name", "work_month", "worktype")
    member_totals_df = (
        read_current_entries(spark, source)
        .filter(routes.is_routed())
        .withColumn("hours", read_quantity("hours"))
        .groupBy(
            routes.destination(),
            F.trunc("date", "month").alias("work_month"),
            "worktype",
            "member_id",
        )
        .agg(
            F.count("*").alias("entries"),
            F.count("hours").alias("readable"),
            F.sum("hours").alias("hours"),
        )
    )
    # A zero-count placeholder row ensures the rollup returns a grand total even for empty input.
    placeholder_df = create_small_df(spark, [(0, 0)], "entries bigint, readable bigint")
    rollup_df = (
        union_by_name([member_totals_df, placeholder_df])
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("group_level"),
            F.sum("entries").alias("entry_count"),
            F.sum(F.expr("entries - readable")).alias("unreadable_count"),
            F.count_distinct("member_id").alias("member_count"),
            total("hours").alias("total_hours"),
        )
    )
    return rollup_df.filter("entry_count > 0 or group_level = 0").select(
        "group_level",
        *dimensions,
        "entry_count",
        "unreadable_count",
        "member_count",
        "total_hours",
    )


def member_weekly_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Compare each member's weekly utilization (client hours / total hours) with their current target."""
    weekly_hours_df = (
        read_dated_bookings(spark, source)
        .filter("member_id is not null")
        .groupBy("member_id", F.date_sub("date", F.weekday("date")).alias("week_start"))
        .agg(
            total("hours").alias("total_hours"),
            total(F.when(F.col("admin_charge_code").isNull(), F.col("hours"))).alias(
                "client_hours"
            ),
        )
    )
    targets_df = (
        latest_extract(read_raw(spark, source, MEMBER_LIST))
        .groupBy(F.col("member_recid").alias("member_id"))
        .agg(F.max(read_quantity("utilization")).alias("target"))
    )
    return lookup_join(weekly_hours_df, targets_df, ["member_id"]).selectExpr(
        *weekly_hours_df.columns,
        "if(total_hours > 0, double(100 * client_hours) / double(total_hours), null) as utilization_pct",
        f"cast(target as {AMOUNT}) as target_pct",
        "if(total_hours > 0, 100 * client_hours < target * total_hours, null) as below_target",
    )


def missing_timesheet_weeks(
    spark: SparkSession,
    source: str,
    first_week: date = FIRST_WEEK,
    week_count: int = WEEK_COUNT,
) -> DataFrame:
    """Find ranges of consecutive weeks in which an active member has no entries, with the approver to notify.

    Ranges are derived from the gaps between a member's booked weeks, which avoids a cross join with a calendar.
    """
    active_members_df = (
        latest_extract(read_raw(spark, source, MEMBER_LIST))
        .groupBy("member_recid")
        .agg(
            F.bool_or(folded("inactive") == "false").alias("is_active"),
            F.max("time_approver").alias("time_approver"),
        )
        .filter("is_active")
    )
    start_date = F.lit(first_week)
    week_index = F.floor(F.datediff("date", start_date) / 7).cast("int")
    booked_weeks_df = (
        read_current_entries(spark, source)
        .select(F.col("member_id").alias("member_recid"), week_index.alias("week"))
        .filter(F.col("week").between(0, week_count - 1))
        .groupBy("member_recid")
        .agg(F.sort_array(F.collect_set("week")).alias("weeks"))
    )
    weeks = F.coalesce("weeks", F.array())
    gap_bounds = F.arrays_zip(
        F.array_prepend(weeks, -1).alias("after"),
        F.array_append(weeks, week_count).alias("before"),
    )
    gaps_df = active_members_df.join(booked_weeks_df, "member_recid", "left").select(
        "member_recid", "time_approver", F.inline(gap_bounds)
    )
    return gaps_df.filter("before - after > 1").select(
        "member_recid",
        F.date_add(start_date, (F.col("after") + 1) * 7).alias("first_week"),
        F.date_add(start_date, (F.col("before") - 1) * 7).alias("last_week"),
        F.expr("before - after - 1").alias("week_count"),
        "time_approver",
    )
