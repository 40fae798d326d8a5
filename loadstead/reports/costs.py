"""Labor cost reports based on booked hours and the rates in the landed cost sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.text import amount_or_zero, read_amount, total
from loadstead.operators.extracts import latest_extract
from loadstead.operators.joins import as_of_join
from loadstead.operators.versions import get_latest_rows
from loadstead.plans.cost_rates import get_valid_rates
from loadstead.reports.hours import read_dated_bookings
from loadstead.schemas import PROJECT_SCORECARDS, SITE_FILES
from loadstead.sources.raw import read_raw
from loadstead.sources.staging import materialize

# Holds hours * rate without rounding.
COST_TYPE = "decimal(28,4)"


def _read_bookings_with_rates(
    spark: SparkSession, source: str, group_column: str
) -> DataFrame:
    """Sum hours per member, day and `group_column`, and join the `rate` in effect on that day, if any.

    If several rates share an effective date, the highest is used.
    """
    rates_df = (
        get_valid_rates(read_raw(spark, source, SITE_FILES))
        .groupBy("member_identifier", F.col("effective_from").alias("date"))
        .agg(F.max("cost_per_hour").alias("rate"))
    )
    grouped_bookings = read_dated_bookings(spark, source).groupBy(
        "member_identifier", "date", group_column
    )
    bookings_df = materialize(
        grouped_bookings.agg(F.sum("hours").alias("hours")), "bookings"
    )
    return as_of_join(bookings_df, rates_df, "member_identifier", "date")


def _build_cost_aggregates() -> list[Column]:
    return [
        total("hours").alias("total_hours"),
        total(F.when(F.col("rate").isNull(), F.col("hours"))).alias("unpriced_hours"),
        total(F.col("hours") * F.col("rate"), COST_TYPE).alias("labor_cost"),
    ]


def company_labor_cost(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate hours and labor cost per client and month. Hours with no effective rate are reported as unpriced."""
    bookings_df = _read_bookings_with_rates(spark, source, "company_identifier")
    return bookings_df.groupBy(
        "company_identifier", F.trunc("date", "month").alias("work_month")
    ).agg(*_build_cost_aggregates())


def project_margins(spark: SparkSession, source: str) -> DataFrame:
    """Compute the margin (contract value minus labor cost) for each ticket in the current scorecards.

    Scorecards for the same ticket repeat its contract value, so only the latest is used.
    """
    scorecards_df = latest_extract(read_raw(spark, source, PROJECT_SCORECARDS)).filter(
        "ticket_id is not null"
    )
    costs_df = (
        _read_bookings_with_rates(spark, source, "ticket_id")
        .groupBy("ticket_id")
        .agg(*_build_cost_aggregates())
    )
    tickets_df = get_latest_rows(scorecards_df, ["ticket_id"], ["id"]).join(
        costs_df, "ticket_id", "left"
    )
    contract_value = read_amount("acv")
    labor_cost = amount_or_zero("labor_cost", COST_TYPE)
    return tickets_df.select(
        "ticket_id",
        "project_id",
        contract_value.alias("contract_value"),
        amount_or_zero("total_hours").alias("total_hours"),
        amount_or_zero("unpriced_hours").alias("unpriced_hours"),
        labor_cost.alias("labor_cost"),
        (contract_value - labor_cost).cast(COST_TYPE).alias("margin"),
    )


def cost_rate_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find conflicting rates per member and effective date, with a source file for the lowest and highest rate."""
    rate_with_path = F.struct("cost_per_hour", "file_path")
    lowest = F.min(rate_with_path)
    highest = F.max(rate_with_path)
    by_member_day = get_valid_rates(read_raw(spark, source, SITE_FILES)).groupBy(
        "member_identifier", "effective_from"
    )
    return by_member_day.agg(
        lowest.cost_per_hour.alias("lowest_rate"),
        lowest.file_path.alias("lowest_in"),
        highest.cost_per_hour.alias("highest_rate"),
        highest.file_path.alias("highest_in"),
    ).filter("lowest_rate < highest_rate")
