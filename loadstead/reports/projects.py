"""Reports on project budget burn and schedule slippage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstead.functions.text import (
    AMOUNT,
    folded,
    amount_or_zero,
    read_date,
    read_quantity,
)
from loadstead.operators.extracts import latest_extract
from loadstead.schemas import EXTRACTED_AT, PROJECT_SCORECARDS, PROJECT_TIME
from loadstead.sources.raw import read_raw


def project_budget_burn(spark: SparkSession, source: str) -> DataFrame:
    """Compare each project's booked and billable hours with the estimated and actual hours on its latest scorecard."""
    hours = read_quantity("hours")
    booked_hours_df = (
        latest_extract(read_raw(spark, source, PROJECT_TIME))
        .filter("project_id is not null")
        .groupBy("project_id")
        .agg(
            F.sum(hours).alias("booked"),
            F.sum(F.when(folded("billabe") == "billable", hours)).alias("billable"),
        )
    )
    scorecards_df = (
        latest_extract(read_raw(spark, source, PROJECT_SCORECARDS))
        .filter("project_id is not null")
        .groupBy("project_id")
        .agg(
            F.max("id").alias("scorecard_id"),
            F.max_by(read_quantity("estimated_hours"), "id").alias("estimated"),
            F.max_by(read_quantity("actual_hours"), "id").alias("reported"),
        )
    )
    booked_hours = amount_or_zero("booked")
    estimated_hours = F.col("estimated")
    reported_hours = F.col("reported")
    return booked_hours_df.join(scorecards_df, "project_id", "full").select(
        "project_id",
        "scorecard_id",
        booked_hours.alias("booked_hours"),
        amount_or_zero("billable").alias("billable_hours"),
        estimated_hours.cast(AMOUNT).alias("estimated_hours"),
        reported_hours.cast(AMOUNT).alias("reported_hours"),
        (booked_hours - reported_hours).cast(AMOUNT).alias("hours_gap"),
        F.when(
            estimated_hours > 0,
            booked_hours.cast("double") / estimated_hours.cast("double"),
        ).alias("burn_ratio"),
    )


def certification_slippage(spark: SparkSession, source: str) -> DataFrame:
    """Measure certification date slippage and postponements per scorecard, flagging dates past the contract end."""
    target_dates_df = (
        read_raw(spark, source, PROJECT_SCORECARDS)
        .groupBy("id", EXTRACTED_AT)
        .agg(
            F.max(
                F.coalesce(read_date("new_target_cert_date"), read_date("target_cert"))
            ).alias("target"),
            F.max(read_date("contract_expiration_date")).alias("contract_end"),
        )
        .filter("target is not null")
    )
    is_postponed = F.col("target") > F.lag("target").over(
        Window.partitionBy("id").orderBy(EXTRACTED_AT)
    )
    first_target = F.min_by("target", EXTRACTED_AT)
    last_target = F.max_by("target", EXTRACTED_AT)
    return (
        target_dates_df.withColumn("is_postponed", is_postponed)
        .groupBy("id")
        .agg(
            first_target.alias("first_target"),
            last_target.alias("last_target"),
            F.datediff(last_target, first_target).alias("slip_days"),
            F.count_if("is_postponed").alias("postponements"),
            (last_target > F.max_by("contract_end", EXTRACTED_AT)).alias(
                "after_contract_end"
            ),
        )
    )
