"""Point-in-time history of each member's department, role and manager."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstead.operators.extracts import list_extract_times, next_extract_time
from loadstead.operators.joins import salted_lookup_join
from loadstead.operators.versions import get_latest_rows
from loadstead.schemas import EXTRACTED_AT, MEMBER_LIST, TIMESHEET_ENTRIES
from loadstead.sources.raw import read_current_entries, read_raw
from loadstead.sources.warehouse import Warehouse

HISTORY_TABLE = "member_history"

POSITION_COLUMNS = ("department", "work_role", "reports_to")


def build_validity_periods(
    extracts: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of consecutive extracts containing a key with the same tracked values.

    `valid_to` is the time of the first extract after the run, or null if it is current. Conflicts keep the greatest row.
    """
    snapshots = get_latest_rows(extracts, [key, EXTRACTED_AT], tracked_cols).select(
        key,
        EXTRACTED_AT,
        *tracked_cols,
        next_extract_time(list_extract_times(extracts)).alias("until"),
    )
    window = Window.partitionBy(key).orderBy(EXTRACTED_AT)
    state = F.struct(*tracked_cols)
    is_same_period = F.lag("until").over(window).eqNullSafe(F.col(EXTRACTED_AT)) & (
        F.lag(state).over(window) == state
    )
    return (
        snapshots.withColumn("opens", ~is_same_period)
        .withColumn("version_no", F.count_if("opens").over(window).cast("int"))
        .groupBy(key, "version_no", *tracked_cols)
        .agg(
            F.min(EXTRACTED_AT).alias("valid_from"),
            F.max_by("until", EXTRACTED_AT).alias("valid_to"),
        )
    )


def member_history(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Write and return the validity periods of each member's department, role, manager and active status."""
    periods = build_validity_periods(
        read_raw(spark, source, MEMBER_LIST),
        "member_recid",
        [*POSITION_COLUMNS, "inactive"],
    )
    target = target or Warehouse.scratch(spark, HISTORY_TABLE)
    return target.replace(HISTORY_TABLE, periods)


def timesheet_member_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Join each current time entry to its member's position in the latest extract on or before the work date, if any."""
    extract_date = F.col(EXTRACTED_AT).cast("date")
    positions = get_latest_rows(
        read_raw(spark, source, MEMBER_LIST),
        ["member_recid", EXTRACTED_AT],
        POSITION_COLUMNS,
    ).select(
        F.col("member_recid").alias("member_id"),
        F.col(EXTRACTED_AT).alias("member_extracted_at"),
        *POSITION_COLUMNS,
        extract_date.alias("since"),
        F.lead(extract_date)
        .over(Window.partitionBy("member_recid").orderBy(EXTRACTED_AT))
        .alias("until"),
    )
    entries = read_current_entries(spark, source).select(
        "time_entry_id", "member_id", "date"
    )
    is_effective = F.expr("date >= since and (until is null or date < until)")
    versions = read_raw(spark, source, TIMESHEET_ENTRIES)
    return salted_lookup_join(
        entries, positions, ["member_id"], also=is_effective, probed=versions
    ).drop("since", "until")
