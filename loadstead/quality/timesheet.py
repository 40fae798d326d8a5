"""Validate time entries before reporting and detect duplicate bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.fingerprint import nullsafe_fingerprint
from loadstead.functions.text import AMOUNT, read_quantity
from loadstead.operators.joins import salted_lookup_join
from loadstead.sources.raw import read_current_entries
from loadstead.sources.staging import SEGMENT, materialize
from loadstead.sources.warehouse import Warehouse

CLEAN_TABLE = "timesheet_clean"
QUARANTINE_TABLE = "timesheet_quarantine"

HOURS_IN_A_DAY = 24

# Maps each rule name to its violation predicate. `booked` is the entry's hours parsed as a number.
RULES = {
    "missing_member": "member_id is null",
    "missing_date": "date is null",
    "future_date": "date > cast(landed_at as date)",
    "unreadable_hours": "booked is null",
    "hours_out_of_range": f"booked <= 0 or booked > {HOURS_IN_A_DAY}",
    "overbooked_day": f"booked_that_day > {HOURS_IN_A_DAY}",
}

# Entries that match on all of these columns are treated as duplicates.
DUPLICATE_ENTRY_KEY = (
    "member_id",
    "date",
    "company_identifier",
    "site_id",
    "ticket_id",
    "admin_charge_code",
    "worktype",
    "summary",
    "notes",
    "hours",
)


def with_rule_violations(entries_df: DataFrame) -> DataFrame:
    """Add `rule_names`, the rules each entry violates. All of a member's entries on an overbooked day are flagged."""
    parsed_df = entries_df.withColumn("booked", read_quantity("hours"))
    by_member_day = parsed_df.dropna(subset=["member_id", "date"]).groupBy(
        "member_id", "date"
    )
    # Materialize first so Spark knows this side of the join is small and can avoid shuffling the full entries.
    overbooked_df = materialize(
        by_member_day.agg(F.sum("booked").alias("booked_that_day")).filter(
            RULES["overbooked_day"]
        ),
        "days",
    )
    violations = F.array_compact(
        F.array(*[F.when(F.expr(condition), name) for name, condition in RULES.items()])
    )
    joined_df = salted_lookup_join(parsed_df, overbooked_df, ["member_id", "date"])
    return joined_df.select(*entries_df.columns, violations.alias("rule_names"))


def validate_entries(entries_df: DataFrame, target: Warehouse) -> None:
    """Overwrite the clean and quarantine tables, writing each entry to exactly one of them."""
    destination = F.when(F.size("rule_names") == 0, CLEAN_TABLE).otherwise(
        QUARANTINE_TABLE
    )
    target.split_into(
        with_rule_violations(entries_df).withColumn(SEGMENT, destination),
        {
            CLEAN_TABLE: entries_df.columns,
            QUARANTINE_TABLE: [*entries_df.columns, "rule_names"],
        },
    )


def timesheet_validation(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Validate the current time entries and return one row per entry and violated rule."""
    target = target or Warehouse.scratch(spark, "validation")
    validate_entries(read_current_entries(spark, source), target)
    return target.read(QUARANTINE_TABLE).select(
        "time_entry_id", F.explode("rule_names").alias("rule_name")
    )


def double_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Find current entries that duplicate another entry, the `original_entry_id`, under a different id.

    Loads cannot distinguish these from separate bookings. Each duplicate is linked only to the lowest id in its group.
    """
    entries_df = read_current_entries(spark, source).withColumn(
        "hours", read_quantity("hours")
    )
    fingerprinted_df = entries_df.dropna(
        subset=["member_id", "date", "hours"]
    ).withColumn("work", nullsafe_fingerprint(DUPLICATE_ENTRY_KEY))
    bookings_df = materialize(
        fingerprinted_df.select("time_entry_id", "member_id", "date", "hours", "work"),
        "bookings",
    )
    groups_df = bookings_df.groupBy("work").agg(
        F.min("time_entry_id").alias("original"), F.count("*").alias("entries")
    )
    joined_df = salted_lookup_join(
        bookings_df, groups_df.filter("entries > 1"), ["work"], "inner"
    )
    duplicates_df = joined_df.filter("time_entry_id != original")
    return duplicates_df.selectExpr(
        "time_entry_id",
        "original as original_entry_id",
        "member_id",
        "date",
        f"cast(hours as {AMOUNT}) as hours",
    )
