"""Jobs that parse and validate the raw timesheet feed, which arrives as JSON Lines with no schema applied."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.text import is_blank
from loadstead.operators.json_records import IS_OBJECT, map_json, split_by_type
from loadstead.schemas import (
    TIMESHEET_ENTRIES,
    TIMESHEET_FEED,
    VERTICAL_COLUMNS,
    Field,
    parse_fields,
)
from loadstead.sources.files import Folder
from loadstead.sources.raw import read_raw
from loadstead.sources.staging import SEGMENT, materialize
from loadstead.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TYPED_TABLE = "timesheet_feed_typed"
ACCEPTED_TABLE = "timesheet_feed_accepted"
QUARANTINE_TABLE = "timesheet_feed_quarantine"

# The fields whose JSON type is known to vary.
MIXED_FIELDS = ("hours", "member_id", "ticket_id")


def load_typed(
    feed: DataFrame, mapping: Sequence[Field], target: Warehouse
) -> DataFrame:
    """Overwrite the typed table with the mapped fields of each line that is a JSON object, and return it."""
    return target.replace(
        TYPED_TABLE,
        map_json(feed, "payload", mapping, ["line_id"])
        .filter(IS_OBJECT)
        .drop(IS_OBJECT),
    )


def feed_typed_mapping(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Load the feed using the timesheet schema, with a per-line count of values that failed to parse."""
    feed = read_raw(spark, source, TIMESHEET_FEED)
    return load_typed(
        feed, TIMESHEET_ENTRIES.mapping, target or Warehouse.scratch(spark, TYPED_TABLE)
    )


def feed_split_mixed_types(spark: SparkSession, source: str) -> DataFrame:
    """Split each mixed-type field into one column per type to avoid lossy casts."""
    return split_by_type(
        read_raw(spark, source, TIMESHEET_FEED), "payload", MIXED_FIELDS, ["line_id"]
    )


def with_rejection_reason(feed: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, null for valid lines. Duplicates after the first occurrence are rejected."""
    parsed_df = map_json(
        feed, "payload", parse_fields("time_entry_id bigint, date date"), feed.columns
    )
    first_ids = (
        feed.groupBy(F.unhex(F.sha2("payload", 256)))
        .agg(F.min("line_id").alias("first_id"))
        .select("first_id")
    )
    reason = (
        F.when(is_blank("payload"), "empty")
        .when(~F.col(IS_OBJECT), "not_object")
        .when(F.col("time_entry_id").isNull(), "bad_id")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("first_id").isNull(), "repeat")
    )
    return parsed_df.join(first_ids, F.expr("line_id = first_id"), "left").select(
        *feed.columns, reason.alias("reason")
    )


def quarantine_lines(feed: DataFrame, target: Warehouse) -> None:
    """Overwrite the accepted and quarantine tables, routing each line to exactly one of them."""
    target_table = F.when(F.col("reason").isNull(), ACCEPTED_TABLE).otherwise(
        QUARANTINE_TABLE
    )
    target.split_into(
        with_rejection_reason(feed).withColumn(SEGMENT, target_table),
        {
            ACCEPTED_TABLE: feed.columns,
            QUARANTINE_TABLE: ("line_id", "file_name", "reason", "payload"),
        },
    )


def feed_quarantine(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid and duplicate lines and return them with their rejection reasons."""
    target = target or Warehouse.scratch(spark, QUARANTINE_TABLE)
    quarantine_lines(read_raw(spark, source, TIMESHEET_FEED), target)
    return target.read(QUARANTINE_TABLE)


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reporting columns from a JSON Lines folder. Lines that are not one object are counted and skipped."""
    Folder(spark, folder).warn_of_hidden_files()
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    mapping = [
        field for field in TIMESHEET_ENTRIES.mapping if field.target in VERTICAL_COLUMNS
    ]
    # Materialize once so that the count, range partition sampling and sort do not each reparse the files.
    entries = materialize(
        map_json(lines_df, "value", mapping).drop("failed_fields"), "feed"
    )
    total, skipped = entries.agg(F.count("*"), F.count_if(~F.col(IS_OBJECT))).first()
    log.log(
        logging.WARNING if skipped else logging.INFO,
        "skipped %d of %d lines: not one JSON object",
        skipped,
        total,
    )
    return entries.filter(IS_OBJECT).drop(IS_OBJECT)
