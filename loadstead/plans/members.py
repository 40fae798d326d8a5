"""Maintain a current-state table with one row per member, which an append-only load cannot provide."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadstead.functions.clock import as_utc
from loadstead.operators.extracts import extract_at, list_extract_times
from loadstead.operators.merge import AUDIT_COLUMNS, merge_snapshot
from loadstead.schemas import EXTRACTED_AT, MEMBER_LIST
from loadstead.sources.raw import read_raw
from loadstead.sources.warehouse import Warehouse

MEMBERS_TABLE = "members"


def merge_extract(extract_df: DataFrame, target: Warehouse, run_time: datetime) -> None:
    """Merge one extract. Runs at or before the table's high-water mark are skipped as replays."""
    run_time_iso = as_utc(run_time).isoformat()
    with target.transaction() as transaction:
        if run_time_iso > (transaction.mark(MEMBERS_TABLE) or ""):
            stored_df = transaction.read(MEMBERS_TABLE)
            transaction.replace(
                MEMBERS_TABLE,
                merge_snapshot(stored_df, extract_df, "member_recid", run_time),
            )
            transaction.set_mark(MEMBERS_TABLE, run_time_iso)


def merge_extracts(extracts_df: DataFrame, target: Warehouse) -> DataFrame:
    """Merge unprocessed extracts in chronological order and return the members table."""
    target.create(
        [MEMBERS_TABLE], [*extracts_df.drop(EXTRACTED_AT).dtypes, *AUDIT_COLUMNS]
    )
    for run_time in list_extract_times(extracts_df):
        merge_extract(extract_at(extracts_df, run_time), target, run_time)
    return target.read(MEMBERS_TABLE)


def member_merge(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Merge all member extracts and return each member's last known values with insert, update and delete times."""
    return merge_extracts(
        read_raw(spark, source, MEMBER_LIST),
        target or Warehouse.scratch(spark, MEMBERS_TABLE),
    )
