"""Permanently erase departed members' personal data from the staff history and vertical tables.

Rows are retained so that total hours and headcounts stay correct. The staff history also keeps its fingerprints, which
later loads use to skip already loaded rows that the source continues to send.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.operators.extracts import earlier_extracts
from loadstead.operators.frames import union_by_name
from loadstead.operators.routing import Routes, union_tables, summarise_tables
from loadstead.plans.delta_loads import MEMBER_LOAD, MEMBER_NULLSAFE_LOAD
from loadstead.plans.maintenance import get_backup_table_name
from loadstead.plans.personal_data import (
    ERASED_TABLE,
    MEMBER_ID,
    STAFF_DATA,
    TIMESHEET_DATA,
)
from loadstead.plans.verticals import create_tables, refresh_tables, stage_tables
from loadstead.schemas import EXTRACTED_AT, MEMBER_LIST, TIMESHEET_ENTRIES
from loadstead.sources.raw import read_raw, read_routes
from loadstead.sources.staging import materialize
from loadstead.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


def _list_nonempty_backups(transaction: Transaction, tables: list[str]) -> list[str]:
    prefixes = tuple(get_backup_table_name(table, "") for table in tables)
    return [
        name
        for name in transaction.tables()
        if name.startswith(prefixes) and transaction.folders(name)
    ]


def erase_members(
    members: DataFrame,
    entries: DataFrame,
    routes: Routes,
    target: Warehouse,
    staff_table: str = MEMBER_LOAD.table,
) -> list[str]:
    """Redact personal data for each `member_recid` in `members` in one commit, and stop later loads from restoring it.

    The staff history tables and their backups are rewritten. The vertical tables have no member key, so they are rebuilt
    from the timesheet `entries`; their backups cannot be rebuilt, so a non-empty one raises ValueError. Null and duplicate
    ids are ignored, and the operation is idempotent. Pause other jobs on the target while it runs.

    Deletes superseded folders written by this `target` instance and returns those left by earlier runs. The erasure is
    complete only once a storage administrator has deleted those too.
    """
    with target.transaction() as transaction:
        if vertical_backups := _list_nonempty_backups(transaction, routes.tables):
            raise ValueError(
                f"members cannot be erased from {', '.join(vertical_backups)}; truncate these backups first"
            )
        transaction.create(ERASED_TABLE, [(MEMBER_ID, "bigint")])
        member_ids = members.select(F.col(MEMBER_ID).cast("bigint")).dropna()
        transaction.replace(
            ERASED_TABLE,
            transaction.read(ERASED_TABLE).unionByName(member_ids).distinct(),
        )
        erased_ids = transaction.read(ERASED_TABLE)

        history_tables = [
            staff_table,
            *filter(transaction.exists, [MEMBER_NULLSAFE_LOAD.table]),
        ]
        for table in [
            *history_tables,
            *_list_nonempty_backups(transaction, history_tables),
        ]:
            transaction.replace(
                table, STAFF_DATA.blanked(transaction.read(table), erased_ids)
            )
        for table, staged in stage_tables(
            TIMESHEET_DATA.blanked(entries, erased_ids), routes, target
        ).items():
            transaction.truncate(table)
            transaction.append(table, staged)

    target.discard_own_unused()
    orphaned_folders = target.unused_folders()
    if orphaned_folders:
        log.warning(
            "%d unused folders of earlier runs may still hold erased values; remove them",
            len(orphaned_folders),
        )
    return orphaned_folders


def find_departed_members(extracts: DataFrame) -> DataFrame:
    """Return each `member_recid` that appears in an earlier staff extract but not in the latest one."""
    last_seen_df = extracts.groupBy(MEMBER_ID).agg(
        F.max(EXTRACTED_AT).alias(EXTRACTED_AT)
    )
    return earlier_extracts(last_seen_df).select(MEMBER_ID)


def count_personal_values(routes: Routes, target: Warehouse) -> DataFrame:
    """Count total rows (`stored_rows`) and non-null values (`values`) per `target_name` and personal `column_name`."""
    count_dfs = []
    for tables, personal in (
        ([MEMBER_LOAD.table], STAFF_DATA),
        (routes.tables, TIMESHEET_DATA),
    ):
        if tables:
            non_null_counts = [F.count(name).alias(name) for name in personal.columns]
            summary_df = summarise_tables(
                union_tables(target.reader(), tables), tables, *non_null_counts
            ).fillna(0)
            count_dfs.append(
                summary_df.unpivot(
                    ["table_name", "row_count"],
                    personal.columns,
                    "column_name",
                    "values",
                )
            )
    return union_by_name(count_dfs).withColumnsRenamed(
        {"table_name": "target_name", "row_count": "stored_rows"}
    )


def member_data_erasure(spark: SparkSession, source: str) -> DataFrame:
    """Load a scratch warehouse, erase departed members, reload everything, and count personal values at each step."""
    extracts = read_raw(spark, source, MEMBER_LIST)
    entries = read_raw(spark, source, TIMESHEET_ENTRIES)
    routes = read_routes(spark, source)
    target = MEMBER_LOAD.load_afresh(extracts)
    create_tables(routes, target)
    refresh_tables(entries, routes, target)

    def count_values_as(alias: str) -> DataFrame:
        return count_personal_values(routes, target).withColumnRenamed("values", alias)

    # Materialize these counts now, because the erasure deletes the underlying files.
    before_df = materialize(
        count_values_as("values_before").drop("stored_rows"), "personal-values"
    )
    erase_members(find_departed_members(extracts), entries, routes, target)
    after_df = count_values_as("values_after").drop("stored_rows")
    # A new source name has no bookmarks, so every extract is reprocessed.
    replace(MEMBER_LOAD, source_name="sent again").load(extracts, target)
    refresh_tables(entries, routes, target)

    join_keys = ["target_name", "column_name"]
    counts_df = before_df.join(after_df, join_keys).join(
        count_values_as("values_reloaded"), join_keys
    )
    return counts_df.select(
        *join_keys, "stored_rows", "values_before", "values_after", "values_reloaded"
    )
