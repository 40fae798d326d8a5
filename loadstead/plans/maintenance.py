"""Maintenance of append-only targets: backup and restore, file and row compaction, re-keying and retraction.

Each operation replaces a table in a single commit, so an interruption leaves the table unchanged, and a concurrent
load makes the replacement fail instead of losing that load's rows.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.clock import as_utc, is_in_timestamps
from loadstead.operators.extracts import (
    list_extract_times,
    extracts_before,
    latest_extract_time,
)
from loadstead.operators.frames import union_by_name
from loadstead.operators.joins import salted_lookup_join
from loadstead.plans.ace_report import ACE_LOAD, backfill_reports, read_configurations
from loadstead.plans.append_loads import AppendLoad, DeltaLoad, with_insert_date
from loadstead.plans.bookmarks import Bookmarks
from loadstead.plans.delta_loads import MEMBER_LOAD, PROJECT_TIME_LOAD, SCORECARD_LOAD
from loadstead.schemas import (
    EXTRACTED_AT,
    INSERT_DATE,
    MEMBER_LIST,
    PROJECT_SCORECARDS,
    PROJECT_TIME,
)
from loadstead.sources.raw import read_raw
from loadstead.sources.staging import Columns, materialize
from loadstead.sources.warehouse import Warehouse, stream_mark

# Member load that excludes `last_login` from change detection.
MEMBER_LOAD_WITHOUT_LOGINS = replace(MEMBER_LOAD, ignored=("last_login",))

# History columns that replace the fingerprint and insert date of each distinct row in a compacted table.
COMPACTION_COLUMNS = {
    "first_insert_date": "timestamp_ntz",
    "last_insert_date": "timestamp_ntz",
    "run_count": "bigint",
    "stored_rows": "bigint",
}


def get_backup_table_name(table: str, label: str) -> str:
    """Return the table name used to read a backup."""
    return f"{table}@{label}"


def back_up(target: Warehouse, table: str, label: str) -> None:
    """Back up the table's rows and bookmarks under a new label. Data files are immutable, so none are copied."""
    with target.transaction() as transaction:
        if transaction.exists(get_backup_table_name(table, label)):
            raise ValueError(f"{table} already has a backup labelled {label!r}")
        transaction.clone(table, get_backup_table_name(table, label))


def restore(target: Warehouse, table: str, label: str) -> None:
    """Roll the table and its bookmarks back to a backup, which stays available.

    Streaming targets are rejected because the stream's checkpoint would prevent replaying the rolled-back rows.
    """
    with target.transaction() as transaction:
        if stream := transaction.mark(stream_mark(table)):
            raise ValueError(
                f"{table} is written by the stream {stream}, so it cannot be rolled back"
            )
        transaction.clone(get_backup_table_name(table, label), table)


def compact_small_files(target: Warehouse, table: str) -> None:
    """Rewrite each segment built from multiple appends into a few large files, leaving its rows unchanged."""
    with target.transaction() as transaction:
        for segment, folders in transaction.segments(table).items():
            if len(folders) > 1:
                segment_df = transaction.read(table, segments=[segment])
                transaction.put(
                    table, segment, target.stage(segment_df.hint("rebalance"))
                )


def summarise_runs(stored_df: DataFrame, key: str) -> DataFrame:
    """Return the row count, distinct fingerprint count and min/max fingerprint for each run in a delta target."""
    fingerprint_counts_df = stored_df.groupBy(INSERT_DATE, key).count()
    return fingerprint_counts_df.groupBy(INSERT_DATE).agg(
        F.sum("count").alias("stored_rows"),
        F.count("*").alias("fingerprint_count"),
        F.min(key).alias("min_sha"),
        F.max(key).alias("max_sha"),
    )


def target_backup_restore(spark: SparkSession, source: str) -> DataFrame:
    """Back up the scorecard target before its latest load, roll that load back, and summarise each stage by run."""
    load, label = SCORECARD_LOAD, "before_latest_load"
    extracts_df = read_raw(spark, source, PROJECT_SCORECARDS)
    target = Warehouse.scratch(spark, load.table)
    load.create_target(extracts_df, target)
    latest_time = latest_extract_time(extracts_df)
    if latest_time:
        load.load(extracts_before(extracts_df, latest_time), target)
    back_up(target, load.table, label)
    load.load(extracts_df, target)
    loaded_df = target.read(load.table)
    restore(target, load.table, label)

    backup_df = target.read(get_backup_table_name(load.table, label))
    stages = {
        "backup": backup_df,
        "loaded": loaded_df,
        "restored": target.read(load.table),
    }
    stages_df = union_by_name(
        df.withColumn("stage", F.lit(stage)) for stage, df in stages.items()
    )
    return stages_df.groupBy("stage", INSERT_DATE).agg(
        F.count("*").alias("row_count"),
        F.min(load.key).alias("min_sha"),
        F.max(load.key).alias("max_sha"),
    )


def _aggregate_row_history(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.drop(INSERT_DATE).columns).agg(
        F.min(INSERT_DATE).alias("first_insert_date"),
        F.max(INSERT_DATE).alias("last_insert_date"),
        F.count_distinct(INSERT_DATE).alias("run_count"),
        F.count("*").alias("stored_rows"),
    )


def _merge_row_history(history_df: DataFrame) -> DataFrame:
    """Merge the partial aggregates of identical rows. They cover disjoint runs, so their counts can be summed."""
    return history_df.groupBy(*history_df.drop(*COMPACTION_COLUMNS).columns).agg(
        F.min("first_insert_date").alias("first_insert_date"),
        F.max("last_insert_date").alias("last_insert_date"),
        F.sum("run_count").alias("run_count"),
        F.sum("stored_rows").alias("stored_rows"),
    )


@dataclass(frozen=True, kw_only=True)
class CompactedLoad(AppendLoad):
    """Incremental load for a compacted table that appends the aggregated row history of unprocessed runs."""

    def repeated_runs(
        self, run_times: set[datetime], stored_df: DataFrame, bookmarks: Bookmarks
    ) -> set[datetime]:
        if bookmarks.runs() is None:
            last_run = stored_df.agg(F.max("last_insert_date")).first()[0]
            bookmarks.add_runs(
                {
                    run_time: run_time
                    for run_time in run_times
                    if last_run and run_time <= last_run
                }
            )
        return run_times & set(bookmarks.runs())

    def owed(
        self, runs_df: DataFrame, stored_df: DataFrame, single_run: bool
    ) -> DataFrame:
        return _aggregate_row_history(
            runs_df.select(*self.compared_columns(runs_df), INSERT_DATE)
        )

    def target_columns(self, source: DataFrame) -> Columns:
        return [
            *source.drop(EXTRACTED_AT, *self.ignored).dtypes,
            *COMPACTION_COLUMNS.items(),
        ]


ACE_COMPACTED_LOAD = CompactedLoad(table=ACE_LOAD.table, derive=ACE_LOAD.derive)


def compact(load: DeltaLoad, target: Warehouse) -> None:
    """Deduplicate a target, recording each distinct row's first and last insert date, run count and row count.

    Rows are compared column by column, not by fingerprint. Compaction changes the schema, so later loads must use
    a `CompactedLoad`. Compacting again merges in the rows appended by those loads.
    """
    with target.transaction() as transaction:
        stored_df = transaction.read(load.table)
        compacted_df = (
            _aggregate_row_history(stored_df.drop(load.key))
            if INSERT_DATE in stored_df.columns
            else _merge_row_history(stored_df)
        )
        transaction.replace(load.table, compacted_df)


def ace_target_compaction(spark: SparkSession, source: str) -> DataFrame:
    """Backfill the ACE table with a full report per run, then compact it to one row per distinct report row."""
    target = backfill_reports(spark, source, ACE_LOAD)
    compact(ACE_LOAD, target)
    return target.read(ACE_LOAD.table)


def ace_compacted_load(
    spark: SparkSession, source: str, compacted_at: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Load the ACE table, compacting at `compacted_at` and at the end. Equivalent to a single final compaction."""
    configurations_df, questions_df = read_configurations(spark, source)
    target = ACE_LOAD.load_afresh(
        extracts_before(configurations_df, compacted_at), [questions_df]
    )
    compact(ACE_LOAD, target)
    # The second load is a no-op retry because every extract is already bookmarked.
    for _ in range(2):
        ACE_COMPACTED_LOAD.load(configurations_df, target, joined=[questions_df])
    compact(ACE_LOAD, target)
    return target.read(ACE_LOAD.table)


def migrate_fingerprints(load: DeltaLoad, target: Warehouse) -> DataFrame:
    """Re-key a target after its fingerprint definition changes, so the next run does not reinsert every row.

    Values and insert dates are preserved. Returns the persisted old-to-new fingerprint mapping, where `is_redundant`
    flags versions that duplicate an earlier one under the new fingerprint. The new ignored columns are saved in the
    table state, so later loads pick them up automatically. The migration is idempotent.
    """
    mapping_table = f"{load.table}_fingerprint_map"
    with target.transaction() as transaction:
        stored_df = transaction.read(load.table)
        state = transaction.state(load.table)
        Bookmarks(state).set_ignored(load.ignored)
        transaction.set_state(load.table, state)
        new_fingerprint = load.fingerprint(
            load.compared_columns(stored_df.drop(load.key))
        )
        if (
            transaction.exists(mapping_table)
            and stored_df.filter(~new_fingerprint.eqNullSafe(F.col(load.key))).isEmpty()
        ):
            return transaction.read(mapping_table)
        grouped = stored_df.groupBy(
            F.col(load.key).alias("old_sha"), new_fingerprint.alias("new_sha")
        )
        pairs_df = materialize(
            grouped.agg(
                F.min(INSERT_DATE).alias(INSERT_DATE), F.count("*").alias("stored_rows")
            ),
            "fingerprints",
        )
        sort_key = F.struct(INSERT_DATE, "old_sha")
        earliest_df = pairs_df.groupBy("new_sha").agg(F.min(sort_key).alias("first"))
        mapping_df = salted_lookup_join(pairs_df, earliest_df, ["new_sha"]).withColumn(
            "is_redundant", sort_key != F.col("first")
        )
        transaction.replace(mapping_table, mapping_df.drop("first"))
        transaction.replace(load.table, stored_df.withColumn(load.key, new_fingerprint))
    return target.read(mapping_table)


def fingerprint_migration(spark: SparkSession, source: str) -> DataFrame:
    """Load the member list, exclude `last_login` from its fingerprint, and return the old-to-new mapping."""
    target = MEMBER_LOAD.load_afresh(read_raw(spark, source, MEMBER_LIST))
    return migrate_fingerprints(MEMBER_LOAD_WITHOUT_LOGINS, target)


def retract(
    load: DeltaLoad,
    extracts_df: DataFrame,
    target: Warehouse,
    faulty_extract_time: datetime,
) -> None:
    """Undo the load of a faulty extract in a delta target and exclude that extract from future loads.

    Rows that later runs skipped as duplicates of the faulty extract are restored from the earliest such run that
    contained them. Extracts loaded before the faulty one are not read. Retraction is idempotent.
    """
    faulty_extract_time = as_utc(faulty_extract_time)
    with target.transaction() as transaction:
        state = transaction.state(load.table)
        bookmarks = Bookmarks(state)
        stored_df = transaction.read(load.table)
        load, runs = load.as_stored(bookmarks), list((bookmarks.runs() or {}).items())
        if faulty_extract_time in bookmarks.retracted():
            return
        loaded_extract_times = [extract_time for _, extract_time in runs]
        if faulty_extract_time not in loaded_extract_times:
            raise ValueError(
                f"{load.table} has no record of loading an extract of {faulty_extract_time}"
            )
        (faulty_run_time, _), *later_runs = runs[
            loaded_extract_times.index(faulty_extract_time) :
        ]
        later_runs = {
            run_time: extract_time
            for run_time, extract_time in later_runs
            if extract_time not in bookmarks.retracted()
        }

        is_faulty = is_in_timestamps(INSERT_DATE, [faulty_run_time])
        removed_keys_df = stored_df.filter(is_faulty).select(load.key).distinct()
        replay_df = load.keyed(
            with_insert_date(
                extracts_df.filter(is_in_timestamps(EXTRACTED_AT, later_runs.values())),
                later_runs,
            )
        )
        skipped_df = salted_lookup_join(
            replay_df, removed_keys_df, [load.key], "left_semi"
        ).drop(load.key)
        restored_df = load.allowed_in(
            target,
            load.owed(skipped_df, stored_df.filter("false"), single_run=False),
            replay_df,
        )
        transaction.replace(
            load.table, stored_df.filter(~is_faulty).unionByName(restored_df)
        )
        bookmarks.retract(faulty_extract_time)
        transaction.set_state(load.table, state)


def delta_run_retraction(
    spark: SparkSession, source: str, extract_no: int = 2
) -> DataFrame:
    """Load project time, retract extract `extract_no` (1 is the oldest), and compare row counts per fingerprint."""
    load = PROJECT_TIME_LOAD
    extracts_df = read_raw(spark, source, PROJECT_TIME)
    target = load.load_afresh(extracts_df)

    def summarise_fingerprints(date_col: str, count_col: str) -> DataFrame:
        return (
            target.read(load.table)
            .groupBy(load.key)
            .agg(F.min(INSERT_DATE).alias(date_col), F.count("*").alias(count_col))
        )

    before_df = summarise_fingerprints("old_insert_date", "rows_before")
    for faulty_extract_time in list_extract_times(extracts_df)[
        extract_no - 1 : extract_no
    ]:
        retract(load, extracts_df, target, faulty_extract_time)
    return before_df.join(
        summarise_fingerprints("new_insert_date", "rows_after"), load.key, "left"
    ).fillna(0, "rows_after")
