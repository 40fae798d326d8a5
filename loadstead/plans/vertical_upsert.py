"""Incrementally upsert batches of new and corrected entries into the vertical tables, avoiding a full reload.

Each table is partitioned into segments by id range and landing month. A batch reads only the id ranges it touches,
appends its new versions, and rewrites only the segments that contain a superseded version.
Entries whose latest version has no route are tracked in a side table, so that replaying an older version
cannot reinsert them.
"""

from collections import Counter
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.clock import month_number
from loadstead.operators.frames import collect_small, create_small_df
from loadstead.operators.id_ranges import id_range, touched_ranges
from loadstead.operators.joins import BROADCAST_KEYS, prefilter_history
from loadstead.operators.routing import UNROUTED, Routes
from loadstead.operators.versions import get_latest_rows
from loadstead.schemas import LANDED_AT, TIMESHEET_ENTRIES, VERTICAL_COLUMNS
from loadstead.session import make_temp_path
from loadstead.sources.raw import read_raw, read_routes
from loadstead.sources.staging import SEGMENT, read_folders, stage_segments
from loadstead.sources.warehouse import Transaction, Warehouse

KEY = "time_entry_id"
COLUMNS = (KEY, LANDED_AT, *VERTICAL_COLUMNS)

# Segment of the superseded version. Written with each new version, but not part of the table schema.
DISPLACED_FROM = "displaced_from"

ROUTES_STATE_KEY = "vertical_upsert/routes_by_id_range"
# Updated by every merge that writes a version, so concurrent merges conflict even if they write different tables.
VERSIONS_STATE_KEY = "vertical_upsert/versions"


class TableChange(NamedTuple):
    """Merge metrics for one batch and one table."""

    table_name: str
    inserted_rows: int
    updated_rows: int
    deleted_rows: int
    rows_after: int


def _build_segment_key(routes: Routes) -> Column:
    return F.concat_ws("_", routes.number(), id_range(KEY), month_number(LANDED_AT))


def _get_segment_table(segment: str, routes: Routes) -> str:
    return routes.destinations[int(segment.partition("_")[0])]


def _read_affected_segments(
    batch_df: DataFrame, transaction: Transaction, routes: Routes
) -> DataFrame:
    """Read the stored rows in the id ranges the batch touches, pruning all other segments."""
    ranges = touched_ranges(batch_df, KEY)
    segments = {
        name for table in routes.destinations for name in transaction.segments(table)
    }
    return transaction.read(
        *routes.destinations,
        segments={name for name in segments if name.split("_")[1] in ranges},
    )


def _ensure_tables(
    transaction: Transaction, routes: Routes, batch_df: DataFrame
) -> None:
    """Create the tables on the first batch. Later batches rely on this job's layout, so their routes must match."""
    route_pairs = [list(route) for route in routes.table_by_value.items()]
    if not any(map(transaction.exists, routes.destinations)):
        for table in routes.destinations:
            transaction.create(table, batch_df.dtypes)
        transaction.set_mark(ROUTES_STATE_KEY, route_pairs)
    elif transaction.mark(ROUTES_STATE_KEY) != route_pairs:
        raise ValueError(
            "the routes have changed, or another job made these tables; start over in a new warehouse"
        )


def _find_newer_versions(
    batch_df: DataFrame, stored_df: DataFrame, routes: Routes
) -> DataFrame:
    """Return each entry's latest batch version if it is new or supersedes the stored one. No stored text is read."""
    locations_df = prefilter_history(batch_df, stored_df, [KEY]).select(
        KEY,
        F.col(LANDED_AT).alias("stored_at"),
        _build_segment_key(routes).alias(DISPLACED_FROM),
    )
    joined_df = get_latest_rows(batch_df, [KEY], [LANDED_AT]).join(
        locations_df, KEY, "left"
    )
    return joined_df.filter(f"stored_at is null or {LANDED_AT} > stored_at").drop(
        "stored_at"
    )


def _remove_superseded_rows(
    transaction: Transaction,
    routes: Routes,
    newer_df: DataFrame,
    transitions: list[Row],
) -> None:
    """Rewrite segments without their superseded rows. Retained rows are shuffled only above the broadcast threshold."""
    updates = [transition for transition in transitions if transition.origin]
    if not updates:
        return
    segments = {update.origin for update in updates}
    keys_df = newer_df.filter(F.col(DISPLACED_FROM).isNotNull()).select(KEY)
    if sum(update.entries for update in updates) <= BROADCAST_KEYS:
        keys_df = F.broadcast(keys_df)
    retained_df = transaction.read(*routes.destinations, segments=segments).join(
        keys_df, KEY, "left_anti"
    )
    staged = transaction.warehouse.stage_segments(
        retained_df.withColumn(SEGMENT, _build_segment_key(routes))
    )
    for segment in segments:
        transaction.put(_get_segment_table(segment, routes), segment, staged[segment])


def _summarise_changes(
    transitions: list[Row], routes: Routes, counts_before: Counter
) -> list[TableChange]:
    inserted = Counter()
    updated = Counter()
    deleted = Counter()
    for row in transitions:
        old_table = row.origin and _get_segment_table(row.origin, routes)
        new_table = _get_segment_table(row.destination, routes)
        if old_table == new_table:
            updated[new_table] += row.entries
        else:
            inserted[new_table] += row.entries
            deleted[old_table] += row.entries
    counts_after = counts_before + inserted - deleted
    return [
        TableChange(
            table, inserted[table], updated[table], deleted[table], counts_after[table]
        )
        for table in routes.destinations
    ]


def merge_entries(
    batch_df: DataFrame, routes: Routes, target: Warehouse
) -> list[TableChange]:
    """Upsert a batch atomically across all tables, keeping only each entry's latest version in its routed table.

    The merge is idempotent, and batches may arrive out of order.
    """
    batch_df = batch_df.select(*COLUMNS)
    with target.transaction() as transaction:
        _ensure_tables(transaction, routes, batch_df)
        upserts_df = _find_newer_versions(
            batch_df, _read_affected_segments(batch_df, transaction, routes), routes
        )
        staged = target.stage_segments(
            upserts_df.withColumn(SEGMENT, _build_segment_key(routes))
        )
        newer_df = read_folders(
            target.spark,
            upserts_df.dtypes,
            [staged_rows.folder for staged_rows in staged.values()],
        )
        grouped = newer_df.groupBy(
            F.col(DISPLACED_FROM).alias("origin"),
            _build_segment_key(routes).alias("destination"),
        )
        transitions = collect_small(
            grouped.agg(F.count("*").alias("entries")), "pairs of segments"
        )

        _remove_superseded_rows(transaction, routes, newer_df, transitions)
        for segment, staged_rows in staged.items():
            transaction.append(
                _get_segment_table(segment, routes),
                staged_rows.only(batch_df.columns),
                segment,
            )
        counts_before = Counter(
            {
                table: transaction.mark(f"{table}/rows") or 0
                for table in routes.destinations
            }
        )
        changes = _summarise_changes(transitions, routes, counts_before)
        transaction.set_mark(
            VERSIONS_STATE_KEY,
            sum(
                (row.entries for row in transitions),
                transaction.mark(VERSIONS_STATE_KEY) or 0,
            ),
        )
        for change in changes:
            transaction.set_mark(f"{change.table_name}/rows", change.rows_after)
    return [change for change in changes if change.table_name != UNROUTED]


def _split_by_month(df: DataFrame) -> list[tuple[date, DataFrame]]:
    """Split entries into batches by landing month, oldest first, scanning the input only once."""
    month = F.trunc(F.col(LANDED_AT).cast("date"), "month")
    staged = stage_segments(
        df.select(*COLUMNS, month.alias(SEGMENT)),
        make_temp_path(df.sparkSession, "months"),
    )
    return [(date.fromisoformat(name), staged[name].read()) for name in sorted(staged)]


def vertical_incremental_upsert(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Upsert the timesheet into the vertical tables, one batch per landing month, and return each batch's metrics."""
    entries_df = read_raw(spark, source, TIMESHEET_ENTRIES)
    routes = read_routes(spark, source)
    target = target or Warehouse.scratch(spark, "upsert")
    batch_metrics = [
        (month, *change)
        for month, batch_df in _split_by_month(entries_df)
        for change in merge_entries(batch_df, routes, target)
    ]
    return create_small_df(
        spark,
        batch_metrics,
        """batch_month date, table_name string, inserted_rows bigint, updated_rows bigint, deleted_rows bigint,
        rows_after bigint""",
    )
