"""Append-only streams: raw ingestion, the delta load and the vertical fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadstead.functions.clock import time_literal, utc_now
from loadstead.operators.delta import new_rows_once
from loadstead.operators.id_ranges import id_range, touched_ranges
from loadstead.operators.joins import prefilter_history
from loadstead.operators.ordering import with_rank
from loadstead.operators.routing import Routes
from loadstead.operators.versions import deduplicate_by_key
from loadstead.plans.append_loads import DeltaLoad
from loadstead.plans.bookmarks import Bookmarks
from loadstead.schemas import EXTRACTED_AT, INSERT_DATE, LANDED_AT, VERTICAL_COLUMNS
from loadstead.sources.staging import SEGMENT
from loadstead.sources.warehouse import Transaction, Warehouse
from loadstead.streaming.batches import start_stream

RAW_FEED_TABLE = "timesheet_feed_raw"

# Composite key that identifies one delivered version of a time entry.
VERSION_KEY = ["time_entry_id", LANDED_AT]


def ingest_feed(lines_df: DataFrame, target: Warehouse, run_no: int) -> StreamingQuery:
    """Append lines from unprocessed files without validation. The stream's checkpoint serves as the bookmark."""
    feed_df = lines_df.withColumn("run_no", F.lit(run_no))
    target.create([RAW_FEED_TABLE], feed_df.dtypes)
    return start_stream(
        RAW_FEED_TABLE,
        feed_df,
        target,
        lambda batch_df, transaction: transaction.append(RAW_FEED_TABLE, batch_df),
    )


def ingest_feed_files(
    lines_df: DataFrame, target: Warehouse, run_no: int
) -> StreamingQuery:
    """Ingest lines like `ingest_feed`, assigning the next available `line_id` values in arrival order."""
    feed_df = lines_df.withColumn("run_no", F.lit(run_no))
    target.create([RAW_FEED_TABLE], [("line_id", "bigint"), *feed_df.dtypes])

    def append_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        last_id = transaction.read(RAW_FEED_TABLE).agg(F.max("line_id")).first()[0] or 0
        indexed_df = batch_df.withColumn("place", F.monotonically_increasing_id())
        ranked_df = with_rank(
            indexed_df, ["arrived_at", "file_name", "place"], "line_id"
        ).drop("place")
        transaction.append(
            RAW_FEED_TABLE, ranked_df.withColumn("line_id", F.col("line_id") + last_id)
        )

    return start_stream("timesheet_feed_files", feed_df, target, append_batch)


def stream_delta_load(
    df: DataFrame, load: DeltaLoad, target: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append new rows with the current timestamp, deduplicating by fingerprint across batch runs and this stream.

    The first column is a non-null record id, so rows with the same fingerprint share it. Rows are segmented by id
    range, and a micro-batch reads only the ranges it touches plus the unnamed segment that batch runs write.
    """
    target.create([load.table], load.target_columns(df))
    id_column = df.columns[0]

    def append_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        state = transaction.state(load.table)
        stored_load = load.as_stored(Bookmarks(state))
        transaction.set_state(load.table, state)
        keyed_df = stored_load.keyed(
            batch_df.withColumn(INSERT_DATE, time_literal(utc_now()))
        )
        segments = (
            None
            if id_column in stored_load.ignored
            else {"", *touched_ranges(batch_df, id_column)}
        )
        existing_df = prefilter_history(
            keyed_df, transaction.read(load.table, segments=segments), [load.key]
        )
        new_df = new_rows_once(keyed_df, existing_df, load.key).withColumn(
            SEGMENT, id_range(id_column)
        )
        for segment, staged in target.stage_segments(new_df).items():
            transaction.append(load.table, staged, segment)

    return start_stream(
        load.table, df.drop(EXTRACTED_AT), target, append_batch, interval
    )


def _overlaps(span: str, first_day: int, last_day: int) -> bool:
    start, end = map(int, span.split("/"))
    return start <= last_day and end >= first_day


def stream_fanout(
    df: DataFrame, routes: Routes, target: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate time entry versions and append each to its vertical's table or to the table for unrouted rows.

    Duplicates share the same `landed_at`. Each segment is named after its range of landing days, so a batch is only
    checked against segments that overlap its own range, which avoids scanning the full history.
    """
    versions_df = df.select(*VERSION_KEY, *VERTICAL_COLUMNS)
    target.create(routes.destinations, versions_df.dtypes)

    def append_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        landing_day = F.unix_date(F.col(LANDED_AT).cast("date"))
        first_day, last_day = batch_df.agg(
            F.min(landing_day), F.max(landing_day)
        ).first()
        if first_day is None:
            return
        spans = {
            span
            for table in routes.destinations
            for span in transaction.segments(table)
        }
        overlapping = {span for span in spans if _overlaps(span, first_day, last_day)}
        existing_df = prefilter_history(
            batch_df,
            transaction.read(*routes.destinations, segments=overlapping),
            VERSION_KEY,
        )
        new_df = deduplicate_by_key(batch_df, VERSION_KEY).join(
            existing_df, VERSION_KEY, "left_anti"
        )
        staged_segments = target.stage_segments(
            new_df.withColumn(SEGMENT, routes.number())
        )
        for route_index, staged in staged_segments.items():
            transaction.append(
                routes.destinations[int(route_index)],
                staged,
                segment=f"{first_day}/{last_day}",
            )

    return start_stream("vertical_fanout", versions_df, target, append_batch, interval)
