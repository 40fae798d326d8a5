"""Daily hours per client, updated incrementally as corrections supersede earlier versions of an entry.

A streaming aggregation cannot retract an earlier version of an entry. Instead, a ledger records each counted
version together with the one it superseded, and the delta is applied to the totals. The ledger is segmented
by id range, and a batch reads only the segments that its entries fall into.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadstead.functions.text import AMOUNT, read_quantity, total
from loadstead.operators.frames import collect_small, union_by_name
from loadstead.operators.id_ranges import id_range, touched_ranges
from loadstead.operators.joins import prefilter_history
from loadstead.operators.versions import get_latest_rows
from loadstead.schemas import LANDED_AT
from loadstead.sources.staging import SEGMENT, read_folders
from loadstead.sources.warehouse import Transaction, Warehouse
from loadstead.streaming.batches import start_stream

TOTALS_TABLE = "daily_company_hours"
LEDGER_TABLE = "daily_company_hours_ledger"

KEY = "time_entry_id"
GROUP_KEYS = ("company_identifier", "date")
TOTALS_COLUMNS = (
    ("company_identifier", "string"),
    ("date", "date"),
    ("entry_count", "bigint"),
    ("total_hours", AMOUNT),
)


def _find_newer_versions(batch_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the latest version of each new or updated entry, with any superseded ledger values in `displaced`."""
    current_df = get_latest_rows(
        prefilter_history(batch_df, ledger_df, [KEY]), [KEY], [LANDED_AT]
    )
    displaced_df = current_df.select(
        KEY, F.struct(LANDED_AT, *GROUP_KEYS, "hours").alias("displaced")
    )
    joined_df = get_latest_rows(batch_df, [KEY], [LANDED_AT]).join(
        displaced_df, KEY, "left"
    )
    return joined_df.filter(f"displaced is null or {LANDED_AT} > displaced.{LANDED_AT}")


def _update_totals(versions_df: DataFrame, transaction: Transaction) -> None:
    """Apply new ledger rows to the totals, rewriting only the segments of the affected calendar quarters."""
    retracted_df = versions_df.filter("displaced is not null").select("displaced.*")
    deltas_df = union_by_name(
        [
            versions_df.selectExpr(
                *GROUP_KEYS, "1L as entry_count", "hours as total_hours"
            ),
            retracted_df.selectExpr(
                *GROUP_KEYS, "-1L as entry_count", "-hours as total_hours"
            ),
        ]
    )
    # Quarters five years apart share a segment, which bounds the segment count even with outlier dates.
    segment_expr = F.expr(
        "cast(coalesce(pmod(year(date), 5) * 4 + quarter(date), 0) as string)"
    )
    affected_segments = {
        row[0]
        for row in collect_small(deltas_df.select(segment_expr).distinct(), "segments")
    }
    totals_df = (
        union_by_name(
            [transaction.read(TOTALS_TABLE, segments=affected_segments), deltas_df]
        )
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum("entry_count").alias("entry_count"),
            total("total_hours").alias("total_hours"),
        )
        .filter("entry_count > 0")
    )
    staged = transaction.warehouse.stage_segments(
        totals_df.withColumn(SEGMENT, segment_expr)
    )
    for segment in affected_segments:
        transaction.put(TOTALS_TABLE, segment, staged[segment])


def stream_company_hours(
    df: DataFrame, target: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain entry counts and total hours per client and day, using the latest version of each time entry."""
    versions_df = df.select(
        KEY, LANDED_AT, *GROUP_KEYS, read_quantity("hours").alias("hours")
    )
    displaced_column = ("displaced", versions_df.drop(KEY).schema.simpleString())
    target.create([LEDGER_TABLE], [*versions_df.dtypes, displaced_column])
    target.create([TOTALS_TABLE], TOTALS_COLUMNS)

    def apply_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        # The unnamed segment holds rows written before the ledger was segmented by id range.
        new_df = _find_newer_versions(
            batch_df,
            transaction.read(
                LEDGER_TABLE, segments={"", *touched_ranges(batch_df, KEY)}
            ),
        )
        staged = target.stage_segments(new_df.withColumn(SEGMENT, id_range(KEY)))
        for segment, data in staged.items():
            transaction.append(LEDGER_TABLE, data, segment)
        _update_totals(
            read_folders(
                target.spark, new_df.dtypes, [data.folder for data in staged.values()]
            ),
            transaction,
        )

    return start_stream(TOTALS_TABLE, versions_df, target, apply_batch, interval)
