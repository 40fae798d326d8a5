"""Identify incoming rows that are definitely new, using a Bloom filter much smaller than the target table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.clock import is_in_timestamps
from loadstead.functions.fingerprint import plain_fingerprint
from loadstead.operators import bloom
from loadstead.operators.extracts import list_extract_times
from loadstead.plans.delta_loads import PROJECT_TIME_LOAD
from loadstead.schemas import EXTRACTED_AT, PROJECT_TIME
from loadstead.sources.raw import read_raw
from loadstead.sources.warehouse import Transaction, Warehouse

# Above this false positive rate, the Bloom filter is rebuilt with more capacity.
MAX_FALSE_POSITIVE_RATE = 0.01


def summary_table(key: str) -> str:
    """Return the name of the Bloom filter table for a fingerprint column."""
    return f"{key}_summary"


def build_summary(loaded_df: DataFrame, key: str, transaction: Transaction) -> None:
    """Rebuild the Bloom filter from the loaded fingerprints, using about 2.5 bytes per fingerprint."""
    num_blocks = bloom.required_blocks(
        loaded_df.agg(F.approx_count_distinct(key)).first()[0]
    )
    transaction.replace(
        summary_table(key), bloom.build_filter(loaded_df, key, num_blocks)
    )
    transaction.set_mark(summary_table(key), num_blocks)


def _extend_summary(new_df: DataFrame, key: str, transaction: Transaction) -> bool:
    """Add fingerprints to the Bloom filter and return whether its false positive rate is still within the limit."""
    table = summary_table(key)
    num_blocks = transaction.mark(table)
    transaction.replace(
        table,
        bloom.merge_filters(
            transaction.read(table), bloom.build_filter(new_df, key, num_blocks)
        ),
    )
    return (
        bloom.false_positive_rate(transaction.read(table), num_blocks)
        <= MAX_FALSE_POSITIVE_RATE
    )


def update_summary(
    extracts: DataFrame, loaded_times: list[datetime], key: str, target: Warehouse
) -> None:
    """Add new extracts to the Bloom filter. Previously processed extracts are reread only if it must be resized."""
    state_key = f"{summary_table(key)}/extracts"
    with target.transaction() as transaction:
        processed_times = transaction.mark(state_key)
        new_times = [
            ts for ts in loaded_times if ts.isoformat() not in (processed_times or [])
        ]
        if processed_times is not None and not new_times:
            return
        if processed_times is None or not _extend_summary(
            extracts.filter(is_in_timestamps(EXTRACTED_AT, new_times)), key, transaction
        ):
            build_summary(
                extracts.filter(is_in_timestamps(EXTRACTED_AT, loaded_times)),
                key,
                transaction,
            )
        transaction.set_mark(state_key, [ts.isoformat() for ts in loaded_times])


def screen_fingerprints(
    incoming_df: DataFrame, key: str, target: Warehouse
) -> DataFrame:
    """Return each incoming fingerprint with its `row_count` and `maybe_loaded` (false only if definitely new)."""
    snapshot = target.snapshot()
    table = summary_table(key)
    counts = incoming_df.groupBy(key).agg(F.count("*").alias("row_count"))
    return bloom.probe_filter(
        counts, key, snapshot.read(table), snapshot.mark(table), "maybe_loaded"
    )


def approx_new_row_screen(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Check the latest project time extract against a stored Bloom filter of all earlier extracts."""
    key = PROJECT_TIME_LOAD.key
    target = target or Warehouse.scratch(spark, "screen")
    extracts = read_raw(spark, source, PROJECT_TIME)
    fingerprints = extracts.select(
        plain_fingerprint(PROJECT_TIME.columns).alias(key), EXTRACTED_AT
    )
    extract_times = list_extract_times(extracts)
    update_summary(fingerprints, extract_times[:-1], key, target)
    return screen_fingerprints(
        fingerprints.filter(is_in_timestamps(EXTRACTED_AT, extract_times[-1:])),
        key,
        target,
    )
