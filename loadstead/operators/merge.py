"""Upsert of a full snapshot into a table with one row per key, with soft deletes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstead.functions.clock import time_literal
from loadstead.operators.versions import get_latest_rows

AUDIT_COLUMNS = (
    ("is_deleted", "boolean"),
    ("inserted_at", "timestamp_ntz"),
    ("updated_at", "timestamp_ntz"),
)


def merge_snapshot(
    target: DataFrame, snapshot: DataFrame, key: str, run_time: datetime
) -> DataFrame:
    """Return the target with new keys inserted, changed rows updated and keys missing from the snapshot soft-deleted.

    Duplicate keys in the snapshot resolve to the greatest row in column order, so reruns are deterministic.
    `updated_at` changes only when a value or `is_deleted` changes.
    """
    columns = snapshot.columns
    existing = target.select(
        key, F.struct(*columns).alias("old"), *[name for name, _ in AUDIT_COLUMNS]
    )
    incoming = get_latest_rows(snapshot, [key], columns).select(
        key, F.struct(*columns).alias("new")
    )
    now = time_literal(run_time)
    is_deleted = F.col("new").isNull()
    merged_row = F.coalesce("new", "old")
    is_unchanged = merged_row.eqNullSafe(F.col("old")) & is_deleted.eqNullSafe(
        F.col("is_deleted")
    )
    return (
        existing.join(incoming, key, "full")
        .select(
            merged_row.alias("row"),
            is_deleted.alias("is_deleted"),
            F.coalesce("inserted_at", now).alias("inserted_at"),
            F.when(is_unchanged, F.col("updated_at"))
            .otherwise(now)
            .alias("updated_at"),
        )
        .select("row.*", *[name for name, _ in AUDIT_COLUMNS])
    )
