"""Latest version and field-level change history of each project scorecard."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstead.operators.versions import deduplicate_by_key, detect_changes
from loadstead.plans.delta_loads import SCORECARD_LOAD
from loadstead.schemas import EXTRACTED_AT, INSERT_DATE, PROJECT_SCORECARDS
from loadstead.sources.raw import read_raw
from loadstead.sources.store import Store


def get_current_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return each key's latest row, first insert date and version count. Expects one row per key and `insert_date`."""
    window = Window.partitionBy(key)
    versions_with_stats = versions.withColumns(
        {
            "first_insert_date": F.min(INSERT_DATE).over(window),
            "version_count": F.count("*").over(window),
            "_last": F.max(INSERT_DATE).over(window),
        }
    )
    return versions_with_stats.filter(F.col(INSERT_DATE) == F.col("_last")).drop(
        "_last"
    )


def scorecard_latest_versions(
    spark: SparkSession, source: str, target: Store | None = None
) -> DataFrame:
    """Return each scorecard's latest version stored by the delta load. After a revert, this differs from the source.

    Without a target, use the versions that loading every extract would store.
    """
    if target:
        versions = deduplicate_by_key(
            target.read(SCORECARD_LOAD.table), ["id", INSERT_DATE]
        )
    else:
        versions = replace(SCORECARD_LOAD, keep_repeats=False).preview(
            read_raw(spark, source, PROJECT_SCORECARDS)
        )
    return get_current_versions(versions, "id")


def scorecard_field_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per field changed since the scorecard's previous extract, with old and new values as strings."""
    snapshots = deduplicate_by_key(
        read_raw(spark, source, PROJECT_SCORECARDS), ["id", EXTRACTED_AT]
    )
    compared_cols = [name for name in PROJECT_SCORECARDS.columns if name != "id"]
    changes = detect_changes(snapshots, "id", EXTRACTED_AT, compared_cols).select(
        "*", F.inline("changes")
    )
    return changes.select(
        "id",
        EXTRACTED_AT,
        "column_name",
        "previous_extracted_at",
        "old_value",
        "new_value",
    )
