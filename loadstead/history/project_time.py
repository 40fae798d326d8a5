"""Count added and removed project time rows, which have no primary key to track across extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.clock import is_in_timestamps
from loadstead.operators.extracts import list_extract_times, next_extract_time
from loadstead.plans.delta_loads import PROJECT_TIME_STABLE_LOAD
from loadstead.schemas import EXTRACTED_AT, PROJECT_TIME
from loadstead.sources.raw import read_raw


def project_time_extract_diff(spark: SparkSession, source: str) -> DataFrame:
    """Count rows added, removed or unchanged since the previous extract, per extract and project, including duplicates.

    Each row counts as "now" in its own extract and as "before" in the next, so one aggregation covers all comparisons.
    """
    extracts = read_raw(spark, source, PROJECT_TIME)
    compared_cols = PROJECT_TIME_STABLE_LOAD.compared_columns(extracts)
    extract_times = list_extract_times(extracts)
    compared_at = F.posexplode(
        F.array(EXTRACTED_AT, next_extract_time(extract_times))
    ).alias("is_before", EXTRACTED_AT)
    counts = (
        extracts.select(*compared_cols, compared_at)
        .filter(is_in_timestamps(EXTRACTED_AT, extract_times[1:]))
        .groupBy(EXTRACTED_AT, *compared_cols)
        .agg(
            F.sum(1 - F.col("is_before")).alias("now"),
            F.sum("is_before").alias("before"),
        )
    )
    unchanged_count = F.least("now", "before")
    return counts.groupBy(EXTRACTED_AT, "project_id").agg(
        F.sum(F.col("now") - unchanged_count).alias("added_rows"),
        F.sum(F.col("before") - unchanged_count).alias("removed_rows"),
        F.sum(unchanged_count).alias("kept_rows"),
    )
