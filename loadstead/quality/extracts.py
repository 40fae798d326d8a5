"""Completeness checks that detect truncated extracts and emptied columns before they are loaded."""

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstead.functions.columns import quoted
from loadstead.operators.frames import union_by_name
from loadstead.schemas import (
    CONFIGURATION_QUESTIONS,
    CONFIGURATIONS,
    EXTRACTED_AT,
    RAW_TABLES,
)
from loadstead.sources.raw import read_raw

# A column is flagged as suspect if its populated count falls below this percentage of the previous extract's.
MIN_RETAINED_PERCENT = 80

PAIRED_TABLES = (CONFIGURATIONS, CONFIGURATION_QUESTIONS)


def count_populated_values(extracts_df: DataFrame) -> DataFrame:
    """Count the total rows (`row_count`) and non-null, non-blank values (`filled_rows`) per extract and column."""
    dtypes = dict(extracts_df.drop(EXTRACTED_AT).dtypes)

    def build_count_sql(name: str) -> str:
        return (
            f"count_if(trim({quoted(name)}) != '')"
            if dtypes[name] == "string"
            else f"count({quoted(name)})"
        )

    counts_map = F.map_from_arrays(
        F.lit(list(dtypes)), F.expr(f"array({', '.join(map(build_count_sql, dtypes))})")
    )
    counts_df = extracts_df.groupBy(EXTRACTED_AT).agg(
        F.count("*").alias("row_count"), counts_map.alias("counts")
    )
    return counts_df.select(
        EXTRACTED_AT,
        "row_count",
        F.explode("counts").alias("column_name", "filled_rows"),
    )


def extract_completeness(
    spark: SparkSession, source: str, least_kept_percent: int = MIN_RETAINED_PERCENT
) -> DataFrame:
    """Compare each column's populated value count in each extract with the previous extract.

    An emptied column changes every fingerprint, so a delta load would append the whole table again, and a merge
    would soft-delete every member missing from a truncated extract. Both are flagged as `is_suspect`. Configurations
    and their questions are extracted together, so an extract present in only one is reported as empty for the other.
    """
    tables = {
        table: read_raw(spark, source, table)
        for table in RAW_TABLES
        if table.stamp == EXTRACTED_AT
    }
    observed_dfs = [
        count_populated_values(df).withColumn("source_table", F.lit(table.name))
        for table, df in tables.items()
    ]
    expected_dfs = [
        tables[paired_table]
        .select(EXTRACTED_AT)
        .distinct()
        .withColumns(
            {
                "source_table": F.lit(table.name),
                "column_name": F.explode(F.lit(table.columns)),
            }
        )
        for table, paired_table in permutations(PAIRED_TABLES, 2)
    ]
    counts_df = (
        union_by_name([*observed_dfs, *expected_dfs])
        .fillna(0)
        .groupBy("source_table", EXTRACTED_AT, "column_name")
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("filled_rows").alias("filled_rows"),
        )
    )
    previous_count = F.lag("filled_rows").over(
        Window.partitionBy("source_table", "column_name").orderBy(EXTRACTED_AT)
    )
    return counts_df.select(
        "source_table",
        EXTRACTED_AT,
        "column_name",
        "row_count",
        "filled_rows",
        previous_count.alias("previous_filled_rows"),
        F.coalesce(
            100 * F.col("filled_rows") < least_kept_percent * previous_count,
            F.lit(False),
        ).alias("is_suspect"),
    )
