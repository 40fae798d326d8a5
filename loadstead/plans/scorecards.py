"""Parse the free-text fields of project scorecards into typed dates and amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.text import is_blank, read_amount, read_date
from loadstead.schemas import EXTRACTED_AT, PROJECT_SCORECARDS
from loadstead.sources.raw import read_raw
from loadstead.sources.warehouse import Warehouse

TYPED_TABLE = "project_scorecards_typed"

# Maps each typed column to its source column and parser.
TYPED_COLUMNS = {
    "start_date": ("project_start_date", read_date),
    "end_date": ("project_end_date", read_date),
    "contract_end": ("contract_expiration_date", read_date),
    "contract_value": ("acv", read_amount),
    "percent_complete": ("actual_100p", read_amount),
    "estimated_hours": ("estimated_hours", read_amount),
    "actual_hours": ("actual_hours", read_amount),
}


def typed_scorecards(scorecards_df: DataFrame) -> DataFrame:
    """Return one row per scorecard and extract. Unparseable values become null and are counted in `failed_fields`."""
    typed_df = scorecards_df.select(
        F.col("id").alias("scorecard_id"),
        EXTRACTED_AT,
        *[
            parse(source_col).alias(name)
            for name, (source_col, parse) in TYPED_COLUMNS.items()
        ],
        sum(
            (~is_blank(source_col)).cast("int")
            for source_col, _ in TYPED_COLUMNS.values()
        ).alias("filled_fields"),
    )
    parsed_count = sum(F.col(name).isNotNull().cast("int") for name in TYPED_COLUMNS)
    return (
        typed_df.withColumn("failed_fields", F.col("filled_fields") - parsed_count)
        .drop("filled_fields")
        .distinct()
    )


def scorecard_typed_load(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Overwrite the typed scorecards table and return it."""
    target = target or Warehouse.scratch(spark, TYPED_TABLE)
    return target.replace(
        TYPED_TABLE, typed_scorecards(read_raw(spark, source, PROJECT_SCORECARDS))
    )
