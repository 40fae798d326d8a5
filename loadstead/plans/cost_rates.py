"""Parse the hourly cost sheets into a typed rates table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.csv_text import split_fields, split_lines, unquote
from loadstead.functions.text import AMOUNT, cast_if_matches, read_iso_date
from loadstead.plans.landing import get_latest_versions
from loadstead.schemas import SITE_FILES
from loadstead.sources.raw import read_raw
from loadstead.sources.staging import SEGMENT
from loadstead.sources.warehouse import Warehouse

RATES_TABLE = "cost_rates"
QUARANTINE_TABLE = "cost_rates_quarantine"

SHEET_COLUMNS = ("member_identifier", "member_name", "effective_from", "cost_per_hour")


def parse_sheet_lines(versions: DataFrame) -> DataFrame:
    """Parse each sheet's latest version into typed columns and an `is_valid` flag, skipping headers and empty lines.

    Lines are rebalanced across partitions before parsing, so one very large sheet does not cause skew.
    """
    sheets_df = get_latest_versions(
        versions.filter(F.col("file_path").endswith(".csv")), "file_path"
    )
    lines_df = sheets_df.select(
        "file_path", F.posexplode(split_lines("content")).alias("place", "line")
    )
    data_lines_df = lines_df.filter("place > 0 and line != ''").hint("rebalance")
    # Use a generator to stop the optimizer from inlining the parse expression into every downstream filter.
    fields_df = data_lines_df.withColumn(
        "fields", F.explode(F.array(split_fields("line", len(SHEET_COLUMNS))))
    )
    login, name, effective_from, cost = (
        F.trim(unquote(F.get("fields", i))) for i in range(len(SHEET_COLUMNS))
    )
    typed_df = fields_df.select(
        "file_path",
        (F.col("place").cast("bigint") + 1).alias("line_no"),
        "line",
        F.nullif(login, F.lit("")).alias("member_identifier"),
        F.nullif(name, F.lit("")).alias("member_name"),
        read_iso_date(effective_from).alias("effective_from"),
        cast_if_matches(cost, "[0-9]{1,6}([.][0-9]{1,2})?", AMOUNT).alias(
            "cost_per_hour"
        ),
    )
    return typed_df.withColumn(
        "is_valid",
        F.expr(
            "member_identifier is not null and effective_from is not null and cost_per_hour is not null"
        ),
    )


def get_valid_rates(versions: DataFrame) -> DataFrame:
    """Return the file path and parsed values of each valid line, without writing anything."""
    return (
        parse_sheet_lines(versions)
        .filter("is_valid")
        .select("file_path", *SHEET_COLUMNS)
    )


def load_cost_rates(versions: DataFrame, target: Warehouse) -> DataFrame:
    """Overwrite the rates table and the quarantine table of invalid lines, and return the rates."""
    target_table = F.when(F.col("is_valid"), RATES_TABLE).otherwise(QUARANTINE_TABLE)
    lines_df = parse_sheet_lines(versions).withColumn(SEGMENT, target_table)
    key_cols = ("file_path", "line_no")
    target.split_into(
        lines_df,
        {
            RATES_TABLE: (*key_cols, *SHEET_COLUMNS),
            QUARANTINE_TABLE: (*key_cols, "line"),
        },
    )
    return target.read(RATES_TABLE)


def cost_rates_load(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Load one row per valid line of the latest cost sheets. Duplicate lines and conflicting rates are all kept."""
    return load_cost_rates(
        read_raw(spark, source, SITE_FILES),
        target or Warehouse.scratch(spark, RATES_TABLE),
    )
