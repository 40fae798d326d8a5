"""The ACE configuration report (questions and answers) and its snapshot and delta loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.operators.extracts import is_stacked
from loadstead.operators.joins import left_join
from loadstead.plans.append_loads import DeltaLoad, SnapshotLoad
from loadstead.schemas import CONFIGURATION_QUESTIONS, CONFIGURATIONS, EXTRACTED_AT
from loadstead.sources.raw import read_raw
from loadstead.sources.warehouse import Warehouse

SOURCES = (CONFIGURATIONS, CONFIGURATION_QUESTIONS)
REPORTED_TYPES = ("ACE",)

# Join key that identifies a configuration within one extract.
CONFIGURATION_KEY = ("config_id", "config_type")

# The report's columns, in fingerprint order.
REPORT_COLUMNS = (
    "config_id",
    "config_name",
    "site_id",
    "site_name",
    "status",
    "additional_data",
    "question",
    "answer",
    "config_type",
)


def of_types(rows: DataFrame, types: Sequence[str] = REPORTED_TYPES) -> DataFrame:
    """Filter configurations or questions by exact `config_type` and rename `dash_config_name` to `config_name`."""
    return rows.filter(F.col("config_type").isin(*types)).withColumnRenamed(
        "dash_config_name", "config_name"
    )


def configuration_report(
    configurations: DataFrame,
    questions: DataFrame,
    types: Sequence[str] = REPORTED_TYPES,
) -> DataFrame:
    """Left join configurations to their questions. A configuration without questions yields one row with nulls.

    For stacked extracts, `extracted_at` is added to the join key and kept in the output.
    """
    extract_cols = [EXTRACTED_AT] if is_stacked(configurations, questions) else []
    joined = left_join(
        of_types(configurations, types),
        of_types(questions, types),
        [*CONFIGURATION_KEY, *extract_cols],
    )
    return joined.select(*REPORT_COLUMNS, *extract_cols)


ACE_LOAD = SnapshotLoad(table="ace", key="ace_config_sha", derive=configuration_report)
ACE_DELTA_LOAD = DeltaLoad(
    table="ace", key="ace_config_sha", derive=configuration_report
)


def read_configurations(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw configuration and question tables."""
    return read_raw(spark, source, CONFIGURATIONS), read_raw(
        spark, source, CONFIGURATION_QUESTIONS
    )


def backfill_reports(spark: SparkSession, source: str, load: DeltaLoad) -> Warehouse:
    """Backfill the report for every extract into an empty target."""
    configurations, questions = read_configurations(spark, source)
    return load.load_afresh(configurations, joined=[questions])


def ace_report_load(spark: SparkSession, source: str) -> DataFrame:
    """Load a full snapshot of the report for every extract and return the target table."""
    return backfill_reports(spark, source, ACE_LOAD).read(ACE_LOAD.table)


def ace_report_delta_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the report incrementally, skipping rows stored by earlier runs, and return the target table."""
    return backfill_reports(spark, source, ACE_DELTA_LOAD).read(ACE_DELTA_LOAD.table)
