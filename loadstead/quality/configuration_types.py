"""Find configurations that are excluded from the ACE report because their type is misspelled or missing."""

from pyspark.sql import DataFrame, SparkSession

from loadstead.functions.text import folded
from loadstead.plans.ace_report import read_configurations

_UNREPORTED_SQL = """
    WITH listed AS (
        SELECT extracted_at, config_id,
            bool_or(config_type <=> :reported AND config_id IS NOT NULL) AS is_reported,
            bool_or(loose_type <=> lower(:reported) AND config_type != :reported) AS is_misspelled
        FROM {configurations}
        WHERE coalesce(loose_type, '') IN (lower(:reported), '')
        GROUP BY ALL
    ),
    asked AS (
        SELECT extracted_at, config_id, count(*) AS question_rows
        FROM {questions}
        WHERE loose_type = lower(:reported)
        GROUP BY ALL
    )
    SELECT extracted_at, config_id,
        if(is_misspelled, 'misspelled_type', 'missing_type') AS reason,
        coalesce(question_rows, 0) AS question_rows
    FROM listed
    LEFT JOIN asked USING (extracted_at, config_id)
    WHERE NOT is_reported AND (is_misspelled OR question_rows > 0)
"""


def unreported_configurations(
    spark: SparkSession, source: str, reported_type: str = "ACE"
) -> DataFrame:
    """Return the configurations wrongly excluded from the report in each extract, with their question row counts.

    The type either differs in case or surrounding spaces, or is missing although there are questions of that type.
    Misspelled rows with a null id are indistinguishable and are grouped into one row.
    """
    configurations_df, questions_df = (
        df.withColumn("loose_type", folded("config_type"))
        for df in read_configurations(spark, source)
    )
    return spark.sql(
        _UNREPORTED_SQL,
        {"reported": reported_type},
        configurations=configurations_df,
        questions=questions_df,
    )
