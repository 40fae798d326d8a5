"""Report on the documentation completeness of the current ACE configurations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.text import is_blank
from loadstead.operators.extracts import latest_extract
from loadstead.plans.ace_report import of_types, read_configurations


def ace_answer_sheets(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per configuration with an array of its questions, each with its maximum non-blank answer.

    Duplicate and conflicting rows are resolved first, so the array collects only one element per question.
    """
    configurations_df, questions_df = read_configurations(spark, source)
    answers_df = (
        of_types(latest_extract(questions_df, of=configurations_df))
        .filter("question is not null")
        .groupBy("config_id", "question")
        .agg(F.max(F.when(~is_blank("answer"), F.col("answer"))).alias("answer"))
        .groupBy("config_id")
        .agg(
            F.count("*").alias("question_count"),
            F.count("answer").alias("answered_count"),
            F.sort_array(F.collect_list(F.struct("question", "answer"))).alias(
                "answers"
            ),
        )
    )
    current_ids_df = (
        of_types(latest_extract(configurations_df))
        .select("config_id")
        .dropna()
        .distinct()
    )
    return (
        current_ids_df.join(answers_df, "config_id", "left")
        .fillna(0)
        .withColumn("answers", F.coalesce("answers", F.array()))
    )
