"""Track changes to ACE configuration answers over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstead.operators.joins import salted_lookup_join
from loadstead.plans.ace_report import of_types, read_configurations
from loadstead.schemas import EXTRACTED_AT


def ace_answer_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per question whose answer set changed since the previous extract containing that question."""
    configurations, questions = map(of_types, read_configurations(spark, source))
    answers = (
        questions.filter("question is not null")
        .groupBy("config_id", "question", EXTRACTED_AT)
        .agg(F.sort_array(F.collect_set("answer")).alias("set"))
    )
    config_keys = configurations.select("config_id", EXTRACTED_AT).dropna().distinct()
    answers = salted_lookup_join(
        answers, config_keys, config_keys.columns, "left_semi", probed=questions
    )
    window = Window.partitionBy("config_id", "question").orderBy(EXTRACTED_AT)
    return answers.select(
        "config_id",
        "question",
        EXTRACTED_AT,
        F.lag(EXTRACTED_AT).over(window).alias("previous_extracted_at"),
        F.lag("set").over(window).alias("old_answers"),
        F.col("set").alias("new_answers"),
    ).filter("old_answers != new_answers")
