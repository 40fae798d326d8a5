"""Build the ACE report from two streams, where questions may arrive before or after their configuration.

Spark's stream-stream outer join does not emit unmatched rows until a later extract advances the watermark, so the
latest extract would always be incomplete. This job reports a configuration without questions immediately instead.
The row is stored in a segment named after its extract and removed from that segment when its first question arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadstead.operators.frames import union_by_name
from loadstead.operators.joins import inner_join, prefilter_history, anti_join
from loadstead.plans.ace_report import CONFIGURATION_KEY, REPORT_COLUMNS, of_types
from loadstead.schemas import EXTRACTED_AT
from loadstead.sources.staging import SEGMENT, read_folders
from loadstead.sources.warehouse import Transaction, Warehouse
from loadstead.streaming.batches import start_stream

REPORT_TABLE = "ace_report"
ARRIVALS_TABLE = "ace_report_arrivals"

KEYS = [*CONFIGURATION_KEY, EXTRACTED_AT]
PAIRS = "pairs"


def _with_extract_segment(df: DataFrame) -> DataFrame:
    return df.withColumn(
        SEGMENT, F.translate(F.col(EXTRACTED_AT).cast("string"), "-: .", "")
    )


def _split_arrivals(arrivals_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the combined input rows into configurations and questions."""
    configs_df = arrivals_df.filter("not is_question").drop(
        "is_question", "question", "answer"
    )
    return configs_df, arrivals_df.filter("is_question").select(
        *KEYS, "question", "answer"
    )


def _extend_report(batch: DataFrame, transaction: Transaction) -> None:
    """Append the micro-batch's new matches and refresh the unmatched configurations.

    History is read only for the extracts present in the batch.
    """
    target = transaction.warehouse
    batch_segments = dict(target.stage_segments(_with_extract_segment(batch)))
    new_df = read_folders(
        target.spark,
        batch.dtypes,
        [staged.folder for staged in batch_segments.values()],
    )
    old_df = prefilter_history(
        new_df, transaction.read(ARRIVALS_TABLE, segments=batch_segments), KEYS
    )
    (new_configs, new_questions), (old_configs, old_questions) = _split_arrivals(
        new_df
    ), _split_arrivals(old_df)
    all_questions = union_by_name([old_questions, new_questions])
    matched_df = union_by_name(
        [
            inner_join(new_configs, all_questions, KEYS),
            inner_join(old_configs, new_questions, KEYS),
        ]
    )
    unmatched_df = anti_join(
        union_by_name(
            [transaction.read(REPORT_TABLE, segments=batch_segments), new_configs]
        ),
        all_questions,
        KEYS,
    )
    report_segments = target.stage_segments(
        union_by_name(
            [
                matched_df.withColumn(SEGMENT, F.lit(PAIRS)),
                _with_extract_segment(unmatched_df),
            ]
        )
    )

    transaction.append(REPORT_TABLE, report_segments[PAIRS], PAIRS)
    for segment, staged in batch_segments.items():
        transaction.append(ARRIVALS_TABLE, staged, segment)
        transaction.put(REPORT_TABLE, segment, report_segments[segment])


def stream_report(
    configs_df: DataFrame,
    questions_df: DataFrame,
    target: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the report equal to the batch report of all input so far, in any arrival order."""
    arrivals_df = union_by_name(
        [
            of_types(configs_df).withColumn("is_question", F.lit(False)),
            of_types(questions_df).withColumn("is_question", F.lit(True)),
        ]
    )
    target.create([ARRIVALS_TABLE], arrivals_df.dtypes)
    target.create(
        [REPORT_TABLE], arrivals_df.select(*REPORT_COLUMNS, EXTRACTED_AT).dtypes
    )
    return start_stream(REPORT_TABLE, arrivals_df, target, _extend_report, interval)
