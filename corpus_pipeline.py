"""From raw documents to token files: drop toxic texts, near duplicates and benchmark leaks, mix the sources, encode.

    spark-submit corpus_pipeline.py SOURCE TOKEN_FOLDER

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the source folder that also holds `labels` and `benchmark`.
Stage output is checkpointed to the shared folder, so losing an executor recomputes at most part of one stage.
All stages except the last preserve their input columns, regardless of name, and return empty output for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadstead.llm import queries
from loadstead.llm.decontamination import remove_leaked_docs
from loadstead.llm.frames import stored
from loadstead.llm.simhash import remove_near_duplicates
from loadstead.llm.toxicity import remove_toxic_docs
from loadstead.session import build_session
from loadstead.sources.raw import scan


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a lexicon trained on these documents. Null texts and duplicate rows are retained."""
    return remove_toxic_docs(
        docs, queries.train_lexicon(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the lowest id. Texts with no words form one cluster; null ids are dropped."""
    return remove_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark. Null texts are retained; rows sharing an id are filtered together."""
    return remove_leaked_docs(docs, scan(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source weights, up to three copies each. Those with no words or no id are dropped."""
    return queries.build_weighted_mix(docs).documents()


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str = ""
) -> DataFrame:
    """Write all rows with an id, including duplicates, and return their locations and checksums read from the files."""
    return queries.export_token_ids(docs, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str = "") -> DataFrame:
    """Run all stages on the source's `documents`. Token files are written to `token_folder` or the shared folder."""
    docs = scan(spark, sf_dir, "documents")
    *transform_stages, (write_stage_name, write_stage) = STAGES
    for name, stage in [
        *transform_stages,
        (write_stage_name, partial(write_stage, folder=token_folder)),
    ]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("token_folder", help="new folder for the token files")
    arguments = parser.parse_args()
    written = run(
        build_session("corpus pipeline"), arguments.source, arguments.token_folder
    )
    written.selectExpr("count(*) as documents", "sum(n_tokens) as tokens").show()
