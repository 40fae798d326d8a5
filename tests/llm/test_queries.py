"""Run every corpus query against a source where all values except the IDs are null."""

import pytest

from loadstead.llm import queries
from loadstead.llm.__main__ import main
from loadstead.llm.token_counts import read_cached_counts
from loadstead.operators.frames import create_small_df
from tests.llm.corpus import with_clashing_columns

TABLES = {
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string, unused string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

LAST_ROWS = {
    queries.source_mix: [(1, 0, 0, 0.0, 0, None, 0)],
    queries.simhash_groups: [(1, "0" * 16, 0)],
    queries.secret_findings: [(1, 0, 0, 0, EMPTY_SHA256, "", "")],
    queries.document_token_counts: [(1, 0, 0, False)],
    queries.nearest_embeddings: [],
    queries.url_verdicts: [(1, "", "", None, "allow", None, None)],
    queries.repeated_passage_removal: [(1, 0, 0, EMPTY_SHA256)],
    queries.token_file_export: [(1, 1, 1, 0x8B4D1797)],
    queries.benchmark_leaks: [(1, False, 0, "")],
    queries.toxicity_scores: [(1, False, pytest.approx(0.018, abs=0.001), 0)],
}


@pytest.fixture(scope="module")
def hollow(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("hollow")
    for name, schema in TABLES.items():
        df = create_small_df(spark, [(0, None, None), (1, None, None)], schema)
        (df if name == "labels" else with_clashing_columns(df)).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("query", queries.QUERIES.values(), ids=queries.QUERIES)
def test_query_handles_all_null_values(spark, hollow, query):
    assert sorted(query(spark, hollow).collect())[1:] == LAST_ROWS[query]


def test_cli_runs_query_with_parameters(spark, hollow, tmp_path):
    cli_args = [
        "--source",
        hollow,
        "--output",
        f"{tmp_path}/counts",
        "--set",
        f"cache={tmp_path}/cache",
    ]
    main(["document_token_counts", *cli_args], spark)
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 2
    assert read_cached_counts(spark, f"{tmp_path}/cache").count() == 1
