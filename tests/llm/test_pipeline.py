"""End-to-end tests for the corpus pipeline. All toxic terms are synthetic test data."""

from collections import Counter

import corpus_pipeline
from loadstead.llm.token_files import read_token_files
from loadstead.operators.frames import create_small_df
from tests.llm.corpus import documents, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text(999, 25)


def write_source(spark, folder, rows) -> str:
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int("grok" in (text or ""))) for n, text, *_ in rows]
    create_small_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{folder}/labels.parquet")
    create_small_df(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {n: generate_text(n, 150) for n in range(60)} | {
        60: generate_text(60, 20_000),
        61: None,
    }
    toxic = {100 + n: f"{generate_text(100 + n, 100)} grok grok" for n in range(16)}
    duplicates = {
        200: clean[3],
        201: clean[3].upper(),
        202: f"{clean[60]} postscript",
        203: "",
    }
    contaminated = {300: f"{generate_text(300, 80)} {QUESTION}"}
    texts = clean | toxic | duplicates | contaminated
    rows = [
        (n, text, None, ["web", "books", None][n % 3], None)
        for n, text in texts.items()
    ]
    source = write_source(
        spark, tmp_path, [*rows, rows[0], (None, None, None, None, None)]
    )

    docs, ids_by_stage = spark.read.parquet(f"{source}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, source).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    assert ids_by_stage[0] == Counter([*clean, *duplicates, *contaminated, 0, None])
    assert ids_by_stage[1] == Counter([*clean, *contaminated])
    assert ids_by_stage[2] == Counter([*clean])
    assert set(ids_by_stage[3]) <= set(clean) - {61} and max(
        ids_by_stage[3].values()
    ) in (2, 3)
    assert ids_by_stage[4] == ids_by_stage[3]

    end_to_end_df = corpus_pipeline.run(spark, source, f"{tmp_path}/tokens")
    assert sorted(end_to_end_df.collect()) == sorted(docs.collect())
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == docs.count()


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_source(spark, tmp_path, [])).collect() == []
