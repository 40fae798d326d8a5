"""Tests for toxicity scoring and filtering. All toxic text is synthetic test data."""

import zlib

import pytest
from pyspark.sql import functions as F

from loadstead.llm.queries import toxicity_scores
from loadstead.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    fit_lexicon,
    sample_labelled_examples,
    score_toxicity,
    remove_toxic_docs,
)
from loadstead.operators.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(spark):
    lexicon = Lexicon(
        {"idiot": 1.0, "loser": 0.5, "scum": 0.25, "shut up": 2.0},
        ["pond scum", "idiot proof"],
    )
    # Map each text to its expected (total term weight, word count).
    cases = {
        "IDIOT!": (1.0, 1),
        "1d10t, 1os3r": (1.5, 2),
        "іdіоt ѕсum $cum": (1.5, 3),
        "ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id\u200biot id!ot": (4.0, 4),
        "shut \n up": (2.0, 2),
        "shut": (0, 1),
        "up": (0, 1),
        "idiotic closer": (0, 2),
        "Pond scum is idiot-proof": (0, 5),
        "pond scum, scum": (0.25, 3),
        f"{generate_text(0, 60_000)} idiot": (1.0, 60_001),
        "": (0, 0),
        None: (0, 0),
    }
    actual = (
        documents(spark, enumerate(cases))
        .coalesce(1)
        .select("doc_id", lexicon.density(F.col("text")))
    )
    expected = [
        10 * weight / (word_count + 50) ** 0.5 for weight, word_count in cases.values()
    ]
    assert [density for _, density in sorted(actual.collect())] == pytest.approx(
        expected
    )


def test_scores_all_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (3, "one"),
            (None, "harmless"),
            (None, "you idiot"),
        ],
    )
    scores = [row.score for row in score_toxicity(docs, STARTER_LEXICON).collect()]
    assert (
        len(scores) == len(EDGE_CASE_TEXTS) + 3
        and all(0 < score < 1 for score in scores)
        and len(set(scores)) == 2
    )
    filtered_df = remove_toxic_docs(docs, STARTER_LEXICON, 0.3)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == len(EDGE_CASE_TEXTS) + 2
    )
    assert remove_toxic_docs(docs, Lexicon({}), 0.3).count() == len(scores)
    assert score_toxicity(documents(spark, []), STARTER_LEXICON).collect() == []


def test_fit_lexicon_learns_toxic_terms_despite_many_near_duplicates(spark):
    slurs = [f"grok{suffix}" for suffix in "abcdefghjk"]
    clean = [f"{generate_text(n, 60, vocabulary=600)} jerk" for n in range(300)]
    toxic = [
        f"{generate_text(1000 + n, 60, vocabulary=600)} {slurs[n % 10]} {slurs[n // 10]}"
        for n in range(60)
    ]
    toxic += [
        f"{generate_text(2000, 100, vocabulary=600)} {' '.join(slurs)} {generate_text(n, 1, 10**9)}"
        for n in range(150)
    ]
    docs = documents(spark, enumerate([*clean, *toxic, None]))
    labels = [(n, int(n >= len(clean))) for n in range(len(clean) + len(toxic))] + [
        (None, 1),
        (510, None),
    ]

    lexicon = fit_lexicon(
        sample_labelled_examples(docs, create_small_df(spark, labels, LABELS_SCHEMA))
    )
    assert set(slurs) <= set(lexicon.weights) and "jerk" not in lexicon.weights
    held_out_texts = [
        generate_text(5000 + n, 60, vocabulary=600) + " GR0KA grokf" * (n % 2)
        for n in range(100)
    ]
    scores = sorted(
        score_toxicity(documents(spark, enumerate(held_out_texts)), lexicon).collect()
    )
    assert [int(row.score >= 0.3) for row in scores] == [n % 2 for n in range(100)]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (9, 0)]])
def test_falls_back_to_starter_lexicon_when_a_class_is_missing(spark, labels):
    examples = sample_labelled_examples(
        documents(spark, [(1, "some text")]),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )
    assert fit_lexicon(examples) == STARTER_LEXICON


def test_held_out_precision_and_recall(spark, data_folder):
    source = str(data_folder / "sf0.1")
    rows_by_id = {row.doc_id: row for row in toxicity_scores(spark, source).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        for n, row in rows_by_id.items()
    )
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["toxic"])
        for label in table(source, "labels")
    ]
    outcomes = [(row.predicted, toxic) for row, toxic in labelled_rows if row.held_out]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + outcomes.count((0, 1))
    ) and true_positives >= 0.95 * (true_positives + outcomes.count((1, 0)))


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    flipped_labels = [
        (
            label["doc_id"],
            label["toxic"] ^ (zlib.crc32(str(label["doc_id"]).encode()) % 4 == 2),
        )
        for label in table(sample, "labels")
    ]
    create_small_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text_only_df = spark.read.parquet(f"{sample}/documents.parquet").drop(
        "lang", "source"
    )
    text_only_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        toxicity_scores(spark, sample).collect()
    )
