import random
from collections import Counter

import pyarrow as pa
import pytest

from loadstead.llm.queries import repeated_passage_removal
from loadstead.llm.repeats import anchor_occurrences, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
    fetch_sql_rows,
)
from tests.support import assert_same_rows, settings, sql_file


def deduplicate_by_brute_force(
    texts: dict[int, str | None], ngram_size: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        deduplicated[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ]
        seen.update(ngrams)
    return deduplicated


@pytest.mark.parametrize(
    "min_words, seed_words, max_partners, batch_rows, pool_rows",
    [
        (13, 5, 8, 10_000, 2**19),
        (13, 5, 2, 7, 1),
        (6, 1, 50, 3, 1),
        (4, 4, 1, 50, 1),
        (13, 5, 2, 3, 60),
    ],
)
def test_repeat_removal_matches_brute_force(
    spark, min_words, seed_words, max_partners, batch_rows, pool_rows
):
    rng = random.Random(min_words)
    passage = generate_text(0, 60).split()
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(1, 20_000),
        *[generate_text(2, 40)] * 30,
    ]
    texts += [
        "la " * 40,
        "la " * 13,
        "la di " * 30,
        f"{generate_text(3, 9)}\n" * 50,
        f"{generate_text(3, 9)}\n" * 20,
    ]
    texts += [generate_text(n, rng.randrange(80), vocabulary=2) for n in range(60)]
    for n in range(120):
        start = rng.randrange(50)
        excerpt = " ".join(passage[start : start + rng.randrange(3, 30)])
        texts.append(
            f"{generate_text(100 + n, n % 9, 3)} {excerpt}\n{generate_text(300 + n, n % 7, 3)}"
        )
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = documents(
        spark,
        [*texts_by_id.items(), *list(texts_by_id.items())[10:12], (None, texts[10])],
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        rows = remove_repeats(
            docs, min_words, seed_words, max_partners, pool_rows
        ).collect()
    expected = deduplicate_by_brute_force(texts_by_id, min_words)
    assert (
        len(rows) == len(expected)
        and {row.doc_id: split_words(row.text) for row in rows} == expected
    )
    for row in rows:
        assert (
            row.n_words
            == len(split_words(texts_by_id[row.doc_id]))
            == row.n_removed + len(expected[row.doc_id])
        )


def test_rows_per_anchor_are_bounded_for_phrase_in_every_document():
    texts = [
        f"{generate_text(n, 8)} {generate_text(0, 9)} {generate_text(1000 + n, 8)}".encode()
        for n in range(1, 500)
    ]
    batches = (
        pa.record_batch({"doc_id": [n], "text": [text]}) for n, text in enumerate(texts)
    )
    occurrences = pa.Table.from_batches(anchor_occurrences(13, 5, 8, 2**19, batches))
    assert occurrences.num_rows > len(texts)
    assert max(Counter(occurrences["anchor"].to_pylist()).values()) <= 8


def test_removes_maximal_spans_and_preserves_whitespace(spark):
    texts = [
        "a b c d e",
        "x y z",
        "Title\n\nb c d e x y z\tend\n",
        "a b X d e",
        " p q r p q r ",
    ]
    rows = sorted(
        remove_repeats(
            documents(spark, enumerate(texts)), min_words=3, seed_words=2
        ).collect()
    )
    assert [row.text for row in rows] == [*texts[:2], "Title\n\nend\n", *texts[3:]]
    assert [row.repeats for row in rows] == [[], [], [(1, 8)], [], []]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample):
    expected = fetch_sql_rows(
        sample, "documents", sql_file(repeated_passage_removal).read_text()
    )
    assert_same_rows(repeated_passage_removal(spark, sample), expected)
