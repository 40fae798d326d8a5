import random

import numpy as np
import pyarrow as pa
import pytest

from loadstead.llm import decontamination
from loadstead.llm.decontamination import (
    PassageIndex,
    Tolerance,
    find_leaks,
    remove_leaked_docs,
)
from loadstead.llm.folding import TextNormalizer
from loadstead.llm.queries import benchmark_leaks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

ITEMS_SCHEMA = "item_id bigint, text string"


def min_edit_distance(patterns: list[str], text: str) -> int:
    """Return the minimum edit distance from any of the equal-length patterns to a substring, using full DP tables."""
    codes = np.array([ord(char) for char in text])
    positions = np.arange(len(text) + 1, dtype=np.int16)
    dp = np.zeros((len(patterns), len(text) + 1), np.int16)
    for column in np.array([[ord(char) for char in pattern] for pattern in patterns]).T:
        dp = np.hstack(
            [
                dp[:, :1] + 1,
                np.minimum(dp[:, :-1] + (codes != column[:, None]), dp[:, 1:] + 1),
            ]
        )
        dp = np.minimum.accumulate(dp - positions, axis=1) + positions
    return dp.min()


def edits_by_brute_force(
    items: list[str], texts: list[str], tolerance: Tolerance
) -> dict[tuple[int, int], int]:
    normalize, expected = TextNormalizer(), {}
    for item_id, item in enumerate(normalize(items).texts()):
        length = min(len(item), tolerance.passage_chars)
        passages = [
            item[start : start + length] for start in range(len(item) - length + 1)
        ]
        for doc_id, text in enumerate(normalize(texts).texts()):
            edits = min_edit_distance(passages, f" {text} ")
            if length >= tolerance.min_chars and edits <= tolerance.edit_budget(length):
                expected[doc_id, item_id] = edits
    return expected


def edits_by_index(
    items: list[str], texts: list[str], tolerance: Tolerance
) -> dict[tuple[int, int], int]:
    min_edits = {}
    doc_batch = pa.record_batch(
        {"doc_id": list(range(len(texts))), "text": [text.encode() for text in texts]}
    )
    for batch in PassageIndex(list(enumerate(items)), tolerance).matches(doc_batch):
        for match in batch.to_pylist():
            pair = match["doc_id"], match["item_id"]
            min_edits[pair] = min(min_edits.get(pair, 999), match["edits"])
    return min_edits


def corrupt_text(text: str, num_edits: int, rng: random.Random) -> str:
    """Deliberately corrupt the text for testing with random insertions, deletions or substitutions."""
    operations = rng.choice(
        [["insert"], ["delete"], ["replace"], ["insert", "delete", "replace"]]
    )
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        operation = rng.choice(operations)
        text = (
            text[:position]
            + ("" if operation == "delete" else "q")
            + text[position + (operation != "insert") :]
        )
    return text


@pytest.mark.parametrize(
    "tolerance, hits_at_once",
    [(Tolerance(), 2**20), (Tolerance(40, 0.2, 4, 10), 2**20), (Tolerance(), 30)],
)
def test_filtered_banded_search_matches_brute_force(
    monkeypatch, tolerance, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    items = [
        generate_text(n, num_words, vocabulary=40)
        for n, num_words in enumerate([1, 6, 12, 20, 35])
    ] + ["ab" * 40]
    texts = ["ab" * 90, "", items[3][:50], items[3][50:]]
    for n in range(150):
        quote = corrupt_text(rng.choice(items[1:]), rng.randrange(20), rng)
        texts.append(
            generate_text(n + 50, n % 3 * 5, vocabulary=40)
            + quote
            + generate_text(n + 250, n % 2 * 5, vocabulary=40)
        )

    expected = edits_by_brute_force(items, texts, tolerance)
    assert (
        edits_by_index(items, texts, tolerance) == expected and 40 < len(expected) < 140
    )


def test_finds_edited_passage_at_any_offset():
    item, texts = generate_text(1, 20), []
    for start in range(len(item) - 99):
        # Deliberately corrupt the passage with the maximum number of edits allowed.
        texts.append(
            "".join(
                "q" if n % 10 == 5 else char
                for n, char in enumerate(item[start : start + 100])
            )
        )
    actual = edits_by_index([item], texts, Tolerance())
    assert len(actual) == len(texts) > 50
    assert actual == edits_by_brute_force([item], texts, Tolerance())


def test_passages_do_not_cross_item_boundaries():
    items = [generate_text(1, 20), generate_text(2, 20)]
    assert edits_by_index(items, [items[0][-60:] + items[1][:60]], Tolerance()) == {}


def test_finds_reformatted_and_partial_quotes_across_blocks(spark):
    question = generate_text(1, 14)
    long_item = generate_text(2, 80)
    items = [
        (1, question),
        (1, question),
        (2, long_item),
        (None, generate_text(3, 9)),
        (4, "one"),
        (5, None),
        (6, ""),
    ]
    texts = [
        f"😀 {generate_text(4, 40_000)}\n{question}. The end",
        " | ".join(question.upper().split()),
        f"{generate_text(5, 20)} {long_item[200:330]}",
        generate_text(3, 9),
        f"{generate_text(6, 20)} {long_item[200:260]} {generate_text(7, 20)}",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (1, texts[1]), (4, texts[4]), (None, question)]
    )
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)

    leaks = {
        (row.doc_id, row.item_id): row
        for row in find_leaks(docs_df, benchmark_df, block_chars=400).collect()
    }
    assert set(leaks) == {(0, 1), (1, 1), (2, 2), (3, None), (None, 1)}
    assert texts[0][leaks[0, 1].start : leaks[0, 1].end] == question
    assert all(row.edits == 0 for row in leaks.values())
    clean_df = remove_leaked_docs(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        4,
        *range(4, len(texts)),
    ]


def test_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    items = [(n, generate_text(n, 20)) for n in range(3)]
    docs_df = documents(spark, items)
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)
    with monkeypatch.context() as patch:
        for method in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(benchmark_df),
                method,
                lambda *_: pytest.fail("rows were collected"),
            )
        patch.setattr(
            spark.sparkContext,
            "broadcast",
            lambda *_: pytest.fail("rows were broadcast"),
        )
        leaks_df = find_leaks(docs_df, benchmark_df, block_chars=300)
    assert sorted((row.doc_id, row.item_id) for row in leaks_df.collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    docs_df = documents(spark, [(1, generate_text(1, 30))])
    assert (
        find_leaks(
            documents(spark, []),
            documents(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    assert (
        find_leaks(docs_df, documents(spark, [(1, "short")], ITEMS_SCHEMA)).collect()
        == []
    )
    assert remove_leaked_docs(docs_df, documents(spark, [], ITEMS_SCHEMA)).count() == 1


def test_query_flags_documents_containing_benchmark_items(spark, sample):
    docs = table(sample, "documents")
    normalize = TextNormalizer()
    items = normalize([item["text"] for item in table(sample, "benchmark")]).texts()
    texts = normalize([doc["text"] for doc in docs]).texts()
    expected = {
        doc["doc_id"]: sum(item in text for item in items)
        for doc, text in zip(docs, texts)
    }
    rows = benchmark_leaks(spark, sample).collect()
    assert {row.doc_id: row.n_items for row in rows} == expected and any(
        expected.values()
    )
    assert all(row.contaminated == bool(row.n_items) == bool(row.leaks) for row in rows)
