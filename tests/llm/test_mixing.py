from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loadstead.llm.mixing import mix_sources
from loadstead.llm.queries import source_mix, build_weighted_mix
from loadstead.operators.frames import create_small_df
from tests.llm.corpus import documents, generate_text, split_words, table
from tests.support import get_executed_plan

SCHEMA = "doc_id bigint, text string, source string"


def compute_capped_targets(
    sizes: dict, weights: dict, budget: int, epochs: int = 3
) -> dict:
    capped = set()
    while True:
        remaining_budget = budget - sum(epochs * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (
                epochs * sizes[s]
                if s in capped
                else Fraction(remaining_budget * weights[s], uncapped_weight)
            )
            for s in sizes
        }
        over_cap = {
            source for source in sizes if targets[source] > epochs * sizes[source]
        }
        if not over_cap:
            return {source: float(target) for source, target in targets.items()}
        capped |= over_cap


def assign_cyclic_weights(sources) -> dict:
    sorted_sources = sorted(sources, key=lambda source: (source is None, source or ""))
    return {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)}


def test_schedule_matches_weighted_fair_queue_simulation(spark, as_if_large):
    sources = (
        ["hot"] * 60
        + ["Z"] * 2
        + ["é"] * 25
        + ["\U0001f600"] * 3
        + ["\uff21"] * 9
        + [None] * 12
    )
    rows = [
        (n, generate_text(n, 5 + n % 4 * 10), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (200, None, "hot"),
        (201, " \n", "blank"),
        (202, generate_text(0, 3000), "hot"),
    ]
    docs = documents(spark, [*rows, rows[0], (None, "without an id", "hot")], SCHEMA)
    mix = build_weighted_mix(docs)

    sizes = {n: len(split_words(text)) for n, text, _ in rows}
    source_sizes = Counter()
    for n, _, source in rows:
        source_sizes[source] += sizes[n]
    weights = assign_cyclic_weights(source_sizes)
    budget = sum(sizes.values())
    doc_epochs = [
        (epoch, n, source) for n, _, source in rows for epoch in (1, 2, 3) if sizes[n]
    ]
    hashed_df = create_small_df(
        spark, doc_epochs, "epoch int, doc_id bigint, source string"
    ).select("epoch", F.xxhash64(F.lit(0), "epoch", "doc_id"), "doc_id", "source")
    targets = compute_capped_targets(source_sizes, weights, budget)
    allocated = Counter()
    queue = []
    for epoch, sort_key, n, source in sorted(hashed_df.collect()):
        if allocated[source] < targets[source]:
            allocated[source] += sizes[n]
            queue.append((allocated[source] / weights[source], sort_key, n, epoch))
    expected, position = [], 0
    for _, _, n, epoch in sorted(queue):
        if position + sizes[n] > budget:
            break
        expected.append((position, n, epoch))
        position += sizes[n]

    assert (
        sorted(mix.schedule.select("position", "doc_id", "epoch").collect()) == expected
    )
    copies = Counter(n for _, n, _ in expected)
    report = mix.report().collect()
    assert {row.doc_id: (row.size, row.taken) for row in report} == {
        n: (s, s * copies[n]) for n, s in sizes.items()
    }
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert copies[60] == copies[61] == 3
    assert mix.documents().columns == docs.columns
    assert Counter(row.doc_id for row in mix.documents().collect()) == copies


def test_excludes_unweighted_sources_and_caps_budget_at_max_epochs(spark):
    docs = documents(
        spark, [(1, "a b", "kept"), (2, "c d e", "zero"), (3, "f", "unlisted")], SCHEMA
    )
    weights = create_small_df(
        spark,
        [("kept", 0.5), ("zero", 0.0), ("absent", 9.0)],
        "source string, weight double",
    )
    report = mix_sources(docs, weights, budget=100, max_epochs=2).report()
    assert sorted(report.select("doc_id", "target", "taken").collect()) == [
        (1, 4.0, 4),
        (2, 0.0, 0),
        (3, 0.0, 0),
    ]


def test_oversized_document_does_not_push_other_sources_over_target(spark):
    rows = [(n, generate_text(n, 10), "a") for n in range(100)] + [
        (100, generate_text(100, 1100), "b")
    ]
    totals_df = (
        build_weighted_mix(documents(spark, rows, SCHEMA))
        .report()
        .groupBy("source", "target")
        .sum("taken")
    )
    assert sorted(totals_df.collect()) == [("a", 1500.0, 1500), ("b", 600.0, 0)]


def test_empty_corpus_returns_empty_mix(spark):
    mix = build_weighted_mix(documents(spark, [], SCHEMA))
    assert mix.report().isEmpty() and mix.documents().isEmpty()


def test_each_source_is_within_one_document_of_target(spark, sample):
    report = source_mix(spark, sample)
    assert "Python" not in get_executed_plan(report)
    rows_by_source = defaultdict(list)
    for row in report.collect():
        rows_by_source[row.source].append(row)
    sizes = Counter()
    for doc in table(sample, "documents"):
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = compute_capped_targets(
        sizes, assign_cyclic_weights(sizes), sum(sizes.values())
    )
    for source, rows in rows_by_source.items():
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
        assert all(row.taken <= 3 * row.size for row in rows)
