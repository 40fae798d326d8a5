import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from loadstead.llm.queries import simhash_groups
from loadstead.llm.simhash import (
    find_near_duplicate_pairs,
    group_near_duplicates,
    remove_near_duplicates,
)
from loadstead.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
    table,
)


def fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups_by_brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    fingerprints = {n: fingerprint(text) for n, text in texts.items()}
    component_ids = {n: n for n in texts}
    for a, b in combinations(texts, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and component_ids[
            a
        ] != component_ids[b]:
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                n: min_id if component == max_id else component
                for n, component in component_ids.items()
            }
    return {n: (fingerprints[n], component_ids[n]) for n in texts}


@pytest.mark.parametrize(
    "distance, bucket_rows", [(0, 512), (2, 512), (2, 24), (3, 150)]
)
def test_finds_all_near_duplicate_pairs_in_dense_cluster(spark, distance, bucket_rows):
    rng = random.Random(distance)
    noisy_bits = [0, 63, *rng.sample(range(1, 63), 12)]
    fingerprints = {rng.getrandbits(64) for _ in range(50)}
    for centre in (0, rng.getrandbits(64)):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, rng.randrange(5)))
            for _ in range(400)
        }
        fingerprints |= {
            centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
            for _ in range(80)
        }
    fingerprints = sorted(fingerprints)
    signed_rows = [
        (n, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
    ]
    actual = find_near_duplicate_pairs(
        create_small_df(spark, signed_rows, "doc_id bigint, fingerprint bigint"),
        distance,
        bucket_rows,
    )
    pairs = combinations(range(len(fingerprints)), 2)
    assert set(actual.collect()) == {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    }


def test_deduplicates_exact_duplicates_near_duplicates_and_edge_cases(spark):
    long_text = generate_text(1, 40_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text.upper(),
                f"{long_text} and more",
                *[generate_text(2, 50)] * 30,
                generate_text(3, 50),
            ]
        )
    )
    docs = documents(spark, [*texts.items(), (3, texts[3]), (None, "without an id")])
    expected = groups_by_brute_force(texts)
    assert expected[10][1] == 8 and expected[2][1] == 0

    actual = group_near_duplicates(docs).collect()
    assert sorted(
        (row.doc_id, (row.fingerprint % 2**64, row.component_id)) for row in actual
    ) == list(expected.items())
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {group for _, group in expected.values()}
    )


def test_empty_corpus_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample):
    expected = groups_by_brute_force(
        {doc["doc_id"]: doc["text"] for doc in table(sample, "documents")}
    )
    assert sorted(simhash_groups(spark, sample).collect()) == [
        (n, f"{value:016x}", group) for n, (value, group) in sorted(expected.items())
    ]
