import math
import random
from dataclasses import replace
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstead.llm.queries import nearest_embeddings
from loadstead.llm.vector_search import (
    build_approximations,
    to_fixed_point,
    nearest_in_bound_order,
    find_candidate_pages,
    top_inner_products,
)
from tests.llm.corpus import documents, fetch_sql_rows
from tests.support import assert_same_rows, sql_file


def make_vectors_df(spark, rows):
    embeddings = documents(spark, rows, "vec_id bigint, embedding array<double>")
    return embeddings.withColumn("vector", to_fixed_point(F.col("embedding"), 256))


@pytest.mark.parametrize(
    "cell_bits, outliers", [(1, []), (6, []), (8, [[1e6, -1e6, 3.0, 0.0]])]
)
def test_multi_page_search_matches_brute_force(spark, cell_bits, outliers):
    rng = random.Random(cell_bits)
    valid = [[rng.gauss(0, 0.02) for _ in range(4)] for _ in range(200)]
    valid += [[0.1, 0.1, -0.1, 0.0]] * 100 + [
        [],
        [0.0] * 4,
        [0.3],
        [0.0] * 5 + [0.5],
        *outliers,
    ]
    rng.shuffle(valid)
    invalid = [None, [0.1, None], [math.nan], [0.1, -math.inf], [1e30], [1e9, 1e9]]
    vectors = make_vectors_df(
        spark, [*enumerate(valid + invalid), (0, valid[0]), (None, [9.0] * 4)]
    )

    index = build_approximations(vectors, 3, cell_bits, page_components=400)
    actual = top_inner_products(index, vectors, 3, block_components=900)

    exact_vectors = [[math.floor(256 * x) for x in vector] for vector in valid]
    expected = []
    for query_id, query in enumerate(exact_vectors):
        ranked = sorted(
            (-sum(map(mul, query, other)), n)
            for n, other in enumerate(exact_vectors)
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -distance)
            for rank, (distance, n) in enumerate(ranked[:3], 1)
        ]
    assert index.pages > 2 and index.rows.count() < 220
    assert_same_rows(actual, expected)


def test_search_terminates_early_once_top_k_is_final():
    class CountingReader:
        read = 0

        def __getitem__(self, indices):
            self.read += len(indices)
            return exact_vectors[indices]

    exact_vectors = np.arange(1000)[:, None]
    reader = CountingReader()
    distances = -exact_vectors[:, 0].astype(float)
    nearest = nearest_in_bound_order(
        np.array([1]), distances - 5, distances[-2] + 500, np.arange(1000), reader, 2
    )
    assert nearest == [(-999, 999), (-998, 998)] and reader.read < 20


def test_scan_prunes_most_pages_without_reading_exact_vectors(spark):
    embeddings = np.random.default_rng(0).normal(size=(2000, 8))
    vectors = make_vectors_df(spark, enumerate(embeddings.tolist()))
    index = build_approximations(vectors, 2, cell_bits=8, page_components=400)
    queries_df = vectors.filter("vec_id < 20").selectExpr(
        "vec_id as query_id", "vector as query"
    )

    candidates = find_candidate_pages(
        replace(index, rows=index.rows.drop("vector")), queries_df, 2, block_rows=7
    ).collect()

    exact_vectors = np.floor(256 * embeddings)
    page_by_id = dict(index.rows.select("vec_id", "page").collect())
    scores = exact_vectors[:20] @ exact_vectors.T
    np.fill_diagonal(scores, -np.inf)
    required_pages = {
        (query_id, page_by_id[vec_id])
        for query_id in range(20)
        for vec_id in np.argsort(-scores[query_id])[:2]
    }
    assert required_pages <= {
        (candidate.query_id, candidate.page) for candidate in candidates
    }
    assert index.pages > 40 and len(candidates) < 20 * 4


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(0, [])], []), ([(0, [1.0]), (7, [-0.5])], [(0, 1, 7, -32768)])],
)
def test_returns_fewer_than_k_rows_with_too_few_candidates(spark, rows, expected):
    vectors = make_vectors_df(spark, rows)
    assert_same_rows(
        top_inner_products(
            build_approximations(vectors, 5), vectors.filter("vec_id = 0"), 5
        ),
        expected,
    )


def test_query_matches_reference_sql(spark, sample):
    expected = fetch_sql_rows(
        sample, "embeddings", sql_file(nearest_embeddings).read_text()
    )
    assert_same_rows(nearest_embeddings(spark, sample), expected)
